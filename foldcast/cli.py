"""Train, score and inspect tabular regression models on Spark."""

import argparse
import inspect
import json
import logging
import posixpath
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs import (
    bagging,
    ensemble,
    folds,
    kfold,
    per_fold,
    regressor,
    scoring,
    trees,
)
from foldcast.jobs.clean_fold import train_on_clean_fold
from foldcast.jobs.run import open_metric_log
from foldcast.jobs.submissions import evaluate_file, export_files
from foldcast.learners.boosting import TREE_SEARCH_SPACES
from foldcast.learners.search import QUICK, STANDARD, THOROUGH, Effort, default_effort
from foldcast.learners.store import load_mean_ensemble, save_model
from foldcast.operators import logs
from foldcast.operators.folds import overview, validate
from foldcast.plans.directory import BATCH_QUERIES, STREAM_QUERIES
from foldcast.session import build_session
from foldcast.sources.catalog import (
    combine_fold_files,
    load_dataset,
    load_datasets,
    load_training_dataset,
)
from foldcast.sources.dataset import Dataset
from foldcast.sources.fold_table import FoldTable
from foldcast.sources.prediction_files import read_submission
from foldcast.storage import editions

log = logging.getLogger(__name__)

EFFORT_PRESETS = {"thorough": THOROUGH, "standard": STANDARD, "quick": QUICK}

# argparse settings for every subcommand argument, keyed by argument name.
ARGUMENTS = {
    "data_dir": {"help": "folder that holds the datasets"},
    "dataset": {"help": "<data folder>/<dataset name>"},
    "features": {"help": "Parquet file of features"},
    "targets": {"help": "file of targets"},
    "predictions": {"help": "CSV or Parquet file of predictions"},
    "model": {"help": "saved model file or folder"},
    "output": {"help": "folder for what the job writes"},
    "query": {
        "choices": list(BATCH_QUERIES),
        "metavar": "query",
        "help": "one of those below",
    },
    "stream": {
        "choices": list(STREAM_QUERIES),
        "metavar": "stream",
        "help": "one of those below",
    },
    "--seed": {"type": int, "default": 42},
    "--fold": {"help": "use only this fold"},
    "--folds": {"type": int, "default": 10, "help": "number of cross-validation folds"},
    "--learner": {"choices": list(kfold.LEARNERS), "default": "additive"},
    "--family": {"choices": list(TREE_SEARCH_SPACES), "required": True},
    "--replicates": {"type": int, "default": 30},
    "--fraction": {"type": float, "default": 0.8, "help": "size of a bootstrap sample"},
    "--test-share": {"type": Fraction, "default": folds.CLEAN_TEST_SHARE},
    "--pattern": {"default": per_fold.FOLD_MODELS, "help": "file names of the models"},
    "--strict": {"action": "store_true", "help": "fail on a fold that is unusable"},
    "--effort": {"choices": list(EFFORT_PRESETS), "help": "by default thorough"},
}

Command = Callable[[SparkSession, Namespace], DataFrame | dict]

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _load_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    data_dir, name = posixpath.split(args.dataset.rstrip("/"))
    return (
        load_dataset(spark, data_dir or ".", name)
        .numbered()
        .fold(getattr(args, "fold", None))
    )


def _load_train_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    data_dir, name = posixpath.split(args.dataset.rstrip("/"))
    return load_training_dataset(spark, data_dir or ".", name, args.fold)


def _resolve_effort(args: Namespace) -> Effort:
    cli_limits = {field.name: getattr(args, field.name) for field in fields(Effort)}
    overrides = {name: limit for name, limit in cli_limits.items() if limit is not None}
    return replace(EFFORT_PRESETS.get(args.effort) or default_effort(), **overrides)


@_register_command("dataset", "output", "--fold", "--seed", "--learner", "--effort")
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the weighted ensemble, then score and export the test rows; resumes if interrupted."""
    settings = (
        args.seed,
        _resolve_effort(args),
        args.learner,
        _load_train_dataset(spark, args),
    )
    return ensemble.train_score_export(
        _load_dataset(spark, args), args.output, *settings
    )


@_register_command("dataset", "output", "--fold", "--seed")
def fit_predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one model on a fold (default: fold 1) and write its test predictions."""
    return regressor.fit_predict(
        _load_dataset(spark, args), args.output, args.fold or "1", args.seed
    )


@_register_command("dataset", "output", "--fold", "--seed", "--learner", "--effort")
def train_ensemble(spark: SparkSession, args: Namespace) -> dict:
    """Train all three model families and save an ensemble weighted by validation R2."""
    dataset = _load_train_dataset(spark, args)
    effort = _resolve_effort(args)
    return asdict(
        ensemble.train_ensemble(dataset, args.output, args.seed, effort, args.learner)
    )


@_register_command("dataset", "output", "--fold", "--seed", "--effort")
def train_trees(spark: SparkSession, args: Namespace) -> dict:
    """Tune both tree families on the merged folds and save the best candidate."""
    selection = trees.train_trees(
        _load_train_dataset(spark, args), args.output, args.seed, _resolve_effort(args)
    )
    return {**asdict(selection.family), "best": selection.best}


@_register_command("dataset", "output", "--seed", "--effort")
def train_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select tree models on the leak-free fold and on the union of all folds, and compare R2."""
    results_df = train_on_clean_fold(
        _load_dataset(spark, args), args.output, args.seed, _resolve_effort(args)
    )
    return (
        results_df.groupBy("basis", "role", "best", "r2")
        .count()
        .orderBy("basis", "role")
    )


@_register_command("features", "targets", "output", "--seed", "--effort")
def train_trees_on_files(spark: SparkSession, args: Namespace) -> dict:
    """Run train-trees on a single pair of feature and target files."""
    paths = args.features, args.targets, args.output
    selection = trees.train_trees_on_files(
        spark, *paths, args.seed, _resolve_effort(args)
    )
    return {**asdict(selection.family), "best": selection.best}


@_register_command("dataset", "output", "--family", "--fold", "--seed", "--effort")
def tune_trees(spark: SparkSession, args: Namespace) -> dict:
    """Tune one tree family with cross-validation, then refit and save the best model."""
    dataset = _load_train_dataset(spark, args)
    return asdict(
        trees.tune_trees(
            dataset, args.output, args.family, args.seed, _resolve_effort(args)
        )
    )


@_register_command(
    "dataset", "output", "--fold", "--replicates", "--fraction", "--seed"
)
def train_bagged(spark: SparkSession, args: Namespace) -> dict:
    """Fit models on bootstrap samples and save them as a mean ensemble."""
    settings = args.replicates, args.fraction, args.seed
    return asdict(
        bagging.train_bagged(
            _load_train_dataset(spark, args), args.output, *settings
        ).family
    )


@_register_command("dataset", "output", "--fold", "--seed", "--effort")
def tune_bagged(spark: SparkSession, args: Namespace) -> dict:
    """Tune the bagging hyperparameters with median pruning and save the best model."""
    tuned = bagging.tune_bagged(
        _load_train_dataset(spark, args), args.output, args.seed, _resolve_effort(args)
    )
    return asdict(tuned.family)


@_register_command(
    "dataset", "output", "--fold", "--folds", "--learner", "--seed", "--effort"
)
def train_kfold(spark: SparkSession, args: Namespace) -> dict:
    """Tune one model per cross-validation fold on a standardized target."""
    settings = args.folds, args.learner, args.seed, _resolve_effort(args)
    return asdict(
        kfold.train_kfold(
            _load_train_dataset(spark, args), args.output, *settings
        ).family
    )


@_register_command("dataset", "output", "--seed")
def train_per_fold(spark: SparkSession, args: Namespace) -> dict:
    """Fit one model per predefined fold, skipping invalid folds."""
    return asdict(
        per_fold.train_per_fold(_load_dataset(spark, args), args.output, args.seed)
    )


@_register_command("model", "output", "--pattern")
def average_models(spark: SparkSession, args: Namespace) -> dict:
    """Load the models in a directory that match a pattern and save them as a mean ensemble."""
    mean_ensemble = load_mean_ensemble(spark, args.model, args.pattern)
    return {
        "path": save_model(spark, mean_ensemble, args.output),
        "members": list(mean_ensemble.members),
    }


@_register_command("dataset", "model", "output", "--fold")
def score_ensemble(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score test rows with a saved weighted ensemble."""
    return scoring.score_weighted(_load_dataset(spark, args), args.model, args.output)


@_register_command("dataset", "model", "output", "--fold")
def score_bagged(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score test rows with a saved bagged ensemble."""
    return scoring.score_bagged(_load_dataset(spark, args), args.model, args.output)


@_register_command("dataset", "model", "output", "--fold")
def score_kfold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score test rows with saved cross-validation models and their scalers."""
    return scoring.score_kfold(_load_dataset(spark, args), args.model, args.output)


@_register_command("dataset", "model", "output")
def score_per_fold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the test rows of all folds with the saved fold models and write their R2."""
    return scoring.score_per_fold(_load_dataset(spark, args), args.model, args.output)


@_register_command("dataset", "model", "output")
def score_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every test file in a directory or its subdirectories with any saved model."""
    return scoring.score_test_folder(spark, args.dataset, args.model, args.output)


@_register_command("dataset", "model", "output", "--fold")
def score_in_context(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score test rows with a frozen attention model, using the training rows as context."""
    return scoring.score_with_context(
        _load_dataset(spark, args), args.model, args.output
    )


@_register_command("model", "features", "targets")
def evaluate_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a saved model's R2 on a pair of test files."""
    return scoring.evaluate_model(spark, args.model, args.features, args.targets)


@_register_command("predictions", "targets")
def evaluate_predictions(spark: SparkSession, args: Namespace) -> dict:
    """Report the R2 of a prediction file against a target file."""
    evaluation = evaluate_file(spark, args.predictions, args.targets).first()
    if evaluation.status != "ok":
        raise ValueError(f"The predictions cannot be scored: {evaluation.asDict()}")
    return evaluation.asDict()


@_register_command("predictions", "output")
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a prediction file as float32, rejecting it if predictions are missing."""
    exported_df = export_files(read_submission(spark, args.predictions), args.output)
    if exported_df.isEmpty():
        raise ValueError(f"{args.predictions} was rejected")
    return exported_df


@_register_command("data_dir")
def list_folds(spark: SparkSession, args: Namespace) -> DataFrame:
    """List all datasets with their folds and per-file row counts."""
    report_df = overview(combine_fold_files(load_datasets(spark, args.data_dir)))
    return report_df.orderBy("dataset", report_df["fold_rank"].asc_nulls_last())


@_register_command("dataset", "--strict")
def check_folds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate that every fold has all its files and that features and targets align."""
    report_df = validate(combine_fold_files([_load_dataset(spark, args)]), args.strict)
    return report_df.orderBy("fold_usable", "fold", "split")


@_register_command("dataset", "--test-share", "--seed")
def clean_fold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a dataset's overlapping folds into a leak-free fold 11, written alongside them."""
    clean_df = folds.build_clean_fold(
        _load_dataset(spark, args), args.dataset, args.test_share, args.seed
    )
    return clean_df.groupBy("split").count()


@_register_command("dataset", "output", "--fold")
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a dataset's fold directories into a single keyed table."""
    table = FoldTable(spark, args.output)
    name = table.ingest(args.dataset, [args.fold] if args.fold else None)
    return table.read(name).groupBy("fold", "split").count().orderBy("fold", "split")


@_register_command("output")
def report_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report box plot statistics for the validation R2 scores logged in an output directory."""
    scores_df = logs.select_validation_scores(
        open_metric_log(spark, args.output).events()
    )
    return logs.compute_box_plot_stats(scores_df, "component", "reading")


@_register_command("query", "data_dir", "output", "--effort")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined batch query and write its result as Parquet alongside its other outputs."""
    query_fn = BATCH_QUERIES[args.query]
    options = {"output": args.output, "effort": _resolve_effort(args)}
    supported_options = inspect.signature(query_fn).parameters.keys() & options.keys()
    result_df = query_fn(
        spark, args.data_dir, **{name: options[name] for name in supported_options}
    )
    return editions.publish_version(result_df, args.output)


@_register_command("stream", "data_dir", "output")
def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a streaming query's output table with newly arrived files."""
    return STREAM_QUERIES[args.stream](spark, args.data_dir, args.output)


def _format_query_help(arguments: Sequence[str]) -> str:
    """Return help text summarizing each available query, for commands that take a query name."""
    queries = {"query": BATCH_QUERIES, "stream": STREAM_QUERIES}.get(arguments[0], {})
    return "\n".join(
        f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered command."""
    parser = argparse.ArgumentParser(prog="foldcast", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            epilog=_format_query_help(arguments),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        if "--effort" in arguments:
            override_group = subparser.add_argument_group(
                "single limits that override --effort"
            )
            for field in fields(Effort):
                flag = f"--{field.name.replace('_', '-')}"
                override_group.add_argument(flag, type=field.type, metavar="N")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldcast").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except (FileNotFoundError, LookupError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=60)
    else:
        print(json.dumps(result, indent=2))
    return 0
