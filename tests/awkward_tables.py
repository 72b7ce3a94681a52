"""Generators for small versions of all tables, populated with edge-case values.

All data here, including the malformed strings and files, is synthetic.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, get_data_dir

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "10",
    "2",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uffee",
]
EDGE_CASE_STRINGS += [
    "\U0001f697",
    "1.9",
    " .9\t",
    "3.",
    "\v-1E+2\n",
    "1.9d",
    "1,5",
    "0x1p3",
    "1e999",
    "٣",
]
VALUES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.bool_(): [None, True, False],
    pa.int32(): [None, 0, 1, 2, 10, -3, 2**31 - 1, -(2**31)],
    pa.int64(): [None, 0, 5, 2**40, -7],
    pa.float64(): [None, NAN, 0.0, -0.0, 0.5, 1.25, -1.0, -3.5, 1e6, 7.0],
    pa.timestamp("us"): [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 3, 30),
        datetime(2022, 11, 6, 1, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ],
}

# (train, test) row counts per fold. Covers numerically equal fold IDs, an ID that overflows
# 64 bits, missing splits and malformed IDs.
FOLD_SIZES = {
    "1": (170, 20),
    "01": (12, 3),
    "2": (30, 0),
    "10": (0, 4),
    "11": (9, 2),
    "3_old": (5, 2),
}
FOLD_SIZES |= {"9" * 22: (8, 1), "4\n": (2, 2), "٣": (2, 1)}

TAGS = [
    "Bagging/oob_r2_iter",
    "Bagging/OOB_R2_iter",
    "KFold/final_val_r2",
    "Tree/val_r2",
    "VAL_R2",
]
TAGS += [
    "Tree/val_r2_tree_a",
    "Bagging/final_oob_r2",
    "Tree/selected_model_r2",
    "KFold/mean_r2",
]
LOG_DIRS = [
    "a/Bagging",
    "kfold/tree",
    "street",
    "BASED",
    "other",
    "tree/bagging",
    "\u212afold",
]
LOG_FILES = ["events.out.tfevents.1", "events.out.tfevents.2", "eventsXout.tfevents"]

PREDICTION_FILES = {
    "plain.csv": ("y_pred", ["1.5", "-2e1", " 3. \r", "+.5"]),
    "second.csv": (" model , y_pred ,pred\r", ["x,1,2", "y, 2.5 ,1e-3,9"]),
    "unnamed.csv": ("label,value,other", ["x,1,", "7,2,nan"]),
    "gaps.csv": ("spread,pred", ["1,2", "1,nan", "1", "1,"]),
    "words.csv": ("pred,value", ["1,2", "1.0f,3", "inf,1"]),
    "other.txt": ("y_pred", ["1", "2"]),
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all tables to ``output_dir`` as Parquet in random row order and return its path."""
    rng = random.Random(seed)
    tables = {"fold_targets": []}
    row_ids = iter(rng.sample(range(-(2**20), 2**20), 5000))
    for dataset in ("car", "bike", "house", "wine", "conductor"):
        _add_dataset(tables, dataset, row_ids, rng)
    _add_runs(tables, rng)
    tables["prediction_lines"] = _generate_prediction_lines(tables["fold_targets"], rng)
    tables["metric_events"] = _generate_metric_events(rng)
    tables["trial_reports"] = _generate_trial_reports(rng)
    for name in ("member_outputs", "metric_events", "trial_reports"):
        tables[name] += rng.choices(tables[name], k=60) + tables[name][:1] * 200
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = _read_schema(name)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _read_schema(table_name: str) -> pa.Schema:
    return pq.read_schema(
        f"{get_data_dir('sf0.001')}/{table_name}.parquet"
    ).remove_metadata()


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near the spring daylight saving time gap, or one month later."""
    return datetime(2024, 3, 10, 1) + timedelta(
        days=rng.choice([0, 31]), hours=3 * rng.random()
    )


def _random_number(rng: random.Random, invalid_rate: float = 0.15) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF])
        if rng.random() < invalid_rate
        else rng.uniform(-1, 3)
    )


def _add_dataset(tables: dict, dataset: str, row_ids, rng: random.Random) -> None:
    feature_rows = tables[f"{dataset}_features"] = []
    feature_types = _read_schema(f"{dataset}_features").types[3:]
    records = []
    for fold, split_sizes in FOLD_SIZES.items():
        train_pools = [
            rng.choices(VALUES_BY_TYPE[dtype], k=rng.choice([1, 2, 6, 40]))
            for dtype in feature_types
        ]
        for split, size in zip(("train", "test"), split_sizes):
            for _ in range(size):
                value_pools = (
                    train_pools
                    if split == "train"
                    else [VALUES_BY_TYPE[dtype] for dtype in feature_types]
                )
                target = (
                    0.1
                    if fold == "11"
                    else rng.choice([0.0, -0.0, 2.0, _random_number(rng, 0.3)])
                )
                record = [rng.choice(values) for values in value_pools], target
                if records and split == "test" and rng.random() < 0.3:
                    record = rng.choice(records)
                records.append(record)
                row_id = next(row_ids) << rng.choice([0, 0, 21, 42])
                if rng.random() > 0.02:
                    feature_rows.append((row_id, fold, split, *record[0]))
                if rng.random() > 0.02 and (fold, split) != ("01", "test"):
                    tables["fold_targets"].append(
                        (row_id, dataset, fold, split, record[1])
                    )


def _add_runs(tables: dict, rng: random.Random) -> None:
    ensembles, members, outputs = [], [], []
    all_ids = [row[0] for row in tables["fold_targets"]]
    constant_target_ids = [row[0] for row in tables["fold_targets"] if row[4] == 2.0]
    column_names = [*_read_schema("wine_features").names, "PH", None]
    for run_id in range(1, 13):
        scores = [
            rng.choice([None, NAN, INF, 0.0, -0.2, 0.3, 0.9, 0.9]) for _ in range(3)
        ]
        expected_columns = rng.choice(
            [None, [], *(rng.choices(column_names, k=6) for _ in range(3))]
        )
        if run_id != 1:
            ensembles.append(
                (run_id, rng.choice(["wine", "wine", "car"]), *scores, expected_columns)
            )
        use_constant_prediction = run_id in (3, 4)
        row_ids = rng.sample(
            constant_target_ids if run_id in (3, 5) else all_ids,
            {2: 0, 6: 1}.get(run_id, 24),
        )
        for family, member in product(("bag", "tree", "kfold"), (1, 2, 3, 7)):
            if rng.random() > 0.15:
                members.append(
                    (run_id, family, member, _random_number(rng), _random_number(rng))
                )
            for index, row_id in enumerate(row_ids):
                if rng.random() > 0.15:
                    prediction = 2.0 if use_constant_prediction else _random_number(rng)
                    stage = "test" if index % 3 == 0 else "valid"
                    outputs.append(
                        (
                            run_id,
                            family,
                            member,
                            stage,
                            row_id,
                            prediction,
                            _random_timestamp(rng),
                        )
                    )
    tables.update(
        saved_ensembles=ensembles, ensemble_members=members, member_outputs=outputs
    )


def _generate_prediction_lines(targets: list[tuple], rng: random.Random) -> list[tuple]:
    lines = []
    for dataset, fold in product(
        ("car", "bike", "wine"), ("1", "2", "10", "11", "9" * 22)
    ):
        num_test_rows = sum(row[1:4] == (dataset, fold, "test") for row in targets)
        files = {"blank.csv": ["", " \r"], "header.csv": ["y_pred"]}
        for name, (header, sample_lines) in PREDICTION_FILES.items():
            body = rng.choices(sample_lines, k=num_test_rows + rng.choice([0, 0, 0, 1]))
            files[name] = ["\t", header, *body[:2], "", *body[2:]]
        lines += [
            (dataset, fold, name, text)
            for name, texts in files.items()
            for text in texts
        ]
    return [(index**4 - 500, *line) for index, line in enumerate(lines)]


def _generate_metric_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(500):
        job_id = rng.randrange(25)
        log_dir = f"{LOG_DIRS[job_id % len(LOG_DIRS)]}/{job_id % 20}"
        file_name = rng.choice(LOG_FILES)
        value = rng.choice([_random_number(rng)] * 12 + [0.5, 40.0, -40.0])
        tag, step = rng.choice(TAGS), rng.randrange(3)
        events.append(
            (
                event_id,
                job_id,
                log_dir,
                file_name,
                tag,
                step,
                value,
                _random_timestamp(rng),
            )
        )
    return events


def _generate_trial_reports(rng: random.Random) -> list[tuple]:
    reports = []
    for study_id, trial in product(range(12), range(0, 30, 2)):
        metric = ["oob_r2", "fold_r2", "val_rmse"][study_id % 3]
        step_counts = {
            "oob_r2": [1, 4, 6],
            "fold_r2": [4, 11, 12],
            "val_rmse": [1, 21, 22, 45],
        }[metric]
        for step in range(4 if study_id == 1 else rng.choice(step_counts)):
            tied_value = 0.5 + trial * 1e-11 if study_id == 4 else rng.randrange(6) / 4
            value = _random_number(rng, 1) if rng.random() < 0.04 else tied_value
            params = rng.choice([None, f'{{"step": {step}}}'])
            reports.append(
                (
                    study_id,
                    trial,
                    step,
                    "bag",
                    metric,
                    value,
                    params,
                    _random_timestamp(rng),
                )
            )
    return reports
