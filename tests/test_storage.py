"""Tests for versioned outputs, upsert tables, the checkpoint directory and the metric log."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcast.operators import logs
from foldcast.session import parallel_map
from foldcast.sources.metric_log import MetricLog
from foldcast.sources.tables import SCHEMAS
from foldcast.storage import editions, files, scratch
from foldcast.storage.keyed_table import KeyedTable
from tests.support import to_sorted_tuples


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("kept")

    def write_version(text, fail=False):
        with editions.new_edition(spark, output_dir) as version_dir:
            files.write_text(spark, f"{version_dir}/value", text)
            if fail:
                raise InterruptedError

    def read_latest():
        return files.read_text(
            spark, f"{editions.get_latest_version(spark, output_dir)}/value"
        )

    write_version("first")
    with pytest.raises(InterruptedError):
        write_version("second", fail=True)
    assert read_latest() == "first"
    write_version("third")
    assert read_latest() == "third"
    assert len(list(tmp_path.glob("*/value"))) == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, table, tmp_path):
    schema = "name string, value int"
    keyed_table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["name"], max_editions=2
    )
    assert keyed_table.read().count() == 0
    expected = {}
    for updates in ({"a": 1, None: 1}, {"b": 2}, {None: 3}, {None: 3}, {}, {"a": None}):
        keyed_table.upsert(table(schema, list(updates.items())))
        expected |= updates
        assert dict(keyed_table.read().collect()) == expected
        assert (
            keyed_table.read(lambda df: df.filter("name = 'a'")).first().value
            == expected["a"]
        )
    assert list(tmp_path.glob("*/_SNAPSHOT"))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = scratch.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert scratch.new_scratch_dir(spark, "model").startswith(checkpoint_dir)


@pytest.mark.parametrize(("count", "figures"), [(0, [0, None]), (5, [5, 4])])
def test_materialize_with_metrics_returns_checkpoint_and_aggregates(
    spark, count, figures
):
    df = spark.range(9).repartition(3).filter(F.col("id") < count)
    checkpointed_df, *metrics = scratch.materialize_with_metrics(
        df, F.count("*"), F.max("id")
    )
    assert (checkpointed_df.count(), metrics) == (count, figures)


def test_checkpoint_dir_is_required_on_cluster():
    # Stub a session with a cluster master and an empty config.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0])


def test_metric_log_deduplicates_events(spark, table, tmp_path):
    def make_events(*event_ids):
        rows = [
            (i, 7, "tree", "file", "loss", 1, i / 10, datetime(2024, i, 1))
            for i in event_ids
        ]
        return table(SCHEMAS["metric_events"], rows)

    metric_log = MetricLog(spark, str(tmp_path))
    metric_log.append(make_events(3, 3))
    failing_expr = F.when(F.col("event_id") > 1, F.raise_error("cut off")).otherwise(
        0.1
    )
    with pytest.raises(Exception, match="cut off"):
        metric_log.append(
            make_events(1, 2).repartition(2).withColumn("reading", failing_expr)
        )
    assert to_sorted_tuples(metric_log.events(), "event_id") == [(3,)]

    for batch_df in (make_events(1, 2), make_events(), make_events(2, 3, 1)):
        metric_log.append(batch_df)
    assert to_sorted_tuples(metric_log.events(), "event_id") == [(1,), (2,), (3,)]
    assert to_sorted_tuples(
        logs.get_latest_step_values(metric_log.events()), "reading", "versions"
    ) == [(0.3, 3)]


def test_failed_job_flushes_recorded_metrics(spark, tmp_path):
    metric_log = MetricLog(spark, str(tmp_path))
    with pytest.raises(InterruptedError), metric_log.job("kfold_bagging_prices") as job:
        job.record("Tree/val_r2_tree_a", 0.5)
        job.record("Tree/val_r2_tree_a", None)
        raise InterruptedError
    assert metric_log.events().count() == 2
    scores_df = logs.select_validation_scores(metric_log.events())
    assert to_sorted_tuples(scores_df, "component", "reading") == [("tree", None)]
