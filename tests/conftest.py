"""Shared pytest fixtures for the Spark session and sample tables."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from foldcast.operators.sizes import BROADCAST_SETTING
from foldcast.session import build_session, create_local_df
from foldcast.sources.catalog import load_dataset
from foldcast.sources.dataset import Dataset
from tests.awkward_tables import write_edge_case_tables
from tests.rentals import write_rentals_dataset
from tests.support import get_data_dir

# Thousands of short jobs run faster with the parallel GC and a larger code cache for codegen.
JVM_OPTIONS = "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession) -> Callable:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, schema, rows)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, restoring them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Force large-table code paths by disabling partition coalescing and broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_SETTING, -1)


@pytest.fixture(params=["small", "large"])
def at_either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory of medium-sized sample tables."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables populated with edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def rentals_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing ``rentals``, a small dataset with a learnable target."""
    return write_rentals_dataset(tmp_path_factory.mktemp("rentals"))


@pytest.fixture(scope="session")
def rentals(spark: SparkSession, rentals_dir: str) -> Dataset:
    """Load the ``rentals`` dataset."""
    return load_dataset(spark, rentals_dir, "rentals")
