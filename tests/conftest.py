"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path
from typing import NamedTuple

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from stagelift.operators.skew import HOT_KEY_ROWS
from stagelift.session import build_session
from stagelift.sources import VersionedTable
from tests.support.awkward import write_edge_case_dataset
from tests.support.rows import to_arrow_table, write_parquet_files

# Keep the example count low: each example is a whole table and triggers a Spark job.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


class QueryArguments(NamedTuple):
    spark: SparkSession
    folder: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Minimize setup overhead, which dominates the runtime of thousands of tiny jobs.
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that exercises shuffle joins and skew handling on tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS, "3")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def uncoalesced_spark(spark):
    """Return a session with 32 shuffle partitions and AQE disabled, to measure partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS, "20")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), rows=300)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def dataset(request):
    session_fixture = "strained_spark" if request.param == "awkward" else "spark"
    return QueryArguments(
        *map(request.getfixturevalue, (session_fixture, f"{request.param}_dir"))
    )


@pytest.fixture
def make_table(spark, tmp_path_factory):
    """Return a factory that creates a versioned table from rows."""

    def create_table(rows, schema):
        base_dir = tmp_path_factory.mktemp("table")
        source_path = write_parquet_files(
            base_dir / "source", to_arrow_table(rows, schema)
        )
        return VersionedTable.clone(spark, str(base_dir / "table"), source_path)

    return create_table
