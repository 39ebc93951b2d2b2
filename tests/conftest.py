import os
from pathlib import Path

import pytest

from fareledger.operators import joins, skew
from fareledger.session import session_builder
from tests import awkward

# The tests run thousands of tiny jobs, in which large memory pages, long plan descriptions and
# the optimising JIT compiler cost more than the work itself.
_SMALL_JOB_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("fareledger-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(map=_SMALL_JOB_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with many nulls, duplicates, ties and boundary values."""
    return awkward.write_parquet_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    tables = {
        name: table.slice(0, 0)
        for name, table in awkward.generate_tables(seed=1).items()
    }
    return awkward.write_parquet_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths: salting, no partition coalescing and no broadcast joins."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_PART_ROWS", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
