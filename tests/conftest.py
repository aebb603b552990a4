"""Fixtures shared by all tests."""

import pytest

from tests.awkward import write_edge_case_extract
from wardflow.operators import ordered
from wardflow.session import build_session
from wardflow.sources import warehouse as warehouse_module
from wardflow.sources.warehouse import Table, Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs that do not benefit from full JIT compilation or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose unintended conversions of wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_extract(spark, tmp_path_factory):
    return write_edge_case_extract(str(tmp_path_factory.mktemp("awkward")), seed=1)


@pytest.fixture
def extract(tmp_path):
    """Return the path of an empty extract that a test can write tables to."""
    return str(tmp_path / "extract")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Split every group of more than a few rows into blocks to simulate a hot key in a large table."""
    monkeypatch.setattr(ordered, "SAMPLING_INTERVAL", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_BLOCK", 2)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a table's next write fail after its files are written but before the commit."""
    original_claim = warehouse_module.claim
    tables_to_fail = set()

    def claim_or_fail(spark, version_path: str, marker: str) -> bool:
        table_name = version_path.split("/")[-3]
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise RuntimeError("stopped by the test")
        return original_claim(spark, version_path, marker)

    def fail_next_commit(table: Table) -> None:
        tables_to_fail.add(table.name)

    monkeypatch.setattr(warehouse_module, "claim", claim_or_fail)
    return fail_next_commit
