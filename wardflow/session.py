"""Spark session setup and recommended configuration for the jobs."""

import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark import SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cap Arrow batch size: sending long strings to Python holds several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wardflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `settings` or spark-submit.

    The jobs produce the same results on any session, regardless of its time zone.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@cache
def ship_library(context: SparkContext) -> TemporaryDirectory:
    """Distribute this package to the executors' Python workers once per application, so they need not install it.

    Spark serves the archive from the driver, and the cache keeps its temporary directory alive until the driver exits.
    """
    package_dir = Path(__file__).parent
    temp_dir = TemporaryDirectory()
    if package_dir.is_dir():
        archive = (
            Path(temp_dir.name).resolve() / f"{package_dir.name}-{uuid.uuid4().hex}"
        )
        context.addPyFile(
            shutil.make_archive(
                str(archive), "zip", package_dir.parent, package_dir.name
            )
        )
    return temp_dir


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
