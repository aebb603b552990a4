"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor. Unlike an RDD checkpoint it is columnar, so later steps read only the
columns they need, and it has a true size, so Spark can tell whether it is safe to broadcast.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import TemporaryFolder

# Sets the scratch folder for a local session that has no checkpoint directory configured.
LOCAL_SCRATCH_ENV_VAR = "WARDFLOW_LOCAL_SCRATCH"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_step_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "step_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors.

    If no checkpoint directory is set, fall back to the Spark SQL warehouse, unless it is on local disk in a cluster.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if spark.sparkContext.master.partition("[")[0] == "local":
            folder = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or folder
        elif folder.startswith("file:"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path scoped to the enclosing `short_lived_scratch` block, or otherwise to the application."""
    folder = _step_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a step's intermediate results on exit, so they do not accumulate in a long-running stream."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing to `path` (default: a new scratch path) and reading back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, get_shared_folder(spark)
        )
    return _application_folders[cache_key]
