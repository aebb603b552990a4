"""DataFrame helpers shared by the operators: document keys, intermediate tables and result joins."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from wardflow.session import changed_settings
from wardflow.sources.scratch import materialize, new_scratch_path, short_lived_scratch

# The document key is the id plus a hash of the text, which distinguishes rows with duplicate or null ids.
KEY_COLUMNS = ["id", "version"]
KEY_SCHEMA = "id long, version long"
NULL_ID_SENTINEL = 2**63 - 1

# Broadcast threshold for rows of a few numeric columns; about 50 MB as a hash table.
BROADCAST_ROWS = 500_000

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text columns."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def join_on_document_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results_df` to `docs` on the document key. `results_df` must have at most one row per key."""
    result_columns = [name for name in results_df.columns if name not in KEY_COLUMNS]
    join_key = unique_column_name(docs)
    keyed_df = docs.withColumn(join_key, struct(*_key_columns())).drop(*result_columns)
    return keyed_df.join(
        results_df.select(struct(*KEY_COLUMNS).alias(join_key), *result_columns),
        join_key,
        how,
    ).drop(join_key)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unique_column_name(rows)
    rows = rows.withColumn(name, struct_column)
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def unique_column_name(rows: DataFrame, name: str = "_passing") -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame, array_column: str | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Larger ones use a shuffle join.

    Assumes fixed-width rows, except for `array_column`, whose elements each count as one extra row.
    """
    size = (
        rows.agg(zeroifnull(F.sum(F.size(array_column) + 1))).first()[0]
        if array_column
        else rows.count()
    )
    return broadcast(rows) if size <= BROADCAST_ROWS else rows


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope an operator's intermediate tables, yielding a function that persists a result beyond that scope.

    Within the scope, each step's shuffle files are cleaned up as soon as its table is written.
    """
    results_dir = new_scratch_path(spark)
    with changed_settings(spark, _LOW_FOOTPRINT_SETTINGS), short_lived_scratch(spark):
        yield lambda rows: materialize(rows, f"{results_dir}/{uuid.uuid4().hex}")


def _key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("version"),
    ]
