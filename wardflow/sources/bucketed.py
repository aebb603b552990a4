"""Read and write Parquet files bucketed by a key, so Spark can join and aggregate on it without a shuffle.

Spark only tracks bucketing in its catalog, so each read and write temporarily registers an external table over the
files. Dropping that table affects neither the files nor the DataFrame.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.text import sql_literal
from wardflow.sources.files import claim, list_names, qualify_path


def get_or_init_partition_count(
    spark: SparkSession, table_dir: str, min_partitions: int = 1
) -> int:
    """Return the table's stored partition count, initializing it from the shuffle partition setting on first use."""
    metadata_dir = f"{table_dir}/_width"
    while not (
        counts := [name for name in list_names(spark, metadata_dir) if name.isdigit()]
    ):
        claim(
            spark,
            metadata_dir,
            str(
                max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
            ),
        )
    return int(counts[0])


def write_bucketed(
    df: DataFrame, bucket_columns: Sequence[str], table_dir: str, folder: str
) -> None:
    """Write `df` to a new folder of the table, with one sorted file per non-empty bucket."""
    num_buckets = get_or_init_partition_count(df.sparkSession, table_dir)
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{qualify_path(df.sparkSession, table_dir)}/{folder}",
        )


def read_bucketed(
    spark: SparkSession,
    schema: str,
    bucket_columns: Sequence[str],
    table_dir: str,
    folders: Sequence[str],
) -> DataFrame:
    """Read the given table folders in a single scan, where each task reads the same bucket from every folder."""
    location = sql_literal(f"{qualify_path(spark, table_dir)}/{{{','.join(folders)}}}")
    bucket_spec = f"clustered by ({', '.join(bucket_columns)}) into {get_or_init_partition_count(spark, table_dir)} buckets"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema}) using parquet {bucket_spec} location {location}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wardflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
