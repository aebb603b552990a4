"""Read the corpus tables of an extract: `documents`, `labels`, `benchmark` and `embeddings`."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.files import get_size_bytes

# A Parquet file up to this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema. A single small file is repartitioned to use the available cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and 2 * _MIN_BYTES_PER_TASK
        <= (size_bytes := get_size_bytes(spark, path))
        <= _ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(
                spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
            ),
            df[0],
        )
    return df
