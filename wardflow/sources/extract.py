"""Read source tables from the extract.

A `data_dir` is either a folder with one `<table>.parquet` per table, each a file or a folder of files, or
`catalog:<database>` for the tables of a database in the session's catalog.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64, zeroifnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardflow.sources.files import qualify_path
from wardflow.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"

# Caps the micro-batch size, so a stream processes a large backlog in resumable steps.
FILES_PER_BATCH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Missing columns are filled with nulls."""
    if data_dir.startswith(CATALOG_PREFIX):
        return read_catalog_table(
            spark, data_dir.removeprefix(CATALOG_PREFIX), name
        ).to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest seen."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a stream of incoming files."""
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            "A live job reads the files that arrive in a folder, not the tables of a catalog"
        )
    # The file source treats a plain path as a folder. The braces make it a glob, which also matches a single file.
    return create_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def register_temp_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register source tables as temporary views with the same names. Each query reads the tables' current data."""
    for name in names:
        if data_dir.startswith(CATALOG_PREFIX):
            source = _quote_identifier(
                *data_dir.removeprefix(CATALOG_PREFIX).split("."), name
            )
        else:
            source = _quote_identifier(
                "parquet", qualify_path(spark, f"{data_dir}/{name}.parquet")
            )
        # A view created from a DataFrame would keep the file listing from when it was created.
        spark.sql(f"create or replace temporary view {name} as select * from {source}")


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version token that changes whenever the source table does. Catalog tables get a new token on each call."""
    if data_dir.startswith(CATALOG_PREFIX):
        return uuid.uuid4().hex
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.agg(
        F.hex(zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime"))))
    ).first()[0]


def list_catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """List a database's current tables and views, excluding the session's temporary views."""
    tables = spark.sql(f"show tables in {_quote_identifier(*database.split('.'))}")
    return [table.tableName for table in tables.collect() if not table.isTemporary]


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a catalog table after refreshing its cached schema and file listing."""
    full_name = _quote_identifier(*database.split("."), name)
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def register(registers: DataFrame, name: str, *select_exprs: str) -> DataFrame:
    """Select SQL expressions from one of the small lookup tables in `cadastro`. A code is valid only in its own table."""
    return registers.filter(col("nm_tabela") == name).selectExpr(*select_exprs)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
