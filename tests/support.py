"""Test helpers for building small inputs and comparing results."""

import io
import json
import math
import os
import uuid
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.sources.schemas import SCHEMAS

parse_datetime = datetime.fromisoformat

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sample_extract_path(scale_factor: str) -> str:
    """Return the sample extract directory for a scale factor such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def make_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Build a DataFrame from rows. `schema` is either a source table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression over `values`, exposed as the column `value`, and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def make_change_row(
    number: int,
    table: str,
    operation: str,
    before: dict | None = None,
    after: dict | None = None,
    **columns,
):
    """Build a change feed row."""
    defaults = {
        "dt_alteracao": parse_datetime("2025-03-01") + timedelta(hours=number),
        "antes": before,
        "depois": after,
    }
    return (
        {"nr_alteracao": number, "nm_tabela": table, "ie_operacao": operation}
        | defaults
        | columns
    )


def make_received_message(
    number: int, timestamp: str, phone: str = "5511900000000", **message_fields
) -> tuple:
    """Build a chat log row containing one received message. All test messages are synthetic."""
    payload = {
        "contacts": [{"wa_id": phone}],
        "messages": [{"id": f"in.{number}", "type": "text"} | message_fields],
    }
    return (
        number,
        json.dumps({"entry": [{"changes": [{"value": payload}]}]}),
        parse_datetime(timestamp),
        "R",
        None,
    )


def make_sent_message(
    number: int,
    timestamp: str,
    phone: str = "5511900000000",
    request: int | None = None,
) -> tuple:
    """Build a chat log row for a sent message. Pass `request` for a confirmation request with ID `out.<request>`."""
    return (
        number,
        json.dumps({"id": f"out.{request or -number}", "to": phone}),
        parse_datetime(timestamp),
        "E",
        request,
    )


def append_to_extract(extract_dir: str, **tables: list[dict | tuple] | pa.Table) -> str:
    """Append one Parquet file to each named table and return the extract directory."""
    for name, rows in tables.items():
        table_dir = Path(extract_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return extract_dir


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(extract_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"create view {path.stem} as from '{file_pattern}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only `columns` if any are given."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_first(rows) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def assert_matches_sql(df: DataFrame, sql: str, extract_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query over the extract, and return the row count."""
    with connect_duckdb(extract_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(data_type, data_type.upper()))
            for name, data_type in df.dtypes
        ]
        assert actual_schema == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        actual_rows = collect_sorted_rows(df)
        expected_rows = sort_nulls_first(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    return len(actual_rows)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected
