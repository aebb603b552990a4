"""Read and write delimited text files in the format delivered by external systems.

The dialect is RFC 4180: a header names the columns, lines end with LF or CRLF, and a quoted field may contain anything,
including line breaks and doubled quotes. An unquoted empty field is null, `""` is an empty string, and empty lines
are skipped.

A record must have exactly the declared number of fields. Any other line becomes one corrupt record, and parsing resumes
on the next line. Spark's CSV reader cannot recover this way: it stops reading at a line with too many separators, and
an unclosed quote consumes the rest of the file.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    when,
)

from wardflow.sources.extract import FILES_PER_BATCH, create_file_stream_reader
from wardflow.sources.schemas import Layout

# Holds the raw text of a record that does not match the layout.
CORRUPT_RECORD_COLUMN = "ds_linha_ilegivel"
SEPARATOR = ";"
# Each file is read as a single string, so large outputs are split across multiple files.
RECORDS_PER_FILE = 100_000

_WRITE_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    # The default, NUL, would drop a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
# Required format for each non-string data type.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Append `df` to a folder of delimited files."""
    df.write.options(**_WRITE_OPTIONS).mode("append").csv(folder)


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a folder's incoming files as `nm_arquivo` (file name) and `ds_conteudo` (full contents)."""
    files = create_file_stream_reader(spark, "value string", files_per_batch).text(
        folder, wholetext=True
    )
    return files.selectExpr("_metadata.file_name as nm_arquivo", "value as ds_conteudo")


def parse_records(
    files: DataFrame, layout: Layout, separator: str = SEPARATOR
) -> DataFrame:
    """Parse `files` (nm_arquivo, ds_conteudo) into records with the layout's columns.

    Each record also has `nm_arquivo`, `nr_registro` (1-based position in the file), `CORRUPT_RECORD_COLUMN`, and
    `has_header` (whether the file starts with a header that exactly matches the layout). A matching header is skipped.
    """
    sep_pattern = re.escape(separator)
    line_end = r"(?=\r?\n|\z)"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?:[^"{sep_pattern}\r\n]++|\r(?!\n))*+)'
    record_pattern = rf"{field_pattern}(?:{sep_pattern}{field_pattern}){{{len(layout) - 1}}}{line_end}"
    header_pattern = (
        sep_pattern.join(f'(?:{name}|"{name}")' for name, _, _ in layout) + line_end
    )
    body = regexp_replace(
        "ds_conteudo", rf"\A\x{{FEFF}}?[\r\n]*+(?:{header_pattern})?", ""
    )
    lines = regexp_extract_all(
        body, lit(rf"{record_pattern}|(?:[^\r\n]++|\r(?!\n))++"), 0
    )
    raw_fields = regexp_extract_all(
        concat("line", lit(separator)), lit(f"({field_pattern}){sep_pattern}"), 1
    )
    unquote_sql = """if(startswith(p, '"'), replace(substr(p, 2, length(p) - 2), '""', '"'), nullif(p, ''))"""
    tokenized = (
        files.select(
            "nm_arquivo",
            regexp_like(
                "ds_conteudo", lit(rf"\A\x{{FEFF}}?[\r\n]*+{header_pattern}")
            ).alias("has_header"),
            lines.alias("lines"),
        )
        .select(
            "nm_arquivo", "has_header", posexplode_outer("lines").alias("place", "line")
        )
        .filter("line is not null")
        # Exploding a single-element array stops Spark from inlining the field split into every column's expression.
        .withColumn(
            "pieces",
            when(regexp_like("line", lit(rf"\A{record_pattern}\z")), raw_fields),
        )
        .selectExpr(
            "*", f"explode(array(transform(pieces, p -> {unquote_sql}))) as texts"
        )
    )
    typed_columns = {
        name: _strict_cast(col("texts")[i], data_type)
        for i, (name, data_type, _) in enumerate(layout)
    }
    cast_errors = (
        typed_columns[name].isNull() & (col("texts")[i] != "")
        for i, (name, data_type, _) in enumerate(layout)
        if data_type != "string"
    )
    return tokenized.select(
        *(column.alias(name) for name, column in typed_columns.items()),
        "nm_arquivo",
        (col("place") + 1).alias("nr_registro"),
        when(
            array_contains(array(isnull("texts"), *cast_errors), True), col("line")
        ).alias(CORRUPT_RECORD_COLUMN),
        "has_header",
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    return (
        text
        if data_type == "string"
        else when(
            text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
        )
    )
