"""String helpers. The hospital systems treat null and empty strings as equivalent and render null as an empty string."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from wardflow.functions import ColumnOrName, as_column

# Reserved HTML characters. The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def yes_no_flag(condition: Column | str) -> Column:
    """Return 'S' (yes) if the condition (a Column or SQL expression) is true, or 'N' if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, "S"
    ).otherwise("N")


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def render_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat_ws("", *parts)


def sql_literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def split_list(text: ColumnOrName) -> Column:
    """Split a semicolon-delimited string, trimming spaces and dropping empty elements."""
    return array_remove(split(trim(text), " *; *"), "")


def escape_html(text: ColumnOrName) -> Column:
    """Escape a string for use as HTML element content."""
    escaped = as_column(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
