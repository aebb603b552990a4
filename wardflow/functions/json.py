"""Parse semi-structured JSON using Spark's variant type.

Documents are parsed into a declared schema of structs and arrays with variant leaves. Values that do not match the
schema become null without affecting sibling fields, and each leaf retains its JSON type (such as string, number or
object). `from_json` and `get_json_object` provide neither guarantee.

Spark's parser reformats numbers other than plain integers, so documents containing them have their numbers quoted
before parsing. It also rejects some well-formed documents (duplicate keys, very long strings, very deep nesting).
Only the rows that Spark rejects are reparsed by a Python fallback.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardflow.session import ship_library

_END_MARKER = "wardflow:end"
# Prefix for numbers and booleans stored as strings to preserve their original representation.
_LITERAL_MARKER = "\uffffwardflow:literal:"
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE]|-?\d{19})"
# Resume at the previous match and skip string literals. Captures the text before the next numeric field value,
# then the value itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'

_STRING_OR_BRACKET_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)
# Deeper than any declared schema, but within the recursion limit of Python's parser.
_MAX_PARSE_DEPTH = 200


def with_parsed_json(rows: DataFrame, text: str, layout: str) -> DataFrame:
    """Parse the JSON column `text` once per row using the DDL schema `layout`.

    Adds `well_formed` and `document` columns. `document` is null unless the input is a JSON object. For duplicate keys,
    the first value is kept.

    Spark's parser stops after the first value and would accept `{"a": 1} junk`. To detect trailing content, the input
    is wrapped in an array whose second element is a sentinel, which the parser reaches only if nothing is left over.

    Predicate pushdown copies an expression into every filter that uses it. Single-row generators act as optimization
    barriers that block the pushdown and avoid repeated parsing.
    """
    ship_library(rows.sparkSession.sparkContext)
    quoted_json = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_LITERAL_MARKER}$2"')
    lossless_json = when(col(text).rlike(_LOSSY_NUMBER_PATTERN), quoted_json).otherwise(
        col(text)
    )
    parsed = try_parse_json(concat(lit("["), lossless_json, lit(f',"{_END_MARKER}"]')))
    is_fully_parsed = f"try_variant_get(_parsed, '$[1]', 'string') <=> '{_END_MARKER}'"
    result_ddl = f"struct<well_formed boolean, document {layout}>"
    native_result = f"if({is_fully_parsed}, cast(struct(true, try_variant_get(_parsed, '$[0]', '{layout}')) as {result_ddl}), null)"
    fallback_result = _exact_reader(result_ddl)(
        when(isnull("_ordinary"), col(text))
    ).cast(result_ddl)
    return (
        rows.withColumn("_parsed", explode(array(parsed)))
        .selectExpr("*", f"explode(array({native_result})) as _ordinary")
        .select("*", inline(array(coalesce("_ordinary", fallback_result))))
        .drop("_parsed", "_ordinary")
    )


def is_json_string(leaf_expr: str) -> Column:
    """Check whether a variant leaf, given as a SQL expression, is a JSON string."""
    return expr(
        f"schema_of_variant({leaf_expr}) = 'STRING' and not startswith(string({leaf_expr}), '{_LITERAL_MARKER}')"
    )


def get_json_string(leaf_expr: str) -> Column:
    """Return the leaf's value if it is a non-empty JSON string, otherwise null."""
    return when(is_json_string(leaf_expr), expr(f"nullif(string({leaf_expr}), '')"))


def get_json_scalar(leaf_expr: str) -> Column:
    """Return a string's value or a number's or boolean's source text; null for empty strings, objects and arrays."""
    scalar_expr = f"nullif(replace(string({leaf_expr}), '{_LITERAL_MARKER}'), '')"
    return expr(
        f"if(schema_of_variant({leaf_expr}) rlike '^(OBJECT|ARRAY)', null, {scalar_expr})"
    )


def _exact_reader(result_ddl: str) -> Callable[[Column], Column]:
    return_type = DataType.fromDDL(re.sub(r"\bvariant\b", "string", result_ddl))
    arrow_type = to_arrow_type(return_type)

    def parse_document(text: str | None) -> dict:
        try:
            return {
                "well_formed": True,
                "document": _conform_to_schema(
                    _parse_strict(text or ""), arrow_type.field("document").type
                ),
            }
        except ValueError:
            return {"well_formed": False}

    def parse_batch(texts: pa.Array) -> pa.Array:
        # Rows that Spark already parsed arrive as nulls, which share a single dictionary entry.
        encoded = texts.dictionary_encode(null_encoding="encode")
        return pa.array(
            map(parse_document, encoded.dictionary.to_pylist()), arrow_type
        ).take(encoded.indices)

    return arrow_udf(parse_batch, return_type)


def _parse_strict(text: str) -> object:
    """Strictly parse JSON of any depth. Subtrees at the depth limit are validated separately and replaced with `[]`."""

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decode = json.JSONDecoder(
        object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        parse_int=_LITERAL_MARKER.__add__,
        parse_float=_LITERAL_MARKER.__add__,
        parse_constant=reject_constant,
    ).decode
    stack, offset, depth = [[]], 0, 0
    for token in _STRING_OR_BRACKET_PATTERN.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth == len(stack) * _MAX_PARSE_DEPTH:
                stack[-1] += [text[offset : token.start()], "[]"]
                stack.append([])
                offset = token.start()
        elif token[0] in ("]", "}"):
            if len(stack) > 1 and depth == (len(stack) - 1) * _MAX_PARSE_DEPTH:
                decode("".join(stack.pop()) + text[offset : token.end()])
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("unbalanced brackets")
    return decode("".join(stack[0]) + text[offset:])


def _conform_to_schema(value: object, arrow_type: pa.DataType) -> object:
    if pa.types.is_struct(arrow_type):
        is_object = isinstance(value, dict)
        return (
            {
                field.name: _conform_to_schema(value.get(field.name), field.type)
                for field in arrow_type
            }
            if is_object
            else None
        )
    if pa.types.is_list(arrow_type):
        return (
            [_conform_to_schema(element, arrow_type.value_type) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(value, bool):
        return _LITERAL_MARKER + json.dumps(value)
    # Replace unpaired surrogates with '?' to match the JVM.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
