import pytest
from pyspark.sql.functions import length, lit

from tests.support import get_final_plan, make_df
from wardflow.functions import json as reader
from wardflow.functions.json import get_json_scalar, get_json_string, with_parsed_json

JSON_SCHEMA = "struct<a variant, list array<struct<b variant>>>"


def read(spark, texts, *columns) -> dict:
    parsed = with_parsed_json(
        make_df(spark, "text string", [(text,) for text in texts]), "text", JSON_SCHEMA
    )
    return {text: values for text, *values in parsed.select("text", *columns).collect()}


def test_well_formed_requires_exactly_one_complete_json_value(spark):
    # Synthetic documents, deliberately malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}{"a": 2}',
        "1, 2",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a":',
        " ",
        "",
        None,
    ]
    valid = ['{"a": 1}', ' {\n"a": 1\n} ', "[]", "12", "null"]
    assert read(spark, malformed + valid, "well_formed") == dict.fromkeys(
        malformed, [False]
    ) | dict.fromkeys(valid, [True])


def test_preserves_leaf_value_types(spark):
    expected = {
        '{"a": " n\\u00e3o "}': [" não ", " não "],
        '{"a": "[x]"}': ["[x]", "[x]"],
        '{"a": 12}': ["12", None],
        '{"a": true}': ["true", None],
        **dict.fromkeys(
            [
                '{"a": ""}',
                '{"a": null}',
                '{"a": {}}',
                '{"a": ["x"]}',
                "{}",
                '[{"a": "x"}]',
            ],
            [None, None],
        ),
    }
    assert (
        read(
            spark,
            expected,
            get_json_scalar("document.a"),
            get_json_string("document.a"),
        )
        == expected
    )


@pytest.mark.parametrize("neighbour", ["1", '"x"', "[[]]", "null"])
def test_schema_mismatch_in_one_element_does_not_affect_other_values(spark, neighbour):
    text = f'{{"list": [{neighbour}, {{"b": "kept"}}], "a": "too"}}'
    assert read(
        spark,
        [text],
        get_json_string("document.list[1].b"),
        get_json_string("document.a"),
    ) == {text: ["kept", "too"]}


def test_filters_do_not_reparse_json(spark):
    parsed = with_parsed_json(
        spark.range(3).selectExpr("to_json(struct(id as a)) as text"),
        "text",
        JSON_SCHEMA,
    )
    plan = get_final_plan(
        parsed.filter("well_formed")
        .select(get_json_scalar("document.a").alias("a"))
        .filter("a != '1'")
    )
    assert plan.count("parseJson") == 1


def test_documents_unsupported_by_spark_parser_are_parsed_exactly(spark):
    deeply_nested = "[" * 20_000 + '"]"' + "]" * 20_000
    expected = {
        '{"x": 1, "x": 1, "a": "kept", "a": "second"}': [True, "kept", "kept"],
        f'{{"x": {deeply_nested}, "a": "deep"}}': [True, "deep", "deep"],
        '{"x": 0.5, "a": true}': [True, "true", None],
        '{"x": 0.5, "a": {"a": 1}}': [True, None, None],
        '{"a": "ratio: 1.50 \\ud83d"}': [True, "ratio: 1.50 ?", "ratio: 1.50 ?"],
        **{
            f'{{"a": {number}}}': [True, number, None]
            for number in ["1.50", "1e3", "-0", "1E999", "9" * 5000]
        },
    }
    # Synthetic documents, deliberately malformed.
    malformed = [
        '{"a": 1.}',
        '{"a": NaN}',
        '{"a": 1.5} x',
        '{"a": 1.5, "b": "\t"}',
        deeply_nested[:-1],
        deeply_nested.replace('"]"', "1,"),
    ]
    columns = (
        "well_formed",
        get_json_scalar("document.a"),
        get_json_string("document.a"),
    )
    assert read(spark, [*expected, *malformed], *columns) == expected | dict.fromkeys(
        malformed, [False, None, None]
    )


def test_preserves_decimal_literals_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(reader, "_exact_reader", lambda _: lambda text: lit(None))
    expected = {
        '{"x": 1.5, "a": 1740000000}': [True, "1740000000", None],
        '{"x": [1.5, {"y": -2e3}], "a": "at: 1.50 \\": 2.0"}': [
            True,
            'at: 1.50 ": 2.0',
            'at: 1.50 ": 2.0',
        ],
        '{"x": "' + "\\\\" * 50_000 + '", "a":\n1.50}': [True, "1.50", None],
    }
    # Synthetic documents, deliberately malformed. With the fallback parser disabled, even `well_formed` is null.
    malformed = [
        '{"x": 1.5, "a": 01}',
        '{"a": 1.5.2}',
        '{"x": 1.5, 2.5: 1}',
        '{"a": 1.e3}',
        '{"x": 1.5, "a": -}',
    ]
    columns = (
        "well_formed",
        get_json_scalar("document.a"),
        get_json_string("document.a"),
    )
    assert read(spark, [*expected, *malformed], *columns) == expected | dict.fromkeys(
        malformed, [None] * 3
    )


def test_very_long_string_is_not_truncated(spark):
    df = spark.range(1).selectExpr(
        """concat('{"a": "', repeat('x', 20100000), '"}') as text"""
    )
    assert (
        with_parsed_json(df, "text", JSON_SCHEMA)
        .select(length(get_json_string("document.a")))
        .first()[0]
        == 20_100_000
    )
