from tests.support import evaluate
from wardflow.functions.identifiers import (
    normalize_name,
    normalize_phone,
    clean_tax_number,
)
from wardflow.functions.text import (
    extract_digits,
    escape_html,
    render_template,
    yes_no_flag,
    split_list,
)

# All names and numbers in this file are synthetic test data.


def assert_evaluates_to(spark, expression, cases: dict):
    assert evaluate(spark, expression, "string", cases) == list(cases.values())


def test_yes_no_flag_treats_null_as_no(spark):
    assert_evaluates_to(
        spark, yes_no_flag("value = 'a'"), {"a": "S", "b": "N", None: "N"}
    )


def test_template_renders_null_as_empty_and_values_literally(spark):
    assert_evaluates_to(
        spark, render_template("<{value}>"), {None: "<>", "{value} %s": "<{value} %s>"}
    )


def test_extract_digits_keeps_only_ascii_digits(spark):
    assert_evaluates_to(
        spark, extract_digits("value"), {"(1) ٢-3²": "13", "abc": "", None: None}
    )


def test_split_list_trims_spaces_drops_blanks_and_keeps_duplicates(spark):
    assert_evaluates_to(
        spark,
        split_list("value"),
        {" a ;; b c;a; ": ["a", "b c", "a"], "\ta": ["\ta"], "; ;": [], None: None},
    )


def test_html_is_escaped_once(spark):
    assert_evaluates_to(spark, escape_html("value"), {"<b>&amp;": "&lt;b&gt;&amp;amp;"})


def test_clean_tax_number_strips_formatting_and_rejects_invalid_values(spark):
    cases = {
        "012.345.678-90": "01234567890",
        "000.000.000-00": None,
        "0123456789": None,
        "012345678901": None,
    }
    assert_evaluates_to(spark, clean_tax_number("value"), cases)


def test_normalize_phone_strips_country_code_but_keeps_area_code_55(spark):
    cases = {
        "+55 (11) 98888-7777": "11988887777",
        "551133334444": "1133334444",
        "(55) 98888-7777": "55988887777",
        "441133334444": None,
        "988887777": None,
    }
    assert_evaluates_to(spark, normalize_phone("value"), cases)


def test_normalize_name_uppercases_and_strips_accents_and_non_letters(spark):
    assert_evaluates_to(
        spark,
        normalize_name("value"),
        {" João d'Ávila ": "JOAODAVILA", "João": "JOAO", "1-2": None},
    )
