from datetime import date
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.support import parse_datetime, evaluate
from wardflow.functions import times


def assert_evaluates_to(spark, expression, cases: dict, data_type: str = "string"):
    assert evaluate(spark, expression, data_type, cases) == list(cases.values())


def test_parse_date_requires_valid_date_and_exact_format(spark):
    invalid = [
        "29/02/2025",
        "00/00/0000",
        "01/01/0000",
        "1/3/2025",
        "01/03/25",
        "01/03/2025 ",
        "2025-03-01\n",
        "",
        None,
    ]
    valid = {"29/02/2024": date(2024, 2, 29), "2025-03-01": date(2025, 3, 1)}
    assert_evaluates_to(
        spark, times.parse_date("value"), valid | dict.fromkeys(invalid)
    )


def test_parse_timestamp_requires_seconds_and_hour_below_24(spark):
    cases = {
        "09/03/2025 02:30:00": parse_datetime("2025-03-09 02:30"),
        "2025-03-09 24:00:00": None,
        "2025-03-09 08:00": None,
    }
    assert_evaluates_to(spark, times.parse_timestamp("value"), cases)


def test_combine_date_and_time_requires_valid_time_of_day(spark):
    valid = {
        "02:30": parse_datetime("2025-03-09 02:30"),
        "23:59:59": parse_datetime("2025-03-09 23:59:59"),
    }
    invalid = ["24:00", "8:00", "08:60", "08:00:60", "08:00:00.5", None]
    assert_evaluates_to(
        spark,
        times.combine_date_and_time(lit(date(2025, 3, 9)), "value"),
        valid | dict.fromkeys(invalid),
    )


def test_parse_epoch_seconds_requires_one_to_ten_digits(spark):
    valid = {
        "0": parse_datetime("1970-01-01"),
        "9999999999": parse_datetime("2286-11-20 17:46:39"),
    }
    assert_evaluates_to(
        spark,
        times.parse_epoch_seconds("value"),
        valid | dict.fromkeys(["10000000000", "-1", "1.5", "1\n", ""]),
    )


def test_arithmetic_ignores_daylight_saving(spark):
    start = times.instant(parse_datetime("2025-03-09 01:00"))
    end = parse_datetime("2025-03-09 04:00:59.999999")
    assert_evaluates_to(
        spark,
        times.seconds_between(start, "value"),
        {end: Decimal("10859.999999")},
        "timestamp_ntz",
    )
    assert_evaluates_to(
        spark, times.whole_minutes_between(start, "value"), {end: 180}, "timestamp_ntz"
    )
    assert_evaluates_to(
        spark,
        times.format_hour_minute(times.add_minutes(start, "value")),
        {90: "02:30"},
        "int",
    )
