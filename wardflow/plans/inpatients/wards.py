"""Ward occupancy and patient transfers between wards."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lead, least, lit

from wardflow.defaults import EXTRACT_DATE, DEFAULT_START_DATE
from wardflow.functions.times import seconds_between
from wardflow.plans.inpatients.stays import IS_INPATIENT, WARD_ENTRIES
from wardflow.sources.extract import read_table


def build_ward_periods(records: DataFrame) -> DataFrame:
    """Split each stay into periods with a ward (`ds_setor`), start (`since`) and end (`until`, null if ongoing).

    The ward is null before the first ward entry. A period that falls outside its stay has `until` before `since`.
    """
    return (
        records.filter(f"{IS_INPATIENT} and dt_entrada is not null")
        .selectExpr("dt_entrada", "dt_alta", f"{WARD_ENTRIES} as entries")
        .selectExpr("*", "explode(sequence(0, size(entries))) as passed")
        .selectExpr(
            "get(entries, passed - 1).ward as ds_setor",
            "greatest(dt_entrada, get(entries, passed - 1).since) as since",
            "least(dt_alta, get(entries, passed).since) as until",
        )
    )


def compute_midnight_census(
    records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the stays in each ward at 00:00 of each day.

    The count is a running sum of deltas: +1 at the first midnight a period covers and -1 at the first it no longer
    covers. Long stays therefore cost no more than short ones, and each window partition has at most one row per day.
    """

    def ceil_to_day(column_name: str) -> Column:
        return expr(f"date_add(date({column_name} - interval 1 microsecond), 1)")

    periods = build_ward_periods(records).select(
        "ds_setor",
        greatest(ceil_to_day("since"), lit(first_day)).alias("since"),
        least(ceil_to_day("until"), lit(last_day + timedelta(days=1))).alias("until"),
    )
    window = Window.partitionBy("ds_setor").orderBy("day")
    occupancy = (
        periods.filter("since < until")
        .selectExpr("ds_setor", "stack(2, since, 1, until, -1) as (day, change)")
        .groupBy("ds_setor", "day")
        .agg(
            F.sum(F.sum("change")).over(window).alias("qt_internados"),
            lead("day").over(window).alias("next_day"),
        )
    )
    return occupancy.filter("qt_internados > 0").selectExpr(
        "explode(transform(sequence(0, datediff(next_day, day) - 1), n -> date_add(day, n))) as dt_censo",
        "ds_setor",
        "qt_internados",
    )


def compute_transfer_flows(records: DataFrame) -> DataFrame:
    """Count transfers by origin and destination ward, with the mean hours spent in the origin ward.

    Consecutive entries for the same ward do not count as a transfer.
    """
    transfers = (
        records.filter(f"{IS_INPATIENT} and size(movimentos) > 1")
        .selectExpr("nr_ficha", f"{WARD_ENTRIES} as entries")
        .selectExpr(
            "nr_ficha",
            "filter(entries, (entry, i) -> not entry.ward <=> get(entries, i - 1).ward) as visits",
        )
        .selectExpr(
            "nr_ficha",
            "inline(transform(visits, (v, i) -> struct(get(visits, i - 1) as old, v as new)))",
        )
        .filter("old is not null")
    )
    return transfers.groupBy(
        expr("old.ward as ds_origem"), expr("new.ward as ds_destino")
    ).agg(
        expr("count(*) as qt_transferencias"),
        expr("count(distinct nr_ficha) as qt_fichas"),
        (avg(seconds_between("old.since", "new.since").cast("double")) / 3600).alias(
            "qt_media_horas"
        ),
    )


def daily_ward_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
) -> DataFrame:
    """Count the inpatients in each ward at every midnight."""
    return compute_midnight_census(
        read_table(spark, data_dir, "atendimento"), first_day, last_day
    )


def ward_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inpatient transfers between wards and the mean time spent in a ward before transfer."""
    return compute_transfer_flows(read_table(spark, data_dir, "atendimento"))
