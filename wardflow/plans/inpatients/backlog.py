"""Backlog of pending inpatient exam and consultation requests."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, inline, lit

from wardflow.defaults import EXTRACT_DATE, DEFAULT_START_DATE
from wardflow.functions.times import truncate_to_day, seconds_between
from wardflow.operators.calendar import build_date_spine
from wardflow.plans.inpatients.stays import BLOCKING_REQUEST_TYPES, IS_INPATIENT
from wardflow.sources.extract import read_table


def compute_daily_backlog(
    records: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count opened, completed and pending requests per day and type, with mean turnaround hours for completed ones.

    Events before the period are assigned to the day before `first_day`, as the opening balance of the running total.
    """
    opening_balance_date = lit(first_day - timedelta(days=1))
    events = (
        records.filter(IS_INPATIENT)
        .select(inline("solicitacoes"))
        .filter(
            f"tp_item in {BLOCKING_REQUEST_TYPES} and dt_solicitacao <= coalesce(dt_conclusao, dt_solicitacao)"
        )
        .withColumn(
            "took", seconds_between("dt_solicitacao", "dt_conclusao").cast("double")
        )
        .selectExpr(
            "tp_item",
            "stack(2, dt_solicitacao, true, null, dt_conclusao, false, took) (time, made, seconds)",
        )
        .filter(truncate_to_day("time") <= last_day)
        .withColumn(
            "dt_referencia", greatest(truncate_to_day("time"), opening_balance_date)
        )
    )
    date_spine = build_date_spine(
        records.sparkSession,
        first_day,
        last_day,
        "dt_referencia",
        "tp_item",
        BLOCKING_REQUEST_TYPES,
    )
    cumulative_window = Window.partitionBy("tp_item").orderBy("dt_referencia")
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("dt_referencia", "tp_item")
        .agg(
            expr("count_if(made) as qt_abertas"),
            expr("count_if(not made) as qt_concluidas"),
            F.sum(expr("count_if(made) - count_if(not made)"))
            .over(cumulative_window)
            .alias("qt_pendentes"),
            expr("avg(seconds) / 3600 as qt_media_horas"),
        )
        .filter(col("dt_referencia") > opening_balance_date)
    )


def pending_request_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
) -> DataFrame:
    """Report the daily backlog and turnaround time of inpatient exams and consultations."""
    return compute_daily_backlog(
        read_table(spark, data_dir, "atendimento"), first_day, last_day
    )
