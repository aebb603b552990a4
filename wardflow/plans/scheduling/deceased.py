"""Upcoming appointments and open service records of deceased patients."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.times import instant
from wardflow.plans.scheduling.appointments import BOOKED_MINUTES, IS_ACTIVE
from wardflow.sources.extract import read_tables


def find_deceased_with_open_items(
    patients: DataFrame,
    appointments: DataFrame,
    service_records: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return deceased patients who have upcoming appointments or open service records, with totals for both."""
    upcoming = appointments.filter(expr(IS_ACTIVE) & (col("dt_agenda") >= instant(now)))
    open_records = service_records.filter("dt_alta is null").select(
        "cd_pessoa", "nr_ficha"
    )
    totals = (
        upcoming.selectExpr("cd_pessoa", "dt_agenda", f"{BOOKED_MINUTES} as minutes")
        .unionByName(open_records, allowMissingColumns=True)
        .groupBy("cd_pessoa")
        .agg(
            expr("count(dt_agenda) as qt_agendamentos"),
            expr("coalesce(sum(minutes), 0) as qt_minutos"),
            expr("min(dt_agenda) as dt_proxima"),
            expr("count(nr_ficha) as qt_fichas_abertas"),
        )
    )
    return (
        patients.filter("dt_obito is not null")
        .select("cd_pessoa", "dt_obito")
        .join(totals, "cd_pessoa")
    )


def deceased_open_commitments(
    spark: SparkSession, data_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """List deceased patients with upcoming appointments to cancel or open service records to close."""
    return find_deceased_with_open_items(
        *read_tables(spark, data_dir, "pessoa", "agenda_cliente", "atendimento"), now
    )
