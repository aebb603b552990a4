"""Patient attendance and no-show reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardflow.defaults import EXTRACT_DATE
from wardflow.functions.text import escape_html, render_template
from wardflow.functions.times import format_hour_minute, truncate_to_day
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import concat_in_order, add_running_measures, total
from wardflow.plans.scheduling.appointments import IS_ATTENDED, IS_CANCELLED, IS_ACTIVE
from wardflow.sources.extract import read_table, read_tables
from wardflow.sources.scratch import materialize

_CHRONOLOGICAL_ORDER = ["dt_agenda", "nr_sequencia"]


def build_attendance_lines(
    appointments: DataFrame, patients: DataFrame, today: date
) -> DataFrame:
    """Build an HTML line and an attendance flag for each past active appointment of a registered patient."""
    html_line = render_template(
        "{time} {name}<br>",
        time=format_hour_minute("dt_agenda"),
        name=escape_html("nm_pessoa"),
    )
    active_with_location = _filter_past_appointments(appointments, today).filter(
        f"{IS_ACTIVE} and nr_seq_local is not null"
    )
    return (
        lookup_join(active_with_location, patients, "cd_pessoa", "inner")
        .withColumns(
            {
                "day": truncate_to_day("dt_agenda"),
                "came": expr(IS_ATTENDED),
                "line": html_line,
            }
        )
        .select("nr_seq_local", "day", *_CHRONOLOGICAL_ORDER, "came", "line")
    )


def build_attendance_sheets(
    appointments: DataFrame, patients: DataFrame, today: date
) -> DataFrame:
    """Build HTML lists of present and absent registered patients for each location and past day."""
    sheets = concat_in_order(
        materialize(build_attendance_lines(appointments, patients, today)),
        ["nr_seq_local", "day"],
        _CHRONOLOGICAL_ORDER,
        {
            "ds_presentes": expr("if(came, line, null)"),
            "ds_ausentes": expr("if(came, null, line)"),
        },
        aggregates={
            "qt_presentes": (F.sum, expr("int(came)")),
            "qt_ausentes": (F.sum, expr("int(not came)")),
        },
    )
    return sheets.selectExpr(
        "nr_seq_local",
        "day as dt_agenda",
        "qt_presentes",
        "qt_ausentes",
        "ds_presentes",
        "ds_ausentes",
    )


def compute_attendance_history(appointments: DataFrame, today: date) -> DataFrame:
    """Compute each patient's visit and no-show counts, and their longest and current no-show streaks.

    Uses gaps-and-islands grouping: no-shows with the same number of later visits form one streak. The current streak
    is the one with no later visits.
    """
    past_appointments = (
        _filter_past_appointments(appointments, today)
        .filter(f"{IS_ACTIVE} and cd_pessoa is not null")
        .selectExpr(
            "cd_pessoa",
            *_CHRONOLOGICAL_ORDER,
            f"{IS_ATTENDED} as came",
            "array_min(dt_chegadas) <= dt_agenda as early",
        )
    )
    streaks = (
        add_running_measures(
            past_appointments,
            ["cd_pessoa"],
            _CHRONOLOGICAL_ORDER,
            after={"later_visits": total(expr("int(came)"))},
        )
        .groupBy("cd_pessoa", expr("if(came, null, later_visits) as run"))
        .agg(
            expr("count_if(came) as visits"),
            expr("count_if(not came) as misses"),
            expr("count_if(came and early) as punctual"),
            expr("max(if(came, dt_agenda, null)) as last_visit"),
        )
    )
    return streaks.groupBy("cd_pessoa").agg(
        expr("sum(visits) as qt_atendidos"),
        expr("sum(misses) as qt_faltas"),
        expr("sum(punctual) as qt_pontuais"),
        expr("max(misses) as qt_maior_sequencia"),
        expr("sum(if(run = 0, misses, 0)) as qt_sequencia_atual"),
        expr("max(last_visit) as dt_ultima_presenca"),
    )


def compute_no_show_rates(appointments: DataFrame, today: date) -> DataFrame:
    """Aggregate past appointments, cancellations and no-shows by type and booking lead time, with all subtotals."""
    lead_time_bucket = "case when lead > 30 then '31+' when lead > 7 then '8-30' when lead >= 0 then '0-7' end as ds_faixa"
    # Pre-aggregate before the cube, which expands each input row into four.
    bucket_counts = (
        _filter_past_appointments(appointments, today)
        .withColumn("lead", expr("datediff(date(dt_agenda), date(dt_agendamento))"))
        .groupBy("tp_agenda", expr(lead_time_bucket))
        .agg(
            expr("count(*) as booked"),
            expr(f"count_if({IS_CANCELLED}) as cancelled"),
            expr(f"count_if({IS_ACTIVE} and not {IS_ATTENDED}) as missed"),
        )
    )
    rates = bucket_counts.cube("tp_agenda", "ds_faixa").agg(
        expr(
            "get(array('TIPO_FAIXA', 'TIPO', 'FAIXA', 'TOTAL'), int(grouping_id())) as ds_nivel"
        ),
        expr("sum(booked) as qt_agendamentos"),
        expr("sum(cancelled) as qt_cancelados"),
        expr("sum(missed) as qt_faltas"),
        expr("try_divide(sum(missed), sum(booked - cancelled)) as pr_faltas"),
    )
    return rates.selectExpr("ds_nivel", "* except (ds_nivel)")


def daily_attendance_sheets(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report present and absent patients as two HTML lists per location and day."""
    return build_attendance_sheets(
        *read_tables(spark, data_dir, "agenda_cliente", "pessoa"), today
    )


def patient_attendance_record(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize attendance per patient to identify those dropping out of care."""
    return compute_attendance_history(
        read_table(spark, data_dir, "agenda_cliente"), today
    )


def no_show_rates(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report no-show and cancellation metrics by appointment type and booking lead time."""
    return compute_no_show_rates(read_table(spark, data_dir, "agenda_cliente"), today)


def _filter_past_appointments(appointments: DataFrame, today: date) -> DataFrame:
    return appointments.filter(truncate_to_day("dt_agenda") < today)
