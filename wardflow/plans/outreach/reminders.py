"""Patient reminders for upcoming appointments."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    date_format,
    expr,
    isnull,
    lit,
    lower,
    when,
    zeroifnull,
)

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.identifiers import extract_digits_of_length
from wardflow.functions.text import render_template, split_list
from wardflow.functions.times import add_minutes, format_hour_minute, truncate_to_day
from wardflow.operators.ordered import concat_in_order
from wardflow.plans.outreach.outboxes import fan_out, queue_messages
from wardflow.plans.scheduling.guidance import with_arrival_rules
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

REMINDER_TITLE = "Lembrete de atendimento"
REMINDER_TEXT = "Você tem atendimento em {day} às {ds_horarios}. {advice}"
ARRIVAL_TEXT = "Compareça até as {time}."
REMOTE_APPOINTMENT_TEXT = "Aguarde o contato remoto da equipe."


def build_reminder_days(
    appointments: DataFrame,
    patients: DataFrame,
    registers: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Aggregate unconfirmed appointments per living patient and day, with their times, arrival time and contacts."""
    arrival_time = add_minutes("dt_agenda", -zeroifnull("nr_min_antecedencia"))
    unconfirmed = appointments.filter(
        expr("ie_status_agenda = 'N'")
        & truncate_to_day("dt_agenda").between(first_day, last_day)
    )
    patient_days = concat_in_order(
        with_arrival_rules(unconfirmed, registers).withColumn(
            "day", truncate_to_day("dt_agenda")
        ),
        ["cd_pessoa", "day"],
        ["dt_agenda", "nr_sequencia"],
        {"ds_horarios": format_hour_minute("dt_agenda")},
        separator=", ",
        aggregates={"dt_comparecer": (F.min, when(~col("remote"), arrival_time))},
    )
    living_patients = patients.filter("dt_obito is null").select(
        "cd_pessoa", "ds_email", "nr_celular"
    )
    return patient_days.withColumnRenamed("day", "dt_agenda").join(
        living_patients, "cd_pessoa"
    )


def build_reminder_messages(patient_days: DataFrame, sender: str) -> DataFrame:
    """Build one reminder per patient and day for each distinct e-mail address and each phone channel."""
    arrival_text = render_template(
        ARRIVAL_TEXT, time=format_hour_minute("dt_comparecer")
    )
    advice = when(isnull("dt_comparecer"), REMOTE_APPOINTMENT_TEXT).otherwise(
        arrival_text
    )
    addresses = array_distinct(split_list(lower("ds_email")))
    return fan_out(
        patient_days, addresses, extract_digits_of_length("nr_celular", 10, 13)
    ).withColumns(
        {
            "cd_chave": render_template(
                "reminder/{dt_agenda}/{cd_pessoa}/{ds_destino}"
            ),
            "ds_titulo": lit(REMINDER_TITLE),
            "ds_nome_remetente": lit(sender),
            "ds_mensagem": render_template(
                REMINDER_TEXT, day=date_format("dt_agenda", "dd/MM/yyyy"), advice=advice
            ),
        }
    )


def appointment_reminders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    days_ahead: int = 7,
    sender: str = "Agendamento",
) -> DataFrame:
    """Queue one reminder per patient, day and contact, starting with tomorrow's appointments, and return all those due.

    Reminders queued by an earlier run, such as yesterday's run for the same appointment day, are not queued again.
    """
    tables = read_tables(spark, data_dir, "agenda_cliente", "pessoa", "cadastro")
    patient_days = build_reminder_days(
        *tables, now.date() + timedelta(days=1), now.date() + timedelta(days=days_ahead)
    )
    messages = build_reminder_messages(materialize(patient_days), sender)
    queue_messages(Warehouse(spark, warehouse_dir), messages, now)
    return messages.select(
        "cd_pessoa",
        "dt_agenda",
        "ie_canal",
        "ds_destino",
        "ds_horarios",
        "dt_comparecer",
    )
