"""Sessionize each phone's messages into conversations separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_if, expr, lag

from wardflow.functions.times import seconds_between
from wardflow.operators.keyed import earliest_per_key
from wardflow.operators.ordered import nearest, add_running_measures
from wardflow.plans.chat.documents import (
    IS_SENT,
    document_hash,
    patient_phone,
    read_fields,
)
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize


def extract_message_events(log: DataFrame) -> DataFrame:
    """Return the phone, direction and time of each timestamped document, deduplicating gateway retries."""
    fields = {
        "nr_telefone": patient_phone(),
        "is_sent": expr(IS_SENT),
        "digest": document_hash(),
    }
    events = read_fields(
        log.filter("dt_registro is not null"), "nr_sequencia", "dt_registro", **fields
    )
    return earliest_per_key(
        events.filter("nr_telefone is not null"), ["digest"], ["nr_sequencia"]
    ).drop("digest")


def sessionize(messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per conversation, with the response time in seconds to the patient's first message.

    Messages are pre-aggregated into time buckets of `gap_minutes`, since a session boundary cannot fall within one.
    Each phone's window partition therefore holds at most one row per bucket, regardless of message volume.
    """
    # Inbound messages sort first on ties, so an outbound message with the same timestamp counts as the response.
    next_sent = {"answered": nearest(expr("if(is_sent, dt_registro, null)"))}
    with_next_sent = add_running_measures(
        messages,
        ["nr_telefone"],
        ["dt_registro", "is_sent", "nr_sequencia"],
        after=next_sent,
    )
    aggregations = [
        expr("min(dt_inicio) as dt_inicio"),
        expr("max(dt_fim) as dt_fim"),
        expr("sum(qt_recebidas) as qt_recebidas"),
        expr("sum(qt_enviadas) as qt_enviadas"),
        expr("min(asked) as asked"),
        expr("min(answered) as answered"),
    ]
    time_buckets = with_next_sent.selectExpr(
        "nr_telefone",
        f"bigint(dt_registro - timestamp_ntz '0001-01-01 00:00:00') div {gap_minutes * 60} as slot",
        "dt_registro as dt_inicio",
        "dt_registro as dt_fim",
        "int(not is_sent) as qt_recebidas",
        "int(is_sent) as qt_enviadas",
        "if(is_sent, null, dt_registro) as asked",
        "if(is_sent, null, answered) as answered",
    ).groupBy("nr_telefone", "slot")
    phone_window = Window.partitionBy("nr_telefone").orderBy("slot")
    idle_seconds = seconds_between(lag("dt_fim").over(phone_window), "dt_inicio")
    return (
        time_buckets.agg(*aggregations)
        .withColumn(
            "session", count_if(idle_seconds > gap_minutes * 60).over(phone_window)
        )
        .groupBy("nr_telefone", "session")
        .agg(*aggregations)
        .withColumn(
            "qt_seg_resposta",
            expr("if(answered <= dt_fim, bigint(answered - asked), null)"),
        )
        .drop("session", "asked", "answered")
    )


def conversation_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Split each phone's messages into conversations and measure the hospital's response time in each."""
    return sessionize(
        materialize(
            extract_message_events(read_table(spark, data_dir, "tbl_whatsapp_log"))
        ),
        gap_minutes,
    )
