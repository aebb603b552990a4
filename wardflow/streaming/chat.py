"""Streaming jobs on the chat gateway log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardflow.functions.json import get_json_scalar, get_json_string
from wardflow.functions.times import parse_epoch_seconds
from wardflow.operators.keyed import earliest_per_key, lookup_join, semi_join
from wardflow.plans.chat.confirmations import (
    extract_replies,
    extract_confirmation_requests,
)
from wardflow.plans.chat.documents import IS_RECEIVED, read_fields
from wardflow.plans.chat.history import HOSPITAL_PHONE, extract_history_entries
from wardflow.sources.extract import stream_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse, get_min_max_literals
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
    run_writer,
)

COUNTED_MESSAGES = Table(
    "counted_messages",
    "dt_msg timestamp_ntz, id_mensagem string, tp_mensagem string",
    key=("dt_msg", "id_mensagem", "tp_mensagem"),
)
HOURLY_VOLUME = Table(
    "hourly_message_volume",
    "dt_hora timestamp_ntz, tp_mensagem string, qt_mensagens bigint",
    key=("dt_hora", "tp_mensagem"),
    merge=lambda df: df.groupBy("dt_hora", "tp_mensagem").agg(
        F.sum("qt_mensagens").alias("qt_mensagens")
    ),
)

# Confirmation requests (`nr_telefone` is set) and their replies (`nr_telefone` is null).
CONFIRMATION_EVENTS = Table(
    "confirmation_events",
    "id_mensagem string, dt_registro timestamp_ntz, nr_sequencia bigint, nr_seq_whatsapp bigint, nr_telefone string",
    key=("nr_sequencia",),
)
# Keeps the earliest row per request. 'N' sorts before 'S', so once that row is answered it never reverts to pending.
CALL_LIST = Table(
    "call_list",
    f"{CONFIRMATION_EVENTS.schema}, ie_pendente string",
    key=("id_mensagem",),
    merge=lambda df: earliest_per_key(
        df, ["id_mensagem"], ["dt_registro", "nr_sequencia", "ie_pendente"]
    ),
)


def stream_message_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hospital_phone: str = HOSPITAL_PHONE,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Append messages from the gateway log stream to the message history, and return the history.

    The query is stateless and has a single sink, so Spark's built-in file sink already gives exactly-once writes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output_path = f"{warehouse.path}/live_message_history"
    entries = extract_history_entries(
        stream_table(spark, data_dir, "tbl_whatsapp_log", pace.files_per_batch),
        hospital_phone,
    )
    run_writer(
        entries.writeStream.format("parquet").option("path", output_path),
        warehouse,
        "message-history",
        pace,
    )
    return spark.read.schema(entries.schema).parquet(output_path).drop("dt_registro")


def stream_hourly_message_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Count received messages by hour sent and type, deduplicating gateway retries, and return the counts."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        new_messages = materialize(
            warehouse.unseen(COUNTED_MESSAGES, batch.rows.distinct())
        )
        hour_sql = "cast(date(dt_msg) as timestamp_ntz) + hour(dt_msg) * interval 1 hour as dt_hora"
        # Write counts before marking messages as counted, so a replay loses none. The label prevents double counting.
        warehouse.upsert(
            HOURLY_VOLUME,
            new_messages.selectExpr(hour_sql, "tp_mensagem", "1 as qt_mensagens"),
            batch.label,
        )
        warehouse.append(COUNTED_MESSAGES, new_messages, batch.label)

    messages = read_fields(
        stream_table(spark, data_dir, "tbl_whatsapp_log", pace.files_per_batch).filter(
            IS_RECEIVED
        ),
        dt_msg=parse_epoch_seconds(get_json_scalar("message.timestamp")),
        id_mensagem=get_json_string("message.id"),
        tp_mensagem=get_json_string("message.type"),
    )
    run_stream(messages.dropna(), warehouse, "hourly-volume", process_batch, pace)
    return warehouse.read(HOURLY_VOLUME)


def build_request_states(events: DataFrame, reply_hours: int) -> DataFrame:
    """Build `CALL_LIST` rows: a pending row for each ID's earliest request, plus an answered row per on-time reply."""
    first_requests = earliest_per_key(
        events.filter("nr_telefone is not null"),
        ["id_mensagem"],
        ["dt_registro", "nr_sequencia"],
    )
    replies = events.filter("nr_telefone is null").selectExpr(
        "id_mensagem", "dt_registro as replied"
    )
    answered_requests = lookup_join(
        replies, first_requests, "id_mensagem", "inner"
    ).filter(
        f"replied between dt_registro and dt_registro + interval {reply_hours} hours"
    )
    return first_requests.withColumn("ie_pendente", lit("S")).unionByName(
        answered_requests.select(*first_requests.columns, lit("N").alias("ie_pendente"))
    )


def stream_unanswered_confirmations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    reply_hours: int = 24,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return the staff call list of confirmation requests with no reply within `reply_hours`.

    A request is listed as soon as it is sent and removed once an on-time reply is matched, even if the two arrive out
    of order. A new event can only match stored events within `reply_hours` of it.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        events = new_events = materialize(batch.rows)
        if warehouse.exists(CONFIRMATION_EVENTS):
            min_time, max_time = get_min_max_literals(new_events, "dt_registro")
            reply_window = expr(f"interval {reply_hours} hours")
            stored_events = warehouse.read(CONFIRMATION_EVENTS).filter(
                col("dt_registro").between(
                    min_time - reply_window, max_time + reply_window
                )
            )
            events = new_events.unionByName(
                semi_join(stored_events, new_events, ["id_mensagem"])
            )
        warehouse.together(
            lambda: warehouse.upsert(
                CALL_LIST, build_request_states(events, reply_hours), batch.label
            ),
            lambda: warehouse.append(CONFIRMATION_EVENTS, new_events, batch.label),
        )

    gateway_log = stream_table(
        spark, data_dir, "tbl_whatsapp_log", pace.files_per_batch
    ).filter("dt_registro is not null")
    requests = extract_confirmation_requests(gateway_log).filter(
        "nr_telefone is not null"
    )
    run_stream(
        requests.unionByName(extract_replies(gateway_log), allowMissingColumns=True),
        warehouse,
        "call-list",
        process_batch,
        pace,
    )
    pending_requests = warehouse.read(CALL_LIST).filter("ie_pendente = 'S'")
    return pending_requests.selectExpr(
        "id_mensagem", "nr_seq_whatsapp", "nr_telefone", "dt_registro as dt_envio"
    )
