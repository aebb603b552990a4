"""Flatten and analyze inbound patient messages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from wardflow.functions.json import get_json_scalar
from wardflow.functions.times import parse_epoch_seconds
from wardflow.operators.keyed import earliest_per_key
from wardflow.plans.chat.documents import (
    IS_RECEIVED,
    parse_documents,
    read_fields,
    typed_text,
)
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

RECEIVED_MESSAGES = Table(
    "received_messages",
    """id_mensagem string, nr_sequencia bigint, nr_telefone string, tp_mensagem string, ds_mensagem string,
    id_contexto string, dt_msg timestamp_ntz, qt_entregas bigint""",
    key=("id_mensagem",),
)
MALFORMED_DOCUMENTS = Table(
    "malformed_documents",
    "nr_sequencia bigint, dt_registro timestamp_ntz, ds_json string",
    key=("nr_sequencia",),
)

_SKETCH_MERGE_GROUPS = 512


def explode_received_messages(log: DataFrame) -> DataFrame:
    """Explode received documents into one row per message. A malformed document yields one row with its `ds_json`."""
    return (
        parse_documents(log.filter(IS_RECEIVED))
        .selectExpr(
            "* except (message)", "posexplode_outer(entries.changes) as (i, changes)"
        )
        .selectExpr("*", "posexplode_outer(changes.value.messages) as (j, messages)")
        .selectExpr("*", "posexplode_outer(messages) as (k, message)")
        .filter("message is not null or not well_formed")
        .select(
            get_json_scalar("message.id").alias("id_mensagem"),
            "nr_sequencia",
            struct("i", "j", "k").alias("place"),
            get_json_scalar("message.from").alias("nr_telefone"),
            get_json_scalar("message.type").alias("tp_mensagem"),
            coalesce(
                get_json_scalar("message.text.body"),
                get_json_scalar("message.button.payload"),
            ).alias("ds_mensagem"),
            get_json_scalar("message.context.id").alias("id_contexto"),
            coalesce(
                parse_epoch_seconds(get_json_scalar("message.timestamp")), "dt_registro"
            ).alias("dt_msg"),
            "dt_registro",
            "well_formed",
            expr("if(well_formed, null, ds_json) as ds_json"),
        )
    )


def find_frequent_texts(log: DataFrame, least_share: float) -> DataFrame:
    """Return message texts with a relative frequency of roughly `least_share` or more, and their estimated counts.

    Each task builds a fixed-size sketch, so the long tail of unique texts is never shuffled. Sketches are merged in
    two stages so that no single task merges them all. The threshold is 10% below `least_share`, and the sketch
    tracks enough items to keep its error within that margin.
    """
    threshold = 0.9 * least_share
    max_items_tracked = math.ceil(30 / least_share)
    texts = read_fields(log.filter(IS_RECEIVED), text=typed_text())
    sketches = (
        texts.filter("text != ''")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(text, {max_items_tracked}) as sketch"),
            expr("count(*) as messages"),
        )
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
            expr("sum(messages) as messages"),
        )
        .selectExpr(
            "messages",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / threshold)}))",
        )
        .filter(col("count") >= threshold * col("messages"))
        .selectExpr("item as ds_texto", "count as qt_estimada")
    )


def flatten_received_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten received documents into a deduplicated message table and quarantine malformed documents."""
    warehouse = Warehouse(spark, warehouse_dir)
    exploded = materialize(
        explode_received_messages(read_table(spark, data_dir, "tbl_whatsapp_log"))
    )
    messages_with_id = exploded.filter("id_mensagem is not null").drop(
        "dt_registro", "well_formed", "ds_json"
    )
    deduplicated = earliest_per_key(
        messages_with_id,
        ["id_mensagem"],
        ["nr_sequencia", "place"],
        expr("count(*) as qt_entregas"),
    )
    warehouse.together(
        lambda: warehouse.replace(RECEIVED_MESSAGES, deduplicated),
        lambda: warehouse.append_new(
            MALFORMED_DOCUMENTS, exploded.filter("not well_formed")
        ),
    )
    return warehouse.read(RECEIVED_MESSAGES)


def approx_frequent_texts(
    spark: SparkSession, data_dir: str, least_share: float = 0.005
) -> DataFrame:
    """Find the texts that patients send most often, as candidates for automatic replies."""
    return find_frequent_texts(
        read_table(spark, data_dir, "tbl_whatsapp_log"), least_share
    )
