"""Alert the purchasing team when a brand is rejected while it still has orders awaiting delivery."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import render_template, yes_no_flag
from wardflow.functions.times import instant
from wardflow.operators.keyed import latest_per_key, lookup_join, semi_join
from wardflow.operators.ordered import concat_in_order, ordered_string_agg
from wardflow.plans.changes.feed import filter_changes
from wardflow.plans.purchasing.evaluations import REJECTED
from wardflow.plans.purchasing.pending import (
    BRAND_EQUIPMENT_KEY,
    get_pending_items,
    join_brand_equipment_names,
)
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# Recipients expect this exact wording.
ALERT_TITLE = "Alerta: MARCA REPROVADA!"
ALERT_INTRO_TEMPLATE = (
    "\nPrezados!"
    "\n Foi REPROVADA a marca: {ds_marca} (referência: {cd_referencia})"
    "  do equipamento: {cd_equipamento} - {ds_equipamento}"
    "\n Há no sistema as seguintes OC(s) pendentes de entrega, para deste equipamento: "
)
ORDER_SEPARATOR = "; "
DEFAULT_SENDER = "Remetente"
DEFAULT_RECIPIENT = "compras@hospital.example"

# An order list can be very long and shared by many alerts. It is stored once per alert batch, in ordered parts, and
# only concatenated when `read_queued_alerts` reads it.
ORDER_LIST_KEY = ("cd_lote", *BRAND_EQUIPMENT_KEY)
ALERT_ORDER_LISTS = Table(
    "alert_order_lists",
    "cd_lote string, nr_seq_marca bigint, cd_equipamento bigint, nr_parte int, qt_itens bigint, ds_pedidos string",
    key=(*ORDER_LIST_KEY, "nr_parte"),
)
# Alerts on live orders are revised for late-arriving items. The merge keeps the row with the highest `nr_revisao`.
ALERT_EMAIL_QUEUE = Table(
    "alert_email_queue",
    """nr_alteracao bigint, dt_registro timestamp_ntz, ds_titulo string, ds_nome_remetente string,
    ds_email_destino string, ds_abertura string, cd_lote string, nr_seq_marca bigint, cd_equipamento bigint,
    qt_itens bigint, ie_repeticao string, dt_alteracao timestamp_ntz, nr_revisao bigint""",
    key=("nr_alteracao",),
    merge=lambda df: latest_per_key(df, ["nr_alteracao"], ["nr_revisao"]),
)


def get_rejections(feed: DataFrame) -> DataFrame:
    """Return the evaluation updates whose new status is rejected, without deduplicating them.

    `ie_repeticao` flags evaluations that were already rejected before the update.
    """
    updates = filter_changes(feed, "MAT_MARCA", "UPDATE").filter(
        f"depois.nr_seq_status_aval = {REJECTED}"
    )
    already_rejected = yes_no_flag(f"antes.nr_seq_status_aval = {REJECTED}").alias(
        "ie_repeticao"
    )
    return updates.select(
        "nr_alteracao",
        "dt_alteracao",
        *BRAND_EQUIPMENT_KEY,
        "antes.cd_referencia",
        already_rejected,
    )


def build_order_list_parts(
    pending_items: DataFrame, keys: Sequence[str], distinct_orders: bool = False
) -> DataFrame:
    """Build the list of pending orders for each key (e.g. brand and equipment), split into parts.

    The list has one order number per item, or per order with `distinct_orders`, newest first. An order without a header
    appears as an empty entry at the end.
    """
    sort_cols = ["has_header", "nr_pedido"]
    if distinct_orders:
        entries = pending_items.groupBy(*keys, *sort_cols).count()
    else:
        entries = pending_items.withColumn("count", lit(1))
        sort_cols = [*sort_cols, "nr_item_oci"]
    return concat_in_order(
        entries,
        keys,
        sort_cols,
        {"ds_pedidos": expr("if(has_header, string(nr_pedido), '')")},
        separator=ORDER_SEPARATOR,
        descending=True,
        aggregates={"qt_itens": (F.sum, "count")},
        part="nr_parte",
    )


def queue_alerts(
    warehouse: Warehouse,
    rejections: DataFrame,
    pending_items: DataFrame,
    now: datetime,
    sender: str,
    recipient: str,
    distinct_orders: bool = False,
) -> None:
    """Queue an alert for each rejection that has pending items and no existing alert.

    `rejections` must be deduplicated and include the brand and equipment names.
    """
    rejections = materialize(warehouse.unseen(ALERT_EMAIL_QUEUE, rejections))
    batch_id = uuid.uuid4().hex
    parts = build_order_list_parts(
        semi_join(pending_items, rejections, BRAND_EQUIPMENT_KEY),
        BRAND_EQUIPMENT_KEY,
        distinct_orders,
    )
    warehouse.append(ALERT_ORDER_LISTS, parts.withColumn("cd_lote", lit(batch_id)))
    order_lists = warehouse.read(ALERT_ORDER_LISTS).filter(col("cd_lote") == batch_id)
    alerts = lookup_join(
        rejections,
        order_lists.groupBy(*ORDER_LIST_KEY).agg(F.sum("qt_itens").alias("qt_itens")),
        BRAND_EQUIPMENT_KEY,
        "inner",
    )
    warehouse.append_new(
        ALERT_EMAIL_QUEUE, build_alert_emails(alerts, now, sender, recipient)
    )


def build_alert_emails(
    alerts: DataFrame, now: datetime, sender: str, recipient: str
) -> DataFrame:
    """Add the e-mail content and envelope columns to rejections that include the brand and equipment names."""
    content_cols = {
        "ds_titulo": lit(ALERT_TITLE),
        "ds_abertura": render_template(ALERT_INTRO_TEMPLATE),
    }
    envelope_cols = {
        "dt_registro": instant(now),
        "ds_nome_remetente": lit(sender),
        "ds_email_destino": lit(recipient),
    }
    return alerts.withColumns(content_cols | envelope_cols)


def read_queued_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the queued alerts, each with its full order list (`ds_pedidos`) and e-mail body (`ds_body_email`).

    The join reuses the partitioning of the aggregation, so the concatenated lists are not shuffled.
    """
    orders_expr = concat(
        ordered_string_agg("ds_pedidos", ["nr_parte"], ORDER_SEPARATOR), lit(" ")
    )
    order_lists = (
        warehouse.read(ALERT_ORDER_LISTS)
        .groupBy(*ORDER_LIST_KEY)
        .agg(orders_expr.alias("ds_pedidos"))
    )
    alerts = order_lists.join(
        warehouse.read(ALERT_EMAIL_QUEUE).hint("merge"), list(ORDER_LIST_KEY)
    )
    return alerts.withColumn("ds_body_email", concat("ds_abertura", "ds_pedidos"))


def rejected_brand_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    sender: str = DEFAULT_SENDER,
    recipient: str = DEFAULT_RECIPIENT,
    distinct_orders: bool = False,
    on_transition_only: bool = False,
) -> DataFrame:
    """Queue an e-mail for every rejection of a brand that still has orders awaiting delivery, and return the queue.

    Rejections already in the queue are skipped. With `on_transition_only`, updates to an evaluation that was already
    rejected are skipped too.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed, items, registers = read_tables(
        spark, data_dir, "log_alteracao", "oc_item", "cadastro"
    )
    rejections = join_brand_equipment_names(get_rejections(feed).distinct(), registers)
    if on_transition_only:
        rejections = rejections.filter("ie_repeticao = 'N'")
    queue_alerts(
        warehouse,
        rejections,
        get_pending_items(items, now.date()),
        now,
        sender,
        recipient,
        distinct_orders,
    )
    queue = read_queued_alerts(warehouse)
    return queue.select(
        "nr_alteracao",
        *BRAND_EQUIPMENT_KEY,
        "qt_itens",
        "ds_pedidos",
        "ds_titulo",
        "ds_body_email",
    )
