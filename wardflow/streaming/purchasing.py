"""Rejected-brand alerts on streaming purchase orders, using a stateful stream-stream join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, isnotnull, lit, pmod

from wardflow.operators.keyed import lookup_join
from wardflow.plans.changes.feed import deduplicate_changes
from wardflow.plans.purchasing import alerts
from wardflow.plans.purchasing.pending import (
    BRAND_EQUIPMENT_KEY,
    join_brand_equipment_names,
)
from wardflow.sources.extract import read_table, stream_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse, get_min_max_literals
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)

# Number of salt values per brand/equipment key in the join state. Changing it invalidates existing checkpoints.
SALT_BUCKETS = 32

# Order items that were pending at the time of each rejection. An alert is rebuilt from these when an item is added.
ALERT_ITEMS = Table(
    "alert_items",
    "nr_alteracao bigint, nr_pedido bigint, nr_item_oci int, has_header boolean",
    key=("nr_alteracao", "nr_pedido", "nr_item_oci"),
)


def join_pending_at_rejection(rejections: DataFrame, items: DataFrame) -> DataFrame:
    """Join each rejection to the items that were ordered, still open and due on a later day at the time of rejection.

    On streams, Spark keeps both sides in state and emits a match once both rows have arrived, however late. The join
    key is salted and each rejection is replicated to every salt bucket, so a hot brand/equipment key avoids skew.
    """
    salted_items = items.select(
        *BRAND_EQUIPMENT_KEY,
        pmod(F.hash("nr_pedido", "nr_item_oci"), SALT_BUCKETS).alias("lane"),
        "nr_pedido",
        "nr_item_oci",
        isnotnull("pedido").alias("has_header"),
        "pedido.*",
        expr("date(array_max(dt_prevista_entrega)) as last_delivery"),
    )
    salted_rejections = deduplicate_changes(rejections).withColumn(
        "lane", explode(lit(list(range(SALT_BUCKETS))))
    )
    is_pending = """(dt_pedido is null or dt_pedido <= dt_alteracao) and (dt_baixa is null or dt_baixa > dt_alteracao)
                    and last_delivery > date(dt_alteracao)"""
    matched = salted_rejections.join(
        salted_items, [*BRAND_EQUIPMENT_KEY, "lane"]
    ).filter(is_pending)
    return matched.select(*rejections.columns, "nr_pedido", "nr_item_oci", "has_header")


def stream_alerts_on_live_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sender: str = alerts.DEFAULT_SENDER,
    recipient: str = alerts.DEFAULT_RECIPIENT,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Join the order and evaluation streams, alert on the orders pending at each rejection, and return the alerts.

    The queue has one row per alert. An item that arrives after its rejection upserts that row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed, items = (
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in ("log_alteracao", "oc_item")
    )
    rejections = alerts.get_rejections(feed)

    def process_batch(batch: MicroBatch) -> None:
        # Consume the whole micro-batch, even on a replay that writes nothing, or Spark will not commit its state.
        matched = materialize(batch.rows)
        if matched.isEmpty():
            return
        warehouse.append(ALERT_ITEMS, matched, batch.label)
        order_list_id = concat_ws("/", lit(batch.label), "nr_alteracao")
        affected_rejections = join_brand_equipment_names(
            matched.select(*rejections.columns).distinct(),
            read_table(spark, data_dir, "cadastro"),
        )
        revised_alerts = materialize(
            affected_rejections.withColumns(
                {"cd_lote": order_list_id, "nr_revisao": lit(batch.number)}
            )
        )
        items_in_range = warehouse.read(ALERT_ITEMS).filter(
            col("nr_alteracao").between(
                *get_min_max_literals(revised_alerts, "nr_alteracao")
            )
        )
        pending_items = lookup_join(
            items_in_range,
            revised_alerts.select("nr_alteracao", *alerts.ORDER_LIST_KEY),
            "nr_alteracao",
            "inner",
        ).distinct()
        order_list_parts = alerts.build_order_list_parts(
            materialize(pending_items), alerts.ORDER_LIST_KEY
        )
        warehouse.append(alerts.ALERT_ORDER_LISTS, order_list_parts, batch.label)
        order_lists = warehouse.read(alerts.ALERT_ORDER_LISTS).filter(
            col("cd_lote").startswith(f"{batch.label}/")
        )
        alerts_with_counts = revised_alerts.join(
            order_lists.groupBy("cd_lote").agg(F.sum("qt_itens").alias("qt_itens")),
            "cd_lote",
        )
        emails = alerts.build_alert_emails(
            alerts_with_counts, batch.time, sender, recipient
        )
        warehouse.upsert(alerts.ALERT_EMAIL_QUEUE, emails, batch.label)

    run_stream(
        join_pending_at_rejection(rejections, items),
        warehouse,
        "live-order-alerts",
        process_batch,
        pace,
    )
    queued_alerts = alerts.read_queued_alerts(warehouse).filter(
        "nr_revisao is not null"
    )
    return queued_alerts.select(
        "nr_alteracao", "dt_alteracao", *BRAND_EQUIPMENT_KEY, "qt_itens", "ds_pedidos"
    )
