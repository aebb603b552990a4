"""Evaluation status history per brand and equipment, and the purchases affected by rejections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from wardflow.defaults import EXTRACT_DATE
from wardflow.operators.keyed import latest_per_key, lookup_join
from wardflow.operators.ordered import nearest, add_running_measures, total
from wardflow.operators.temporal import asof_join
from wardflow.plans.changes.feed import filter_changes
from wardflow.plans.purchasing.pending import BRAND_EQUIPMENT_KEY, get_pending_items
from wardflow.sources.extract import read_table, read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

APPROVED, REJECTED = 1, 2

_EVALUATION_SCHEMA = "nr_seq_marca bigint, cd_equipamento bigint, nr_alteracao bigint, nr_seq_status_aval int"
BRAND_EVALUATIONS = Table(
    "brand_evaluations",
    f"{_EVALUATION_SCHEMA}, dt_alteracao timestamp_ntz",
    key=("nr_alteracao",),
)
BRAND_STATUS_HISTORY = Table(
    "brand_status_history",
    f"{_EVALUATION_SCHEMA}, dt_inicio timestamp_ntz, dt_fim timestamp_ntz, qt_alteracoes bigint",
    key=("nr_alteracao",),
)


def get_evaluation_changes(feed: DataFrame) -> DataFrame:
    """Return each evaluation change with its resulting status (null for a delete). Duplicate events are kept."""
    status_expr = "if(ie_operacao = 'DELETE', null, depois.nr_seq_status_aval) as nr_seq_status_aval"
    return (
        filter_changes(feed, "MAT_MARCA")
        .dropna(subset=BRAND_EQUIPMENT_KEY)
        .selectExpr(*BRAND_EQUIPMENT_KEY, "nr_alteracao", status_expr, "dt_alteracao")
    )


def status_periods(changes: DataFrame) -> DataFrame:
    """Collapse consecutive changes with the same status into validity periods, each ending when the next starts.

    `changes` must be deduplicated.
    """
    period_starts = add_running_measures(
        changes,
        BRAND_EQUIPMENT_KEY,
        ["nr_alteracao"],
        # Wrap the status in a struct to distinguish a null status from no previous change.
        before={"previous": nearest(struct("nr_seq_status_aval"))},
        after={"changes_left": total(lit(1))},
    ).filter("not previous <=> struct(nr_seq_status_aval)")
    next_period_measures = {"next": nearest(struct("dt_alteracao", "changes_left"))}
    return add_running_measures(
        materialize(period_starts.drop("previous")),
        BRAND_EQUIPMENT_KEY,
        ["nr_alteracao"],
        after=next_period_measures,
    ).selectExpr(
        *BRAND_EQUIPMENT_KEY,
        "nr_alteracao",
        "nr_seq_status_aval",
        "dt_alteracao as dt_inicio",
        "next.dt_alteracao as dt_fim",
        "changes_left - coalesce(next.changes_left, -1) as qt_alteracoes",
    )


def find_items_ordered_while_rejected(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the items whose brand was in rejected status at order time, with the change in effect at that time."""
    order_items = items.select(
        "nr_pedido", "nr_item_oci", *BRAND_EQUIPMENT_KEY, "pedido.dt_pedido", "vl_item"
    )
    items_with_status = asof_join(
        order_items.dropna(subset=[*BRAND_EQUIPMENT_KEY, "dt_pedido"]),
        get_evaluation_changes(feed).distinct(),
        BRAND_EQUIPMENT_KEY,
        probe_at=("dt_pedido", "xxhash64(nr_pedido, nr_item_oci)"),
        event_at=("dt_alteracao", "nr_alteracao"),
    )
    rejected_items = items_with_status.filter(f"event.nr_seq_status_aval = {REJECTED}")
    return rejected_items.select(
        *order_items.columns, "event.nr_alteracao", "event.dt_alteracao"
    )


def suggest_substitute_brands(
    items: DataFrame, feed: DataFrame, today: date
) -> DataFrame:
    """Return pending items of currently rejected brands, each with its equipment's most-purchased approved brand."""
    current_status = latest_per_key(
        get_evaluation_changes(feed).drop("dt_alteracao"),
        BRAND_EQUIPMENT_KEY,
        ["nr_alteracao"],
    )
    top_approved_brands = (
        current_status.filter(f"nr_seq_status_aval = {APPROVED}")
        .join(items.groupBy(*BRAND_EQUIPMENT_KEY).count(), BRAND_EQUIPMENT_KEY, "left")
        .groupBy("cd_equipamento")
        .agg(
            expr(
                "min_by(nr_seq_marca, struct(-coalesce(count, 0), nr_seq_marca)) as nr_seq_marca_substituta"
            )
        )
    )
    rejected_brands = lookup_join(
        current_status.filter(f"nr_seq_status_aval = {REJECTED}"),
        top_approved_brands,
        "cd_equipamento",
    )
    affected_items = lookup_join(
        get_pending_items(items, today), rejected_brands, BRAND_EQUIPMENT_KEY, "inner"
    )
    return affected_items.select(
        "nr_pedido",
        "nr_item_oci",
        *BRAND_EQUIPMENT_KEY,
        "dt_proxima_entrega",
        "nr_seq_marca_substituta",
    )


def brand_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the table of status validity periods (SCD Type 2) per brand and equipment.

    A late-arriving change can split or merge stored periods, so the changes are stored too. Periods are rebuilt for
    keys with more changes than their periods account for, which also recovers from an interrupted run. If a concurrent
    run commits first, the periods are recomputed, so an older run never overwrites a newer run's changes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.append_new(
        BRAND_EVALUATIONS,
        get_evaluation_changes(read_table(spark, data_dir, "log_alteracao")).distinct(),
    )

    def build_history() -> DataFrame:
        changes = warehouse.read(BRAND_EVALUATIONS)
        history = warehouse.read(BRAND_STATUS_HISTORY)
        if warehouse.exists(BRAND_STATUS_HISTORY):
            count_deltas = changes.selectExpr(*BRAND_EQUIPMENT_KEY, "1 as n").union(
                history.selectExpr(*BRAND_EQUIPMENT_KEY, "-qt_alteracoes")
            )
            stale_keys = materialize(
                count_deltas.groupBy(*BRAND_EQUIPMENT_KEY)
                .agg(F.sum("n").alias("n"))
                .filter("n > 0")
            )
            changes = materialize(
                changes.join(stale_keys, BRAND_EQUIPMENT_KEY, "left_semi")
            )
            history = history.join(stale_keys, BRAND_EQUIPMENT_KEY, "left_anti")
        return history.unionByName(status_periods(changes))

    warehouse.rebuild(BRAND_STATUS_HISTORY, build_history)
    return warehouse.read(BRAND_STATUS_HISTORY)


def orders_placed_while_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items ordered while their brand was in rejected status for that equipment."""
    return find_items_ordered_while_rejected(
        *read_tables(spark, data_dir, "oc_item", "log_alteracao")
    )


def rejected_item_substitutes(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Suggest an approved substitute brand for each pending item of a rejected brand."""
    return suggest_substitute_brands(
        *read_tables(spark, data_dir, "oc_item", "log_alteracao"), today
    )
