"""Purchase order items pending delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, isnotnull, isnull

from wardflow.defaults import EXTRACT_DATE
from wardflow.functions.times import truncate_to_day
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import concat_in_order
from wardflow.sources.extract import read_tables, register
from wardflow.sources.scratch import materialize

# Brands are evaluated and purchased per equipment type, so the key is composite.
BRAND_EQUIPMENT_KEY = ["nr_seq_marca", "cd_equipamento"]

# The central purchasing tables have a separate extract date.
CENTRAL_EXTRACT_DATE = date(1998, 6, 1)


def get_pending_items(items: DataFrame, today: date) -> DataFrame:
    """Return items due after `today` whose order is open or has no header, with their next delivery date."""
    future_delivery_dates = F.filter(
        col("dt_prevista_entrega").cast("array<date>"), lambda day: day > today
    )
    is_pending = isnull("pedido.dt_baixa") & (
        truncate_to_day(array_max("dt_prevista_entrega")) > today
    )
    return items.filter(is_pending).select(
        "nr_pedido",
        "nr_item_oci",
        *BRAND_EQUIPMENT_KEY,
        "vl_item",
        isnotnull("pedido").alias("has_header"),
        array_min(future_delivery_dates).alias("dt_proxima_entrega"),
    )


def join_brand_equipment_names(df: DataFrame, registers: DataFrame) -> DataFrame:
    """Add brand and equipment names, dropping rows with no match in either lookup table."""
    brands = register(
        registers, "MARCA", "nr_sequencia as nr_seq_marca", "ds_nome as ds_marca"
    )
    equipment = register(
        registers,
        "EQUIPAMENTO",
        "nr_sequencia as cd_equipamento",
        "ds_nome as ds_equipamento",
    )
    return df.join(brands, "nr_seq_marca").join(equipment, "cd_equipamento")


def aggregate_pending_by_brand(
    pending_items: DataFrame, registers: DataFrame
) -> DataFrame:
    """Compute pending item and order counts, total value and next delivery date per brand and equipment."""
    totals = pending_items.groupBy(*BRAND_EQUIPMENT_KEY).agg(
        expr("count(*) as qt_itens"),
        expr("count_if(not has_header) as qt_sem_pedido"),
        expr("count(distinct if(has_header, nr_pedido, null)) as qt_pedidos"),
        expr("cast(coalesce(sum(vl_item), 0) as decimal(22,2)) as vl_total"),
        expr("min(dt_proxima_entrega) as dt_proxima_entrega"),
    )
    return join_brand_equipment_names(totals, registers).select(
        *BRAND_EQUIPMENT_KEY,
        "ds_marca",
        "ds_equipamento",
        *totals.columns[len(BRAND_EQUIPMENT_KEY) :],
    )


def aggregate_pending_by_supplier(
    line_items: DataFrame,
    orders: DataFrame,
    parts: DataFrame,
    suppliers: DataFrame,
    today: date,
) -> DataFrame:
    """Count pending items and list their orders per supplier and brand.

    An item is pending if its order is unfinished or missing, and any row of the same order line ships after `today`.
    """
    line_key = ["l_orderkey", "l_linenumber"]
    pending_lines = (
        line_items.filter(truncate_to_day("l_shipdate") > today)
        .select(*line_key)
        .distinct()
        .join(orders, expr("l_orderkey = o_orderkey"), "left")
        .filter("not o_orderstatus <=> 'F'")
    )
    items_per_order = (
        lookup_join(line_items, pending_lines, line_key, "inner")
        .join(parts, expr("l_partkey = p_partkey"))
        .groupBy(col("l_suppkey").alias("s_suppkey"), "p_brand", "o_orderkey")
        .agg(expr("count(*) as items"))
    )
    order_lists = concat_in_order(
        materialize(items_per_order),
        ["s_suppkey", "p_brand"],
        ["o_orderkey"],
        {"ds_pedidos": expr("string(o_orderkey)")},
        separator="; ",
        descending=True,
        aggregates={
            "qt_itens": (F.sum, "items"),
            "qt_sem_pedido": (F.sum, expr("if(o_orderkey is null, items, 0)")),
        },
    )
    with_suppliers = order_lists.join(suppliers, "s_suppkey")
    return with_suppliers.select(
        "s_suppkey", "p_brand", "s_name", "qt_itens", "qt_sem_pedido", "ds_pedidos"
    )


def pending_orders_by_brand(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize purchase order items pending delivery by brand and equipment."""
    items, registers = read_tables(spark, data_dir, "oc_item", "cadastro")
    return aggregate_pending_by_brand(get_pending_items(items, today), registers)


def pending_orders_by_supplier(
    spark: SparkSession, data_dir: str, today: date = CENTRAL_EXTRACT_DATE
) -> DataFrame:
    """List central purchasing orders pending delivery by supplier and brand, for follow-up."""
    return aggregate_pending_by_supplier(
        *read_tables(spark, data_dir, "lineitem", "orders", "part", "supplier"), today
    )
