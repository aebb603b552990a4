"""Blood unit loading and stock reporting. The target system accepts only platelets and red cells."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    greatest,
    isnotnull,
    lag,
    lit,
    zeroifnull,
)

from wardflow.defaults import EXTRACT_DATE, EXTRACT_TIME, DEFAULT_START_DATE
from wardflow.functions.text import sql_literal
from wardflow.functions.times import truncate_to_day, instant
from wardflow.operators.calendar import build_date_spine
from wardflow.plans.changes.feed import filter_changes
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# Keywords that classify a description as platelets or red cells, in priority order. Matching is accent-sensitive.
COMPONENT_TYPES = ("PLAQUETA", "HEMACIA")

_LINK_COLUMNS_NAMES = (
    "nr_seq_emprestimo",
    "nr_seq_producao",
    "nr_seq_reserva",
    "nr_seq_reserva_item",
)
_LINK_SCHEMA = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS_NAMES)

BLOOD_COMPONENTS = Table(
    "blood_components",
    f"""nr_alteracao bigint, nr_seq_registro bigint, ds_tipo string, ds_hemocomponente string, qt_volume_ml int,
    {_LINK_SCHEMA}""",
    key=("nr_alteracao",),
)
BLOOD_LOAD_LOG = Table(
    "blood_load_log",
    f"""nr_alteracao bigint, nr_seq_registro bigint, ie_tipo string, ds_erro string, qt_volume_ml int,
    {_LINK_SCHEMA}, dt_log timestamp_ntz""",
    key=("nr_alteracao",),
)


def component_type_sql(
    description_expr: str, terms: Sequence[str] = COMPONENT_TYPES
) -> str:
    """Build SQL that returns the first of `terms` found in `description_expr`, or null. Both are uppercased."""
    term_exprs = [f"upper({sql_literal(term)})" for term in terms]
    match_exprs = "".join(
        f"if(contains(upper({description_expr}), {expr}), {expr}, null), "
        for expr in term_exprs
    )
    return f"coalesce({match_exprs}string(null))"


def register_component_rule(
    spark: SparkSession, terms: Sequence[str] = COMPONENT_TYPES
) -> None:
    """Register the SQL function `is_loadable_component(description)`, which returns 'S' or 'N'.

    Spark inlines the function, so it has no UDF overhead.
    """
    spark.sql(
        "create or replace temporary function is_loadable_component(description string) returns string "
        f"return if({component_type_sql('description', terms)} is null, 'N', 'S')"
    )


def transform_units(
    feed: DataFrame, terms: Sequence[str] = COMPONENT_TYPES
) -> DataFrame:
    """Return deduplicated unit inserts and updates, each with its volume in millilitres or first validation error."""
    volume_expr = r"regexp_extract(replace(depois.qt_volume, ' ', ''), r'\A([0-9]{1,4})(?i:ml)?\z', 1)"
    units = filter_changes(feed, "HEMOCOMPONENTE", "INSERT", "UPDATE").selectExpr(
        "nr_alteracao",
        "nr_seq_registro",
        "depois.ds_hemocomponente",
        f"{component_type_sql('depois.ds_hemocomponente', terms)} as ds_tipo",
        f"try_cast({volume_expr} as int) as volume",
        *(f"depois.{name}" for name in _LINK_COLUMNS_NAMES),
    )
    return units.distinct().selectExpr(
        "* except (volume)",
        """case when nr_seq_registro is null then 'REGISTRO'
                when ds_tipo is null then 'TIPO'
                when coalesce(volume, 0) = 0 then 'VOLUME' end as ds_erro""",
        "if(ds_erro is null, 'S', 'E') as ie_tipo",
        "if(ds_erro is null, volume, null) as qt_volume_ml",
    )


def load_units(
    warehouse: Warehouse,
    feed: DataFrame,
    now: datetime,
    terms: Sequence[str] = COMPONENT_TYPES,
) -> None:
    """Append valid units to the target table and all outcomes to the load log, writing each change at most once."""
    units = materialize(transform_units(feed, terms))
    warehouse.together(
        lambda: warehouse.append_new(BLOOD_COMPONENTS, units.filter("ie_tipo = 'S'")),
        lambda: warehouse.append_new(
            BLOOD_LOAD_LOG, units.withColumn("dt_log", instant(now))
        ),
    )


def compute_daily_stock(feed: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute end-of-day counts of in-stock and reserved units per component type.

    To avoid joining units to days, each unit contributes +1 to a type on the day it enters a state and -1 on the day
    it leaves. Partitions of both windows hold at most one row per day of the period.
    """
    state_expr = f"""struct(nr_alteracao,
                       if(ie_operacao = 'DELETE', null, {component_type_sql('depois.ds_hemocomponente')}) as ds_tipo,
                       int(depois.nr_seq_reserva is not null) as reserved)"""
    daily_states = (
        filter_changes(feed, "HEMOCOMPONENTE")
        .filter(
            isnotnull("nr_seq_registro") & (truncate_to_day("dt_alteracao") <= last_day)
        )
        .groupBy(
            "nr_seq_registro",
            greatest(truncate_to_day("dt_alteracao"), lit(first_day)).alias(
                "dt_estoque"
            ),
        )
        .agg(F.expr(f"max({state_expr}) as state"))
    )
    unit_window = Window.partitionBy("nr_seq_registro").orderBy("dt_estoque")
    movements = (
        daily_states.withColumn("new", F.max("state").over(unit_window))
        .withColumn("old", lag("new").over(unit_window))
        .selectExpr(
            "dt_estoque",
            "stack(2, new.ds_tipo, 1, new.reserved, old.ds_tipo, -1, -old.reserved) as (ds_tipo, units, reserved)",
        )
        .filter("ds_tipo is not null")
    )
    date_spine = build_date_spine(
        feed.sparkSession, first_day, last_day, "dt_estoque", "ds_tipo", COMPONENT_TYPES
    )
    cumulative_window = Window.partitionBy("ds_tipo").orderBy("dt_estoque")
    return (
        movements.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("dt_estoque", "ds_tipo")
        .agg(
            F.sum(zeroifnull(F.sum("units")))
            .over(cumulative_window)
            .alias("qt_estoque"),
            F.sum(zeroifnull(F.sum("reserved")))
            .over(cumulative_window)
            .alias("qt_reservadas"),
        )
    )


def classify_blood_components(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = COMPONENT_TYPES
) -> DataFrame:
    """List each distinct component description in the feed, with its change count and whether it is loadable."""
    register_component_rule(spark, terms)
    units = filter_changes(
        read_table(spark, data_dir, "log_alteracao"), "HEMOCOMPONENTE"
    ).filter("ie_operacao != 'DELETE'")
    change_counts = units.groupBy("depois.ds_hemocomponente").agg(
        count_distinct("nr_alteracao").alias("qt_alteracoes")
    )
    return change_counts.selectExpr(
        "ds_hemocomponente",
        "is_loadable_component(ds_hemocomponente) as ie_valido",
        "qt_alteracoes",
    )


def load_blood_components(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    terms: Sequence[str] = COMPONENT_TYPES,
) -> DataFrame:
    """Load platelet and red-cell units from the feed and return the log of each change's success or error."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_units(warehouse, read_table(spark, data_dir, "log_alteracao"), now, terms)
    return warehouse.read(BLOOD_LOAD_LOG).drop("dt_log")


def blood_stock_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
) -> DataFrame:
    """Replay the feed to count the platelet and red-cell units in stock and reserved at the end of each day."""
    return compute_daily_stock(
        read_table(spark, data_dir, "log_alteracao"), first_day, last_day
    )
