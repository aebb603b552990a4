"""Streaming jobs on the change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardflow.defaults import EXTRACT_DATE
from wardflow.functions.times import instant
from wardflow.operators.keyed import latest_per_key
from wardflow.plans.changes import guards
from wardflow.plans.changes.blood import BLOOD_LOAD_LOG, component_type_sql, load_units
from wardflow.plans.changes.feed import filter_changes, deduplicate_changes
from wardflow.plans.changes.phones import CONTACTS, clean_phones, log_phone_errors
from wardflow.plans.purchasing import alerts
from wardflow.plans.purchasing.pending import (
    BRAND_EQUIPMENT_KEY,
    get_pending_items,
    join_brand_equipment_names,
)
from wardflow.sources.extract import read_table, read_tables, stream_table
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse
from wardflow.streaming.lookups import current_lookup
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)

ACCEPTED_CHANGES = Table(
    "accepted_changes", SCHEMAS["log_alteracao"], key=("nr_alteracao",)
)

# A unit removed from stock is kept as a tombstone, so that a late-arriving older change cannot restore it.
BLOOD_STOCK = Table(
    "blood_stock",
    """nr_seq_registro bigint, nr_alteracao bigint, dt_alteracao timestamp_ntz, ds_hemocomponente string,
    nr_seq_reserva bigint, nr_seq_reserva_item bigint, ie_em_estoque string""",
    key=("nr_seq_registro",),
    merge=lambda df: latest_per_key(df, ["nr_seq_registro"], ["nr_alteracao"]),
)
BLOOD_STOCK_LOG = Table(
    "blood_stock_log",
    """nr_alteracao bigint, nr_seq_registro bigint, ie_operacao string, ie_tipo string, ds_erro string,
    dt_log timestamp_ntz""",
    key=("nr_alteracao",),
)


def stream_change_guards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    protected_tables: Sequence[str] = guards.PROTECTED_TABLES,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Validate the change stream against all three guards and return each change flagged as accepted or rejected."""
    warehouse = Warehouse(spark, warehouse_dir)
    job_name = "stream_change_guards"

    def process_batch(batch: MicroBatch) -> None:
        encounters, master_data = read_tables(
            spark, data_dir, "atendimento", "cadastro"
        )
        validated = materialize(
            deduplicate_changes(
                guards.apply_guards(
                    batch.rows, encounters, master_data, protected_tables
                )
            )
        )
        accepted = validated.filter("ds_motivo is null")
        rejected = validated.filter("ds_motivo is not null")
        death_updates = accepted.filter(guards.IS_DEATH_UPDATE)
        warehouse.together(
            lambda: warehouse.append_new(ACCEPTED_CHANGES, accepted),
            lambda: guards.quarantine_changes(
                warehouse, rejected, guards.GUARD_REASONS, job_name, batch.time
            ),
            lambda: guards.queue_death_follow_ups(
                warehouse, death_updates, job_name, batch.time
            ),
        )

    run_stream(
        stream_table(spark, data_dir, "log_alteracao", pace.files_per_batch),
        warehouse,
        "guards",
        process_batch,
        pace,
    )
    accepted = warehouse.read(ACCEPTED_CHANGES).withColumn("ie_aceito", lit("S"))
    rejected = warehouse.read(guards.REJECTED_CHANGES).filter(
        col("nm_rotina") == job_name
    )
    results = accepted.unionByName(
        rejected.withColumn("ie_aceito", lit("N")), allowMissingColumns=True
    )
    return results.select("nr_alteracao", "nm_tabela", "ie_aceito", "ds_motivo")


def stream_rejected_brand_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    today: date = EXTRACT_DATE,
    sender: str = alerts.DEFAULT_SENDER,
    recipient: str = alerts.DEFAULT_RECIPIENT,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Queue rejected-brand alerts as evaluation changes arrive, and return the alert queue."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        rejections = join_brand_equipment_names(
            batch.rows.distinct(), read_table(spark, data_dir, "cadastro")
        )
        alerts.queue_alerts(
            warehouse,
            rejections,
            get_current_pending_items(),
            batch.time,
            sender,
            recipient,
        )

    feed = stream_table(spark, data_dir, "log_alteracao", pace.files_per_batch)
    with current_lookup(
        spark, data_dir, "oc_item", lambda items: get_pending_items(items, today)
    ) as get_current_pending_items:
        run_stream(
            alerts.get_rejections(feed), warehouse, "brand-alerts", process_batch, pace
        )
    return alerts.read_queued_alerts(warehouse).select(
        "nr_alteracao", *BRAND_EQUIPMENT_KEY, "qt_itens", "ds_pedidos", "ie_repeticao"
    )


def stream_load_blood_components(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Load platelet and red-cell units from the change stream, and return the log of successes and errors."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = filter_changes(
        stream_table(spark, data_dir, "log_alteracao", pace.files_per_batch),
        "HEMOCOMPONENTE",
    )
    run_stream(
        feed,
        warehouse,
        "blood-load",
        lambda batch: load_units(warehouse, batch.rows, batch.time),
        pace,
    )
    return warehouse.read(BLOOD_LOAD_LOG).drop("dt_log")


def get_stock_changes(feed: DataFrame) -> DataFrame:
    """Return blood unit changes with an in-stock flag and, for invalid changes, an error code."""
    after_image_columns = (
        f"depois.{field}"
        for field in ("ds_hemocomponente", "nr_seq_reserva", "nr_seq_reserva_item")
    )
    unit_changes = filter_changes(feed, "HEMOCOMPONENTE")
    return unit_changes.select(
        "nr_seq_registro",
        "nr_alteracao",
        "dt_alteracao",
        "ie_operacao",
        *after_image_columns,
    ).selectExpr(
        "*",
        f"""case when nr_seq_registro is null then 'REGISTRO'
                 when ie_operacao != 'DELETE' and {component_type_sql("ds_hemocomponente")} is null then 'TIPO'
            end as ds_erro""",
        "if(ds_erro is null, 'S', 'E') as ie_tipo",
        "if(ds_erro is null and ie_operacao != 'DELETE', 'S', 'N') as ie_em_estoque",
    )


def stream_blood_stock(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Sync the platelet and red-cell stock table with the change stream, and return the units in stock."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        log_entries = deduplicate_changes(batch.rows).withColumn(
            "dt_log", instant(batch.time)
        )
        warehouse.together(
            lambda: warehouse.upsert(
                BLOOD_STOCK,
                batch.rows.filter("nr_seq_registro is not null"),
                batch.label,
            ),
            lambda: warehouse.append_new(BLOOD_STOCK_LOG, log_entries),
        )

    feed = stream_table(spark, data_dir, "log_alteracao", pace.files_per_batch)
    run_stream(get_stock_changes(feed), warehouse, "blood-stock", process_batch, pace)
    return (
        warehouse.read(BLOOD_STOCK).filter("ie_em_estoque = 'S'").drop("ie_em_estoque")
    )


def stream_phone_directory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's latest valid phone number, log malformed numbers, and return the contact table."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        invalid_phones = deduplicate_changes(
            batch.rows.filter("nr_ddd is null")
        ).withColumn("ds_erro", lit("FORMATO"))
        warehouse.together(
            lambda: warehouse.upsert(
                CONTACTS, batch.rows.filter("nr_ddd is not null"), batch.label
            ),
            lambda: log_phone_errors(warehouse, invalid_phones, batch.time),
        )

    feed = stream_table(spark, data_dir, "log_alteracao", pace.files_per_batch)
    run_stream(
        clean_phones(feed.filter("cd_pessoa is not null")),
        warehouse,
        "phones",
        process_batch,
        pace,
    )
    return warehouse.read(CONTACTS)
