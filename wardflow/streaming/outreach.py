"""Streaming job that routes outreach project messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.plans.outreach.outboxes import queue_messages, read_queued_messages
from wardflow.plans.outreach.routing import (
    ROUTE_COLUMNS,
    drop_stale_contacts,
    get_projects,
    route,
)
from wardflow.sources.extract import read_table, stream_table
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)

_DISPATCH_NAME = "route-live"


def stream_route_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Queue each project's message as recipients are added to its rule table, and return the queued messages.

    Outbox writes are idempotent per micro-batch, so a failure between two of them causes no loss or duplicates.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        master_data = read_table(spark, data_dir, "cadastro")
        messages = route(
            drop_stale_contacts(batch.rows, master_data),
            get_projects(master_data),
            _DISPATCH_NAME,
        )
        queue_messages(warehouse, messages, batch.time, batch.label)

    run_stream(
        stream_table(spark, data_dir, "regra_envio", pace.files_per_batch),
        warehouse,
        _DISPATCH_NAME,
        process_batch,
        pace,
    )
    queued_messages = read_queued_messages(warehouse).filter(
        col("cd_chave").startswith(_DISPATCH_NAME)
    )
    return queued_messages.select(*ROUTE_COLUMNS, "ds_mensagem")
