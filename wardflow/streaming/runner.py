"""Helpers for running streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardflow.sources.extract import FILES_PER_BATCH
from wardflow.sources.scratch import short_lived_scratch
from wardflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: `availableNow` by default, or `processingTime` if `every` is an interval such as '1 minute'."""

    every: str | None = None
    files_per_batch: int = FILES_PER_BATCH


AVAILABLE_NOW = StreamTrigger()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its processing time. `number` (the batch ID) and `label` are stable across replays."""

    rows: DataFrame
    time: datetime
    number: int
    label: str


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    load: Callable[[MicroBatch], None],
    pace: StreamTrigger,
    output_mode: str = "append",
) -> None:
    """Call `load` on each micro-batch. Interrupted batches are replayed, so `load` must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            load(MicroBatch(batch_df, datetime.now(), batch_id, f"{name}-{batch_id}"))

    run_writer(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        warehouse,
        name,
        pace,
    )


def run_writer(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, pace: StreamTrigger
) -> None:
    """Run a query until it terminates. The checkpoint is stored in the warehouse so that both share a lifecycle."""
    trigger_options = (
        {"processingTime": pace.every} if pace.every else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", f"{warehouse.path}/_checkpoints/{name}")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
