"""Streaming job that holds the bookings of unregistered patients until their registration arrives.

Any new slot version, cancellation or patient record can invalidate an earlier result. A stream-stream join cannot
retract rows, so incoming events are stored in tables and each micro-batch recomputes only the affected slots and
patients. Results are versioned by micro-batch ID, and the latest version wins.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, explode, expr, lit

from wardflow.functions.identifiers import build_document_keys
from wardflow.functions.times import parse_date
from wardflow.operators.keyed import latest_per_key, semi_join
from wardflow.plans.integration.bookings import SLOT_KEY
from wardflow.plans.integration.matching import document_holders, add_patient_code
from wardflow.sources.extract import stream_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)

_PATIENT_SCHEMA = "nr_sequencia bigint, nm_cliente string, nr_cns bigint, cpf string"
_BOOKING_SCHEMA = (
    f"{SLOT_KEY} bigint, cd_cliente bigint, {_PATIENT_SCHEMA}, dt_agenda date"
)

# Event log of every slot version with its `documents`, plus cancellations, whose `nr_sequencia` is null here.
SLOT_EVENTS = Table("slot_events", f"{_BOOKING_SCHEMA}, documents array<bigint>")
REGISTERED_DOCUMENTS = Table(
    "registered_documents",
    "document bigint, holder string, holders bigint",
    key=("document",),
    merge=lambda df: df.groupBy("document").agg(
        expr("min(holder) as holder"), expr("sum(holders) as holders")
    ),
)
# `ds_situacao` is RETIDO (held), LIBERADO (released and matched to `cd_pessoa`) or CANCELADO (cancelled).
BOOKING_STATES = Table(
    "booking_states",
    f"{_BOOKING_SCHEMA}, ds_situacao string, cd_pessoa string, nr_lote bigint",
    key=(SLOT_KEY,),
    merge=lambda df: latest_per_key(df, [SLOT_KEY], ["nr_lote"]),
)
# A patient removed from the list is kept as a tombstone row with zero held bookings.
PATIENTS_TO_REGISTER = Table(
    "patients_to_register",
    f"cd_cliente bigint, qt_retidos bigint, {_PATIENT_SCHEMA}, dt_primeira_consulta date, nr_lote bigint",
    key=("cd_cliente",),
    merge=lambda df: latest_per_key(df, ["cd_cliente"], ["nr_lote"]),
)

# The scheduling system's patient ID, wrapped in a struct to make a null-safe join key.
_CLIENT_STRUCT = "struct(cd_cliente) as client"


def resolve_booking_states(events: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the latest booking per slot with its status (`ds_situacao`) and the `cd_pessoa` matched by document."""
    latest_events = latest_per_key(
        events,
        [SLOT_KEY],
        ["nr_sequencia"],
        expr("any(nr_sequencia is null) as is_cancelled"),
    )
    status_sql = "case when is_cancelled then 'CANCELADO' when cd_pessoa is null then 'RETIDO' else 'LIBERADO' end"
    matched = add_patient_code(
        latest_events.filter("nr_sequencia is not null"), holders
    )
    return matched.withColumn("ds_situacao", expr(status_sql))


def build_waiting_list(held_bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Summarize held bookings per client: the count, the latest patient details and the earliest appointment date."""
    combined = held_bookings.unionByName(clients, allowMissingColumns=True)
    latest_details_sql = (
        "max_by(struct(nr_sequencia, nm_cliente, nr_cns, cpf), nr_sequencia) as newest"
    )
    aggregations = (
        "count(nr_sequencia) as qt_retidos",
        latest_details_sql,
        "min(dt_agenda) as dt_primeira_consulta",
    )
    return (
        combined.groupBy("client.cd_cliente")
        .agg(*map(expr, aggregations))
        .select("*", "newest.*")
        .drop("newest")
    )


def read_released_bookings(warehouse: Warehouse) -> DataFrame:
    """Return one row per active booking whose patient is registered, with that patient's `cd_pessoa`."""
    return (
        warehouse.read(BOOKING_STATES)
        .filter("ds_situacao = 'LIBERADO'")
        .drop("ds_situacao", "nr_lote")
    )


def stream_bookings_awaiting_registration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Release held bookings as patients are registered, and return the front desk's list of unregistered patients."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_names = "tbl_agendamento_consulta", "tbl_cancel_consulta", "pessoa"
    bookings, cancellations, patients = (
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in table_names
    )
    parsed_columns = {
        "dt_agenda": parse_date("dt_agenda"),
        "documents": array_compact(array(*build_document_keys())),
    }
    input_streams = (
        SLOT_EVENTS.conform(bookings.withColumns(parsed_columns)),
        cancellations.select(SLOT_KEY),
        patients.select("cd_pessoa", "nr_cns", "cpf"),
    )
    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        input_streams,
    )
    run_stream(
        combined_stream,
        warehouse,
        "awaiting-registration",
        lambda batch: _load_batch(warehouse, batch),
        pace,
    )
    return warehouse.read(PATIENTS_TO_REGISTER).filter("qt_retidos > 0").drop("nr_lote")


def _load_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    batch_df = materialize(batch.rows)
    new_events = batch_df.filter(f"{SLOT_KEY} is not null")
    new_holders = document_holders(batch_df)
    warehouse.together(
        lambda: warehouse.append(SLOT_EVENTS, new_events, batch.label),
        lambda: warehouse.upsert(REGISTERED_DOCUMENTS, new_holders, batch.label),
    )

    history = warehouse.read(SLOT_EVENTS)
    matched_slots = semi_join(_explode_documents(history), new_holders, ["document"])
    affected_events = materialize(
        semi_join(
            history,
            materialize(
                matched_slots.select(SLOT_KEY).union(new_events.select(SLOT_KEY))
            ),
            [SLOT_KEY],
        )
    )
    holders = semi_join(
        warehouse.read(REGISTERED_DOCUMENTS),
        _explode_documents(affected_events),
        ["document"],
    )
    updated_states = resolve_booking_states(affected_events, holders)
    warehouse.upsert(
        BOOKING_STATES,
        updated_states.withColumn("nr_lote", lit(batch.number)),
        batch.label,
    )

    # Include clients from earlier versions, since a slot may have been reassigned to another patient.
    affected_clients = materialize(
        affected_events.filter("nr_sequencia is not null")
        .selectExpr(_CLIENT_STRUCT)
        .distinct()
    )
    booked_slots = history.filter("nr_sequencia is not null").selectExpr(
        SLOT_KEY, _CLIENT_STRUCT
    )
    client_slots = materialize(semi_join(booked_slots, affected_clients, ["client"]))
    states = semi_join(warehouse.read(BOOKING_STATES), client_slots, [SLOT_KEY])
    held_bookings = semi_join(
        states.filter("ds_situacao = 'RETIDO'").selectExpr("*", _CLIENT_STRUCT),
        affected_clients,
        ["client"],
    )
    waiting_list = build_waiting_list(held_bookings, affected_clients)
    warehouse.upsert(
        PATIENTS_TO_REGISTER,
        waiting_list.withColumn("nr_lote", lit(batch.number)),
        batch.label,
    )


def _explode_documents(events: DataFrame) -> DataFrame:
    return events.select(SLOT_KEY, explode("documents").alias("document"))
