"""Streaming jobs on bookings and appointments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from wardflow.functions.identifiers import build_document_keys
from wardflow.operators.keyed import latest_per_key, semi_join
from wardflow.plans.integration import bookings
from wardflow.plans.integration.errors import log_failures
from wardflow.plans.integration.matching import document_holders
from wardflow.plans.scheduling.appointments import (
    BOOKED_MINUTES,
    LOCATION_DAY_KEY,
    IS_ACTIVE,
    normalize_to_location_day,
    compute_shift_minutes,
)
from wardflow.sources.extract import stream_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse
from wardflow.streaming.lookups import current_lookup
from wardflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    StreamTrigger,
    run_stream,
)

# The appointment count per location and day only increases, so the row with the highest count is the latest.
PLACE_OCCUPANCY = Table(
    "place_occupancy",
    """nr_seq_local bigint, dt_agenda date, qt_agendamentos bigint, qt_min_ocupados bigint, qt_min_turno bigint,
    qt_min_vagos bigint""",
    key=tuple(LOCATION_DAY_KEY),
    merge=lambda df: latest_per_key(df, LOCATION_DAY_KEY, ["qt_agendamentos"]),
)


def stream_integrate_appointments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the streams of staged bookings and cancellations into the appointment table, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        new_bookings = batch.rows.filter("nr_sequencia is not null")
        documents = new_bookings.select(
            explode(array(*build_document_keys())).alias("document")
        )
        validated = materialize(
            bookings.validate_bookings(
                new_bookings, semi_join(get_holders(), documents, ["document"])
            )
        )
        cancellations = batch.rows.filter("nr_seq_cancelamento is not null")
        invalid_bookings = validated.filter("ds_fase is not null")
        warehouse.together(
            lambda: bookings.upsert_appointments(
                warehouse, validated, cancellations, batch.label
            ),
            lambda: log_failures(
                warehouse, invalid_bookings, "stream_integrate_appointments", batch.time
            ),
        )

    booking_stream = stream_table(
        spark, data_dir, "tbl_agendamento_consulta", pace.files_per_batch
    )
    cancellation_stream = stream_table(
        spark, data_dir, "tbl_cancel_consulta", pace.files_per_batch
    )
    staged_events = booking_stream.select(*bookings.BOOKING_COLUMNS).unionByName(
        cancellation_stream.selectExpr(*bookings.CANCELLATION_COLUMNS),
        allowMissingColumns=True,
    )
    with current_lookup(spark, data_dir, "pessoa", document_holders) as get_holders:
        run_stream(staged_events, warehouse, "appointments", process_batch, pace)
    return bookings.read_booked_appointments(warehouse)


def stream_place_occupancy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Update booked and vacant minutes per location and day as appointments arrive, and return the occupancy table.

    The streaming aggregation state is two numbers per location and day, regardless of appointment volume. A day's
    capacity is refreshed from the current shifts whenever it receives a new appointment.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def process_batch(batch: MicroBatch) -> None:
        # Consume the whole micro-batch, even on a replay that writes nothing, or Spark will not commit its state.
        updated_totals = materialize(batch.rows)
        occupancy = updated_totals.join(
            semi_join(get_capacity(), updated_totals, LOCATION_DAY_KEY),
            LOCATION_DAY_KEY,
            "left",
        ).fillna({"qt_min_turno": 0})
        vacant_minutes = expr("greatest(qt_min_turno - qt_min_ocupados, 0)")
        warehouse.upsert(
            PLACE_OCCUPANCY,
            occupancy.withColumn("qt_min_vagos", vacant_minutes),
            batch.label,
        )

    daily_totals = (
        normalize_to_location_day(
            stream_table(
                spark, data_dir, "agenda_cliente", pace.files_per_batch
            ).filter(IS_ACTIVE)
        )
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            expr("count(*) as qt_agendamentos"),
            expr(f"sum({BOOKED_MINUTES}) as qt_min_ocupados"),
        )
    )
    with current_lookup(
        spark, data_dir, "agenda_turno", _compute_daily_capacity
    ) as get_capacity:
        run_stream(
            daily_totals,
            warehouse,
            "place-occupancy",
            process_batch,
            pace,
            output_mode="update",
        )
    return warehouse.read(PLACE_OCCUPANCY)


def _compute_daily_capacity(shifts: DataFrame) -> DataFrame:
    return (
        compute_shift_minutes(shifts)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(F.sum("qt_min_turno").alias("qt_min_turno"))
    )
