"""Assign the hospital's internal appointment numbers to external slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import add_row_number
from wardflow.plans.integration.bookings import SLOT_KEY
from wardflow.plans.integration.staging import STORED_BOOKINGS, upsert_bookings
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse


def with_numbers(
    new_rows: DataFrame, already_numbered: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Add the appointment number, `nr_seq_agend_sis`, to newly staged rows.

    Existing slots keep their numbers. New slots are numbered consecutively in arrival order, starting after the
    highest number used by any appointment or slot.
    """
    existing_slots = (
        already_numbered.select(SLOT_KEY, "nr_seq_agend_sis").dropna().distinct()
    )
    used_numbers = appointments.select("nr_sequencia").union(
        already_numbered.select("nr_seq_agend_sis")
    )
    max_number = used_numbers.agg(expr("coalesce(max(nr_sequencia), 0)")).scalar()
    incoming_slots = (
        new_rows.filter(f"{SLOT_KEY} is not null")
        .groupBy(SLOT_KEY)
        .agg(F.min("nr_sequencia").alias("arrival"))
    )
    ranked = add_row_number(
        materialize(incoming_slots.join(existing_slots, SLOT_KEY, "left_anti")),
        [],
        ["arrival"],
        "place",
    )
    slot_numbers = existing_slots.union(
        ranked.select(SLOT_KEY, max_number + col("place"))
    )
    return lookup_join(new_rows.drop("nr_seq_agend_sis"), slot_numbers, SLOT_KEY)


def assign_appointment_numbers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign a number to each newly staged slot and write it to all of the slot's rows. Slots are never renumbered."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings, appointments = read_tables(
        spark, data_dir, "tbl_agendamento_consulta", "agenda_cliente"
    )

    def number_new_rows(staged: DataFrame) -> DataFrame:
        numbered = with_numbers(
            staged.filter("ie_numerado is null"),
            staged.filter("ie_numerado = 'S'"),
            appointments,
        )
        return numbered.withColumn("ie_numerado", lit("S"))

    upsert_bookings(warehouse, bookings, number_new_rows)
    return warehouse.read(STORED_BOOKINGS).select(
        "nr_sequencia", SLOT_KEY, "nr_seq_agend_sis"
    )
