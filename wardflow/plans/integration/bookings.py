"""Load staged bookings and cancellations into the hospital's appointment table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.times import combine_date_and_time, parse_date
from wardflow.operators.keyed import lookup_join
from wardflow.plans.integration.errors import INTEGRATION_ERRORS, log_failures
from wardflow.plans.integration.matching import document_holders, add_patient_code
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

SLOT_KEY = "id_age_consulta_hor"

# Columns that the load reads from staged bookings and cancellations.
_PATIENT_COLUMNS = ("nr_cns", "cpf", "cd_cliente", "nm_cliente", "dt_nasc")
BOOKING_COLUMNS = (
    "nr_sequencia",
    SLOT_KEY,
    "dt_agenda",
    "hr_ini",
    "hr_fim",
    *_PATIENT_COLUMNS,
)
CANCELLATION_COLUMNS = (SLOT_KEY, "nr_sequencia as nr_seq_cancelamento", "id_motivo")


def merge_slots(rows: DataFrame) -> DataFrame:
    """Return the latest booking and the latest cancellation for each slot, selected independently."""
    return (
        rows.groupBy(SLOT_KEY)
        .agg(
            expr("max(struct(nr_sequencia, cd_pessoa, dt_inicio, dt_fim)) as booking"),
            expr("max(struct(nr_seq_cancelamento, id_motivo)) as cancellation"),
        )
        .select(SLOT_KEY, "booking.*", "cancellation.*")
    )


# If a cancellation arrives before its booking, the slot is stored with null booking columns until the booking loads.
APPOINTMENTS = Table(
    "outside_appointments",
    f"""{SLOT_KEY} bigint, nr_sequencia bigint, cd_pessoa string, dt_inicio timestamp_ntz, dt_fim timestamp_ntz,
    nr_seq_cancelamento bigint, id_motivo int""",
    key=(SLOT_KEY,),
    merge=merge_slots,
)


def validate_bookings(bookings: DataFrame, holders: DataFrame) -> DataFrame:
    """Add each booking's start, end, patient and `ds_fase`: the first failed validation check, or null if valid."""
    failure_phase = f"""case when {SLOT_KEY} is null then 'CHAVE'
                     when day is null then 'DATA'
                     when (dt_fim > dt_inicio) is not true then 'HORA'
                     when cd_pessoa is null then 'CLIENTE' end"""
    return (
        add_patient_code(bookings.select(*BOOKING_COLUMNS), holders)
        .withColumn("day", parse_date("dt_agenda"))
        .withColumns(
            {
                "dt_inicio": combine_date_and_time("day", "hr_ini"),
                "dt_fim": combine_date_and_time("day", "hr_fim"),
            }
        )
        .selectExpr(
            "* except (day, hr_fim, nr_cns, cpf)", f"{failure_phase} as ds_fase"
        )
    )


def upsert_appointments(
    warehouse: Warehouse,
    validated: DataFrame,
    cancellations: DataFrame,
    label: str = "",
) -> None:
    """Upsert valid bookings and cancellations by slot. `cancellations` must be projected to `CANCELLATION_COLUMNS`."""
    changes = validated.filter("ds_fase is null").unionByName(
        cancellations, allowMissingColumns=True
    )
    warehouse.upsert(APPOINTMENTS, changes.filter(f"{SLOT_KEY} is not null"), label)


def read_booked_appointments(warehouse: Warehouse) -> DataFrame:
    """Read the stored slots that have a booking and add their status."""
    booked = warehouse.read(APPOINTMENTS).filter("nr_sequencia is not null")
    status = "if(nr_seq_cancelamento is null, 'N', 'C') as ie_status_agenda"
    return booked.selectExpr(
        SLOT_KEY,
        "nr_sequencia",
        "cd_pessoa",
        "dt_inicio",
        "dt_fim",
        status,
        "id_motivo",
    )


def integrate_appointments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load staged bookings and cancellations into the appointment table, log failures, and return the booked slots."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = read_tables(
        spark, data_dir, "tbl_agendamento_consulta", "tbl_cancel_consulta", "pessoa"
    )
    bookings, cancellations, patients = tables
    validated = materialize(validate_bookings(bookings, document_holders(patients)))
    booked_slots = validated.filter("ds_fase is null").select(SLOT_KEY).distinct()
    unmatched = lookup_join(
        cancellations, booked_slots, SLOT_KEY, "left_anti"
    ).selectExpr(
        "nr_sequencia",
        SLOT_KEY,
        "cd_cliente",
        f"if({SLOT_KEY} is null, 'SEM_CHAVE', 'DESCONHECIDO') as ds_fase",
    )
    failed = validated.filter("ds_fase is not null").unionByName(
        unmatched, allowMissingColumns=True
    )
    warehouse.together(
        lambda: upsert_appointments(
            warehouse, validated, cancellations.selectExpr(*CANCELLATION_COLUMNS)
        ),
        lambda: log_failures(warehouse, failed, "integrate_appointments", now),
    )
    return read_booked_appointments(warehouse)


def integration_error_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Log each invalid staged booking with its failure phase, and return the logged booking errors."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings, patients = read_tables(
        spark, data_dir, "tbl_agendamento_consulta", "pessoa"
    )
    failed = validate_bookings(bookings, document_holders(patients)).filter(
        "ds_fase is not null"
    )
    log_failures(warehouse, failed, "integration_error_log", now)
    booking_errors = warehouse.read(INTEGRATION_ERRORS).filter(
        "tp_registro = 'AGENDAMENTO'"
    )
    return booking_errors.drop("tp_registro", "nm_rotina", "dt_log")
