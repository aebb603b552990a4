"""Clean and merge the patient details from staged bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, trim

from wardflow.functions.identifiers import (
    extract_digits_of_length,
    clean_health_card,
    clean_tax_number,
)
from wardflow.functions.text import null_if_empty
from wardflow.functions.times import parse_date
from wardflow.sources.extract import read_table
from wardflow.sources.warehouse import Table, Warehouse

DETAIL_TYPES = {
    "nm_cliente": "string",
    "dt_nasc": "date",
    "nr_cns": "bigint",
    "cpf": "string",
    "nr_cep": "string",
    "nr_celular": "string",
    "nr_telefone": "string",
}
_DETAIL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DETAIL_TYPES.items()
)
_LINEAGE_SCHEMA = ", ".join(f"seq_{name} bigint" for name in DETAIL_TYPES)


def merge_details(rows: DataFrame) -> DataFrame:
    """Return the latest non-null value of each detail column per patient.

    `seq_<detail>` is the sequence number of the staged row that supplied the value, or null if there is no value.
    """
    return rows.groupBy("cd_cliente").agg(
        *(expr(f"max_by({name}, seq_{name}) as {name}") for name in DETAIL_TYPES),
        *(expr(f"max(seq_{name}) as seq_{name}") for name in DETAIL_TYPES),
        expr("sum(qt_registros) as qt_registros"),
    )


CLEANED_DETAILS = Table(
    "cleaned_patient_details",
    f"nr_sequencia bigint, nr_carga int, cd_cliente bigint, {_DETAIL_SCHEMA}",
    key=("nr_sequencia",),
)
OUTSIDE_PATIENTS = Table(
    "outside_patients",
    f"cd_cliente bigint, {_DETAIL_SCHEMA}, {_LINEAGE_SCHEMA}, qt_registros bigint",
    key=("cd_cliente",),
    merge=merge_details,
)


def clean_patient_details(bookings: DataFrame) -> DataFrame:
    """Clean the patient details in each staged row, replacing invalid values with null."""

    def clean_phone(column: str) -> Column:
        return concat(
            extract_digits_of_length(f"{column}_ddd", 2, 2),
            extract_digits_of_length(column, 8, 9),
        )

    return bookings.filter("cd_cliente is not null").select(
        "nr_sequencia",
        "cd_cliente",
        null_if_empty(trim("nm_cliente")).alias("nm_cliente"),
        parse_date("dt_nasc").alias("dt_nasc"),
        clean_health_card("nr_cns").alias("nr_cns"),
        clean_tax_number("cpf").alias("cpf"),
        extract_digits_of_length("nr_cep", 8, 8).alias("nr_cep"),
        clean_phone("tel_celular").alias("nr_celular"),
        clean_phone("tel_res").alias("nr_telefone"),
    )


def integrate_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid details of each external patient. An invalid value never overwrites a valid one.

    New staged rows are cleaned and stored as a numbered batch, then each batch is merged using its number as the label.
    Each row is therefore counted exactly once, regardless of how rows are split across runs or where a run fails.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    batch_id = len(warehouse.labels(CLEANED_DETAILS)) + 1
    new_bookings = warehouse.unseen(
        CLEANED_DETAILS, read_table(spark, data_dir, "tbl_agendamento_consulta")
    )
    warehouse.append(
        CLEANED_DETAILS,
        clean_patient_details(new_bookings).withColumn("nr_carga", lit(batch_id)),
        label=str(batch_id),
    )

    lineage_exprs = (
        f"if({name} is null, null, nr_sequencia) as seq_{name}" for name in DETAIL_TYPES
    )
    cleaned = warehouse.read(CLEANED_DETAILS).selectExpr(
        "*", *lineage_exprs, "1 as qt_registros"
    )
    for pending_batch_id in range(
        len(warehouse.labels(OUTSIDE_PATIENTS)) + 1, batch_id + 1
    ):
        warehouse.upsert(
            OUTSIDE_PATIENTS,
            cleaned.filter(col("nr_carga") == pending_batch_id),
            label=str(pending_batch_id),
        )
    return warehouse.read(OUTSIDE_PATIENTS).select(
        "cd_cliente", *DETAIL_TYPES, "qt_registros"
    )
