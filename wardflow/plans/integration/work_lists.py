"""Resolve users' tax number lookups against the patient register. Each user's latest result is their work list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardflow.functions.identifiers import clean_tax_number
from wardflow.operators.keyed import lookup_join
from wardflow.plans.integration.lookups import get_latest_lookups
from wardflow.sources.extract import read_tables
from wardflow.sources.partitioned import PartitionedTable
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

WORK_LISTS = Table(
    "work_lists",
    """nm_usuario string, nr_sequencia bigint, ds_resultado string, cd_pessoa string, nm_pessoa string,
    dt_nascimento timestamp_ntz, nr_prontuario bigint""",
    key=("nm_usuario", "cd_pessoa"),
)


def resolve_lookups(lookups: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per lookup and patient matching its `cpf`. An unmatched lookup gets one row with the reason."""
    cleaned_lookups = lookups.select(
        "nm_usuario", "nr_sequencia", clean_tax_number("cpf").alias("cpf")
    )
    outcome_expr = """case when cpf is null then 'CPF_INVALIDO'
                      when cd_pessoa is null then 'NAO_ENCONTRADO'
                      else 'ENCONTRADO' end"""
    joined = lookup_join(
        cleaned_lookups, patients.withColumn("cpf", clean_tax_number("cpf")), "cpf"
    )
    return joined.withColumn("ds_resultado", expr(outcome_expr))


def read_work_list(warehouse: Warehouse, login: str) -> DataFrame:
    """Read one user's work list, scanning only their partition."""
    user_key = warehouse.spark.range(1, numPartitions=1).select(
        lit(login).alias("nm_usuario")
    )
    return (
        PartitionedTable(warehouse, WORK_LISTS)
        .read(user_key)
        .filter(col("nm_usuario") == login)
    )


def locate_patients_by_tax_number(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    login: str | None = None,
    cpf: str | None = None,
) -> DataFrame:
    """Resolve each user's latest staged lookup, skipping those already resolved, and return all work lists.

    With `login`, look up `cpf` for that user only and return only their work list. The result reuses the sequence
    number of their latest lookup, so it remains current until they make another.
    """
    if login == "" or (login is None and cpf is not None):
        raise ValueError("A lookup needs the login of the user who asks")
    warehouse = Warehouse(spark, warehouse_dir)
    work_lists = PartitionedTable(warehouse, WORK_LISTS)
    bookings, patients = read_tables(
        spark, data_dir, "tbl_agendamento_consulta", "pessoa"
    )
    if login:
        work_lists.refresh(
            lambda: resolve_lookups(
                _build_manual_lookup(
                    bookings, read_work_list(warehouse, login), login, cpf
                ),
                patients,
            )
        )
        return read_work_list(warehouse, login)
    latest_lookups = materialize(get_latest_lookups(bookings))
    work_lists.refresh(
        lambda: resolve_lookups(
            _find_pending_lookups(latest_lookups, work_lists.read(latest_lookups)),
            patients,
        )
    )
    return work_lists.read()


def _find_pending_lookups(
    latest_lookups: DataFrame, work_lists: DataFrame
) -> DataFrame:
    last_resolved = work_lists.groupBy("nm_usuario").agg(
        F.max("nr_sequencia").alias("answered")
    )
    return latest_lookups.join(last_resolved, "nm_usuario", "left").filter(
        "answered is null or answered < nr_sequencia"
    )


def _build_manual_lookup(
    bookings: DataFrame, work_list: DataFrame, login: str, cpf: str | None
) -> DataFrame:
    staged_sequences = bookings.filter(col("nm_usuario_solicitante") == login).select(
        "nr_sequencia"
    )
    max_sequence = staged_sequences.union(work_list.select("nr_sequencia")).agg(
        F.max("nr_sequencia").alias("nr_sequencia")
    )
    return max_sequence.withColumns(
        {"nm_usuario": lit(login), "cpf": lit(cpf).cast("string")}
    )
