"""Enrol patients who are booked by the external scheduler but missing from the hospital's register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    min_by,
    trim,
)

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.identifiers import (
    build_document_keys,
    clean_health_card,
    clean_tax_number,
)
from wardflow.functions.text import null_if_empty
from wardflow.functions.times import parse_date
from wardflow.operators.graph import connected_components
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import add_row_number
from wardflow.plans.identity.register import IS_NOT_DELETED, PatientRegister
from wardflow.plans.integration.errors import log_failures
from wardflow.plans.integration.matching import document_holders
from wardflow.plans.integration.staging import upsert_bookings
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# Issued patient numbers. Later runs identify an enrolled person by `nr_sequencia`, their first staged row.
ENROLMENTS = Table(
    "enrolments",
    """cd_pessoa string, nr_sequencia bigint, qt_registros bigint, nm_pessoa string, dt_nascimento timestamp_ntz,
    nr_cns bigint, cpf string""",
    key=("cd_pessoa",),
)
_DETAIL_COLUMNS = ("nm_pessoa", "dt_nascimento", "nr_cns", "cpf")
_HAS_ID_DOCUMENT = "nr_cns is not null or cpf is not null"


def assign_person_ids(bookings: DataFrame) -> DataFrame:
    """Clean each staged row's patient details and assign it a `person` ID.

    Rows linked transitively by an ID document or the scheduler's patient number get the same ID. Connected components
    are computed over the distinct identifiers, which avoids a pairwise join of the rows that share one.
    """
    prefixed_ids = zip("CTS", (*build_document_keys(), col("cd_cliente")), strict=True)
    identifiers = array_compact(
        array(
            *(
                concat(lit(prefix), value.cast("string"))
                for prefix, value in prefixed_ids
            )
        )
    )
    cleaned = materialize(
        bookings.select(
            "nr_sequencia",
            null_if_empty(trim("nm_cliente")).alias("nm_pessoa"),
            parse_date("dt_nasc").cast("timestamp_ntz").alias("dt_nascimento"),
            clean_health_card("nr_cns").alias("nr_cns"),
            clean_tax_number("cpf").alias("cpf"),
            identifiers.alias("identifiers"),
        )
    )
    components = connected_components(
        cleaned.selectExpr("get(identifiers, 0) as a", "explode(identifiers) as b")
    )
    linked = lookup_join(
        cleaned.withColumn("node", get("identifiers", 0)), components, "node"
    )
    return linked.selectExpr(
        "coalesce(component, node, 'R' || nr_sequencia) as person",
        "nr_sequencia",
        *_DETAIL_COLUMNS,
    )


def aggregate_persons(person_rows: DataFrame) -> DataFrame:
    """Return each person's first sequence number, row count, and latest non-null value of each detail column."""
    latest_exprs = (
        f"max_by({name}, if({name} is null, null, nr_sequencia)) as {name}"
        for name in _DETAIL_COLUMNS
    )
    summary_exprs = "min(nr_sequencia) as nr_sequencia", "count(*) as qt_registros"
    return person_rows.groupBy("person").agg(
        *map(expr, (*summary_exprs, *latest_exprs))
    )


def build_new_enrolments(
    persons: DataFrame, person_rows: DataFrame, patients: DataFrame, enrolled: DataFrame
) -> DataFrame:
    """Assign patient numbers to persons who have an ID document and are not yet registered or enrolled.

    Numbering continues from the highest existing patient number.
    """
    documents = (
        person_rows.select(
            "person", explode(array(*build_document_keys())).alias("document")
        )
        .dropna()
        .distinct()
    )
    registered = documents.join(
        document_holders(patients.filter(IS_NOT_DELETED)), "document", "left_semi"
    ).select("person")
    existing_persons = registered.union(
        _map_persons_to_patient_numbers(person_rows, enrolled).select("person")
    ).distinct()
    numeric_codes = patients.filter(col("cd_pessoa").rlike(r"\A[0-9]{1,18}\z")).select(
        "cd_pessoa"
    )
    max_number = (
        numeric_codes.union(enrolled.select("cd_pessoa"))
        .agg(expr("nvl(max(bigint(cd_pessoa)), 0)"))
        .scalar()
    )
    new_persons = materialize(
        persons.filter(_HAS_ID_DOCUMENT).join(existing_persons, "person", "left_anti")
    )
    ranked = add_row_number(new_persons, [], ["nr_sequencia"], "place")
    return ranked.withColumn("cd_pessoa", (max_number + col("place")).cast("string"))


def enrol_referred_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Register each new patient in the staged bookings once, write their number back, and return all enrolments.

    Patient numbers are persisted first and the other writes derive from them, so an interrupted or repeated run never
    renumbers a patient. Later bookings for an enrolled patient get the same number. Bookings for a person with no ID
    document are logged as failures.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    register = PatientRegister(warehouse, data_dir)
    bookings = read_table(spark, data_dir, "tbl_agendamento_consulta")
    person_rows = materialize(assign_person_ids(bookings))
    persons = materialize(aggregate_persons(person_rows))
    warehouse.extend(
        ENROLMENTS,
        lambda: build_new_enrolments(
            persons, person_rows, register.patients(), warehouse.read(ENROLMENTS)
        ),
    )
    enrolled = warehouse.read(ENROLMENTS)

    def find_unregistered_patients(patients: DataFrame) -> DataFrame:
        return enrolled.withColumn("ie_encaminhado", lit("S")).join(
            patients, "cd_pessoa", "left_anti"
        )

    patient_numbers = lookup_join(
        person_rows,
        _map_persons_to_patient_numbers(person_rows, enrolled),
        "person",
        "inner",
    ).select("nr_sequencia", "cd_pessoa")
    rows_without_documents = lookup_join(
        person_rows, persons.filter(f"not ({_HAS_ID_DOCUMENT})"), "person", "left_semi"
    )
    failed = bookings.join(
        rows_without_documents, "nr_sequencia", "left_semi"
    ).withColumn("ds_fase", lit("DOCUMENTO"))
    warehouse.together(
        lambda: register.update(find_unregistered_patients),
        lambda: upsert_bookings(
            warehouse,
            bookings,
            lambda staged: _assign_patient_numbers(staged, patient_numbers),
        ),
        lambda: log_failures(warehouse, failed, "enrol_referred_patients", now),
    )
    return enrolled


def _map_persons_to_patient_numbers(
    person_rows: DataFrame, enrolled: DataFrame
) -> DataFrame:
    """Map each enrolled person to their `cd_pessoa`. If later rows link two enrolments, use the one staged first."""
    first_rows = person_rows.select("person", "nr_sequencia").join(
        enrolled, "nr_sequencia"
    )
    return first_rows.groupBy("person").agg(
        min_by("cd_pessoa", "nr_sequencia").alias("cd_pessoa")
    )


def _assign_patient_numbers(staged: DataFrame, patient_numbers: DataFrame) -> DataFrame:
    """Assign patient numbers to unmatched staged rows, and return the updated rows plus any not yet stored."""
    updates = {
        "cd_pessoa_sis": "cd_pessoa",
        "ds_criterio": "'CADASTRO'",
        "qt_candidatos": "1",
    }
    return (
        staged.join(patient_numbers, "nr_sequencia", "left")
        .withColumn(
            "is_due", expr("cd_pessoa is not null and nvl(qt_candidatos, 0) = 0")
        )
        .filter("is_due or nr_versao is null")
        .withColumns(
            {
                name: expr(f"if(is_due, {value}, {name})")
                for name, value in updates.items()
            }
        )
    )
