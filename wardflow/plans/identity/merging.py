"""Merge each person's duplicate registrations into a single record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit

from wardflow.operators.keyed import lookup_join
from wardflow.plans.identity.duplicates import cluster_duplicates
from wardflow.sources.extract import read_tables
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

MERGED_PATIENTS = Table(
    "merged_patients",
    f"{SCHEMAS['pessoa']}, ds_situacao string, qt_cadastros bigint",
    key=("cd_pessoa",),
)
REPLACED_PATIENTS = Table(
    "replaced_patients", "cd_pessoa string, cd_pessoa_mestre string", key=("cd_pessoa",)
)
PATIENTS_TO_REVIEW = Table(
    "patients_to_review",
    f"cd_pessoa_mestre string, {SCHEMAS['pessoa']}",
    key=("cd_pessoa",),
)
MERGED_APPOINTMENTS = Table(
    "merged_appointments", SCHEMAS["agenda_cliente"], key=("nr_sequencia",)
)
MERGED_RECORDS = Table(
    "merged_service_records", SCHEMAS["atendimento"], key=("nr_ficha",)
)

# Maps each check digit column to the number it validates. Both must come from the same registration.
_CHECK_DIGIT_COLUMNS = {"nr_pront_dv": "nr_prontuario", "nr_cliente_dv": "nr_cliente"}


def classify_clusters(patients: DataFrame) -> DataFrame:
    """Add each registration's master code (`cd_pessoa_mestre`) and status (`ds_situacao`): unique, merged or conflict.

    A cluster with multiple master identities is a conflict, since its registrations may belong to different people.
    """
    duplicates = materialize(
        cluster_duplicates(patients).filter("qt_cadastros > 1").drop("qt_cadastros")
    )
    by_cluster = duplicates.join(
        patients.filter("identificador_dw != 0"), "cd_pessoa"
    ).groupBy("cd_pessoa_mestre")
    conflicts = by_cluster.agg(
        expr("min(identificador_dw) < max(identificador_dw) as conflict")
    ).filter("conflict")
    flagged = lookup_join(duplicates, conflicts, "cd_pessoa_mestre")
    status_expr = "case when cd_pessoa_mestre is null then 'UNICO' when conflict then 'CONFLITO' else 'UNIFICADO' end"
    return (
        patients.join(flagged, "cd_pessoa", "left")
        .withColumn("ds_situacao", expr(status_expr))
        .drop("conflict")
    )


def merged_register(classified: DataFrame) -> DataFrame:
    """Return one row per surviving patient. Merged rows take each column's first valid value, in patient code order."""
    column_types = dict(classified.drop("cd_pessoa", "cd_pessoa_mestre").dtypes)

    def first_valid_value(col_name: str) -> Column:
        reference_col = _CHECK_DIGIT_COLUMNS.get(col_name, col_name)
        predicate = {"string": "!= ''", "bigint": "!= 0"}.get(
            column_types[reference_col], "is not null"
        )
        return expr(
            f"min_by({col_name}, if({reference_col} {predicate}, cd_pessoa, null)) as {col_name}"
        )

    merged = (
        classified.filter("ds_situacao = 'UNIFICADO'")
        .groupBy("cd_pessoa_mestre")
        .agg(*map(first_valid_value, column_types), count("*").alias("qt_cadastros"))
        .withColumnRenamed("cd_pessoa_mestre", "cd_pessoa")
    )
    unchanged = classified.filter("ds_situacao != 'UNIFICADO'").drop("cd_pessoa_mestre")
    return merged.unionByName(unchanged.withColumn("qt_cadastros", lit(1)))


def remap_patient_codes(df: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace the patient codes of merged duplicates with their master codes."""
    return lookup_join(df, replacements, "cd_pessoa").withColumn(
        "cd_pessoa", coalesce("cd_pessoa_mestre", "cd_pessoa")
    )


def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge duplicate registrations, remap their appointments and service records, and return the surviving patients.

    Clusters with conflicting identities are left unmerged and written to a review table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    patients, appointments, records = read_tables(
        spark, data_dir, "pessoa", "agenda_cliente", "atendimento"
    )
    classified = materialize(classify_clusters(patients))
    replacements = REPLACED_PATIENTS.conform(
        classified.filter("ds_situacao = 'UNIFICADO' and cd_pessoa > cd_pessoa_mestre")
    )
    warehouse.together(
        lambda: warehouse.replace(MERGED_PATIENTS, merged_register(classified)),
        lambda: warehouse.replace(REPLACED_PATIENTS, replacements),
        lambda: warehouse.replace(
            PATIENTS_TO_REVIEW, classified.filter("ds_situacao = 'CONFLITO'")
        ),
        lambda: warehouse.replace(
            MERGED_APPOINTMENTS, remap_patient_codes(appointments, replacements)
        ),
        lambda: warehouse.replace(
            MERGED_RECORDS, remap_patient_codes(records, replacements)
        ),
    )
    detail_cols = [
        "nm_pessoa",
        "dt_nascimento",
        "dt_obito",
        "nr_celular",
        "identificador_dw",
    ]
    result = warehouse.read(MERGED_PATIENTS).select(
        "cd_pessoa", "ds_situacao", *detail_cols, "qt_cadastros"
    )
    for table, count_col in (
        (MERGED_APPOINTMENTS, "qt_agendamentos"),
        (MERGED_RECORDS, "qt_fichas"),
    ):
        counts = (
            warehouse.read(table).groupBy("cd_pessoa").agg(count("*").alias(count_col))
        )
        result = result.join(counts, "cd_pessoa", "left").fillna(0, count_col)
    return result
