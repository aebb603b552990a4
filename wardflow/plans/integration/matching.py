"""Match staged bookings to registered patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, isnull, when

from wardflow.functions.identifiers import build_document_keys, normalize_name
from wardflow.functions.times import truncate_to_day, parse_date
from wardflow.operators.fuzzy import fuzzy_join
from wardflow.operators.keyed import lookup_join
from wardflow.plans.integration.staging import STORED_BOOKINGS, upsert_bookings
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse


def document_holders(patients: DataFrame) -> DataFrame:
    """Return the lowest patient code (`holder`) and the patient count (`holders`) for each ID document.

    Health cards and tax numbers share the `document` key column.
    """
    documents = patients.select(
        "cd_pessoa", explode(array(*build_document_keys())).alias("document")
    ).dropna()
    return documents.groupBy("document").agg(
        F.min("cd_pessoa").alias("holder"), count("*").alias("holders")
    )


def match_patients(bookings: DataFrame, holders: DataFrame) -> DataFrame:
    """Add `cd_pessoa`, `ds_criterio` and `qt_candidatos`, matching on health card and falling back to tax number."""
    card_key, tax_key = build_document_keys()
    rows = lookup_join(
        bookings.withColumn("card", card_key),
        holders.toDF("card", "by_card", "card_holders"),
        "card",
    )
    rows = rows.select(
        *bookings.columns,
        "by_card",
        "card_holders",
        when(isnull("by_card"), tax_key).alias("tax"),
    )
    return lookup_join(
        rows, holders.toDF("tax", "by_tax", "tax_holders"), "tax"
    ).selectExpr(
        *bookings.columns,
        "coalesce(by_card, by_tax) as cd_pessoa",
        "case when by_card is not null then 'CNS' when by_tax is not null then 'CPF' end as ds_criterio",
        "coalesce(card_holders, tax_holders, 0) as qt_candidatos",
    )


def add_patient_code(bookings: DataFrame, holders: DataFrame) -> DataFrame:
    """Add only the `cd_pessoa` column from `match_patients`."""
    return match_patients(bookings, holders).drop("ds_criterio", "qt_candidatos")


def suggest_patients(
    bookings: DataFrame, patients: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest a patient for each booking with no document match, by exact birth date and fuzzy name match.

    Both sides are deduplicated on birth date and name first, so resent bookings and patients with the same name are
    compared only once.
    """
    bookings = bookings.select("nr_sequencia", "nr_cns", "cpf", "dt_nasc", "nm_cliente")
    unmatched = materialize(
        add_patient_code(bookings, document_holders(patients))
        .filter("cd_pessoa is null")
        .select(
            "nr_sequencia",
            parse_date("dt_nasc").alias("born"),
            normalize_name("nm_cliente").alias("probe"),
        )
    )
    candidates = (
        patients.groupBy(
            truncate_to_day("dt_nascimento").alias("born"),
            normalize_name("nm_pessoa").alias("known"),
        )
        .agg(expr("min(cd_pessoa) as cd_pessoa"), expr("count(*) as patients"))
        .dropna()
    )
    suggestions = (
        fuzzy_join(
            unmatched.select("born", "probe").dropna().distinct(),
            candidates,
            ["born"],
            max_distance,
        )
        .groupBy("born", "probe")
        .agg(
            expr("min(struct(distance, cd_pessoa)) as best"),
            expr("sum(patients) as patients"),
        )
    )
    return lookup_join(unmatched, suggestions, ["born", "probe"]).selectExpr(
        "nr_sequencia",
        "best.cd_pessoa",
        "best.distance as qt_distancia",
        "coalesce(patients, 0) as qt_candidatos",
    )


def match_patients_by_name(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest a registered patient, by birth date and name, for each staged booking with no document match."""
    return suggest_patients(
        *read_tables(spark, data_dir, "tbl_agendamento_consulta", "pessoa"),
        max_distance,
    )


def write_back_matched_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each booking's matched patient back to staging and return all bookings with their match results.

    Existing matches are preserved. Unmatched bookings are retried on every run against the current register.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bookings, patients = read_tables(
        spark, data_dir, "tbl_agendamento_consulta", "pessoa"
    )
    match_columns = ["cd_pessoa_sis", "ds_criterio", "qt_candidatos"]

    def match_pending_bookings(staged: DataFrame) -> DataFrame:
        unmatched = staged.filter("nvl(qt_candidatos, 0) = 0").withColumn(
            "is_new", isnull("qt_candidatos")
        )
        matched = match_patients(
            unmatched.drop(*match_columns), document_holders(patients)
        )
        return matched.filter("is_new or qt_candidatos > 0").withColumnRenamed(
            "cd_pessoa", "cd_pessoa_sis"
        )

    upsert_bookings(warehouse, bookings, match_pending_bookings)
    return warehouse.read(STORED_BOOKINGS).select(
        "nr_sequencia", "id_age_consulta_hor", "cd_cliente", *match_columns
    )
