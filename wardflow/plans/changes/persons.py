"""Apply patient changes from the change feed to the stored patient register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import yes_no_flag
from wardflow.operators.keyed import latest_per_key
from wardflow.plans.changes.feed import filter_changes
from wardflow.plans.changes.guards import (
    quarantine_invalid_values,
    check_allowed_values,
)
from wardflow.plans.identity.register import IS_NOT_DELETED, PatientRegister
from wardflow.sources.extract import read_tables
from wardflow.sources.warehouse import Warehouse

_CHANGED_COLUMNS = ("nr_alteracao", "ie_sexo", "nr_celular", "ie_excluido")


def merge_changes(patients: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the rows to upsert, applying each patient's latest accepted change if it is newer than the stored one.

    Deleted patients are kept as tombstones so that a late-arriving older change cannot restore them.
    """
    deleted_flag = yes_no_flag("ie_operacao = 'DELETE'").alias("ie_excluido")
    changes = accepted.select(
        "cd_pessoa", "nr_alteracao", "depois.ie_sexo", "depois.nr_celular", deleted_flag
    )
    latest_changes = latest_per_key(changes, ["cd_pessoa"], ["nr_alteracao"])
    joined = patients.join(
        latest_changes.select("cd_pessoa", struct(*_CHANGED_COLUMNS).alias("new")),
        "cd_pessoa",
        "right",
    )
    to_upsert = joined.filter("nr_alteracao is null or new.nr_alteracao > nr_alteracao")
    return to_upsert.withColumns(
        {name: col(f"new.{name}") for name in _CHANGED_COLUMNS}
    ).drop("new")


def apply_person_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Merge valid inserts and updates, plus all deletes, into the register and return the non-deleted patients."""
    warehouse = Warehouse(spark, warehouse_dir)
    register = PatientRegister(warehouse, data_dir)
    feed, lookups = read_tables(spark, data_dir, "log_alteracao", "cadastro")
    validated = check_allowed_values(
        filter_changes(feed, "PESSOA").filter("cd_pessoa is not null"), lookups
    )
    accepted = validated.filter("ie_operacao = 'DELETE' or ds_permitidos is null")
    upserts = validated.filter("ie_operacao != 'DELETE'")
    warehouse.together(
        lambda: register.update(lambda patients: merge_changes(patients, accepted)),
        lambda: quarantine_invalid_values(
            warehouse, upserts, "apply_person_changes", now
        ),
    )
    active_patients = register.patients().filter(IS_NOT_DELETED)
    return active_patients.select(
        "cd_pessoa", "nm_pessoa", "ie_sexo", "nr_celular", "nr_alteracao"
    )
