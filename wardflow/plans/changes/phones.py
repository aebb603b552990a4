"""Clean changed phone numbers and load them into the contact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.identifiers import normalize_phone
from wardflow.functions.times import instant
from wardflow.operators.keyed import latest_per_key
from wardflow.plans.changes.feed import filter_changes
from wardflow.sources.extract import read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

CONTACTS = Table(
    "contacts",
    "cd_pessoa string, nr_alteracao bigint, nr_ddd string, nr_telefone string",
    key=("cd_pessoa",),
    merge=lambda df: latest_per_key(df, ["cd_pessoa"], ["nr_alteracao"]),
)
CONTACT_HISTORY = Table(
    "contact_history",
    f"{CONTACTS.schema}, dt_alteracao timestamp_ntz",
    key=("nr_alteracao",),
)
PHONE_ERRORS = Table(
    "phone_errors",
    "nr_alteracao bigint, cd_pessoa string, nr_celular string, ds_erro string, dt_log timestamp_ntz",
    key=("nr_alteracao",),
)


def clean_phones(feed: DataFrame) -> DataFrame:
    """Return patient inserts and updates with the raw phone, plus area code and local number (null if malformed)."""
    changes = filter_changes(feed, "PESSOA", "INSERT", "UPDATE").select(
        "nr_alteracao", "dt_alteracao", "ie_operacao", "cd_pessoa", "depois.nr_celular"
    )
    return changes.withColumn("number", normalize_phone("nr_celular")).selectExpr(
        *changes.columns,
        "left(number, 2) as nr_ddd",
        "substring(number, 3) as nr_telefone",
    )


def validate_new_phones(feed: DataFrame, patients: DataFrame) -> DataFrame:
    """Return distinct changes that set a new number, with `ds_erro` for unknown patients or malformed numbers."""
    phone_changes = feed.filter(
        "depois.nr_celular != '' and not depois.nr_celular <=> antes.nr_celular"
    )
    error_sql = """case when cd_pessoa is null or (ie_operacao = 'UPDATE' and registered is null) then 'PESSOA'
                    when nr_ddd is null then 'FORMATO' end"""
    return (
        clean_phones(phone_changes)
        .distinct()
        .join(
            patients.selectExpr("cd_pessoa", "true as registered"), "cd_pessoa", "left"
        )
        .withColumn("ds_erro", expr(error_sql))
        .withColumns(
            {
                name: expr(f"if(ds_erro is null, {name}, null)")
                for name in ("nr_ddd", "nr_telefone")
            }
        )
        .drop("registered")
    )


def log_phone_errors(
    warehouse: Warehouse, invalid_changes: DataFrame, now: datetime
) -> None:
    """Log invalid changes with their raw phone number. Expects deduplicated rows."""
    warehouse.append_new(
        PHONE_ERRORS, invalid_changes.withColumn("dt_log", instant(now))
    )


def clean_and_load_phones(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load changed phone numbers into the contact and contact history tables, and log validation failures."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated = materialize(
        validate_new_phones(*read_tables(spark, data_dir, "log_alteracao", "pessoa"))
    )
    accepted = validated.filter("ds_erro is null")
    warehouse.together(
        lambda: warehouse.upsert(CONTACTS, accepted),
        lambda: warehouse.append_new(CONTACT_HISTORY, accepted),
        lambda: log_phone_errors(
            warehouse, validated.filter("ds_erro is not null"), now
        ),
    )
    return validated.select(
        "nr_alteracao", "cd_pessoa", "nr_ddd", "nr_telefone", "ds_erro"
    )
