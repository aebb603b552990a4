"""Build human-readable message histories by phone number."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, isnull, when

from wardflow.functions.identifiers import normalize_phone
from wardflow.functions.json import get_json_scalar
from wardflow.functions.times import parse_epoch_seconds
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import add_row_number
from wardflow.plans.chat.documents import (
    IS_CONFIRMATION_REQUEST,
    IS_RECEIVED,
    IS_SENT,
    content_sql,
    read_fields,
)
from wardflow.sources.extract import read_table, read_tables
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# The hospital's phone number and the placeholders shown in the history for its outbound messages.
HOSPITAL_PHONE = "551112341234"
CONFIRMATION_TEXT = "Confirmação do atendimento"
AUTOMATIC_TEXT = "Resposta automática"

DEFAULT_PHONE = "5500900000001"

_ENTRY_SCHEMA = "nr_sequencia bigint, nr_telefone string, dt_msg timestamp_ntz, ds_mensagem string, dt_registro timestamp_ntz"
PHONE_HISTORY = Table("phone_history", _ENTRY_SCHEMA, key=("nr_sequencia",))
ALL_HISTORIES = Table(
    "all_phone_histories", f"{_ENTRY_SCHEMA}, nr_ordem bigint", key=("nr_sequencia",)
)


def extract_history_entries(
    log: DataFrame,
    hospital_phone: str = HOSPITAL_PHONE,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the sender, text, timestamp and any `extra_columns` for each non-empty document. Supports streaming.

    Message text is read from unwrapped documents and button payloads from wrapped ones, since that is how the
    gateway delivers each. The sender's timestamp takes precedence over the log timestamp.
    """
    unwrapped_content = content_sql("document.entry")
    wrapped_content = content_sql("document.body.entry")
    text_message = f"get({unwrapped_content}.messages, 0)"
    button_message = f"get({wrapped_content}.messages, 0)"
    message_body = coalesce(
        get_json_scalar(f"{text_message}.text.body"),
        get_json_scalar(f"{button_message}.button.payload"),
    )
    sender = coalesce(
        *(
            get_json_scalar(f"get({content}.contacts, 0).wa_id")
            for content in (unwrapped_content, wrapped_content)
        )
    )
    return read_fields(
        log.filter("ds_json != ''"),
        *extra_columns,
        "nr_sequencia",
        "dt_registro",
        nr_telefone=when(expr(IS_SENT), hospital_phone).otherwise(sender),
        dt_msg=coalesce(
            parse_epoch_seconds(get_json_scalar(f"{text_message}.timestamp")),
            "dt_registro",
        ),
        ds_mensagem=when(
            expr(f"{IS_RECEIVED} and nr_seq_whatsapp is null"), message_body
        )
        .when(expr(IS_CONFIRMATION_REQUEST), CONFIRMATION_TEXT)
        .otherwise(AUTOMATIC_TEXT),
    )


def count_patient_mentions(patients: DataFrame, log: DataFrame) -> DataFrame:
    """For each patient with a mobile number, return the count and first and last timestamp of log rows containing it.

    To avoid searching every document for every number, all 11-digit substrings are extracted from each document and
    equi-joined to the mobile numbers.
    """
    substrings_sql = (
        "transform(sequence(1, length(run) - 10), i -> bigint(substring(run, i, 11)))"
    )
    numbers_sql = f"flatten(transform(array_distinct(regexp_extract_all(ds_json, '[0-9]{{11,}}', 0)), run -> {substrings_sql}))"
    mentions = (
        log.selectExpr(
            "dt_registro", f"explode(array_distinct({numbers_sql})) as number"
        )
        .groupBy("number")
        .agg(
            expr("count(*) as mentions"),
            expr("min(dt_registro) as dt_primeira"),
            expr("max(dt_registro) as dt_ultima"),
        )
    )
    mobile_numbers = patients.select(
        "cd_pessoa", normalize_phone("nr_celular").alias("nr_telefone")
    )
    mobile_numbers = mobile_numbers.filter("length(nr_telefone) = 11").withColumn(
        "number", expr("bigint(nr_telefone)")
    )
    return lookup_join(mobile_numbers, mentions, "number").selectExpr(
        "cd_pessoa",
        "nr_telefone",
        "coalesce(mentions, 0) as qt_mensagens",
        "dt_primeira",
        "dt_ultima",
    )


def message_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    phone: str = DEFAULT_PHONE,
    hospital_phone: str = HOSPITAL_PHONE,
) -> DataFrame:
    """Rebuild the history table from all documents containing `phone` and return it in log order."""
    if not re.fullmatch("[0-9]+", phone):
        raise ValueError(f"A phone number is digits only, not {phone!r}")
    warehouse = Warehouse(spark, warehouse_dir)
    log = read_table(spark, data_dir, "tbl_whatsapp_log").filter(
        col("ds_json").contains(phone)
    )
    warehouse.replace(PHONE_HISTORY, extract_history_entries(log, hospital_phone))
    report = warehouse.read(PHONE_HISTORY).orderBy(
        asc_nulls_last("dt_registro"), "nr_sequencia"
    )
    return report.drop("dt_registro")


def message_history_all_phones(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hospital_phone: str = HOSPITAL_PHONE,
) -> DataFrame:
    """Rebuild the history of all phones in one run, numbering each phone's messages in log order."""
    warehouse = Warehouse(spark, warehouse_dir)
    entries = materialize(
        extract_history_entries(
            read_table(spark, data_dir, "tbl_whatsapp_log"), hospital_phone
        )
    )
    entries = entries.withColumn("undated", isnull("dt_registro"))
    sort_columns = ["undated", "dt_registro", "nr_sequencia"]
    warehouse.replace(
        ALL_HISTORIES,
        add_row_number(entries, ["nr_telefone"], sort_columns, "nr_ordem"),
    )
    return warehouse.read(ALL_HISTORIES).select(
        "nr_sequencia", "nr_telefone", "nr_ordem", "dt_msg", "ds_mensagem"
    )


def message_search_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the substring search used by `message_history` for all patients' mobile numbers at once."""
    return count_patient_mentions(
        *read_tables(spark, data_dir, "pessoa", "tbl_whatsapp_log")
    )
