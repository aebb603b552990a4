"""Data quality metrics for the chat log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, isnull, when

from wardflow.functions.json import is_json_string
from wardflow.plans.chat.documents import document_hash, read_fields
from wardflow.sources.extract import read_table


def compute_daily_profile(log: DataFrame) -> DataFrame:
    """Compute the row count, retry count and maximum document length per day and document type.

    The retry count is a day's row count minus the documents first seen that day. Grouping sets aggregate by day and
    by document hash in one pass, so duplicates are never shuffled together as individual rows.
    """
    document_type = (
        when(expr("coalesce(ds_json, '') = ''"), "VAZIO")
        .when(isnull("document"), "INVALIDO")
        .when(is_json_string("document.to"), "ENVIO")
        .when(isnotnull("message"), "MENSAGEM")
        .when(expr("get(content.statuses, 0) is not null"), "RECIBO")
        .otherwise("OUTRO")
    )
    documents = read_fields(
        log,
        "nr_sequencia",
        day=expr("date(dt_registro)"),
        tp_documento=document_type,
        digest=document_hash(),
        length=expr("coalesce(length(ds_json), 0)"),
    )
    grouped = documents.groupingSets(
        [("tp_documento", "day"), ("tp_documento", "digest")],
        "tp_documento",
        "day",
        "digest",
    )
    group_stats = grouped.agg(
        expr("grouping(day) = 0 as is_day"),
        expr("min_by(day, nr_sequencia) as dt_registro"),
        expr("count(*) as n"),
        expr("max(length) as length"),
    )
    return group_stats.groupBy("dt_registro", "tp_documento").agg(
        expr("sum(if(is_day, n, 0)) as qt_linhas"),
        expr("if(tp_documento = 'VAZIO', 0, sum(if(is_day, n, -1))) as qt_repetidas"),
        expr("max(if(is_day, length, 0)) as qt_max_caracteres"),
    )


def message_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the chat log by day to detect malformed or duplicate documents from the gateway."""
    return compute_daily_profile(read_table(spark, data_dir, "tbl_whatsapp_log"))
