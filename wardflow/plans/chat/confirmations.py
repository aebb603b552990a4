"""Delivery status and patient replies for appointment confirmation requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardflow.defaults import TRAINING_CUTOFF
from wardflow.functions.json import get_json_string
from wardflow.functions.text import yes_no_flag
from wardflow.functions.times import truncate_to_day
from wardflow.operators.keyed import lookup_join
from wardflow.operators.learning import predict_probability
from wardflow.plans.chat.documents import (
    IS_CONFIRMATION_REQUEST,
    IS_RECEIVED,
    read_fields,
    words,
)
from wardflow.plans.scheduling.appointments import IS_CANCELLED
from wardflow.sources.extract import read_table, read_tables


def extract_confirmation_requests(log: DataFrame) -> DataFrame:
    """Return logged confirmation requests with the message ID that replies reference and the recipient's phone."""
    fields = {
        "id_mensagem": get_json_string("document.id"),
        "nr_telefone": get_json_string("document.to"),
    }
    requests = read_fields(
        log.filter(IS_CONFIRMATION_REQUEST),
        "nr_sequencia",
        "dt_registro",
        "nr_seq_whatsapp",
        **fields,
    )
    return requests.filter("id_mensagem is not null")


def extract_replies(log: DataFrame, **paths: str) -> DataFrame:
    """Return received messages that reference a message ID and have a string at each of the JSON `paths`."""
    paths = {"id_mensagem": "context.id"} | paths
    fields = {name: get_json_string(f"message.{path}") for name, path in paths.items()}
    return read_fields(
        log.filter(IS_RECEIVED), "nr_sequencia", "dt_registro", **fields
    ).dropna(subset=list(fields))


def compute_confirmation_outcomes(appointments: DataFrame, log: DataFrame) -> DataFrame:
    """Return the send time, latest button reply and status mismatch flag for each appointment with a request."""
    latest_button_replies = (
        extract_replies(log, button="button.payload")
        .groupBy("id_mensagem")
        .agg(expr("max(struct(nr_sequencia, button)) as reply"))
    )
    request_outcomes = (
        lookup_join(
            extract_confirmation_requests(log), latest_button_replies, "id_mensagem"
        )
        .groupBy("nr_seq_whatsapp")
        .agg(
            expr("min(dt_registro) as dt_envio"),
            expr("max(reply).button as ds_resposta"),
        )
    )
    mismatch_flag = yes_no_flag(
        f"if({IS_CANCELLED}, ds_resposta = 'CONFIRMAR', ds_resposta in ('CANCELAR', 'REMARCAR'))"
    )
    return lookup_join(
        appointments.filter("nr_seq_whatsapp is not null"),
        request_outcomes,
        "nr_seq_whatsapp",
    ).select(
        "nr_sequencia",
        "nr_seq_whatsapp",
        "dt_envio",
        "ds_resposta",
        mismatch_flag.alias("ie_divergente"),
    )


def compute_delivery_funnel(log: DataFrame) -> DataFrame:
    """Count requests by send date and delivery stage. Resent requests are counted once."""
    receipts = read_fields(
        log.filter(f"{IS_RECEIVED} and nr_seq_whatsapp is not null"),
        "nr_seq_whatsapp",
        status=get_json_string("get(content.statuses, 0).status"),
    )
    request_statuses = (
        log.filter(IS_CONFIRMATION_REQUEST)
        .selectExpr("nr_seq_whatsapp", "true as sent", "date(dt_registro) as dt_envio")
        .unionByName(receipts, allowMissingColumns=True)
        .groupBy("nr_seq_whatsapp")
        .agg(
            expr("any(sent) as sent"),
            expr("min(dt_envio) as dt_envio"),
            expr("any(status <=> 'delivered' or status <=> 'read') as delivered"),
            expr("any(status = 'read') as read"),
            expr("any(status = 'failed') as failed"),
        )
    )
    return (
        request_statuses.filter("sent")
        .groupBy("dt_envio")
        .agg(
            expr("count(*) as qt_enviadas"),
            expr("count_if(delivered) as qt_entregues"),
            expr("count_if(read) as qt_lidas"),
            expr("count_if(failed and not delivered) as qt_falhas"),
        )
    )


def predict_cancellation_intent(
    log: DataFrame, appointments: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the cancellation probability of each text reply on or after `cutoff` from its unigrams and bigrams.

    Earlier replies form the training set. A reply is labeled positive if any appointment of its request was cancelled.
    """
    bigrams_sql = "zip_with(array_prepend(words, '^'), words, (first, second) -> concat_ws(' ', first, second))"

    def tokenize_replies(log_subset: DataFrame) -> DataFrame:
        text_replies = extract_replies(log_subset, text="text.body").withColumn(
            "words", words("text")
        )
        return text_replies.selectExpr(
            "nr_sequencia", "id_mensagem", f"concat(words, {bigrams_sql}) as tokens"
        )

    request_labels = appointments.groupBy("nr_seq_whatsapp").agg(
        expr(f"any({IS_CANCELLED}) as label")
    )
    labels = lookup_join(
        extract_confirmation_requests(log), request_labels, "nr_seq_whatsapp", "inner"
    )
    labels = labels.groupBy("id_mensagem").agg(expr("any(label) as label"))
    training_df = lookup_join(
        tokenize_replies(log.filter(truncate_to_day("dt_registro") < cutoff)),
        labels,
        "id_mensagem",
        "inner",
    )
    scoring_df = tokenize_replies(log.filter(truncate_to_day("dt_registro") >= cutoff))
    return predict_probability(training_df, scoring_df, "pr_cancelamento").select(
        "nr_sequencia", "pr_cancelamento"
    )


def confirmation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patients' button replies to their appointments and flag replies that contradict the appointment status."""
    return compute_confirmation_outcomes(
        *read_tables(spark, data_dir, "agenda_cliente", "tbl_whatsapp_log")
    )


def message_delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, delivered, read and failed confirmation requests per day."""
    return compute_delivery_funnel(read_table(spark, data_dir, "tbl_whatsapp_log"))


def reply_cancellation_intent(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict cancellation intent from patients' text replies to confirmation requests."""
    return predict_cancellation_intent(
        *read_tables(spark, data_dir, "tbl_whatsapp_log", "agenda_cliente"), cutoff
    )
