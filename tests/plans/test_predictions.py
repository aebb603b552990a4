"""Test that the models beat a naive baseline on held-out data, score every row, and have no target leakage."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    connect_duckdb,
    append_to_extract,
    make_received_message,
    collect_sorted_rows,
    sample_extract_path,
    make_sent_message,
)
from wardflow.defaults import TRAINING_CUTOFF
from wardflow.plans.chat.confirmations import reply_cancellation_intent
from wardflow.plans.inpatients.discharge import (
    length_of_stay_forecast,
    predict_length_of_stay,
)
from wardflow.plans.scheduling.forecasts import (
    forecast_demand,
    predict_no_show_probabilities,
    no_show_risk,
    sector_demand_forecast,
)
from wardflow.sources.extract import read_tables

NOT_CANCELLED_FILTER = "ie_status_agenda is distinct from 'C'"


def query_predictions(spark, job, scale: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query over a sample extract, with the job's output for that extract registered as `predicted`."""
    connection = connect_duckdb(sample_extract_path(scale))
    connection.register("predicted", job(spark, sample_extract_path(scale)).toArrow())
    return connection.sql(sql).df()


def roc_auc(df: pd.DataFrame) -> float:
    positives = df.outcome.sum()
    negatives = (~df.outcome).sum()
    return (df.score.rank()[df.outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def nullify_columns(df, condition: str, *columns: str):
    """Set the given columns to null in rows that match the condition."""
    return df.withColumns(
        {name: expr(f"if({condition}, null, {name})") for name in columns}
    )


def test_no_show_risk_meets_auc_threshold_and_is_calibrated_on_holdout(spark):
    sql = """select nr_ficha is null as outcome, pr_falta as score
        from predicted join agenda_cliente using (nr_sequencia) where dt_agenda < '2025-04-01'"""
    holdout_df = query_predictions(spark, no_show_risk, "sf0.01", sql)
    assert roc_auc(holdout_df) >= 0.65
    assert holdout_df.score.mean() == pytest.approx(holdout_df.outcome.mean(), abs=0.05)


def test_no_show_risk_scores_all_edge_case_rows_without_target_leakage(
    spark, awkward_extract
):
    appointments_df, patients_df = read_tables(
        spark, awkward_extract, "agenda_cliente", "pessoa"
    )
    scoring_df = appointments_df.where(
        f"dt_agenda >= '2025-03-01' and {NOT_CANCELLED_FILTER}"
    )
    risks = dict(collect_sorted_rows(no_show_risk(spark, awkward_extract)))
    assert [(appointment_id,) for appointment_id in risks] == collect_sorted_rows(
        scoring_df, "nr_sequencia"
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
    outcome_columns = "nr_ficha", "dt_chegadas", "ie_status_agenda"
    masked_df = nullify_columns(
        appointments_df,
        f"dt_agenda >= '2025-03-01' and {NOT_CANCELLED_FILTER}",
        *outcome_columns,
    )
    masked_risks_df = predict_no_show_probabilities(
        masked_df, patients_df.drop("dt_obito"), TRAINING_CUTOFF
    )
    assert dict(collect_sorted_rows(masked_risks_df)) == pytest.approx(risks)


def test_length_of_stay_beats_median_baseline(spark):
    sql = """with stays as (select *, epoch(dt_alta - dt_entrada) / 86400 as days from atendimento
                            where ie_tipo = 'I' and dt_alta > dt_entrada)
        select abs(days - qt_dias_previstos) as model,
               abs(days - (select median(days) from stays where dt_alta < '2025-03-01')) as guess
        from stays join predicted using (nr_ficha)"""
    mean_abs_errors = query_predictions(
        spark, length_of_stay_forecast, "sf0.01", sql
    ).mean()
    assert mean_abs_errors.model <= 0.9 * mean_abs_errors.guess


def test_length_of_stay_scores_all_edge_case_stays_using_only_admission_features(
    spark, awkward_extract
):
    encounters_df, patients_df = read_tables(
        spark, awkward_extract, "atendimento", "pessoa"
    )
    predicted_days = dict(
        collect_sorted_rows(length_of_stay_forecast(spark, awkward_extract))
    )
    scoring_df = encounters_df.where("ie_tipo = 'I' and dt_entrada >= '2025-03-01'")
    assert [(stay_id,) for stay_id in predicted_days] == collect_sorted_rows(
        scoring_df, "nr_ficha"
    )
    assert all(0 < days < math.inf for days in predicted_days.values())
    masked_df = nullify_columns(encounters_df, "dt_entrada >= '2025-03-01'", "dt_alta")
    masked_df = masked_df.drop(
        "dt_prev_alta", "dt_pedido_alta", "movimentos", "solicitacoes"
    )
    assert dict(
        collect_sorted_rows(
            predict_length_of_stay(
                masked_df, patients_df.drop("dt_obito"), TRAINING_CUTOFF
            )
        )
    ) == pytest.approx(predicted_days)


def test_sector_demand_beats_daily_mean_baseline(spark):
    sql = f"""with demand as (
            select cd_setor, dt_agenda::date as dt_agenda, sum(nr_minuto_duracao) as minutes
            from agenda_cliente where nr_minuto_duracao > 0 and {NOT_CANCELLED_FILTER} group by all
        ), means as (select cd_setor, sum(minutes) / 59 as mean from demand where dt_agenda < '2025-03-01' group by all)
        select abs(coalesce(minutes, 0) - qt_min_previstos) as model, abs(coalesce(minutes, 0) - mean) as guess
        from predicted join means using (cd_setor) left join demand using (cd_setor, dt_agenda)"""
    total_abs_errors = query_predictions(
        spark, sector_demand_forecast, "sf0.01", sql
    ).sum()
    assert total_abs_errors.model <= 0.6 * total_abs_errors.guess


def test_sector_demand_forecasts_four_weeks_for_edge_case_sectors_using_only_pre_cutoff_data(
    spark, awkward_extract
):
    (appointments_df,) = read_tables(spark, awkward_extract, "agenda_cliente")
    training_df = appointments_df.where("dt_agenda < '2025-03-01'")
    sectors_df = (
        training_df.where(f"nr_minuto_duracao > 0 and {NOT_CANCELLED_FILTER}")
        .select("cd_setor")
        .dropna()
        .distinct()
    )
    forecast = collect_sorted_rows(sector_demand_forecast(spark, awkward_extract))
    days = [TRAINING_CUTOFF.replace(day=day) for day in range(1, 29)]
    assert [row[:2] for row in forecast] == [
        (sector, day) for (sector,) in collect_sorted_rows(sectors_df) for day in days
    ]
    assert all(0 <= minutes < math.inf for _, _, minutes in forecast)
    assert (
        collect_sorted_rows(forecast_demand(training_df, TRAINING_CUTOFF, 28))
        == forecast
    )


def test_cancellation_intent_meets_auc_threshold(spark):
    sql = """with log as (select *, if(json_valid(ds_json), ds_json, null)::json as doc from tbl_whatsapp_log)
        select bool_or(ie_status_agenda is not distinct from 'C') as outcome, any_value(pr_cancelamento) as score
        from predicted join log reply using (nr_sequencia)
        join log request on (request.doc ->> 'id')
            = (coalesce(reply.doc -> 'body', reply.doc) ->> '$.entry[0].changes[0].value.messages[0].context.id')
        join agenda_cliente a on a.nr_seq_whatsapp = request.nr_seq_whatsapp
        group by predicted.nr_sequencia"""
    replies_df = query_predictions(spark, reply_cancellation_intent, "sf0.1", sql)
    assert len(replies_df) >= 500
    assert roc_auc(replies_df) >= 0.85


def test_cancellation_intent_depends_only_on_tokens_and_scores_unlabelled_replies(
    spark, extract
):
    def make_reply(message_id: int, day: str, request_id: int, text: str) -> tuple:
        return make_received_message(
            message_id, day, text={"body": text}, context={"id": f"out.{request_id}"}
        )

    # Synthetic replies: the appointment for request 1 was cancelled; the one for request 2 was not.
    messages = [
        make_sent_message(1, "2025-02-01", request=1),
        make_sent_message(2, "2025-02-01", request=2),
    ]
    messages += [
        make_reply(3, "2025-02-02", 1, "não vou poder"),
        make_reply(4, "2025-02-02", 2, "não vou faltar"),
    ]
    unlabelled_texts = ["NÃO VOU PODER", "não vou poder", "não vou faltar", "?!"]
    messages += [
        make_reply(message_id, "2025-03-01", 99, text)
        for message_id, text in enumerate(unlabelled_texts, start=10)
    ]
    appointments = [
        {"nr_sequencia": n, "nr_seq_whatsapp": n, "ie_status_agenda": s}
        for n, s in [(1, "C"), (2, "E")]
    ]
    scores_df = reply_cancellation_intent(
        spark,
        append_to_extract(
            extract, tbl_whatsapp_log=messages, agenda_cliente=appointments
        ),
    )
    uppercase_score, cancel_score, confirm_score, no_tokens_score = (
        score for _, score in collect_sorted_rows(scores_df)
    )
    assert 0 < confirm_score < no_tokens_score < cancel_score == uppercase_score < 1
