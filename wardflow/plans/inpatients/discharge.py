"""Current inpatients, discharge blockers and delays, and length-of-stay prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, datediff, expr, isnotnull, lit, log

from wardflow.defaults import EXTRACT_DATE, TRAINING_CUTOFF
from wardflow.functions.text import render_template, yes_no_flag, null_if_empty
from wardflow.functions.times import truncate_to_day, seconds_between
from wardflow.operators.learning import (
    category_tokens,
    predict_value,
    scale_days_between,
)
from wardflow.plans.inpatients.stays import (
    HAS_PENDING_REQUEST,
    IS_INPATIENT,
    WARD_ENTRIES,
)
from wardflow.sources.extract import read_table, read_tables


def get_current_stays(records: DataFrame, today: date) -> DataFrame:
    """Return undischarged stays with their wards, day counts, and flags for ordered and blocked discharges."""
    stays = records.filter(f"{IS_INPATIENT} and dt_alta is null").withColumn(
        "wards", expr(f"{WARD_ENTRIES}.ward")
    )
    return stays.withColumns(
        {
            "ds_prim_setor": expr("try_element_at(wards, 1)"),
            "ds_setor_atual": expr("try_element_at(wards, -1)"),
            "days_in": datediff(lit(today), truncate_to_day("dt_entrada")),
            "days_left": datediff(truncate_to_day("dt_prev_alta"), lit(today)),
            "ordered": isnotnull("dt_pedido_alta"),
            "blocked": expr(HAS_PENDING_REQUEST),
        }
    )


def build_discharge_view(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Format the output of `get_current_stays` for the wards, adding the chart number, name and birth date."""
    return stays.join(patients, "cd_pessoa", "left").select(
        null_if_empty(render_template("{nr_prontuario}{nr_pront_dv}")).alias(
            "nr_registro"
        ),
        expr("nm_pessoa as nm_cliente"),
        expr("dt_nascimento as dt_nasc"),
        "nr_ficha",
        "ds_cid",
        "ds_prim_setor",
        "ds_setor_atual",
        "ds_clinica",
        expr("bigint(days_in) as qt_dias_inter"),
        expr("string(days_left) as qt_dias_prev_alta"),
        yes_no_flag("ordered").alias("ie_pedido_alta_med"),
        yes_no_flag("blocked").alias("ie_entrave_alta"),
        "ds_espec_med",
    )


def count_blockers_by_ward(stays: DataFrame) -> DataFrame:
    """Aggregate the output of `get_current_stays` by clinic and current ward."""
    return stays.groupBy("ds_clinica", "ds_setor_atual").agg(
        expr("count(*) as qt_internados"),
        expr("count_if(blocked) as qt_entraves"),
        expr("count_if(ordered) as qt_pedidos_alta"),
        expr("count_if(blocked and ordered) as qt_altas_travadas"),
        expr("count_if(days_left < 0) as qt_atrasados"),
        expr("avg(days_in) as qt_media_dias"),
    )


def aggregate_delays_by_cause(records: DataFrame) -> DataFrame:
    """Aggregate the hours from discharge order to discharge for completed stays, by clinic and cause.

    The cause, `tp_item`, is the type of the last request to complete among those pending in that interval. Requests
    that never completed rank last. The cause is null if no request was pending.
    """
    pending_requests = """filter(solicitacoes, r -> r.tp_item is not null and r.dt_solicitacao <= dt_alta
                                               and (r.dt_conclusao is null or r.dt_conclusao > dt_pedido_alta))"""
    cause = f"array_max(transform({pending_requests}, r -> struct(r.dt_conclusao is null, r.dt_conclusao, r.tp_item)))"
    hours = seconds_between("dt_pedido_alta", "dt_alta").cast("double") / 3600
    return (
        records.filter(f"{IS_INPATIENT} and dt_alta >= dt_pedido_alta")
        .groupBy("ds_clinica", expr(f"{cause}.tp_item as tp_item"))
        .agg(
            expr("count(*) as qt_altas"),
            F.sum(hours).alias("qt_horas"),
            avg(hours).alias("qt_media_horas"),
        )
    )


def predict_length_of_stay(
    records: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the length in days of each stay starting on or after the cutoff, using features known at admission.

    The model is trained on the log of the length, so diagnosis, clinic and age have multiplicative effects, a few
    very long stays do not dominate, and the prediction is a typical stay rather than a mean.
    """
    stays = (
        records.filter(f"{IS_INPATIENT} and dt_entrada is not null")
        .join(patients.select("cd_pessoa", "dt_nascimento"), "cd_pessoa", "left")
        .select(
            "nr_ficha",
            "dt_entrada",
            "dt_alta",
            category_tokens(
                diagnosis="ds_cid", clinic="ds_clinica", specialty="ds_espec_med"
            ),
            scale_days_between("dt_nascimento", "dt_entrada", longest=100 * 365).alias(
                "age"
            ),
        )
    )
    completed = stays.filter(
        expr("dt_alta > dt_entrada") & (truncate_to_day("dt_alta") < cutoff)
    )
    training = completed.withColumn(
        "label", log(seconds_between("dt_entrada", "dt_alta").cast("double") / 86400)
    )
    predictions = predict_value(
        training,
        stays.filter(truncate_to_day("dt_entrada") >= cutoff),
        "log_days",
        ["age"],
    )
    return predictions.selectExpr("nr_ficha", "exp(log_days) as qt_dias_previstos")


def inpatient_discharge_view(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Return one row per current inpatient with discharge blockers, also registered as a temp view of the same name."""
    records, patients = read_tables(spark, data_dir, "atendimento", "pessoa")
    view = build_discharge_view(get_current_stays(records, today), patients)
    view.createOrReplaceTempView("inpatient_discharge_view")
    return view


def discharge_blockers_dashboard(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Count inpatients whose discharge is ordered, blocked or overdue, by clinic and ward."""
    return count_blockers_by_ward(
        get_current_stays(read_table(spark, data_dir, "atendimento"), today)
    )


def discharge_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bed hours lost after discharge orders, by clinic and request type."""
    return aggregate_delays_by_cause(read_table(spark, data_dir, "atendimento"))


def length_of_stay_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each inpatient's length of stay in days at admission, for discharge planning."""
    return predict_length_of_stay(
        *read_tables(spark, data_dir, "atendimento", "pessoa"), cutoff
    )
