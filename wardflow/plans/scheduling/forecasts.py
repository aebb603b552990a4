"""No-show and demand forecasts. Models train only on outcomes before a cutoff date to avoid data leakage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, datediff, explode, expr, lit, sequence

from wardflow.defaults import TRAINING_CUTOFF
from wardflow.functions.times import truncate_to_day
from wardflow.operators.keyed import lookup_join
from wardflow.operators.learning import (
    category_tokens,
    predict_probability,
    scale_days_between,
)
from wardflow.plans.scheduling.appointments import IS_ATTENDED, IS_ACTIVE
from wardflow.sources.extract import read_table, read_tables
from wardflow.sources.scratch import materialize

# Pseudocounts that smooth each patient's attendance history so that a single no-show does not dominate it.
PRIOR_MISSES, PRIOR_VISITS = 1, 4


def predict_no_show_probabilities(
    appointments: DataFrame, patients: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the no-show probability of each active appointment on or after the cutoff.

    Features are the appointment's type, weekday and lead time, and the patient's age and attendance history. Each
    training example's own label is excluded from that history (leave-one-out) to prevent target leakage.
    """
    active = appointments.filter(f"{IS_ACTIVE} and dt_agenda is not null")
    training_df = active.filter(truncate_to_day("dt_agenda") < cutoff).withColumn(
        "label", expr(f"not {IS_ATTENDED}")
    )
    scoring_df = active.filter(truncate_to_day("dt_agenda") >= cutoff).withColumn(
        "label", expr("boolean(null)")
    )
    profiles = (
        training_df.select("cd_pessoa", "label")
        .unionByName(
            patients.select("cd_pessoa", "dt_nascimento"), allowMissingColumns=True
        )
        .groupBy("cd_pessoa")
        .agg(
            expr("count_if(label) misses"),
            expr("count_if(not label) visits"),
            expr("max(dt_nascimento) born"),
        )
    )
    profiles = materialize(profiles)

    def build_features(df: DataFrame) -> DataFrame:
        no_shows = "misses - int(label <=> true)"
        visits = "visits - int(label <=> false)"
        return lookup_join(df, profiles, "cd_pessoa").select(
            "nr_sequencia",
            "label",
            category_tokens(kind="tp_agenda", weekday="weekday(date(dt_agenda))"),
            scale_days_between("dt_agendamento", "dt_agenda", longest=60).alias(
                "lead_time"
            ),
            scale_days_between("born", "dt_agenda", longest=100 * 365).alias("age"),
            expr(
                f"log1p(({no_shows}) / {PRIOR_MISSES}) - log1p(({visits}) / {PRIOR_VISITS}) as record"
            ),
        )

    predictions = predict_probability(
        build_features(training_df),
        build_features(scoring_df),
        "pr_falta",
        ["lead_time", "age", "record"],
    )
    return predictions.select("nr_sequencia", "pr_falta")


def forecast_demand(appointments: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Forecast each sector's booked minutes for `days` days from the cutoff, using its historical median per weekday.

    Each sector has its own weekly seasonality, and the median is robust to outliers such as holidays and day-long
    durations entered by mistake. A day without bookings counts as 0 if the hospital had any bookings that week.
    """
    daily_minutes = materialize(
        appointments.filter(
            f"{IS_ACTIVE} and cd_setor is not null and nr_minuto_duracao > 0"
        )
        .filter(truncate_to_day("dt_agenda") < cutoff)
        .groupBy(
            "cd_setor",
            datediff(truncate_to_day("dt_agenda"), lit(cutoff)).alias("offset"),
        )
        .agg(expr("sum(nr_minuto_duracao) as minutes"))
    )
    history_stats = daily_minutes.agg(
        expr("struct(count(distinct floor(offset / 7)) as weeks, min(offset) as start)")
    ).scalar()
    # The array is sorted in descending order, so out-of-bounds indices represent days with zero bookings.
    median = "(zeroifnull(get(ranked, int((past_days - 1) / 2))) + zeroifnull(get(ranked, int(past_days / 2)))) / 2"
    # The collect_list is bounded: each sector has at most one element per day of history.
    return (
        daily_minutes.groupBy("cd_setor")
        .agg(
            expr("collect_list(struct(pmod(offset, 7) as weekday, minutes)) as booked")
        )
        .withColumn("history", history_stats)
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .selectExpr(
            "cd_setor",
            "ahead",
            "history.weeks - int(ahead % 7 < pmod(history.start, 7)) as past_days",
            "sort_array(filter(booked, day -> day.weekday = ahead % 7).minutes, false) as ranked",
        )
        .select(
            "cd_setor",
            date_add(lit(cutoff), "ahead").alias("dt_agenda"),
            expr(f"{median} qt_min_previstos"),
        )
    )


def no_show_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each appointment's no-show risk from past attendance, to target reminders and plan overbooking."""
    return predict_no_show_probabilities(
        *read_tables(spark, data_dir, "agenda_cliente", "pessoa"), cutoff
    )


def sector_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast each sector's booked minutes per day for shift planning."""
    return forecast_demand(read_table(spark, data_dir, "agenda_cliente"), cutoff, days)
