"""Schedule occupancy and free intervals for each location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardflow.defaults import EXTRACT_DATE
from wardflow.functions.times import truncate_to_month, whole_minutes_between
from wardflow.operators.keyed import lookup_join
from wardflow.operators.temporal import subtract_periods
from wardflow.plans.scheduling.appointments import (
    IS_ATTENDED,
    BOOKED_MINUTES,
    IS_CANCELLED,
    LOCATION_DAY_KEY,
    INTERVAL_COLUMNS,
    IS_ACTIVE,
    get_busy_intervals,
    normalize_to_location_day,
    compute_shift_minutes,
)
from wardflow.sources.extract import read_tables


def aggregate_minutes_by_status(
    appointments: DataFrame, shifts: DataFrame, today: date
) -> DataFrame:
    """Sum minutes by location, day and status. Capacity not used by uncancelled bookings is reported as vacant."""
    bookings = normalize_to_location_day(appointments).selectExpr(
        *LOCATION_DAY_KEY,
        f"if({IS_CANCELLED}, {BOOKED_MINUTES}, null) as cancelled",
        f"if({IS_ACTIVE} and {IS_ATTENDED}, {BOOKED_MINUTES}, null) as attended",
        f"if({IS_ACTIVE} and not {IS_ATTENDED}, {BOOKED_MINUTES}, null) as unattended",
    )
    daily_totals = (
        bookings.unionByName(compute_shift_minutes(shifts), allowMissingColumns=True)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cancelled", "attended", "unattended", "qt_min_turno")
            )
        )
        .withColumn("is_past", col("dt_agenda") < today)
        .withColumn(
            "vacant",
            expr("qt_min_turno - coalesce(attended, 0) - coalesce(unattended, 0)"),
        )
    )
    status_minutes = daily_totals.selectExpr(
        *LOCATION_DAY_KEY,
        """stack(4, 'Cancelado', cancelled,
                    'Atendido', attended,
                    if(is_past, 'Não compareceu', 'Agendado'), unattended,
                    'Horário vago', if(vacant > 0, vacant, null)) as (ds_status_agendamento, nr_minuto_duracao)""",
    )
    location_names = shifts.groupBy("nr_seq_local").agg(
        F.max("ds_local").alias("ds_local")
    )
    return lookup_join(
        status_minutes.filter("nr_minuto_duracao is not null"),
        location_names,
        "nr_seq_local",
    ).select(
        "nr_seq_local",
        "ds_local",
        "dt_agenda",
        "ds_status_agendamento",
        "nr_minuto_duracao",
    )


def compute_capacity_rollup(appointments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Roll up capacity and utilization for days with shifts: by location and month, by month, and overall."""
    daily_totals = (
        normalize_to_location_day(appointments.filter(IS_ACTIVE))
        .selectExpr(*LOCATION_DAY_KEY, f"{BOOKED_MINUTES} as used")
        .unionByName(compute_shift_minutes(shifts), allowMissingColumns=True)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            expr("sum(qt_min_turno) as capacity"),
            expr("coalesce(sum(used), 0) as used"),
        )
        .filter("capacity is not null")
    )
    rollup = (
        daily_totals.withColumn("dt_mes", truncate_to_month("dt_agenda"))
        .rollup("dt_mes", "nr_seq_local")
        .agg(
            expr(
                "case grouping_id() when 0 then 'LOCAL' when 1 then 'MES' else 'TOTAL' end as ds_nivel"
            ),
            expr("sum(capacity) as qt_min_turno"),
            expr("sum(used) as qt_min_ocupados"),
            expr("sum(greatest(capacity - used, 0)) as qt_min_vagos"),
            expr("count_if(used > capacity) as qt_dias_excedidos"),
            expr("try_divide(sum(used), sum(capacity)) as pr_ocupacao"),
        )
    )
    return rollup.selectExpr("ds_nivel", "* except (ds_nivel)")


def find_free_intervals(appointments: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the maximal intervals in which a location is open and has no appointment."""
    open_intervals = shifts.filter("hr_fim > hr_ini").selectExpr(
        "nr_seq_local", "hr_ini as dt_inicio", "hr_fim as dt_fim"
    )
    busy_intervals = get_busy_intervals(appointments).filter("nr_seq_local is not null")
    free_intervals = subtract_periods(
        open_intervals, busy_intervals, ["nr_seq_local"], INTERVAL_COLUMNS
    )
    return free_intervals.withColumn(
        "qt_minutos", whole_minutes_between(*INTERVAL_COLUMNS)
    )


def schedule_occupancy(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Return booked and vacant minutes per location and day, and register them as the temp view `schedule_occupancy`."""
    occupancy = aggregate_minutes_by_status(
        *read_tables(spark, data_dir, "agenda_cliente", "agenda_turno"), today
    )
    occupancy.createOrReplaceTempView("schedule_occupancy")
    return occupancy


def occupancy_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up occupancy by location and month, by month, and overall for capacity planning."""
    return compute_capacity_rollup(
        *read_tables(spark, data_dir, "agenda_cliente", "agenda_turno")
    )


def vacant_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the free intervals within each location's shifts that can be offered to patients."""
    return find_free_intervals(
        *read_tables(spark, data_dir, "agenda_cliente", "agenda_turno")
    )
