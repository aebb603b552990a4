"""Approximate scheduling statistics from sketches: fixed-size summaries built per partition and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx, xxhash64

from wardflow.functions.times import truncate_to_month, whole_minutes_between
from wardflow.plans.scheduling.appointments import IS_ACTIVE
from wardflow.sources.extract import read_table
from wardflow.sources.warehouse import Table, Warehouse

# 2^14 HyperLogLog registers: 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

PATIENT_SKETCHES = Table(
    "patient_sketches",
    "cd_setor bigint, dt_mes date, qt_agendamentos bigint, sketch binary",
    key=("cd_setor", "dt_mes"),
)


def build_patient_sketches(appointments: DataFrame) -> DataFrame:
    """Count appointments and build a HyperLogLog sketch of patient IDs per sector and month."""
    sketch = hll_sketch_agg(xxhash64("cd_pessoa"), HLL_LG_CONFIG_K)
    return (
        appointments.dropna(subset=["cd_pessoa", "cd_setor", "dt_agenda"])
        .groupBy("cd_setor", truncate_to_month("dt_agenda").alias("dt_mes"))
        .agg(expr("count(*) as qt_agendamentos"), sketch.alias("sketch"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patient counts per sector and month, per sector and overall."""
    estimates = sketches.rollup("cd_setor", "dt_mes").agg(
        expr(
            "case grouping_id() when 0 then 'SETOR_MES' when 1 then 'SETOR' else 'TOTAL' end as ds_nivel"
        ),
        expr("sum(qt_agendamentos) as qt_agendamentos"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) as qt_pacientes"),
    )
    return estimates.selectExpr("ds_nivel", "* except (ds_nivel)")


def estimate_wait_time_percentiles(appointments: DataFrame) -> DataFrame:
    """Estimate percentiles of the minutes from booking to appointment, per sector and appointment type."""
    wait_minutes = whole_minutes_between("dt_agendamento", "dt_agenda")
    percentiles = percentile_approx(wait_minutes, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        appointments.filter(f"{IS_ACTIVE} and dt_agendamento <= dt_agenda")
        .groupBy("cd_setor", "tp_agenda")
        .agg(expr("count(*) as qt_agendamentos"), percentiles.alias("p"))
        .selectExpr(
            "* except (p)",
            "p[0] as qt_min_p50",
            "p[1] as qt_min_p90",
            "p[2] as qt_min_p99",
        )
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients booked per sector, storing the sketches for use in other rollups."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        PATIENT_SKETCHES,
        build_patient_sketches(read_table(spark, data_dir, "agenda_cliente")),
    )
    return estimate_distinct_patients(warehouse.read(PATIENT_SKETCHES))


def approx_waiting_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles by sector and appointment type."""
    return estimate_wait_time_percentiles(read_table(spark, data_dir, "agenda_cliente"))
