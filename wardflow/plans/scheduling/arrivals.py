"""Patient punctuality and arrival delay metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, ceil, expr, lit

from wardflow.functions.text import yes_no_flag
from wardflow.functions.times import add_minutes, truncate_to_month, seconds_between
from wardflow.operators.ordered import add_running_measures, total
from wardflow.sources.extract import read_table, read_tables, register
from wardflow.sources.scratch import materialize


def compute_punctuality_flags(
    appointments: DataFrame, tolerance_minutes: int
) -> DataFrame:
    """Return each appointment's first check-in and flag whether it was no later than the start plus the tolerance."""
    arrival = array_min("dt_chegadas")
    on_time = arrival <= add_minutes("dt_agenda", lit(tolerance_minutes))
    return appointments.select(
        "nr_sequencia",
        arrival.alias("dt_chegada"),
        yes_no_flag(on_time).alias("ie_pontual"),
    )


def compute_delay_statistics(
    appointments: DataFrame, registers: DataFrame
) -> DataFrame:
    """Compute the on-time arrival rate and the exact median and 90th percentile delay per sector and month.

    Percentiles are derived from the cumulative counts of a histogram with one-second bins.
    """
    group_cols = ["cd_setor", "dt_mes"]
    delay = ceil(seconds_between("dt_agenda", array_min("dt_chegadas"))).cast("bigint")
    delays = appointments.select(
        "cd_setor", truncate_to_month("dt_agenda").alias("dt_mes"), delay.alias("delay")
    )
    histogram = materialize(
        delays.filter("delay is not null")
        .groupBy(*group_cols, "delay")
        .agg(expr("count(*) as n"))
    )
    cumulative_counts = add_running_measures(
        histogram,
        group_cols,
        ["delay"],
        before={"below": total("n")},
        after={"above": total("n")},
    )
    percentiles = (
        expr(
            f"min(if(100 * (below + n) >= {percent} * (below + n + above), delay, null)) as qt_seg_p{percent}"
        )
        for percent in (50, 90)
    )
    statistics = cumulative_counts.groupBy(*group_cols).agg(
        expr("sum(n) as qt_chegadas"),
        expr("sum(if(delay <= 0, n, 0)) / sum(n) as pr_pontuais"),
        *percentiles,
    )
    sectors = register(
        registers, "SETOR", "nr_sequencia as cd_setor", "ds_nome as ds_setor"
    )
    with_sectors = statistics.join(sectors, "cd_setor", "left")
    return with_sectors.select(
        *group_cols,
        "ds_setor",
        "qt_chegadas",
        "pr_pontuais",
        "qt_seg_p50",
        "qt_seg_p90",
    )


def punctuality(
    spark: SparkSession, data_dir: str, tolerance_minutes: int = 0
) -> DataFrame:
    """Flag whether the patient arrived on time for each appointment."""
    return compute_punctuality_flags(
        read_table(spark, data_dir, "agenda_cliente"), tolerance_minutes
    )


def arrival_delay_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient arrival delays by sector and month."""
    return compute_delay_statistics(
        *read_tables(spark, data_dir, "agenda_cliente", "cadastro")
    )
