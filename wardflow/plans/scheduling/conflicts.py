"""Data quality checks for appointments: overlaps, bookings outside shifts and orphaned foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, get, lit

from wardflow.functions.times import add_minutes
from wardflow.operators.keyed import lookup_join
from wardflow.operators.temporal import count_overlaps, add_max_interval_end
from wardflow.plans.scheduling.appointments import (
    BOOKED_MINUTES,
    LOCATION_DAY_KEY,
    INTERVAL_COLUMNS,
    IS_ACTIVE,
    get_busy_intervals,
    filter_valid_shifts,
)
from wardflow.sources.extract import read_table, read_tables, register


def find_overlapping_appointments(appointments: DataFrame) -> DataFrame:
    """Return overlapping appointments with their overlap counts for the same location and for the same patient."""
    # Unpivot to one row per resource (location or patient) so that a single sweep-line pass covers both.
    resource_intervals = get_busy_intervals(appointments).selectExpr(
        "nr_sequencia",
        *INTERVAL_COLUMNS,
        "stack(2, nr_seq_local, null, null, cd_pessoa) as (place, patient)",
    )
    resource_intervals = resource_intervals.filter(
        "place is not null or patient is not null"
    )
    return (
        count_overlaps(
            resource_intervals, ["place", "patient"], "nr_sequencia", INTERVAL_COLUMNS
        )
        .filter("overlaps > 0")
        .groupBy("nr_sequencia")
        .agg(
            expr("sum(if(place is null, 0, overlaps)) as qt_mesmo_local"),
            expr("sum(if(patient is null, 0, overlaps)) as qt_mesma_pessoa"),
        )
    )


def find_appointments_outside_shifts(
    appointments: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return active appointments that are not fully contained in a single shift for their location and day."""
    shifts = filter_valid_shifts(shifts)
    bookings = (
        appointments.filter(IS_ACTIVE)
        .dropna(subset=LOCATION_DAY_KEY)
        .withColumn("dt_fim", add_minutes("dt_agenda", expr(BOOKED_MINUTES)))
        .selectExpr(
            "nr_sequencia",
            "nr_seq_local",
            "date(dt_agenda) as dt_agenda",
            "dt_agenda as dt_inicio",
            "dt_fim",
        )
    )
    with_max_shift_end = add_max_interval_end(
        bookings,
        shifts,
        LOCATION_DAY_KEY,
        ("dt_inicio", "nr_sequencia"),
        ("hr_ini", "hr_fim"),
    )
    open_days = shifts.selectExpr(*LOCATION_DAY_KEY, "true as is_open").distinct()
    reason = "if(is_open, 'FORA_DO_TURNO', 'SEM_TURNO') as ds_motivo"
    outside_shifts = lookup_join(
        with_max_shift_end.filter("reach is null or reach < dt_fim"),
        open_days,
        LOCATION_DAY_KEY,
    )
    return outside_shifts.selectExpr(
        "nr_sequencia", "nr_seq_local", "dt_inicio as dt_agenda", reason
    )


def check_referential_integrity(
    appointments: DataFrame,
    patients: DataFrame,
    service_records: DataFrame,
    shifts: DataFrame,
    registers: DataFrame,
) -> DataFrame:
    """Count total, null and orphaned values for each foreign key column of the appointments.

    All foreign keys and referenced keys are unioned and aggregated together to avoid one join per column.
    """
    methods = register(registers, "METODO", "nr_sequencia")
    parent_keys_by_column = {
        "cd_pessoa": patients.select("cd_pessoa"),
        "nr_ficha": service_records.select("nr_ficha"),
        "nr_seq_local": shifts.select("nr_seq_local"),
        "nr_seq_origem": appointments.select("nr_sequencia"),
        "cd_classificacao": register(registers, "CLASSIFICACAO", "nr_sequencia"),
        "cd_setor": register(registers, "SETOR", "nr_sequencia"),
        "nr_seq_proc_interno": methods,
        "nr_seq_proc_adic": methods,
    }

    def normalize_keys(
        index: int, column: str, keys: DataFrame, ref_count: int
    ) -> DataFrame:
        (key_col,) = keys.columns
        string_key, numeric_key = (
            (key_col, "bigint(null)")
            if column == "cd_pessoa"
            else ("string(null)", key_col)
        )
        return keys.selectExpr(
            f"{index} as column",
            f"{string_key} as text",
            f"{numeric_key} as number",
            f"{ref_count} as uses",
        )

    # Add one placeholder row per column so that columns with no values still appear in the report.
    column_indices = appointments.sparkSession.range(
        len(parent_keys_by_column), numPartitions=1
    )
    union_inputs = [
        column_indices.selectExpr(
            "int(id) as column",
            "string(null) as text",
            "bigint(null) as number",
            "0 as uses",
        )
    ]
    for index, (column, parent_keys) in enumerate(parent_keys_by_column.items()):
        foreign_keys = appointments.select(
            explode(column) if column == "nr_seq_proc_adic" else column
        )
        union_inputs += [
            normalize_keys(index, column, foreign_keys, ref_count=1),
            normalize_keys(index, column, parent_keys, ref_count=0),
        ]
    key_counts = (
        reduce(DataFrame.union, union_inputs)
        .groupBy("column", "text", "number")
        .agg(expr("sum(uses) as uses"), expr("min(uses) = 0 as known"))
        .withColumn("is_null", expr("text is null and number is null"))
    )
    return key_counts.groupBy(
        get(lit(list(parent_keys_by_column)), "column").alias("nm_coluna")
    ).agg(
        expr("sum(uses) as qt_valores"),
        expr("sum(if(is_null, uses, 0)) as qt_nulos"),
        expr("sum(if(is_null or known, 0, uses)) as qt_orfaos"),
        expr("count_if(not (is_null or known)) as qt_codigos_orfaos"),
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments that overlap others at the same location or for the same patient."""
    return find_overlapping_appointments(read_table(spark, data_dir, "agenda_cliente"))


def bookings_outside_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments booked outside their location's opening hours."""
    return find_appointments_outside_shifts(
        *read_tables(spark, data_dir, "agenda_cliente", "agenda_turno")
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that appointment foreign keys reference existing patients, records, locations or lookup entries."""
    tables = read_tables(
        spark,
        data_dir,
        "agenda_cliente",
        "pessoa",
        "atendimento",
        "agenda_turno",
        "cadastro",
    )
    return check_referential_integrity(*tables)
