"""Appointment and shift definitions shared by the scheduling jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow.functions.times import add_minutes, truncate_to_day, whole_minutes_between

IS_CANCELLED = "ie_status_agenda <=> 'C'"
IS_ACTIVE = f"not {IS_CANCELLED}"
# A service record is created when the patient attends.
IS_ATTENDED = "nr_ficha is not null"
# Treat null or negative durations as zero.
BOOKED_MINUTES = "greatest(nr_minuto_duracao, 0)"

LOCATION_DAY_KEY = ["nr_seq_local", "dt_agenda"]
INTERVAL_COLUMNS = ("dt_inicio", "dt_fim")


def normalize_to_location_day(appointments: DataFrame) -> DataFrame:
    """Drop appointments with a null location or start time, and truncate `dt_agenda` to the day."""
    return appointments.dropna(subset=LOCATION_DAY_KEY).withColumn(
        "dt_agenda", truncate_to_day("dt_agenda")
    )


def get_busy_intervals(appointments: DataFrame) -> DataFrame:
    """Return active appointments with a start time and a positive duration, adding `INTERVAL_COLUMNS`."""
    bounds = {
        "dt_inicio": col("dt_agenda"),
        "dt_fim": add_minutes("dt_agenda", "nr_minuto_duracao"),
    }
    return appointments.filter(
        f"{IS_ACTIVE} and dt_agenda is not null and nr_minuto_duracao > 0"
    ).withColumns(bounds)


def filter_valid_shifts(shifts: DataFrame) -> DataFrame:
    """Return shifts that have a date and end after they start. Does not deduplicate."""
    return shifts.filter("dt_agenda is not null and hr_fim > hr_ini").select(
        *LOCATION_DAY_KEY, "hr_ini", "hr_fim"
    )


def compute_shift_minutes(shifts: DataFrame) -> DataFrame:
    """Compute each distinct shift's duration as `qt_min_turno`. Daily capacity is their sum, even if shifts overlap."""
    minutes = whole_minutes_between("hr_ini", "hr_fim").alias("qt_min_turno")
    return filter_valid_shifts(shifts).distinct().select(*LOCATION_DAY_KEY, minutes)
