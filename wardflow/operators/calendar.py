"""Date spines for daily time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit


def build_date_spine(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    date_col: str,
    category_col: str,
    categories: tuple[str, ...],
) -> DataFrame:
    """Return one row per date and category over an inclusive date range, so reports include days with no data."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col),
        explode(lit(list(categories))).alias(category_col),
    )
