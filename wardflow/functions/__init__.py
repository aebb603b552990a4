"""Column expressions shared across jobs. They use Spark built-in functions and run entirely in the JVM.

The only exception is the Python UDF fallback for JSON documents that Spark cannot parse losslessly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col
