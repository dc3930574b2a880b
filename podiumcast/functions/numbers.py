"""Handle NaN and infinite values in floating-point columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(f"if(abs(double({column})) < double('inf'), double({column}), NULL)")
