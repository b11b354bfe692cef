"""Deterministic aggregates that select one value per group. Map-side combining keeps large groups cheap to shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(col_name: str, order_by: Column) -> Column:
    """Return the column's first non-null value in the given order, aliased to the column name."""
    return F.min_by(col_name, F.when(F.col(col_name).isNotNull(), order_by)).alias(
        col_name
    )


def value_at_max_weight(col_name: str, weight_col: str) -> Column:
    """Return the column's value from the row with the highest weight, breaking ties by the lowest value."""
    return F.min_by(col_name, F.struct(-F.col(weight_col), col_name))
