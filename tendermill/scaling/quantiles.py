"""Exact quantiles per group. Spark's ``percentile`` holds all of a group's values in one task's memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups


def _value_at(value_col: str, position: Column) -> Column:
    """Return the value at a zero-based position in the sorted group, using cumulative value counts."""
    in_range = (F.col("_through") - F.col("_copies") <= position) & (
        position < F.col("_through")
    )
    return F.max(F.when(in_range, F.col(value_col)))


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with ``group_size`` and the named quantiles of its non-null values.

    Quantile q is at position q * (n - 1) among the n sorted values, with linear interpolation.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ordered = OrderedGroups.of(value_counts, keys, [value_col])
    group_sizes = ordered.rows.groupBy(*keys).agg(F.sum("_copies").alias("group_size"))
    ranked = skew_safe_join(
        ordered.with_running_totals(_through=F.col("_copies")).rows, group_sizes, keys
    )

    agg_exprs = []
    for name, quantile in quantiles.items():
        position = (F.col("group_size") - 1) * quantile
        lower = _value_at(value_col, F.floor(position))
        upper = _value_at(value_col, F.ceil(position))
        interpolated = lower + (upper - lower) * (position - F.floor(position))
        agg_exprs.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return ranked.groupBy(*keys, "group_size").agg(*agg_exprs)
