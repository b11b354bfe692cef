"""Approximate reports built from mergeable sketches, whose size doesn't grow with the data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.text import normalize_wording
from tendermill.functions.times import to_local_date

# 2^15 registers give a standard error of 0.6 percent in 32 KB.
_HLL_PRECISION = 15
# Gives a rank error of about 0.05 percent. Results are exact for groups of up to this many rows.
_KLL_SIZE = 6000
# Counts are overestimated by at most 3.5 / 16384 of all lines, about 0.02 percent.
_MAX_TRACKED_DESCRIPTIONS = 10_000
# Per-task sketches are pre-merged in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256

_DISTINCT_COUNT_COLUMNS = {"tenders": "tender_id", "products": "description"}
_BUDGET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the line count and a distinct-value HLL sketch per run date and ``measure`` (tenders, products)."""
    run_dates = runs.select(
        "snapshot_id", to_local_date("started_at").alias("run_date")
    )
    sketches = [
        F.hll_sketch_agg(column, _HLL_PRECISION).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    daily_stats = (
        lines.join(run_dates, "snapshot_id")
        .groupBy("run_date")
        .agg(F.count("*").alias("line_count"), *sketches)
    )
    return daily_stats.unpivot(
        ["run_date", "line_count"], list(_DISTINCT_COUNT_COLUMNS), "measure", "sketch"
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of tenders and products using only ``daily_summaries``.

    A day may have several summaries, for example from late-arriving lines.
    """
    cumulative_window = Window.partitionBy("measure").orderBy("run_date")
    estimates = (
        summaries.groupBy("measure", "run_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("that_day", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "so_far",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
    )
    columns = [
        F.max(F.when(F.col("measure") == name, F.col(period))).alias(name + suffix)
        for period, suffix in (("that_day", ""), ("so_far", "_so_far"))
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return estimates.groupBy("run_date", "line_count").agg(*columns)


def estimate_budget_quantiles(tenders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive budgets per region and currency."""
    sketches = (
        tenders.filter(F.col("budget") > 0)
        .groupBy("region_name", "currency")
        .agg(
            F.count("*").alias("tenders"),
            F.kll_sketch_agg_bigint("budget", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in _BUDGET_QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def estimate_frequent_products(
    lines: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find normalized descriptions that occur in at least ``min_support`` of the lines that have a description.

    Runs in a single pass without shuffling the long tail of descriptions. Counts are never underestimated, so
    there are no false negatives.
    """
    descriptions = lines.select(
        normalize_wording(F.col("description")).alias("wording"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    description = F.nullif("wording", F.lit(""))
    sketches = descriptions.groupBy("merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", description, F.lit(_MAX_TRACKED_DESCRIPTIONS)
        ).alias("sketch"),
        F.count(description).alias("lines"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_DESCRIPTIONS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_support))
    )
    # Group by a constant so that empty input yields no rows; otherwise merging the sketches would fail.
    summary = sketches.groupBy(F.lit("all")).agg(
        top_k.alias("leaders"), F.sum("lines").alias("total_lines")
    )
    candidates = summary.select(
        F.inline("leaders").alias("description", "line_count"), "total_lines"
    )
    return candidates.dropna().filter(
        F.col("line_count") / F.col("total_lines") >= min_support
    )
