"""Feed health monitoring: outages and download URL changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.times import to_local_date
from tendermill.operators.windows import order_groups_by_run

_REFERENCE_MONDAY = date(1, 1, 1)


def _count_working_days_before(day: Column) -> Column:
    """Count the weekdays from ``_REFERENCE_MONDAY`` (inclusive) to ``day`` (exclusive)."""
    elapsed_days = F.datediff(day, F.lit(_REFERENCE_MONDAY.isoformat()))
    return F.floor(elapsed_days / 7) * 5 + F.least(elapsed_days % 7, F.lit(5))


def detect_outages(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find gaps of at least one working day between a feed's consecutive non-empty runs."""
    non_empty_snapshots = (
        lines.select("snapshot_id").distinct().withColumn("delivered", F.lit(True))
    )
    daily_stats = (
        runs.join(non_empty_snapshots, "snapshot_id", "left")
        .groupBy("feed_id", to_local_date("started_at").alias("day"))
        .agg(F.bool_or("delivered").alias("delivered"), F.count("*").alias("snapshots"))
    )
    # There is one row per feed and day, so window partitions stay small regardless of run frequency.
    feed_window = Window.partitionBy("feed_id").orderBy("day")
    cumulative_empty_runs = F.sum(
        F.when(F.col("delivered"), 0).otherwise(F.col("snapshots"))
    ).over(feed_window)
    delivery_days = daily_stats.withColumn("idle_so_far", cumulative_empty_runs).filter(
        "delivered"
    )

    gap_start = F.date_add(F.lag("day").over(feed_window), 1)
    gaps = delivery_days.select(
        "feed_id",
        gap_start.alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (
            _count_working_days_before(F.col("day"))
            - _count_working_days_before(gap_start)
        ).alias("working_days"),
        (F.col("idle_so_far") - F.lag("idle_so_far").over(feed_window)).alias(
            "empty_snapshots"
        ),
    )
    return gaps.filter(F.col("working_days") > 0)


def detect_link_changes(urls: DataFrame, runs: DataFrame) -> DataFrame:
    """Find pages whose download URL was moved, lost or restored since the feed's previous page."""
    pages = urls.select("snapshot_id", "download_url").join(runs, "snapshot_id")
    lagged_pages = (
        order_groups_by_run(pages, ["feed_id"], runs)
        .with_previous("previous", ["download_url"])
        .rows
    )
    old_url = F.col("previous.download_url")
    new_url = F.col("download_url")
    return lagged_pages.filter(
        F.col("previous").isNotNull() & ~old_url.eqNullSafe(new_url)
    ).select(
        "snapshot_id",
        "feed_id",
        "started_at",
        old_url.alias("previous_url"),
        new_url,
        F.when(new_url.isNull(), "lost")
        .when(old_url.isNull(), "restored")
        .otherwise("moved")
        .alias("change_kind"),
    )
