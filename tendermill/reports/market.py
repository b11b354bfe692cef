"""Market size and activity reports by region and buyer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.text import has_text
from tendermill.functions.times import (
    SECONDS_PER_DAY,
    to_local_date,
    start_of_month,
    seconds_between,
)
from tendermill.rules import HOME_CURRENCY
from tendermill.scaling.quantiles import compute_exact_quantiles
from tendermill.storage.scratch import materialize


def _exact_sum(amount: Column) -> Column:
    """Sum 64-bit amounts as decimals to avoid overflow, returning 0 if there are none."""
    return F.coalesce(F.sum(amount.cast("decimal(38,0)")), F.lit(0))


def budget_rollup(tenders: DataFrame) -> DataFrame:
    """Roll up tender counts and budgets by currency, region and month, with no grand total across currencies."""
    dimensions = ["currency", "region_name", "publish_month"]
    has_budget = F.col("budget") > 0
    measures = {
        "tenders": F.count("*"),
        "selected_tenders": F.count_if("selected"),
        "priced_tenders": F.count_if(has_budget),
        "total_budget": _exact_sum(F.when(has_budget, F.col("budget"))),
    }
    # Pre-aggregate by month so the grouping sets don't expand every tender into three rows.
    tenders_with_month = tenders.withColumn(
        "publish_month", start_of_month("publish_date")
    )
    monthly_totals = tenders_with_month.groupBy(*dimensions).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    grain = (
        F.when(F.grouping("region_name") == 1, "currency")
        .when(F.grouping("publish_month") == 1, "region")
        .otherwise("month")
    )
    totals = monthly_totals.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    return totals.select("grain", *dimensions, *measures)


def rank_top_buyers(
    tenders: DataFrame, limit: int = 10, currency: str = HOME_CURRENCY
) -> DataFrame:
    """Return each region's top buyers by total budget, with their share of the regional total."""
    buyer_totals = (
        tenders.filter((F.col("currency") == currency) & (F.col("budget") > 0))
        .filter(has_text("organism") & has_text("region_name"))
        .groupBy("region_name", "organism")
        .agg(
            F.count("*").alias("tenders"),
            _exact_sum(F.col("budget")).alias("total_budget"),
        )
    )
    buyer_totals = materialize(buyer_totals)
    region_totals = buyer_totals.groupBy("region_name").agg(
        F.sum("total_budget").alias("region_budget")
    )
    # The rank filter also runs before the shuffle, so each task shuffles at most ``limit`` buyers per region.
    rank = F.row_number().over(
        Window.partitionBy("region_name").orderBy(F.desc("total_budget"), "organism")
    )
    top_buyers = buyer_totals.withColumn("buyer_rank", rank).filter(
        F.col("buyer_rank") <= limit
    )
    return top_buyers.join(region_totals, "region_name").select(
        "region_name",
        "organism",
        F.col("buyer_rank").cast("bigint"),
        "tenders",
        "total_budget",
        (F.col("total_budget").cast("double") / F.col("region_budget")).alias(
            "market_share"
        ),
    )


def open_tenders_per_day(tenders: DataFrame) -> DataFrame:
    """Count opened, closing and open tenders per region and day, from the first to the last publication date.

    The open count is a running total of openings and closings, which avoids exploding tenders into daily rows.
    """
    events = (
        tenders.filter(F.col("close_date") >= F.col("publish_date"))
        .select(
            F.coalesce("region_name", F.lit("")).alias("region_name"),
            to_local_date("publish_date").alias("opened"),
            to_local_date("close_date").alias("closing"),
        )
        .unpivot("region_name", ["opened", "closing"], "event", "calendar_date")
    )
    count_exprs = [
        F.count_if(F.col("event") == name).alias(name) for name in ("opened", "closing")
    ]
    event_counts = materialize(
        events.groupBy("region_name", "calendar_date").agg(*count_exprs)
    )

    min_date, max_date = (
        event_counts.filter(F.col("opened") > 0)
        .agg(F.min("calendar_date"), F.max("calendar_date"))
        .first()
    )
    dates = F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
    date_spine = (
        event_counts.select("region_name")
        .distinct()
        .withColumn("calendar_date", F.explode(dates))
    )
    daily_counts = date_spine.join(
        event_counts, ["region_name", "calendar_date"], "left"
    ).fillna(0)

    # Each region has one row per day here, so window partitions stay small regardless of the number of tenders.
    window = Window.partitionBy("region_name").orderBy("calendar_date")
    return daily_counts.withColumn(
        "open_tenders",
        F.sum(F.col("opened") - F.col("closing")).over(window) + F.col("closing"),
    )


def summarize_bidding_periods(
    tenders: DataFrame, short_notice_days: float = 5
) -> DataFrame:
    """Summarize the days from publication to deadline per buyer: exact median, 90th percentile and counts."""
    days = (
        seconds_between(F.col("publish_date"), F.col("close_date")).cast("double")
        / SECONDS_PER_DAY
    )
    periods = (
        tenders.filter(has_text("organism"))
        .select("organism", days.alias("days"))
        .dropna()
    )
    is_inverted = F.col("days") < 0
    counts = periods.groupBy("organism").agg(
        F.count("*").alias("tenders"),
        F.count_if(is_inverted).alias("inverted"),
        F.count_if(~is_inverted & (F.col("days") < short_notice_days)).alias(
            "short_notice"
        ),
    )
    quantiles = compute_exact_quantiles(
        periods.filter(~is_inverted),
        ["organism"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
    )
    return counts.join(quantiles.drop("group_size"), "organism", "left")
