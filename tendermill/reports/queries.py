"""Report queries for the bid team. Stored tenders are deduplicated, keeping the oldest document for each.

Tenders are read from ``store`` (populated by the load jobs) if given, otherwise from the ``tender_store`` table.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendermill.inputs import staged_lines, stored_tenders
from tendermill.reports import bundles, estimates, market, products, worklists
from tendermill.sources.tables import read_table
from tendermill.storage.scratch import resolve_output_folder, write_table

QUEUE_AS_OF = datetime(2026, 5, 29, 9, 0)
SEARCH_TERMS = ("Arroz", "AZÚCAR", "lentejas", "Harina de arroz")


def open_tender_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    moment: datetime = QUEUE_AS_OF
) -> DataFrame:
    """Return the review queue: open, unreviewed tenders that aren't oversize, ranked by earliest deadline."""
    return worklists.build_review_queue(stored_tenders(spark, data_dir, store), moment)


def search_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Find tenders with products matching ``terms``, scored by the fraction of their products that match."""
    return worklists.search(stored_tenders(spark, data_dir, store), terms)


def budget_rollup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Roll up tender counts, selections and budgets by region and month, with subtotals for each currency."""
    return market.budget_rollup(stored_tenders(spark, data_dir, store))


def top_buyers_by_region(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return the top ten buyers by total budget in each region, with their market share."""
    return market.rank_top_buyers(stored_tenders(spark, data_dir, store))


def open_tenders_per_day(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count opened, closing and open tenders per region and day."""
    return market.open_tenders_per_day(stored_tenders(spark, data_dir, store))


def bidding_period_stats(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Summarize bidding period lengths and count short-notice tenders for each buyer."""
    return market.summarize_bidding_periods(stored_tenders(spark, data_dir, store))


def product_demand_monthly(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Aggregate monthly demand per product and unit, with the prior month's quantity."""
    return products.aggregate_monthly_demand(stored_tenders(spark, data_dir, store))


def unit_price_outliers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return unit prices of single-product tenders, flagging those more than 10x above or below the product median."""
    return products.compare_unit_prices(stored_tenders(spark, data_dir, store))


def repurchase_intervals(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return each buyer's recurring products, with the expected date of the next tender."""
    return products.repurchase_intervals(stored_tenders(spark, data_dir, store))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Find sets of two to four products that are frequently requested together."""
    return bundles.find_frequent_bundles(stored_tenders(spark, data_dir, store))


def approx_distinct_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    summaries: Sequence[str] = ()
) -> DataFrame:
    """Estimate daily and cumulative distinct tenders and products from daily sketches written to ``output``.

    ``summaries`` lists directories of sketches that earlier runs saved for other lines. They are merged into
    the estimates without rereading those lines.
    """
    daily = estimates.daily_summaries(
        staged_lines(spark, data_dir), read_table(spark, data_dir, "feed_snapshots")
    )
    saved = write_table(daily, resolve_output_folder(spark, output, "daily-summaries"))
    return estimates.estimate_distinct_counts(
        saved.unionByName(spark.read.parquet(*summaries)) if summaries else saved
    )


def approx_budget_quantiles(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile budgets per region and currency."""
    return estimates.estimate_budget_quantiles(stored_tenders(spark, data_dir, store))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that occur in at least 0.2 percent of export lines, with estimated line counts."""
    return estimates.estimate_frequent_products(staged_lines(spark, data_dir))
