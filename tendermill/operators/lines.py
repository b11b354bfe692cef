"""Filtering and enrichment of staged product lines before nesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.tenders import in_categories, exceeds_product_limit
from tendermill.functions.times import in_window
from tendermill.operators.staging import normalize_text_columns, stage_selected_lines
from tendermill.rules import DEFAULT_RULES, DateWindow, TenderRules
from tendermill.schema import LISTING_KEY


def is_published_in(window: DateWindow) -> Column:
    """Return whether a staged line was published within the window. Null dates do not match."""
    return in_window(
        F.col("publish_date"), F.lit(window.from_date), F.lit(window.to_date)
    )


def filter_by_categories(
    lines: DataFrame, categories: Sequence[str] = DEFAULT_RULES.categories
) -> DataFrame:
    """Keep lines whose tender id contains one of the type codes. Lines with a null id are dropped."""
    return lines.filter(in_categories(F.col("tender_id"), categories))


def stage_eligible_lines(
    raw_lines: DataFrame, window: DateWindow, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Stage the raw lines that pass both the category and date window filters."""
    return stage_selected_lines(raw_lines, is_published_in(window), rules.categories)


def count_products(lines: DataFrame) -> DataFrame:
    """Count the distinct non-null descriptions per listing, without normalizing them."""
    return lines.groupBy(*LISTING_KEY).agg(
        F.count_distinct("description").alias("prod_count")
    )


def with_product_count(lines: DataFrame) -> DataFrame:
    """Add ``prod_count`` per listing, dropping lines with null keys. Each window partition is at most one sheet."""
    listing_window = Window.partitionBy(*LISTING_KEY)
    description = F.col("description")
    rank = F.when(
        description.isNotNull(),
        F.dense_rank().over(listing_window.orderBy(description.asc_nulls_last())),
    )
    ranked = lines.dropna(subset=LISTING_KEY).withColumn(
        "prod_count", rank.otherwise(0).cast("bigint")
    )
    return ranked.withColumn("prod_count", F.max("prod_count").over(listing_window))


def with_oversize_flag(
    df: DataFrame, limit: int = DEFAULT_RULES.product_limit
) -> DataFrame:
    """Set ``filtered_out`` where ``prod_count`` exceeds the limit. Flagged rows are not dropped."""
    return df.withColumn(
        "filtered_out", exceeds_product_limit(F.col("prod_count"), limit)
    )


def with_budgets(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Left join each line to all budget records for its tender and snapshot. Unmatched lines get a budget of 0."""
    joined = lines.join(
        budgets.select(*LISTING_KEY, "csv_row", "budget", "currency"),
        LISTING_KEY,
        "left",
    )
    return joined.withColumn("budget", F.coalesce("budget", F.lit(0)))


def enrich_lines(
    lines: DataFrame, budgets: DataFrame, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Add the tender's product count, oversize flag and budget to each line, and normalize its text.

    Products are counted first, so neither normalization nor duplicate budget records affect the count.
    """
    lines_with_counts = with_oversize_flag(
        with_product_count(lines), rules.product_limit
    )
    return normalize_text_columns(with_budgets(lines_with_counts, budgets))
