"""Aggregation of product lines into one nested document per snapshot and tender.

A document must contain all of its lines. These come from a single sheet, which bounds the document size regardless
of how many snapshots list the tender.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.aggregates import first_non_null
from tendermill.functions.tenders import build_detail_url
from tendermill.operators.lines import (
    count_products,
    stage_eligible_lines,
    with_oversize_flag,
)
from tendermill.operators.staging import (
    TEXT_NORMALIZERS,
    normalize_text_columns,
    stage_budgets,
)
from tendermill.rules import DEFAULT_RULES, DateWindow, TenderRules
from tendermill.schema import DOCUMENT_COLUMNS, LISTING_KEY

HEADER_COLUMNS = (
    "tender_name",
    "organism",
    "region_name",
    "publish_date",
    "close_date",
    "prod_count",
    "filtered_out",
    "budget",
    "currency",
)
_FIRST_LINE_COLUMNS = ("tender_name", "organism", "region_name", "publish_date")
_PRODUCT_FIELDS = ("description", "qty", "unit")
_LINE_BUDGET_ORDER = ("sheet_row", "csv_row")


def build_budget_aggregates() -> list[Column]:
    """Build aggregate expressions for a tender's budget record count, first amount and first non-null currency."""
    return [
        F.count("csv_row").alias("budget_rows"),
        F.min_by("budget", "csv_row").alias("budget"),
        first_non_null("currency", F.col("csv_row")),
    ]


def aggregate_headers(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched lines into one header per listing, using the first non-null value of each field."""
    sort_key = F.struct(*_LINE_BUDGET_ORDER)
    return enriched.groupBy(*LISTING_KEY).agg(
        *(first_non_null(name, sort_key) for name in HEADER_COLUMNS)
    )


def collect_products(enriched: DataFrame) -> DataFrame:
    """Collect enriched lines into a ``products`` array per listing, preserving sheet order and duplicates."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(*_LINE_BUDGET_ORDER, F.struct(*_PRODUCT_FIELDS).alias("product"))
        )
    )
    return enriched.groupBy(*LISTING_KEY).agg(entries["product"].alias("products"))


def with_products(headers: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each header to its product list."""
    return headers.join(products, LISTING_KEY, "left")


def with_review_defaults(tenders: DataFrame) -> DataFrame:
    """Add defaults for the review fields that the bid team fills in later: an empty note and ``selected`` false."""
    return tenders.withColumns({"control_lic_obs": F.lit(""), "selected": F.lit(False)})


def with_link(tenders: DataFrame, prefix: str = DEFAULT_RULES.link_prefix) -> DataFrame:
    """Add a ``link`` column with the URL of each tender's portal page."""
    return tenders.withColumn("link", build_detail_url(F.col("tender_id"), prefix))


def _aggregate_listings_with_budgets(
    lines: DataFrame, budgets: DataFrame, *aggregates: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per listing with its normalized header, budget and any additional line aggregates.

    Lines and budgets are pre-aggregated to one row per listing before the join. Each side is therefore shuffled
    once, the join cannot be skewed, and header text is normalized per listing instead of per line.
    """
    listings = lines.groupBy(*LISTING_KEY).agg(
        *(
            F.min_by(name, "sheet_row").alias(name)
            for name in (*_FIRST_LINE_COLUMNS, *carry)
        ),
        first_non_null("close_date", F.col("sheet_row")),
        *aggregates,
    )
    joined = listings.join(
        budgets.groupBy(*LISTING_KEY).agg(*build_budget_aggregates()),
        LISTING_KEY,
        "left",
    )
    return normalize_text_columns(joined.fillna(0, "budget"))


def build_document_headers(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Build the same header fields, budget and ``prod_count`` as ``nest_documents``, without collecting lines."""
    return _aggregate_listings_with_budgets(lines, budgets).join(
        count_products(lines), LISTING_KEY
    )


def _normalize_product(line: Column) -> Column:
    description, unit = (
        TEXT_NORMALIZERS[name](line[name]).alias(name)
        for name in ("description", "unit")
    )
    return F.struct(description, line["qty"].alias("qty"), unit)


def nest_documents(
    lines: DataFrame,
    budgets: DataFrame,
    rules: TenderRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build documents from pre-filtered staged lines. ``carry`` lists snapshot-level columns to pass through.

    Equivalent to ``enrich_lines`` followed by the individual steps above, but with much less shuffling.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("sheet_row", *_PRODUCT_FIELDS)))
    listings = _aggregate_listings_with_budgets(
        lines, budgets, sorted_lines.alias("lines"), carry=carry
    )

    # If a tender has multiple budget records, repeat each product once per record.
    repeat_count = F.coalesce("budget_rows", F.lit(1)).cast("int")
    products = F.flatten(
        F.transform(
            "lines", lambda line: F.array_repeat(_normalize_product(line), repeat_count)
        )
    )
    descriptions = F.array_distinct(F.array_compact("lines.description"))
    tenders = listings.withColumns(
        {"products": products, "prod_count": F.array_size(descriptions).cast("bigint")}
    )

    documents = with_link(
        with_review_defaults(with_oversize_flag(tenders, rules.product_limit)),
        rules.link_prefix,
    )
    return documents.select("snapshot_id", *DOCUMENT_COLUMNS, *carry)


def build_documents(
    raw_lines: DataFrame,
    raw_budgets: DataFrame,
    window: DateWindow,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one document per snapshot and eligible tender published in the window, from raw lines and budgets."""
    return nest_documents(
        stage_eligible_lines(raw_lines, window, rules),
        stage_budgets(raw_budgets),
        rules,
    )
