"""Queries for the full transformation from raw lines to documents, and for each individual step.

If a ``store`` or ``state`` maintained by the load jobs is given, it is read instead of the table in ``data_dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.cells import parse_amount, parse_timestamp
from tendermill.inputs import (
    feed_states,
    get_replayed_runs,
    staged_budgets,
    staged_lines,
    read_stored_records,
)
from tendermill.operators import dedup, documents, lines, staging, windows
from tendermill.operators.transliteration import transliterate_text_columns
from tendermill.rules import DEFAULT_RULES, DateWindow, TenderRules
from tendermill.schema import LISTING_KEY
from tendermill.sources.tables import read_table
from tendermill.storage.scratch import materialize, resolve_output_folder, write_table

DEFAULT_WINDOW = DateWindow(date(2026, 5, 29), date(2026, 6, 10))

_LINE_KEY = ["snapshot_id", "sheet_row"]


def _read_eligible_lines(
    spark: SparkSession, data_dir: str, window: DateWindow, rules: TenderRules
) -> DataFrame:
    return lines.stage_eligible_lines(
        read_table(spark, data_dir, "tender_lines"), window, rules
    )


def _read_enriched_lines(
    spark: SparkSession, data_dir: str, window: DateWindow, rules: TenderRules
) -> DataFrame:
    return lines.enrich_lines(
        _read_eligible_lines(spark, data_dir, window, rules),
        staged_budgets(spark, data_dir),
        rules,
    )


def build_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Filter and clean product lines, join budgets and nest the result into one document per snapshot and tender."""
    return documents.build_documents(
        read_table(spark, data_dir, "tender_lines"),
        read_table(spark, data_dir, "tender_budgets"),
        window,
        rules,
    )


def enrich_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible line with its tender's product count, oversize flag and budget, without nesting."""
    return _read_enriched_lines(spark, data_dir, window, rules).select(
        *_LINE_KEY,
        "csv_row",
        "tender_id",
        "description",
        "qty",
        "unit",
        "prod_count",
        "filtered_out",
        "budget",
        "currency",
    )


def stage_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the sheet rows as a table with standardized column names and typed dates and quantities."""
    return write_table(
        staged_lines(spark, data_dir),
        resolve_output_folder(spark, output, "staged-lines"),
    )


def stage_budgets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the budget records as a table with typed amounts."""
    return write_table(
        staged_budgets(spark, data_dir),
        resolve_output_folder(spark, output, "staged-budgets"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase, strip accents and collapse whitespace in the five text columns of every line."""
    text_df = staged_lines(spark, data_dir).select(
        *_LINE_KEY, *staging.TEXT_NORMALIZERS
    )
    return staging.normalize_text_columns(text_df)


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five text columns of every line and transliterate them from any script to ASCII."""
    return transliterate_text_columns(
        staged_lines(spark, data_dir).select(*_LINE_KEY, *staging.TEXT_NORMALIZERS)
    )


def incremental_window(
    spark: SparkSession, data_dir: str, *, state: str | None = None
) -> DataFrame:
    """Compute each run's incremental window from its feed's saved state, and count the lines within it."""
    runs = read_table(spark, data_dir, "feed_snapshots")
    states = feed_states(spark, data_dir, state)
    initial_windows = windows.compute_initial_windows(runs, states).drop("started_at")
    return windows.with_due_line_count(initial_windows, staged_lines(spark, data_dir))


def replay_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Replay each feed's incremental window over all its runs. Only runs with documents advance the watermark."""
    return get_replayed_runs(spark, data_dir, rules, state).drop("started_at")


def duplicate_groups(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return each duplicated tender with the record to retain and the records to delete."""
    return dedup.find_duplicate_groups(read_stored_records(spark, data_dir, store))


def surplus_records(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return each duplicate with its retained record's id. Unlike ``duplicate_groups``, scales to any group size."""
    duplicates = dedup.find_duplicate_records(
        read_stored_records(spark, data_dir, store)
    )
    return duplicates.select(
        "record_id",
        "tender_id",
        F.col("kept.record_id").alias("kept_record_id"),
        "copies",
    )


def remove_surplus(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Preview the store with duplicates removed by record id, keeping each tender's oldest record."""
    records = read_stored_records(spark, data_dir, store)
    return dedup.remove_records(records, dedup.find_duplicate_records(records))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines without the sheet columns that documents don't use."""
    return staging.drop_unused_columns(read_table(spark, data_dir, "tender_lines"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the used sheet columns to their staged names, leaving values as raw text."""
    return staging.rename_raw_columns(drop_columns(spark, data_dir))


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw publication date with its parsed timestamp, or null if invalid."""
    parsed = parse_timestamp(F.col("fecha_publicacion")).alias("publish_date")
    return read_table(spark, data_dir, "tender_lines").select(
        *_LINE_KEY, "fecha_publicacion", parsed
    )


def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw amount with its parsed budget, or 0 if invalid."""
    budget = F.coalesce(parse_amount(F.col("monto_licitacion")), F.lit(0)).alias(
        "budget"
    )
    raw_budgets = read_table(spark, data_dir, "tender_budgets")
    return raw_budgets.select("snapshot_id", "csv_row", "monto_licitacion", budget)


def date_window_filter(
    spark: SparkSession, data_dir: str, *, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the staged lines published within the window."""
    return staging.stage_selected_lines(
        read_table(spark, data_dir, "tender_lines"), lines.is_published_in(window)
    )


def category_filter(
    spark: SparkSession, data_dir: str, *, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return the staged lines whose tender id contains one of the configured type codes."""
    return lines.filter_by_categories(staged_lines(spark, data_dir), rules.categories)


def distinct_product_count(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Count the distinct raw descriptions per snapshot and eligible tender."""
    return lines.count_products(_read_eligible_lines(spark, data_dir, window, rules))


def oversize_flag(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible tender's product count and whether it exceeds the product limit."""
    counts = distinct_product_count(spark, data_dir, window=window, rules=rules)
    return lines.with_oversize_flag(counts, rules.product_limit)


def attach_product_count(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible line with its tender's product count."""
    lines_with_counts = lines.with_product_count(
        _read_eligible_lines(spark, data_dir, window, rules)
    )
    return lines_with_counts.select(
        *_LINE_KEY, "tender_id", "description", "prod_count"
    )


def budget_left_join(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Left join eligible lines to budget records, one row per match. Unmatched lines get a budget of 0."""
    eligible_lines = _read_eligible_lines(spark, data_dir, window, rules)
    lines_with_budgets = lines.with_budgets(
        eligible_lines, staged_budgets(spark, data_dir)
    )
    return lines_with_budgets.select(
        *_LINE_KEY, "csv_row", "tender_id", "budget", "currency"
    )


def first_non_null_header(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Build each eligible tender's header from the first non-null value of each field in its enriched lines."""
    return documents.aggregate_headers(
        _read_enriched_lines(spark, data_dir, window, rules)
    )


def nest_products(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible tender's product list in sheet order."""
    eligible_lines = _read_eligible_lines(spark, data_dir, window, rules)
    lines_with_budgets = lines.with_budgets(
        eligible_lines, staged_budgets(spark, data_dir)
    )
    return documents.collect_products(
        staging.normalize_text_columns(lines_with_budgets)
    )


def attach_products(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Join each eligible tender's header to its product list."""
    enriched = materialize(_read_enriched_lines(spark, data_dir, window, rules))
    return documents.with_products(
        documents.aggregate_headers(enriched), documents.collect_products(enriched)
    )


def review_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = DEFAULT_WINDOW,
    rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible tender with the default review fields: an empty note and ``selected`` false."""
    listings = (
        _read_eligible_lines(spark, data_dir, window, rules)
        .select(*LISTING_KEY)
        .distinct()
    )
    return documents.with_review_defaults(listings)


def detail_link(
    spark: SparkSession, data_dir: str, *, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Return the portal page URL of every tender in the exports."""
    tender_ids = staged_lines(spark, data_dir).select("tender_id").dropna().distinct()
    return documents.with_link(tender_ids, rules.link_prefix)
