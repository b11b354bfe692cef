"""Staging of raw exports into typed columns with standardized names. All steps are narrow, so there is no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.cells import (
    is_missing_marker,
    null_if_missing,
    parse_amount,
    parse_quantity,
    parse_timestamp,
)
from tendermill.functions.tenders import in_categories
from tendermill.functions.text import normalize_text, normalize_wording
from tendermill.schema import STAGED_NAMES, UNUSED_COLUMNS

_LINE_PARSERS = {
    "tender_id": null_if_missing,
    "tender_name": null_if_missing,
    "organism": null_if_missing,
    "region_name": null_if_missing,
    "publish_date": parse_timestamp,
    "close_date": parse_timestamp,
    "description": null_if_missing,
    "unit": null_if_missing,
    "qty": parse_quantity,
}

TEXT_NORMALIZERS = {
    "tender_name": normalize_wording,
    "organism": normalize_text,
    "region_name": normalize_text,
    "description": normalize_wording,
    "unit": normalize_text,
}


def drop_unused_columns(raw_df: DataFrame) -> DataFrame:
    """Drop the sheet columns that documents don't use. Missing columns are ignored."""
    return raw_df.drop(*UNUSED_COLUMNS)


def rename_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Rename raw line or budget columns to their staged names."""
    return raw_df.withColumnsRenamed(STAGED_NAMES)


def stage_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse raw product lines, converting missing-value markers and invalid dates or quantities to null.

    Text is not normalized. Columns that don't come from the sheet pass through unchanged.
    """
    parsed_cols = {name: parse(F.col(name)) for name, parse in _LINE_PARSERS.items()}
    return rename_raw_columns(drop_unused_columns(raw_lines)).withColumns(parsed_cols)


def stage_selected_lines(
    raw_lines: DataFrame, date_filter: Column, categories: Sequence[str] | None = None
) -> DataFrame:
    """Stage lines as in ``stage_lines``, filtering on ``publish_date`` and optionally on category.

    The category filter uses the raw id to allow predicate pushdown. The date is then parsed once, and the
    remaining columns are parsed only for lines that pass the filters.
    """
    lines = rename_raw_columns(drop_unused_columns(raw_lines))
    tender_id = F.col("tender_id")
    if categories is not None:
        lines = lines.filter(
            in_categories(tender_id, categories) & ~is_missing_marker(tender_id)
        )
    # Use explode to parse only once: Spark inlines projected expressions into filters, but not generator output.
    lines_with_dates = lines.withColumn(
        "publish_date", F.explode(F.array(parse_timestamp(F.col("publish_date"))))
    )
    parsed_cols = {
        name: parse(F.col(name))
        for name, parse in _LINE_PARSERS.items()
        if name != "publish_date"
    }
    return lines_with_dates.filter(date_filter).withColumns(parsed_cols)


def stage_budgets(raw_budgets: DataFrame) -> DataFrame:
    """Parse raw budget records. Amounts that are not integers default to 0, with ``amount_known`` set to false."""
    parsed = rename_raw_columns(raw_budgets).withColumn(
        "amount", parse_amount(F.col("budget"))
    )
    return parsed.select(
        "snapshot_id",
        "csv_row",
        null_if_missing(F.col("tender_id")).alias("tender_id"),
        null_if_missing(F.col("currency")).alias("currency"),
        F.coalesce("amount", F.lit(0)).alias("budget"),
        F.col("amount").isNotNull().alias("amount_known"),
    )


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Normalize the ``TEXT_NORMALIZERS`` columns that are present in the DataFrame."""
    text_cols = TEXT_NORMALIZERS.keys() & set(df.columns)
    return df.withColumns(
        {name: TEXT_NORMALIZERS[name](F.col(name)) for name in text_cols}
    )
