"""Data quality checks on the exports, before any window or category filter is applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.cells import is_missing_marker
from tendermill.functions.tenders import in_categories, type_code
from tendermill.functions.text import has_text
from tendermill.functions.times import to_local_date
from tendermill.operators.staging import normalize_text_columns
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.schema import LISTING_KEY, SHEET_COLUMNS

HEADER_FIELDS = ("tender_name", "organism", "region_name", "publish_date", "close_date")


def reconcile_budgets(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Reconcile sheet and CSV tenders per snapshot, and measure the join fan-out that duplicate ids would cause."""
    sheet = (
        lines.dropna(subset=["tender_id"])
        .groupBy(*LISTING_KEY)
        .agg(F.count("*").alias("lines"))
    )
    amount = F.struct("budget", "currency")
    csv = (
        budgets.dropna(subset=["tender_id"])
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("records"),
            (F.min(amount) != F.max(amount)).alias("disagree"),
        )
    )
    in_sheet = F.col("lines").isNotNull()
    in_csv = F.col("records").isNotNull()
    tenders = sheet.join(csv, LISTING_KEY, "full")
    return tenders.groupBy("snapshot_id").agg(
        F.count_if(in_sheet & in_csv).alias("matched"),
        F.count_if(~in_csv).alias("sheet_only"),
        F.count_if(~in_sheet).alias("csv_only"),
        F.count_if(in_sheet & (F.col("records") > 1)).alias("repeated"),
        F.count_if(in_sheet & F.col("disagree")).alias("conflicting"),
        F.coalesce(F.sum(F.col("lines") * (F.col("records") - 1)), F.lit(0)).alias(
            "extra_lines"
        ),
    )


def header_conflicts(lines: DataFrame) -> DataFrame:
    """Find the header fields whose normalized values conflict across the lines of a listed tender."""
    # Nearly all lines of a tender repeat one header. They are pre-aggregated before the shuffle, the window sees only
    # the distinct header variants within one sheet, and a tender with a single variant skips normalization.
    header_variants = (
        lines.dropna(subset=["tender_id"])
        .groupBy(*LISTING_KEY, *HEADER_FIELDS)
        .agg(F.count("*").alias("lines"), F.min("sheet_row").alias("first_row"))
        .withColumn("spellings", F.count("*").over(Window.partitionBy(*LISTING_KEY)))
        .filter(F.col("spellings") > 1)
    )
    string_cols = [F.col(name).cast("string") for name in HEADER_FIELDS]
    value_counts = (
        normalize_text_columns(header_variants)
        .unpivot(
            [*LISTING_KEY, "lines", "first_row"], string_cols, "field_name", "value"
        )
        .groupBy(*LISTING_KEY, "field_name", "value")
        .agg(F.sum("lines").alias("lines"), F.min("first_row").alias("first_row"))
        .filter(has_text("value"))
    )
    field_stats = value_counts.groupBy(*LISTING_KEY, "field_name").agg(
        F.count("*").alias("distinct_values"),
        F.min("first_row").alias("first_row"),
        (F.sum("lines") - F.min_by("lines", "first_row")).alias("dissenting_lines"),
    )
    return field_stats.filter(F.col("distinct_values") > 1)


def audit_category_filter(
    lines: DataFrame, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Count tenders by type code, substring filter result (``passes``) and exact category match (``intended``)."""
    tenders = lines.dropna(subset=["tender_id"]).groupBy("tender_id").count()
    code = type_code(F.col("tender_id"))
    return tenders.groupBy(
        code.alias("type_code"),
        in_categories(F.col("tender_id"), rules.categories).alias("passes"),
        code.isin(*rules.categories).alias("intended"),
    ).agg(F.count("*").alias("tenders"), F.sum("count").alias("line_count"))


def profile_columns(raw_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Profile each sheet column per run date.

    Reports the number of cells, nulls and missing-value markers, and the distinct count and maximum length of the
    remaining values.
    """
    run_dates = runs.select(
        "snapshot_id", to_local_date("started_at").alias("run_date")
    )
    cells = raw_lines.join(run_dates, "snapshot_id", "left").unpivot(
        "run_date", list(SHEET_COLUMNS), "column_name", "cell"
    )
    value_counts = cells.groupBy("run_date", "column_name", "cell").count()
    is_marker = is_missing_marker(F.col("cell"))
    frequency = F.col("count")
    return value_counts.groupBy("run_date", "column_name").agg(
        F.sum(frequency).alias("cells"),
        F.sum(F.when(F.col("cell").isNull(), frequency).otherwise(0)).alias(
            "null_cells"
        ),
        F.sum(F.when(is_marker, frequency).otherwise(0)).alias("marker_cells"),
        F.count_if(~is_marker).alias("distinct_values"),
        F.max(F.when(~is_marker, F.length("cell"))).cast("bigint").alias("max_length"),
    )
