"""Track tender changes between exports, which are not visible in a store that keeps only the first version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.operators.dedup import deduplicate_tenders
from tendermill.operators.documents import build_document_headers
from tendermill.operators.lines import filter_by_categories
from tendermill.operators.windows import order_groups_by_run
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.schema import LISTING_KEY, RUN_ORDER

VERSIONED_FIELDS = (
    "tender_name",
    "publish_date",
    "close_date",
    "prod_count",
    "budget",
    "currency",
)
CORRECTABLE_FIELDS = (
    "tender_name",
    "organism",
    "region_name",
    "publish_date",
    "close_date",
    "budget",
    "currency",
    "products",
)


def _compute_content_hashes(lines: DataFrame) -> DataFrame:
    """Compute each listed tender's ``content`` checksum: its line count and the sum of its 64-bit line hashes.

    The sum is order-independent but sensitive to duplicates. It is pre-aggregated map-side, so no text is shuffled.
    """
    value_cols = lines.drop("sheet_row", *LISTING_KEY).columns
    # xxhash64 skips nulls, so null flags are hashed too. The 32-bit halves are summed separately to avoid overflow.
    hashed = lines.withColumn(
        "hash", F.xxhash64(*value_cols, *(F.isnull(name) for name in value_cols))
    )
    checksum = F.struct(
        F.count("*").alias("lines"),
        F.sum(F.shiftright("hash", 32)).alias("high"),
        F.sum(F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    return (
        hashed.filter(F.col("tender_id").isNotNull())
        .groupBy(*LISTING_KEY)
        .agg(checksum.alias("content"))
    )


def diff_snapshots(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the tenders added, removed or changed between each feed's consecutive non-empty snapshots."""
    non_empty_runs = runs.join(lines.select("snapshot_id").distinct(), "snapshot_id")
    snapshot_pairs = (
        order_groups_by_run(non_empty_runs, ["feed_id"], runs)
        .with_previous("previous", ["snapshot_id"])
        .rows.filter(F.col("previous").isNotNull())
        .select(
            "feed_id",
            F.col("snapshot_id").alias("later"),
            F.col("previous.snapshot_id").alias("earlier"),
        )
    )
    exploded_pairs = snapshot_pairs.withColumn(
        "snapshot_id", F.explode(F.array("earlier", "later"))
    )

    def get_checksum(snapshot_col: str) -> Column:
        return F.max(
            F.when(F.col("snapshot_id") == F.col(snapshot_col), F.col("content"))
        )

    compared = (
        _compute_content_hashes(lines)
        .join(exploded_pairs, "snapshot_id")
        .groupBy("later", "tender_id", "feed_id", "earlier")
        .agg(
            get_checksum("earlier").alias("before"),
            get_checksum("later").alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    return compared.filter(~before.eqNullSafe(after)).select(
        F.col("later").alias("snapshot_id"),
        "tender_id",
        "feed_id",
        F.col("earlier").alias("previous_snapshot_id"),
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        F.coalesce(before["lines"], F.lit(0)).alias("lines_before"),
        F.coalesce(after["lines"], F.lit(0)).alias("lines_after"),
    )


def build_version_history(
    lines: DataFrame,
    budgets: DataFrame,
    runs: DataFrame,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Build an SCD Type 2 history of each eligible tender's header, with each version's validity period per feed."""
    key_cols = ["feed_id", "tender_id"]
    eligible = filter_by_categories(lines, rules.categories).filter(
        F.col("publish_date").isNotNull()
    )
    headers = build_document_headers(eligible, budgets).select(
        *LISTING_KEY, F.struct(*VERSIONED_FIELDS).alias("header")
    )

    is_new_version = ~F.col("header").eqNullSafe(F.col("previous.header"))
    observations = (
        order_groups_by_run(headers.join(runs, "snapshot_id"), key_cols, runs)
        .with_previous("previous", ["header"])
        .with_running_totals(shown=is_new_version.cast("int"))
        .rows
    )
    # The row that opens a version also closes the previous one, so it is assigned to both.
    current = F.col("shown")
    version_numbers = F.when(
        is_new_version & (current > 1), F.array(current, current - 1)
    ).otherwise(F.array(current))
    in_version = current == F.col("version_no")
    versions = (
        observations.withColumn("version_no", F.explode(version_numbers))
        .groupBy(*key_cols, "version_no")
        .agg(
            F.min_by("header", "shown").alias("header"),
            F.min("started_at").alias("valid_from"),
            F.max(F.when(~in_version, F.col("started_at"))).alias("valid_to"),
            F.count_if(in_version).alias("sightings"),
        )
    )
    return versions.select(
        *key_cols, "version_no", "header.*", "valid_from", "valid_to", "sightings"
    )


def find_discarded_corrections(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Find tenders whose retained document (stored, or else first emitted) differs from the latest one emitted."""
    fields = F.struct(*CORRECTABLE_FIELDS)
    order = F.struct(*RUN_ORDER)
    emitted = documents.groupBy("tender_id").agg(
        F.min_by(fields, order).alias("earliest"),
        F.max_by(fields, order).alias("latest"),
        F.max_by("snapshot_id", order).alias("latest_snapshot_id"),
    )
    stored = deduplicate_tenders(records).select("tender_id", fields.alias("stored"))

    retained = F.coalesce("stored", "earliest")
    latest = F.col("latest")
    changed_fields = [
        F.when(~retained[name].eqNullSafe(latest[name]), name)
        for name in CORRECTABLE_FIELDS
    ]
    return (
        emitted.join(stored, "tender_id", "left")
        .filter(retained != latest)
        .select(
            "tender_id",
            "latest_snapshot_id",
            F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
            retained["close_date"].alias("kept_close_date"),
            latest["close_date"].alias("latest_close_date"),
            retained["budget"].alias("kept_budget"),
            latest["budget"].alias("latest_budget"),
        )
    )
