"""Incremental views of the incoming exports. Each stores its tables and checkpoint under one ``output_dir``.

Late data is always accepted, so there are no watermarks. State holds one small aggregate per key, never raw rows,
and is pre-aggregated before the shuffle, so a tender listed by every feed does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import matched_terms, normalize_text, normalize_wording
from tendermill.functions.times import to_local_date
from tendermill.operators.documents import build_budget_aggregates
from tendermill.operators.lines import filter_by_categories
from tendermill.operators.windows import order_groups_by_run
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.scaling.joins import skew_safe_join
from tendermill.schema import LISTING_KEY, RUN_ORDER
from tendermill.sources.downloads import ready_downloads, summarize_listings
from tendermill.storage.committed import VersionedTable
from tendermill.storage.scratch import materialize
from tendermill.streaming.live_table import LiveTable
from tendermill.streaming.runtime import StreamJob

FEED_BUCKETS = 64

_ALERT_SCHEMA = "tender_id string, term string, snapshot_id bigint, sheet_row bigint"
_CHANGE_SCHEMA = (
    "feed_id bigint, tender_id string, first_close timestamp_ntz, latest_close timestamp_ntz, "
    "extensions bigint, advances bigint"
)


def track_budgets(lines: DataFrame, budgets: DataFrame, output_dir: str) -> StreamJob:
    """Track each listed tender's line count and budget from independent streams of staged lines and budgets.

    The streams are unioned and aggregated rather than joined, which avoids fan-out and lets either arrive first.
    """
    combined = lines.select(*LISTING_KEY, "sheet_row").unionByName(
        budgets, allowMissingColumns=True
    )
    tenders = (
        combined.dropna(subset=["tender_id"])
        .groupBy(*LISTING_KEY)
        .agg(F.count("sheet_row").alias("line_count"), *build_budget_aggregates())
    )
    table = LiveTable(f"{output_dir}/matches", tenders, LISTING_KEY)
    listed_tenders = tenders.filter(F.col("line_count") > 0).fillna(0, "budget")
    return StreamJob(
        listed_tenders, table.upsert, f"{output_dir}/checkpoint", table.read
    )


def _count_publications(tenders: DataFrame) -> DataFrame:
    return tenders.groupBy("publish_day", "region_name").agg(
        F.count("*").alias("tenders"),
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    )


def track_publications(
    lines: DataFrame, output_dir: str, rules: TenderRules = DEFAULT_RULES
) -> StreamJob:
    """Track the exact number of distinct eligible tenders per publication day and region."""
    keys = ["publish_day", "region_name"]
    dated_lines = filter_by_categories(lines, rules.categories).dropna(
        subset=["publish_date"]
    )
    tenders = (
        dated_lines.withColumns(
            {
                "publish_day": to_local_date("publish_date"),
                "region_name": normalize_text(F.col("region_name")),
            }
        )
        .groupBy(*keys, "tender_id")
        .agg(
            F.min("publish_date").alias("first_published"),
            F.max("publish_date").alias("last_published"),
        )
    )
    tenders_table = LiveTable(
        f"{output_dir}/tenders", tenders, [*keys, "tender_id"], partition="publish_day"
    )
    counts_table = LiveTable(f"{output_dir}/counts", _count_publications(tenders), keys)

    def update_counts(batch_df: DataFrame) -> None:
        counts_table.upsert(
            _count_publications(
                tenders_table.read_partitions_of(tenders_table.upsert(batch_df))
            )
        )

    return StreamJob(
        tenders, update_counts, f"{output_dir}/checkpoint", counts_table.read
    )


def track_keywords(
    lines: DataFrame,
    terms: Sequence[str],
    output_dir: str,
    rules: TenderRules = DEFAULT_RULES,
) -> StreamJob:
    """Emit one alert per eligible tender and watched term, referencing the first matching line.

    Alerts are deduplicated against the alerts table, so none is repeated even if the checkpoint is lost.
    """
    keys = ["tender_id", "term"]
    normalized = filter_by_categories(lines, rules.categories).withColumn(
        "wording", normalize_wording(F.col("description"))
    )
    matches = normalized.select(
        "tender_id",
        F.explode(matched_terms(F.col("wording"), terms)).alias("term"),
        F.struct("snapshot_id", "sheet_row").alias("line"),
    )
    alerts_table = VersionedTable(
        lines.sparkSession, f"{output_dir}/alerts", _ALERT_SCHEMA
    )

    def append_new_alerts(batch_df: DataFrame) -> None:
        alerts_table.append_absent(
            batch_df.groupBy(*keys)
            .agg(F.min("line").alias("line"))
            .select(*keys, "line.*"),
            keys,
        )

    return StreamJob(
        matches, append_new_alerts, f"{output_dir}/checkpoint", alerts_table.read
    )


def _summarize_deadline_changes(deadlines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the first and latest deadline and the number of extensions and advances per feed and tender."""
    keys = ["feed_id", "tender_id"]
    run_order = F.struct(*RUN_ORDER)
    deadline = F.col("close_date")
    lagged = (
        order_groups_by_run(deadlines, keys, runs)
        .with_previous("previous", ["close_date"])
        .rows
    )
    return lagged.groupBy(*keys).agg(
        F.min_by(deadline, run_order).alias("first_close"),
        F.max_by(deadline, run_order).alias("latest_close"),
        F.count_if(deadline > F.col("previous.close_date")).alias("extensions"),
        F.count_if(deadline < F.col("previous.close_date")).alias("advances"),
    )


def track_deadlines(
    lines: DataFrame, read_runs: Callable[[], DataFrame], output_dir: str
) -> StreamJob:
    """Track the tenders whose deadline changed between consecutive snapshots of a feed.

    A late line can change the middle of a history, so the histories affected by a batch are recomputed from
    their feed bucket partitions. Lines stay pending until their snapshot appears in ``read_runs()``.
    """
    deadlines = (
        lines.dropna(subset=["tender_id", "close_date"])
        .groupBy(*LISTING_KEY)
        .agg(F.min_by("close_date", "sheet_row").alias("close_date"))
    )

    def join_runs(listings: DataFrame, runs: DataFrame) -> DataFrame:
        bucket = F.pmod(F.hash("feed_id"), F.lit(FEED_BUCKETS))
        # Keep runs on the left: a join uses its left side's session. A stateful stream's session disables AQE, so it
        # would skip the rebalance before the write, and every task would write a small file to every bucket.
        return runs.join(listings, "snapshot_id").withColumn("feed_bucket", bucket)

    keys = ["feed_id", "tender_id"]
    spark = lines.sparkSession
    pending_table = LiveTable(f"{output_dir}/waiting", deadlines, LISTING_KEY)
    template_df = join_runs(pending_table.read(), read_runs())
    history_table = LiveTable(
        f"{output_dir}/seen",
        template_df,
        ["feed_bucket", *LISTING_KEY],
        partition="feed_bucket",
    )
    changes_table = LiveTable(
        f"{output_dir}/changes", spark.createDataFrame([], _CHANGE_SCHEMA), keys
    )

    def update_deadline_changes(listings: DataFrame, runs: DataFrame) -> None:
        upserted = history_table.upsert(join_runs(listings, runs))
        histories = skew_safe_join(
            history_table.read_partitions_of(upserted),
            upserted.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        changes_table.upsert(_summarize_deadline_changes(histories, runs))

    def process_pending(runs: DataFrame) -> None:
        matched_listings = pending_table.read().join(runs, "snapshot_id", "left_semi")
        if not matched_listings.isEmpty():
            update_deadline_changes(matched_listings, runs)
            pending_table.remove(matched_listings)

    def process_batch(batch_df: DataFrame) -> None:
        # Process pending rows first, because the batch may hold a newer deadline for the same listing.
        runs = read_runs()
        batch_df = materialize(batch_df)
        process_pending(runs)
        pending_table.upsert(batch_df.join(runs, "snapshot_id", "left_anti"))
        update_deadline_changes(batch_df, runs)

    def read_changes() -> DataFrame:
        return changes_table.read().filter(F.col("extensions") + F.col("advances") > 0)

    return StreamJob(
        deadlines,
        process_batch,
        f"{output_dir}/checkpoint",
        read_changes,
        lambda: process_pending(read_runs()),
    )


def track_downloads(
    listings: DataFrame, read_runs: Callable[[], DataFrame], output_dir: str
) -> StreamJob:
    """Track the runs whose CSV and ZIP are both complete. A run is dropped if a partial file is listed later."""
    summaries = summarize_listings(listings)
    table = LiveTable(f"{output_dir}/files", summaries, ["snapshot_id"])

    def read_ready_downloads() -> DataFrame:
        return ready_downloads(table.read(), read_runs())

    return StreamJob(
        summaries, table.upsert, f"{output_dir}/checkpoint", read_ready_downloads
    )
