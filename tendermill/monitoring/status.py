"""Point-in-time feed status, based on the store and state written by the load jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_between,
)
from tendermill.monitoring.store_checks import is_unsound
from tendermill.operators.windows import compute_initial_windows
from tendermill.reports.worklists import is_pending_review
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.quantiles import compute_exact_quantiles
from tendermill.storage.scratch import materialize
from tendermill.storage.store import TenderStore


def summarize_feed_status(
    store: TenderStore,
    runs: DataFrame,
    states: DataFrame,
    as_of: datetime,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the next window, document counts, review backlog and median delay per feed in ``runs`` or ``states``.

    Documents with no matching run are counted under a null ``feed_id``.
    """

    def join_runs(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, runs, ["snapshot_id"], "left")

    documents = store.read().select(
        "snapshot_id", "publish_date", is_unsound(rules).alias("is_unsound")
    )
    delay_hours = (
        seconds_between(F.col("publish_date"), F.col("started_at")).cast("double")
        / SECONDS_PER_HOUR
    )
    documents = materialize(
        join_runs(documents).select("feed_id", "is_unsound", delay_hours.alias("delay"))
    )
    backlog = join_runs(
        store.tenders("snapshot_id")
        .filter(is_pending_review(as_of))
        .groupBy("snapshot_id")
        .count()
    )
    counts = skew_safe_join(
        documents.groupBy("feed_id").agg(
            F.count("*").alias("documents"), F.count_if("is_unsound").alias("unsound")
        ),
        backlog.groupBy("feed_id").agg(F.sum("count").alias("awaiting_review")),
        ["feed_id"],
        "left",
    )

    feeds = runs.select("feed_id").union(states.select("feed_id")).dropna().distinct()
    next_runs = feeds.withColumns(
        {
            "snapshot_id": F.lit(None).cast("bigint"),
            "started_at": timestamp_ntz_literal(as_of),
        }
    )
    medians = compute_exact_quantiles(
        documents.dropna(subset=["delay"]),
        ["feed_id"],
        "delay",
        {"median_delay_hours": 0.5},
    )
    status = (
        compute_initial_windows(next_runs, states)
        .join(counts, "feed_id", "full")
        .join(medians, "feed_id", "left")
    )
    count_cols = ["documents", "awaiting_review", "unsound"]
    return status.fillna(0, count_cols).select(
        "feed_id", "state_status", "from_date", *count_cols, "median_delay_hours"
    )
