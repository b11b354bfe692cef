"""Compute the publication date window for each run.

A run loads tenders published between its feed's saved date and the run date, and advances the saved date only
if it finds any. Each window therefore depends on all earlier runs of the feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.state import fallback_date, parse_state, saved_date
from tendermill.functions.times import to_local_date, in_window, start_of_day
from tendermill.operators.dedup import keep_first_per_group
from tendermill.operators.documents import nest_documents
from tendermill.operators.lines import filter_by_categories
from tendermill.operators.staging import stage_budgets, stage_selected_lines
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups, get_max_group_size
from tendermill.schema import LISTING_KEY, RUN_ORDER
from tendermill.storage.scratch import materialize

_RUN_COLUMNS = ["snapshot_id", "feed_id", "started_at"]


def _null_to_false(condition: Column) -> Column:
    """Coalesce to false so Spark can't infer a not-null filter, which would also parse every date before a join."""
    return F.coalesce(condition, F.lit(False))


def _is_in_run_window() -> Column:
    """Return whether a line joined to its run was published within the run's window."""
    return _null_to_false(
        in_window(F.col("publish_date"), F.col("from_date"), F.col("to_date"))
    )


def parse_states(states: DataFrame) -> DataFrame:
    """Parse each feed's JSON state into ``(feed_id, readable, saved_date)``."""
    parsed = states.select("feed_id", parse_state(F.col("state_json")).alias("entries"))
    return parsed.select(
        "feed_id",
        F.col("entries").isNotNull().alias("readable"),
        saved_date(F.col("entries")).alias("saved_date"),
    )


def get_next_runs(runs: DataFrame) -> DataFrame:
    """Return the earliest run for each feed."""
    return keep_first_per_group(runs, ["feed_id"], RUN_ORDER)


def order_groups_by_run(
    df: DataFrame, keys: Sequence[str], runs: DataFrame
) -> OrderedGroups:
    """Order groups by run. Each must belong to one feed with at most one row per run, so ``runs`` bounds its size."""
    return OrderedGroups.of(
        df, keys, RUN_ORDER, largest=get_max_group_size(runs, ["feed_id"])
    )


def compute_initial_windows(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each run's window as if it were the next run of its feed.

    ``state_status`` is saved, fallback or unreadable. ``from_date`` is null if the feed's state is unreadable.
    """
    to_date = to_local_date("started_at")
    unreadable = F.col("readable").eqNullSafe(False)
    status = (
        F.when(unreadable, "unreadable")
        .when(F.col("saved_date").isNotNull(), "saved")
        .otherwise("fallback")
    )
    return skew_safe_join(runs, parse_states(states), ["feed_id"], "left").select(
        *_RUN_COLUMNS,
        status.alias("state_status"),
        F.when(~unreadable, F.coalesce("saved_date", fallback_date(to_date))).alias(
            "from_date"
        ),
        to_date.alias("to_date"),
    )


def with_due_line_count(windows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``due_lines``, the count of the snapshot's lines published within its window, regardless of tender id."""
    publication_counts = lines.groupBy("snapshot_id", "publish_date").count()
    due_publications = skew_safe_join(
        publication_counts, windows, ["snapshot_id"]
    ).filter(_is_in_run_window())
    counts = due_publications.groupBy("snapshot_id").agg(
        F.sum("count").alias("due_lines")
    )
    return windows.join(counts, "snapshot_id", "left").fillna(0, "due_lines")


def _count_tenders_by_day(
    runs: DataFrame, lines: DataFrame, rules: TenderRules
) -> DataFrame:
    """Count eligible ``tenders`` by their latest publication ``day``, as one ``days`` array per snapshot.

    Lines published after 00:00 on the run date are excluded. A window's end is known in advance, so these
    counts are all that is needed from the lines, regardless of the window's start.
    """
    return (
        skew_safe_join(
            filter_by_categories(lines, rules.categories),
            runs.select(*RUN_ORDER),
            ["snapshot_id"],
        )
        .filter(
            _null_to_false(
                F.col("publish_date") <= start_of_day(to_local_date("started_at"))
            )
        )
        .groupBy(*LISTING_KEY)
        .agg(to_local_date(F.max("publish_date")).alias("day"))
        .groupBy("snapshot_id", "day")
        .agg(F.count("*").alias("tenders"))
        .groupBy("snapshot_id")
        .agg(F.collect_list(F.struct("day", "tenders")).alias("days"))
    )


def _get_last_saved_date(advancing_runs: Column) -> Column:
    """Return the date saved by the last run in the array, or null if the array is empty."""
    return to_local_date(F.try_element_at(advancing_runs, F.lit(-1))["started_at"])


def _find_advancing_runs(initial_windows: DataFrame) -> DataFrame:
    """Collect each day's first run that loaded tenders into an ordered ``advances`` array per feed.

    This is the only sequential step. A run loads if its ``newest`` tender is on or after its window's start.
    Among same-day runs with the same ``newest``, only the first can advance the saved date, so the size of the
    array to fold is bounded by the date range rather than the number of runs.
    """
    candidates = (
        initial_windows.dropna(subset=["from_date", "days"])
        .groupBy(
            "feed_id", "from_date", "to_date", F.array_max("days.day").alias("newest")
        )
        .agg(F.min(F.struct(*RUN_ORDER)).alias("run"))
    )

    def append_if_advancing(acc: Column, candidate: Column) -> Column:
        last_saved_date = _get_last_saved_date(acc)
        has_tenders = candidate["newest"] >= F.coalesce(
            last_saved_date, candidate["from_date"]
        )
        advances_date = has_tenders & ~last_saved_date.eqNullSafe(candidate["to_date"])
        return F.when(advances_date, F.array_append(acc, candidate["run"])).otherwise(
            acc
        )

    sorted_runs = F.sort_array(
        F.collect_list(F.struct("run", "from_date", "to_date", "newest"))
    )
    empty_runs = F.array().cast(
        "array<struct<started_at:timestamp_ntz,snapshot_id:bigint>>"
    )
    return candidates.groupBy("feed_id").agg(
        F.aggregate(sorted_runs, empty_runs, append_if_advancing).alias("advances")
    )


def replay_windows(
    runs: DataFrame,
    states: DataFrame,
    lines: DataFrame,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each run's window, ``documents`` count and ``outcome`` as if the runs executed sequentially.

    The outcome is loaded, empty, or failed if the feed's state is unreadable.
    """
    initial_windows = compute_initial_windows(runs, states).join(
        _count_tenders_by_day(runs, lines, rules), "snapshot_id", "left"
    )
    initial_windows = materialize(initial_windows)

    earlier_runs = F.filter("advances", lambda run: run < F.struct(*RUN_ORDER))
    windows = skew_safe_join(
        initial_windows, _find_advancing_runs(initial_windows), ["feed_id"], "left"
    ).withColumn(
        "from_date", F.coalesce(_get_last_saved_date(earlier_runs), "from_date")
    )

    due_days = F.filter("days", lambda entry: entry["day"] >= F.col("from_date"))
    due_count = F.aggregate(
        due_days, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["tenders"]
    )
    windows_with_counts = windows.withColumn(
        "documents", F.coalesce(due_count, F.lit(0))
    )
    outcome = (
        F.when(F.isnull("from_date"), "failed")
        .when(F.col("documents") > 0, "loaded")
        .otherwise("empty")
    )
    return windows_with_counts.select(
        *_RUN_COLUMNS, "from_date", "to_date", outcome.alias("outcome"), "documents"
    )


def filter_eligible_run_lines(
    lines: DataFrame, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Filter staged lines by category and run window. The lines must already have their run's window columns."""
    return filter_by_categories(lines, rules.categories).filter(_is_in_run_window())


def build_run_documents(
    raw_lines: DataFrame,
    raw_budgets: DataFrame,
    windows: DataFrame,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the documents for the runs from ``replay_windows``, each with its run's ``started_at``."""
    loaded_runs = windows.filter(F.col("outcome") == "loaded").select(
        *RUN_ORDER, "from_date", "to_date"
    )
    # Join before staging to avoid parsing rows from other snapshots.
    lines = stage_selected_lines(
        skew_safe_join(raw_lines, loaded_runs, ["snapshot_id"]),
        _is_in_run_window(),
        rules.categories,
    )
    budgets = stage_budgets(skew_safe_join(raw_budgets, loaded_runs, ["snapshot_id"]))
    return nest_documents(lines, budgets, rules, carry=["started_at"])
