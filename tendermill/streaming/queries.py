"""Streaming queries that process all available input and return the current result.

When rerun with the same ``output`` folder, each query processes only the files added since its last run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators.staging import stage_budgets, stage_lines
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.sources.tables import read_table, stream_table
from tendermill.storage.scratch import resolve_output_folder
from tendermill.streaming import trackers

WATCHED_TERMS = ("arroz", "azucar", "lentejas")


def _stream_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_lines(stream_table(spark, data_dir, "tender_lines"))


def stream_budget_match(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each listed tender's budget from independent streams of lines and budgets."""
    budgets = stage_budgets(stream_table(spark, data_dir, "tender_budgets"))
    output_dir = resolve_output_folder(spark, output, "budget-match")
    return trackers.track_budgets(
        _stream_staged_lines(spark, data_dir), budgets, output_dir
    ).drain()


def stream_daily_publications(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the distinct tenders published per day and region. Relisted tenders count once."""
    output_dir = resolve_output_folder(spark, output, "publications")
    return trackers.track_publications(
        _stream_staged_lines(spark, data_dir), output_dir, rules
    ).drain()


def stream_keyword_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = WATCHED_TERMS,
    output: str | None = None,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Emit an alert the first time an eligible tender matches each watched product term."""
    output_dir = resolve_output_folder(spark, output, "alerts")
    return trackers.track_keywords(
        _stream_staged_lines(spark, data_dir), terms, output_dir, rules
    ).drain()


def stream_deadline_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the tenders whose deadline was extended or brought forward."""
    read_runs = partial(read_table, spark, data_dir, "feed_snapshots")
    output_dir = resolve_output_folder(spark, output, "deadlines")
    return trackers.track_deadlines(
        _stream_staged_lines(spark, data_dir), read_runs, output_dir
    ).drain()


def stream_download_ready(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the runs whose CSV and ZIP are both complete and ready to load."""
    listings = stream_table(spark, data_dir, "download_listings")
    read_runs = partial(read_table, spark, data_dir, "feed_snapshots")
    return trackers.track_downloads(
        listings, read_runs, resolve_output_folder(spark, output, "downloads")
    ).drain()
