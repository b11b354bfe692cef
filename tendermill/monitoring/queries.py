"""Monitoring queries for feed exports and load results.

If a ``store`` or ``state`` maintained by the load jobs is given, it is read instead of the table in ``data_dir``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tendermill.inputs import (
    feed_states,
    get_pending_runs,
    get_replayed_documents,
    get_replayed_runs,
    staged_budgets,
    staged_lines,
    read_stored_records,
)
from tendermill.monitoring import changes, export_checks, feeds, store_checks
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.sources.tables import read_table
from tendermill.storage.scratch import resolve_output_folder, write_table

log = logging.getLogger(__name__)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of working days in which a feed delivered no lines."""
    return feeds.detect_outages(
        read_table(spark, data_dir, "feed_snapshots"),
        read_table(spark, data_dir, "tender_lines"),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of tenders added, removed and changed between each feed's consecutive exports."""
    return changes.diff_snapshots(
        staged_lines(spark, data_dir), read_table(spark, data_dir, "feed_snapshots")
    )


def tender_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Write every version of each tender's header, with its validity period in the feed."""
    history = changes.build_version_history(
        staged_lines(spark, data_dir),
        staged_budgets(spark, data_dir),
        read_table(spark, data_dir, "feed_snapshots"),
        rules,
    )
    return write_table(history, resolve_output_folder(spark, output, "history"))


def discarded_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    state: str | None = None,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Return retained documents that are stale because a later, changed version was treated as a duplicate."""
    documents = get_replayed_documents(spark, data_dir, rules, state)
    return changes.find_discarded_corrections(
        documents, read_stored_records(spark, data_dir, store)
    )


def reviews_lost_to_dedup(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Return the notes and selections that would be lost by deduplicating the store."""
    return store_checks.find_at_risk_reviews(
        read_stored_records(spark, data_dir, store)
    )


def store_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    rules: TenderRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the stored documents, returning one row per document and violated rule."""
    return store_checks.audit_records(
        read_stored_records(spark, data_dir, store), rules
    )


def budget_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tenders without a budget, budgets without a tender and duplicate CSV ids for each snapshot."""
    return export_checks.reconcile_budgets(
        staged_lines(spark, data_dir), staged_budgets(spark, data_dir)
    )


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tenders whose lines have conflicting header values, of which documents keep only the first."""
    return export_checks.header_conflicts(staged_lines(spark, data_dir))


def category_filter_audit(
    spark: SparkSession, data_dir: str, *, rules: TenderRules = DEFAULT_RULES
) -> DataFrame:
    """Report which type codes the substring category filter includes or excludes, and whether that is intended."""
    return export_checks.audit_category_filter(staged_lines(spark, data_dir), rules)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sheet column by day to detect drift or data quality issues in the portal's export."""
    return export_checks.profile_columns(
        read_table(spark, data_dir, "tender_lines"),
        read_table(spark, data_dir, "feed_snapshots"),
    )
