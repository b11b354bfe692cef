"""Read and prepare the input tables used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.operators.dedup import deduplicate_tenders
from tendermill.operators.staging import stage_budgets, stage_lines
from tendermill.operators.windows import replay_windows, build_run_documents
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.sources.tables import read_table
from tendermill.storage.journal import RunJournal
from tendermill.storage.scratch import resolve_output_folder, write_table
from tendermill.storage.store import TenderStore


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed product lines of all snapshots."""
    return stage_lines(read_table(spark, data_dir, "tender_lines"))


def staged_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed budget records of all snapshots."""
    return stage_budgets(read_table(spark, data_dir, "tender_budgets"))


def stored_tenders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the oldest document of each tender with an id, from ``store_dir`` if given, else ``tender_store``."""
    if store_dir:
        return TenderStore(spark, store_dir).tenders()
    return deduplicate_tenders(read_table(spark, data_dir, "tender_store"))


def read_stored_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read all documents with their ``record_id``, including duplicates, from ``store_dir`` or ``tender_store``."""
    return (
        TenderStore(spark, store_dir).records()
        if store_dir
        else read_table(spark, data_dir, "tender_store")
    )


def _open_existing_journal(spark: SparkSession, state_dir: str) -> RunJournal:
    journal = RunJournal(spark, state_dir)
    if not journal.table.head().number:
        raise FileNotFoundError(f"no state has been saved at {state_dir}")
    return journal


def feed_states(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each feed's ``state_json`` from the journal at ``state_dir`` if given, else the ``feed_states`` table."""
    return (
        _open_existing_journal(spark, state_dir).states()
        if state_dir
        else read_table(spark, data_dir, "feed_states")
    )


def get_pending_runs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the snapshots not yet consumed by the journal at ``state_dir``, or all of them if none is given."""
    runs = read_table(spark, data_dir, "feed_snapshots")
    return _open_existing_journal(spark, state_dir).pending(runs) if state_dir else runs


def get_replayed_runs(
    spark: SparkSession,
    data_dir: str,
    rules: TenderRules = DEFAULT_RULES,
    state_dir: str | None = None,
) -> DataFrame:
    """Return each snapshot's window and outcome, as recorded at ``state_dir`` or else computed by in-order replay.

    The result is written out so that Spark knows its size and can join it to the lines without shuffling them.
    """
    runs = get_pending_runs(spark, data_dir, state_dir)
    states = feed_states(spark, data_dir, state_dir)
    windows = replay_windows(runs, states, staged_lines(spark, data_dir), rules)
    if state_dir:
        snapshots = read_table(spark, data_dir, "feed_snapshots")
        consumed_runs = (
            _open_existing_journal(spark, state_dir)
            .runs()
            .join(snapshots, "snapshot_id", "left_semi")
        )
        windows = windows.unionByName(consumed_runs.select(windows.columns))
    return write_table(windows, resolve_output_folder(spark, None, "windows"))


def get_replayed_documents(
    spark: SparkSession,
    data_dir: str,
    rules: TenderRules = DEFAULT_RULES,
    state_dir: str | None = None,
) -> DataFrame:
    """Return the documents produced by the replayed runs, each with its run's ``snapshot_id`` and ``started_at``."""
    lines = read_table(spark, data_dir, "tender_lines")
    budgets = read_table(spark, data_dir, "tender_budgets")
    return build_run_documents(
        lines, budgets, get_replayed_runs(spark, data_dir, rules, state_dir), rules
    )
