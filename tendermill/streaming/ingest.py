"""Streaming ingestion, as an alternative to scheduled batch loads.

Each micro-batch is a regular load. State is kept in the store and the journal because a tender's first version
must take precedence indefinitely, which a watermark would not allow. Runs should arrive in order across
micro-batches; order within a micro-batch doesn't matter.
"""

from pyspark.sql import DataFrame

from tendermill.plans.loading import Loader
from tendermill.sources.exports import Quarantine
from tendermill.sources.tables import read_table
from tendermill.streaming.runtime import StreamJob


def ingest_snapshots(
    snapshots: DataFrame, data_dir: str, loader: Loader, checkpoint: str
) -> StreamJob:
    """Load each snapshot as it arrives. Its lines and budgets must already be fully written to ``data_dir``."""

    def load_batch(batch: DataFrame) -> None:
        # Re-read the tables for each micro-batch to pick up newly landed files.
        lines = read_table(snapshots.sparkSession, data_dir, "tender_lines")
        budgets = read_table(snapshots.sparkSession, data_dir, "tender_budgets")
        loader.load_snapshots(batch, lines, budgets)

    return StreamJob(snapshots, load_batch, checkpoint, loader.store.documents)


def ingest_exports(
    exports: DataFrame, loader: Loader, quarantine: Quarantine, checkpoint: str
) -> StreamJob:
    """Load each ZIP and CSV pair as it lands, quarantining invalid pairs."""
    return StreamJob(
        exports,
        lambda batch: loader.load_exports(batch, quarantine),
        checkpoint,
        loader.store.documents,
    )
