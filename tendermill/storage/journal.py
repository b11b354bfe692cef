"""Feed progress persisted between jobs: the processed runs and the state saved by each."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.state import format_state
from tendermill.schema import RUN_ORDER
from tendermill.storage.committed import Commit, VersionedTable

UNREADABLE_STATE = "unreadable_state"

# A null ``snapshot_id`` marks a state that was set externally rather than saved by a run.
_SCHEMA = (
    "snapshot_id bigint, feed_id bigint, started_at timestamp_ntz, from_date date, to_date date, "
    "outcome string, reason string, documents bigint, state_json string, recorded_in int"
)


@dataclass(frozen=True)
class JournalEntry:
    """Staged run records that take effect only when ``commit`` is called."""

    table: VersionedTable
    base: Commit
    folder: str

    def runs(self) -> DataFrame:
        """Return the entry's runs with their windows and outcomes."""
        return self.table.read([self.folder]).filter(F.col("snapshot_id").isNotNull())

    def commit(self, **counts: int) -> None:
        """Atomically mark the runs as processed and save their feeds' dates, with ``counts`` as commit metadata."""
        self.table.commit(self.base, [*self.base.folders, self.folder], **counts)
        self.table.compact()


class RunJournal:
    """A journal of feed states and processed runs, stored at ``path``.

    ``initial`` seeds the journal with existing states (``feed_id``, ``state_json``). It applies until the first
    commit, which persists it, and is ignored afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.table = VersionedTable(spark, path, _SCHEMA)
        self._initial = initial

    def states(self) -> DataFrame:
        """Return the current ``state_json`` for each feed."""
        head = self.table.head()
        if self._is_adopting(head):
            return self._initial
        saved_states = self.table.read(head.folders).filter(
            F.col("state_json").isNotNull()
        )
        latest_state = F.max_by("state_json", F.struct("recorded_in", *RUN_ORDER))
        return saved_states.groupBy("feed_id").agg(latest_state.alias("state_json"))

    def runs(self) -> DataFrame:
        """Return every processed run with its window, outcome and failure reason, if any."""
        return self.table.read().filter(F.col("snapshot_id").isNotNull())

    def pending(self, runs: DataFrame) -> DataFrame:
        """Filter out the runs that have already been processed."""
        return runs.join(self.runs(), "snapshot_id", "left_anti")

    def initialize(self) -> None:
        """Write the seed states if the journal has no commits yet."""
        base = self.table.head()
        if self._is_adopting(base):
            self.table.replace(base, self._laid_out(self._initial, 0))

    def prepare(self, outcomes: DataFrame) -> JournalEntry:
        """Stage the outcomes of ``replay_windows`` for commit. Only loaded runs save a new state."""
        base = self.table.head()
        is_loaded = F.col("outcome") == "loaded"
        is_failed = F.col("outcome") == "failed"
        records = self._laid_out(outcomes, base.number + 1).withColumns(
            {
                "state_json": F.when(is_loaded, format_state(F.col("to_date"))),
                "reason": F.when(
                    is_failed, F.coalesce("reason", F.lit(UNREADABLE_STATE))
                ),
            }
        )
        if self._is_adopting(base):
            records = records.unionByName(self._laid_out(self._initial, 0))
        return JournalEntry(self.table, base, self.table.draft(records).name)

    def repair(self, states: DataFrame) -> None:
        """Override the given feeds' states. Their runs that failed on an unreadable state become pending again."""
        self.initialize()
        base = self.table.head()
        retry_keys = states.select("feed_id", F.lit(UNREADABLE_STATE).alias("reason"))
        retained_records = self.table.read(base.folders).join(
            retry_keys, ["feed_id", "reason"], "left_anti"
        )
        self.table.replace(
            base, self._laid_out(states, base.number + 1).unionByName(retained_records)
        )

    def _is_adopting(self, commit: Commit) -> bool:
        return commit.number == 0 and self._initial is not None

    def _laid_out(self, df: DataFrame, commit_number: int) -> DataFrame:
        """Add the commit number and align ``df`` with the journal schema, filling missing columns with null."""
        empty_df = self.table.read([])
        versioned_df = df.withColumn("recorded_in", F.lit(commit_number))
        return empty_df.unionByName(versioned_df, allowMissingColumns=True).select(
            empty_df.columns
        )
