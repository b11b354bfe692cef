"""A keyed table that a streaming job keeps up to date through upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.operators.dedup import keep_first_per_group
from tendermill.storage.committed import VersionedTable


class LiveTable:
    """A merge-on-read table at ``path`` with the schema of ``template_df``.

    Each batch appends only its changed rows, and reads return the latest row per key.
    ``partition`` names a low-cardinality key column to partition the files by.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        partition: str | None = None,
    ):
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*template_df.dtypes, ("written_in", "int")]
        )
        self.table = VersionedTable(
            template_df.sparkSession, path, schema, [partition] if partition else []
        )
        self._keys = list(keys)
        self._columns = template_df.columns
        self._partition = partition

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self.table.head().folders
        df = self.table.read(folders)
        return (self._current(df) if len(folders) > 1 else df).select(*self._columns)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the latest rows of the partitions present in ``df``, pruning all other partitions."""
        partition_col = F.col(self._partition).cast("string")
        return self.read().filter(
            partition_col.isin(
                [value for (value,) in df.select(partition_col).distinct().collect()]
            )
        )

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Insert or update rows by key and return the written rows."""
        self.table.compact(self._current)
        base = self.table.head()
        self.table.append(
            base,
            changes.select(*self._columns, F.lit(base.number + 1).alias("written_in")),
        )
        return self.table.read(self.table.head().folders[len(base.folders) :]).select(
            *self._columns
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``keys_df`` by rewriting the table."""
        base = self.table.head()
        self.table.replace(
            base,
            self._current(self.table.read(base.folders)).join(
                keys_df, self._keys, "left_anti"
            ),
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return keep_first_per_group(df, self._keys, [F.desc("written_in")])
