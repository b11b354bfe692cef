"""A versioned Parquet table with atomic commits.

Each write goes to a new folder under ``data`` and becomes visible once a numbered manifest under ``commits``
references it, so an interrupted job leaves the previous version readable. Committed files are never modified
or deleted. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.storage.files import Folder, UniqueFolder

# Once a tier has this many folders, ``compact`` merges them into one folder in the next tier.
FOLDERS_PER_MERGE = 16
# Tier for a folder that held the whole table when written. There is at most one, so it is never compacted.
_UNPARTITIONED = -1


@dataclass(frozen=True)
class Commit:
    """A table version: its number, active data folders and writer-supplied metadata (``notes``).

    Appended folders are in compaction tier 0. ``tiers`` maps every other folder to its tier.
    """

    number: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    tiers: Mapping[str, int] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class VersionedTable:
    """A table at ``path`` with a declared schema, empty until its first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")

    def head(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        upper = 1
        while self._commits.holds(_manifest_name(upper)):
            upper *= 2
        next_version = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda version: not self._commits.holds(_manifest_name(version)),
        )
        if next_version == 1:
            return Commit()
        return Commit(
            **json.loads(self._commits.read_text(_manifest_name(next_version - 1)))
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given data folders, defaulting to those of the latest commit."""
        folders = self.head().folders if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*(f"{self._data.path}/{name}" for name in folders)).drop(
            "write_id"
        )

    def draft(self, df: DataFrame) -> UniqueFolder:
        """Stage rows in a new data folder without committing them."""
        folder = UniqueFolder(self.spark, self._data.path, "write_id=w")
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        df = df.hint("rebalance", *self._partition_by) if self._partition_by else df
        df.write.parquet(folder.path, partitionBy=self._partition_by)
        return folder

    def commit(
        self, base: Commit, folders: Sequence[str], tier: int = 0, **metadata: Any
    ) -> None:
        """Commit ``folders`` as the next version, assigning new ones to ``tier``. Fails if ``base`` is stale."""
        tiers = {
            name: base.tiers.get(name, 0) if name in base.folders else tier
            for name in folders
        }
        commit = Commit(
            base.number + 1,
            list(folders),
            metadata,
            {name: tier for name, tier in tiers.items() if tier},
        )
        self._commits.publish_text(
            _manifest_name(commit.number), json.dumps(asdict(commit), indent=2)
        )

    def append(self, base: Commit, df: DataFrame, **metadata: Any) -> int:
        """Append rows and return their count. Empty input creates no commit."""
        staged = self.draft(df)
        row_count = self.read([staged.name]).count()
        if row_count:
            self.commit(
                base,
                [*base.folders, staged.name],
                0 if base.folders else _UNPARTITIONED,
                **metadata,
            )
        else:
            staged.discard()
        return row_count

    def append_absent(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Append only the rows whose key is not yet in the table, making the call idempotent."""
        self.compact()
        base = self.head()
        return self.append(
            base, df.join(self.read(base.folders), list(keys), "left_anti")
        )

    def replace(self, base: Commit, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table's contents with ``df``."""
        self.commit(base, [self.draft(df).name], _UNPARTITIONED, **metadata)

    def rewrite_where(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the folders that contain any of the keys using ``transform``. Other folders are unchanged."""
        base = self.head()
        if not base.folders:
            return
        folder = F.regexp_extract(
            "_metadata.file_path", ".*/(write_id=[^/]+)", 1
        ).alias("folder")
        matches = (
            self.read(base.folders)
            .select(*keys.columns, folder)
            .join(keys, keys.columns, "left_semi")
        )
        if names := [name for (name,) in matches.select("folder").distinct().collect()]:
            tiers = [base.tiers.get(name, 0) for name in names]
            self._rewrite(
                base,
                names,
                transform,
                _UNPARTITIONED if _UNPARTITIONED in tiers else max(tiers),
            )

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge the folders of the lowest full tier, applying ``transform`` to their rows.

        Only folders in the same tier are merged, which keeps write amplification logarithmic.
        """
        base = self.head()
        folders_by_tier = defaultdict(list)
        for name in base.folders:
            folders_by_tier[base.tiers.get(name, 0)].append(name)
        if full_tiers := [
            tier
            for tier, names in folders_by_tier.items()
            if len(names) >= FOLDERS_PER_MERGE
        ]:
            self._rewrite(
                base, folders_by_tier[min(full_tiers)], transform, min(full_tiers) + 1
            )

    def _rewrite(
        self,
        base: Commit,
        names: Sequence[str],
        func: Callable[[DataFrame], DataFrame],
        tier: int,
    ) -> None:
        unchanged = [name for name in base.folders if name not in names]
        self.commit(
            base,
            [*unchanged, self.draft(func(self.read(names))).name],
            tier,
            **base.notes,
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned data folders, which are safe to delete while no job is using the table."""
        active_folders = {name.partition("/")[0] for name in self.head().folders}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active_folders
        ]
