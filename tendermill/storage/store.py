"""The tender document store shared by all feeds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.operators.dedup import (
    merge_duplicate_reviews,
    keep_first_per_group,
    count_duplicates,
)
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups
from tendermill.schema import (
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    REVIEW_COLUMNS,
    RUN_ORDER,
)
from tendermill.storage.committed import Commit, VersionedTable
from tendermill.storage.scratch import materialize

# Lineage columns: seed documents have ``record_id``; documents loaded by a run have the other two.
_LINEAGE_FIELDS = {
    "record_id": "bigint",
    "snapshot_id": "bigint",
    "started_at": "timestamp_ntz",
}
_SCHEMA = ", ".join(
    [
        DOCUMENT_SCHEMA,
        *(f"{col} {dtype}" for col, dtype in _LINEAGE_FIELDS.items()),
        "inserted_in int, updated_in int",
    ]
)

# Oldest first. ``inserted_in`` is the number of the commit that added the document.
INSERTION_ORDER = ["inserted_in", "record_id", *RUN_ORDER]


@dataclass(frozen=True)
class DeduplicationResult:
    """Counts of documents deleted by deduplication: the total, and ``(tender_id, deleted)`` rows."""

    total: int
    by_tender: DataFrame


def _with_commit_metadata(documents: DataFrame, commit_number: int) -> DataFrame:
    """Align documents with the store schema, marking them as inserted by the given commit."""
    lineage_cols = [
        (F.col(name) if name in documents.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in _LINEAGE_FIELDS.items()
    ]
    return documents.select(
        *DOCUMENT_COLUMNS,
        *lineage_cols,
        F.lit(commit_number).alias("inserted_in"),
        F.lit(None).cast("int").alias("updated_in"),
    )


class TenderStore:
    """A store of tender documents at ``path``. Every change is a single commit.

    ``initial`` seeds the store with an existing collection (documents with a ``record_id``). It serves as the
    store's contents until the first commit, which persists it, and is ignored afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.table = VersionedTable(spark, path, _SCHEMA)
        self._initial = None if initial is None else _with_commit_metadata(initial, 0)

    def read(self) -> DataFrame:
        """Return all stored documents with their lineage and ``INSERTION_ORDER`` columns."""
        return self._content(self.table.head())

    def documents(self) -> DataFrame:
        """Return all stored documents with their ``record_id`` (if seeded) or source run's ``snapshot_id``."""
        return self.read().select(*DOCUMENT_COLUMNS, "record_id", "snapshot_id")

    def tenders(self, *lineage_cols: str) -> DataFrame:
        """Return the oldest document per non-null ``tender_id``, with any ``lineage_cols`` such as ``snapshot_id``.

        No shuffle is needed if the store is already deduplicated.
        """
        head = self._existing_head()
        with_id = self._content(head).filter(F.col("tender_id").isNotNull())
        deduped = (
            with_id
            if head.notes.get("unique")
            else keep_first_per_group(with_id, ["tender_id"], INSERTION_ORDER)
        )
        return deduped.select(*DOCUMENT_COLUMNS, *lineage_cols)

    def records(self) -> DataFrame:
        """Return all stored documents in the ``tender_store`` schema, with ``record_id`` in insertion order.

        Seed documents keep their ids, and loaded documents are numbered after the highest seed id.
        """
        stored = self._content(self._existing_head())
        is_seed = F.col("inserted_in") == 0
        max_seed_id = stored.filter(is_seed).agg(F.max("record_id")).first()[0] or 0
        loaded = OrderedGroups.of(
            stored.filter(~is_seed), [], [*INSERTION_ORDER, "tender_id"]
        ).with_row_number("number")
        numbered = loaded.rows.withColumn(
            "record_id", max_seed_id + F.col("number")
        ).drop("number")
        return (
            stored.filter(is_seed)
            .unionByName(numbered)
            .select("record_id", *DOCUMENT_COLUMNS)
        )

    def initialize(self) -> None:
        """Write the seed collection unchanged if the store has no commits yet."""
        base = self.table.head()
        if self._is_adopting(base):
            self.table.replace(base, self._initial)

    def append(self, documents: DataFrame, assume_new: bool = False) -> int:
        """Append documents, including duplicates, at the end of the insertion order and return their count.

        With ``assume_new``, the caller guarantees that they are distinct tenders not yet in the store, so a
        deduplicated store stays marked as unique.
        """
        self.initialize()
        self.table.compact()
        base = self.table.head()
        return self.table.append(
            base,
            _with_commit_metadata(documents, base.number + 1),
            **(base.notes if assume_new else {}),
        )

    def review(self, edits: DataFrame) -> DataFrame:
        """Apply note and selection edits in ``edit_order``. A null value leaves the field unchanged.

        Edits apply to every copy of a tender, so deduplication can't lose them. Only folders with changed rows
        are rewritten. Returns the rejected edits with their ``reason``: no_tender_id or not_stored.
        """

        def get_last_non_null(name: str) -> Column:
            return F.max(F.when(F.col(name).isNotNull(), F.struct("edit_order", name)))[
                name
            ].alias(name)

        def apply_reviews(stored: DataFrame) -> DataFrame:
            return (
                stored.join(reviews, "tender_id", "left")
                .withColumns(updates)
                .select(stored.columns)
            )

        self.initialize()
        reviews = materialize(
            edits.groupBy("tender_id").agg(
                F.struct(*map(get_last_non_null, REVIEW_COLUMNS)).alias("review")
            )
        )
        updates = {
            name: F.coalesce(F.col("review")[name], name).alias(name)
            for name in REVIEW_COLUMNS
        }
        changed = (
            self.read()
            .join(reviews, "tender_id")
            .filter(F.struct(*updates.values()) != F.struct(*REVIEW_COLUMNS))
        )
        self.table.rewrite_where(changed.select("tender_id").distinct(), apply_reviews)
        reason = F.when(F.col("tender_id").isNull(), "no_tender_id").otherwise(
            "not_stored"
        )
        stored_ids = self.read().select("tender_id").dropna().distinct()
        return skew_safe_join(edits, stored_ids, ["tender_id"], "left_anti").withColumn(
            "reason", reason
        )

    def insert_absent(self, documents: DataFrame) -> int:
        """Insert new tenders, keeping the oldest document per tender. Returns the net change in row count.

        If the store is marked as unique, only its ids are read and new tenders are appended. Otherwise it is
        rewritten once, and shrinks if it held more duplicates than there are new tenders.
        """
        self.table.compact()
        base = self.table.head()
        stored = self._content(base)
        incoming = _with_commit_metadata(documents, base.number + 1)
        if base.notes.get("unique"):
            stored_ids = stored.select(F.col("tender_id").alias("known_id"))
            same_id = F.col("tender_id").eqNullSafe(F.col("known_id"))
            inserts = keep_first_per_group(
                incoming, ["tender_id"], INSERTION_ORDER
            ).join(stored_ids, same_id, "left_anti")
            return self.table.append(base, inserts, unique=True)
        deduped = keep_first_per_group(
            stored.unionByName(incoming), ["tender_id"], INSERTION_ORDER
        )
        self.table.replace(base, deduped, unique=True)
        return self.read().count() - stored.count()

    def deduplicate(self, merge_reviews: bool = False) -> DeduplicationResult:
        """Rewrite the store, keeping only the oldest document per tender.

        With ``merge_reviews``, that document inherits a selection or note found only on its deleted duplicates.
        """
        base = self.table.head()
        stored = self._content(base)
        deduped = keep_first_per_group(stored, ["tender_id"], INSERTION_ORDER)
        self.table.replace(
            base,
            (
                merge_duplicate_reviews(deduped, stored, INSERTION_ORDER)
                if merge_reviews
                else deduped
            ),
            unique=True,
        )
        return DeduplicationResult(
            stored.count() - self.read().count(), count_duplicates(stored)
        )

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert one document per tender, preserving stored review fields, ``record_id`` and ``inserted_in``.

        Returns the merged store, with ``action`` indicating whether each row was inserted, updated or kept.
        """
        base = self.table.head()
        commit_number = base.number + 1
        target = keep_first_per_group(
            self._content(base), ["tender_id"], INSERTION_ORDER
        )
        source = _with_commit_metadata(updates, commit_number)
        joined = target.alias("old").join(source.alias("new"), "tender_id", "full")
        in_target = F.col("old.inserted_in").isNotNull()
        in_source = F.col("new.inserted_in").isNotNull()

        merge_exprs = {
            "tender_id": F.col("tender_id"),
            "updated_in": F.when(in_target & in_source, commit_number),
        }
        for name in source.columns:
            use_target = (
                in_target
                if name in (*REVIEW_COLUMNS, "record_id", "inserted_in")
                else ~in_source
            )
            merge_exprs.setdefault(
                name,
                F.when(use_target, F.col(f"old.{name}")).otherwise(
                    F.col(f"new.{name}")
                ),
            )
        merged = joined.select(
            *(merge_exprs[name].alias(name) for name in source.columns)
        )
        self.table.replace(base, merged, unique=True)

        action = (
            F.when(F.col("inserted_in") == commit_number, "inserted")
            .when(F.col("updated_in") == commit_number, "updated")
            .otherwise("kept")
        )
        return self.read().select(
            *DOCUMENT_COLUMNS, "record_id", "snapshot_id", action.alias("action")
        )

    def _existing_head(self) -> Commit:
        head = self.table.head()
        if head.number == 0 and self._initial is None:
            raise FileNotFoundError(f"nothing has been stored at {self.table.path}")
        return head

    def _is_adopting(self, commit: Commit) -> bool:
        return commit.number == 0 and self._initial is not None

    def _content(self, commit: Commit) -> DataFrame:
        return (
            self._initial
            if self._is_adopting(commit)
            else self.table.read(commit.folders)
        )
