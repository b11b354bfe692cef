"""Near-duplicate detection using Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each text is represented as a sequence of word shingles. Two texts *match* if the edit similarity of their sequences
(1 - edit distance / longer length) meets the threshold. A class is a connected component of the match graph.

1. Collapse exact duplicates into a single node.
2. Build each sketch from the few occurrence-indexed shingles with the smallest hashes, kept in text order. Texts with
   an identical sketch share a bucket.
3. Align each bucket member with only the bucket's first member, then compute connected components of the matches.
4. If a bucket's other members still span multiple classes, apply an exact prefix filter to find the remaining
   candidate pairs and align those too.

This fully resolves buckets of any size without enumerating all their pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.alignment import is_within_edit_distance
from tendermill.llm.arrays import (
    RangeHashes,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    ranges,
)
from tendermill.llm.columns import (
    carried,
    map_texts,
    named,
    nulls_last_key,
    unpack_carried_columns,
    sanitize_text,
)
from tendermill.scaling.components import connected_components, with_component
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import SaveTable, materialize, work_tables

_ROUNDING_TOLERANCE = 1e-9
_MATRIX_CELLS = 1 << 20


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence_indices = np.empty(len(shingles), np.uint64)
    occurrence_indices[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + occurrence_indices)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criteria and candidate generation for near-duplicate detection.

    At the default threshold, matching texts share at least two thirds of their shingles. With the default settings,
    the false negative rate is about one in a thousand at that overlap, and under one in a million at 80% overlap.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    shingles_per_sketch: int = 4

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. A text shorter than ``shingle_words`` yields one shingle."""
        words = TokenizedTexts.of(texts)
        n_words = np.diff(words.text_bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, 1)
        starts = ranges(words.text_bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(n_words, self.shingle_words), counts)
        return np.split(
            RangeHashes(words.hashes).of(starts, ends), sizes_to_offsets(counts)[1:-1]
        )

    def labelled_shingles(self, texts: pa.Array) -> pa.Array:
        """Return the occurrence-indexed shingle hashes of each text."""
        hashes = [
            _hash_with_occurrence_index(shingles).view(np.int64)
            for shingles in self.shingles(texts)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys: per permutation, a hash of its lowest-ranked shingles in text order."""
        constants = (
            mix64(
                np.arange(
                    1, self.sketches + self.shingles_per_sketch + 1, dtype=np.uint64
                )
            )
            | 1
        )
        permutations, position_weights = np.split(constants, [self.sketches])
        keys = []
        for hashes in map(_hash_with_occurrence_index, self.shingles(texts)):
            size = min(self.shingles_per_sketch, len(hashes))
            batch_size = max(_MATRIX_CELLS // len(hashes), 1)
            min_indices = np.empty((self.sketches, size), np.int64)
            for start in range(0, self.sketches, batch_size):
                permuted = permutations[start : start + batch_size, None] * hashes
                min_indices[start : start + batch_size] = np.argpartition(
                    permuted, size - 1
                )[:, :size]
            keys.append(
                mix64(
                    hashes[np.sort(min_indices)] @ position_weights[:size]
                    + permutations
                ).view(np.int64)
            )
        return pa.array(keys, pa.list_(pa.int64()))

    def linked(self, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the similarity threshold."""
        return pa.array(
            map(self._aligns, self.shingles(firsts), self.shingles(seconds)), pa.bool_()
        )

    def _aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        shorter, longer = sorted((first.tolist(), second.tolist()), key=len)
        max_edits = len(longer) - math.ceil(
            self.threshold * len(longer) - _ROUNDING_TOLERANCE
        )
        min_edits = len(set(longer).difference(shorter))
        return min_edits <= max_edits and is_within_edit_distance(
            shorter, longer, max_edits, guess=2 * min_edits + 16
        )


def _text_digest(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32)).alias("digest")


def _verified(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Keep the candidate pairs whose nodes ``a`` and ``b`` meet the similarity threshold."""
    text_pairs = pairs
    for side in ("a", "b"):
        text_pairs = text_pairs.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    is_match = map_texts(
        lambda: method.linked, "boolean", F.col("a_text"), F.col("b_text")
    )
    return text_pairs.filter(is_match).select(pairs.columns)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for each bucket member except the pivot, the bucket's smallest node ID."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members_with_pivot = skew_safe_join(
        members, pivots.filter(F.col("size") > 1).drop("size"), ["bucket"]
    )
    return members_with_pivot.filter(F.col("node") != F.col("pivot"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one component, and add the key's ``frequency``."""
    spans_components = (F.min("component") != F.max("component")).alias("spans")
    key_stats = df.groupBy(key).agg(F.count("*").alias("frequency"), spans_components)
    return skew_safe_join(df, key_stats.filter("spans").drop("spans"), [key])


def _select_prefix_shingles(
    texts: DataFrame, method: OrderMinHash, save: SaveTable
) -> DataFrame:
    """Select each text's prefix shingles so that matching texts in different components share at least one.

    Matching texts share at least a ``threshold`` fraction of each text's occurrence-indexed shingles, so their
    prefixes must overlap when shingles are sorted by ascending frequency. Shingles confined to one component can't
    be part of that overlap and are dropped, which fully prunes texts that only share a passage with many others.
    """
    shingle_hashes = map_texts(
        lambda: method.labelled_shingles, "array<long>", F.col("text")
    )
    shingle_arrays = save(
        texts.select("node", "component", shingle_hashes.alias("shingles"))
    )
    shingles = shingle_arrays.withColumn("size", F.size("shingles")).withColumn(
        "shingle", F.explode("shingles")
    )

    min_overlap = F.ceil(method.threshold * F.col("size") - _ROUNDING_TOLERANCE).cast(
        "int"
    )
    return save(
        _filter_cross_component_keys(shingles.drop("shingles"), "shingle")
        .groupBy("node", "component", min_overlap.alias("needed"))
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
                "shingle"
            ].alias("shared")
        )
        .withColumn("n_shared", F.size("shared"))
        .filter(F.col("n_shared") >= F.col("needed"))
        .select(
            "*",
            F.posexplode(
                F.slice("shared", 1, F.col("n_shared") - F.col("needed") + 1)
            ).alias("at", "shingle"),
        )
        .withColumns(
            {
                "remaining": F.col("n_shared") - F.col("at"),
                "previous": F.get("shared", F.col("at") - 1),
            }
        )
        .select("shingle", "previous", "node", "component", "needed", "remaining")
    )


def _select_best_candidates(prefixes: DataFrame) -> DataFrame:
    """For each shingle, select the text in its largest component with the most slack over the minimum overlap."""
    slack = (F.col("remaining") - F.col("needed")).alias("spare")
    best = F.max(F.struct(slack, "node", "needed", "remaining", "previous")).alias(
        "best"
    )
    components = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("texts"), best
    )
    largest = components.groupBy("shingle").agg(
        F.max(F.struct("texts", "best", "component")).alias("largest")
    )
    return largest.select("shingle", "largest.component", "largest.best.*")


def _find_cross_component_pairs(
    prefixes: DataFrame, best_candidates: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the cross-component candidate pairs that pass the prefix filter, with both component IDs."""

    def sort_pair(name: str, low_alias: str, high_alias: str) -> list[Column]:
        return [
            F.least(f"a.{name}", f"b.{name}").alias(low_alias),
            F.greatest(f"a.{name}", f"b.{name}").alias(high_alias),
        ]

    # Exclude each shingle's largest component from the probe side to avoid joining that component to itself.
    largest = best_candidates.select("shingle", F.col("component").alias("largest"))
    probes = skew_safe_join(prefixes, largest, ["shingle"]).filter(
        F.col("component") != F.col("largest")
    )
    already_paired = (F.col("a.previous") == F.col("b.previous")).eqNullSafe(True)
    return (
        probes.alias("a")
        .join(candidates.alias("b"), "shingle")
        .filter((F.col("a.component") != F.col("b.component")) & ~already_paired)
        .filter(
            F.least("a.remaining", "b.remaining") >= F.greatest("a.needed", "b.needed")
        )
        .select(
            *sort_pair("node", "a", "b"),
            *sort_pair("component", "component", "other_component"),
        )
    )


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into."""
    return with_component(
        df.withColumnRenamed("component", "part"), "part", merges
    ).drop("part")


def _resolve_components(
    labels: DataFrame,
    prefixes: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
    save: SaveTable,
) -> DataFrame:
    """Update the component labels with all matches found through prefix filtering.

    A text needs only one match to join a large component, so the first pass checks only the best candidates. The
    second pass checks all candidates for components that are still separate. A match merges two entire components,
    so connected components are computed over the new edges only, rather than the full graph.
    """
    for exhaustive in (False, True):
        best_candidates = materialize(_select_best_candidates(prefixes))
        pairs = _find_cross_component_pairs(
            prefixes, best_candidates, prefixes if exhaustive else best_candidates
        )
        new_edges = materialize(
            _verified(pairs.distinct(), texts, method).select(
                "component", "other_component"
            )
        )
        if new_edges.isEmpty():
            continue
        merges = save(connected_components(new_edges))
        # Each component's root node (node == component) gets its new label directly from the merges.
        labels = _apply_component_merges(
            labels.filter(F.col("node") != F.col("component")), merges
        ).unionByName(merges)
        if not exhaustive:
            prefixes = save(_apply_component_merges(prefixes, merges))
    return labels


def _cluster_documents(
    docs: DataFrame, doc_id: str, text: str, method: OrderMinHash, save: SaveTable
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``member`` struct and ``component``, and each component's ``leader`` and ``class_size``."""
    row_id = F.monotonically_increasing_id().alias("row")
    member = F.struct(
        nulls_last_key(named(doc_id)).alias("id"), _text_digest(text), row_id
    )
    buckets = map_texts(lambda: method.buckets, "array<long>", sanitize_text(text))
    rows = save(docs.select(member.alias("member"), buckets.alias("buckets")))
    rows = rows.withColumn("digest", F.col("member.digest"))
    nodes = save(
        rows.groupBy("digest").agg(
            F.min("member.row").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    pivot_pairs = save(_shared_buckets(nodes))
    candidates = nodes.join(
        pivot_pairs.select(
            F.explode(F.array("node", "pivot")).alias("node")
        ).distinct(),
        "node",
    )
    distinct_texts = docs.select(
        _text_digest(text), sanitize_text(text).alias("text")
    ).dropDuplicates(["digest"])
    texts = save(distinct_texts.join(candidates, "digest").select("node", "text"))
    pivots = pivot_pairs.groupBy(F.col("node").alias("a")).agg(
        F.collect_set("pivot").alias("pivots")
    )
    labels = connected_components(
        _verified(pivots.select("a", F.explode("pivots").alias("b")), texts, method)
    )

    mixed_buckets = _filter_cross_component_keys(
        save(with_component(pivot_pairs, "node", labels)), "bucket"
    )
    unresolved_texts = texts.join(
        mixed_buckets.groupBy("node").agg(F.min("component").alias("component")), "node"
    )
    if not (
        prefixes := _select_prefix_shingles(unresolved_texts, method, save)
    ).isEmpty():
        labels = _resolve_components(labels, prefixes, texts, method, save)

    components = with_component(nodes.select("digest", "node"), "node", labels)
    members = save(
        skew_safe_join(rows, components, ["digest"]).select("member", "component")
    )
    classes = members.groupBy("component").agg(
        F.min("member").alias("leader"), F.count("*").alias("class_size")
    )
    return members, classes


def find_near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return the document ID, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    ``class_id`` is the smallest ID in the class, with nulls sorted last. Exactly one row per class, which has that ID,
    is not flagged as a duplicate. Texts are compared in full, ignoring case and whitespace. Null texts and texts with
    no words form one class; other texts shorter than a shingle match only texts with the same words. Repeated rows
    are all returned, in the same class. Other columns are not read, and empty input produces an empty result.
    """
    with work_tables(docs.sparkSession, "near-duplicates") as save:
        classes = skew_safe_join(
            *_cluster_documents(docs, doc_id, text, method, save), ["component"]
        ).select(
            F.struct(F.col("member.id.value").alias(doc_id)).alias("carried"),
            F.col("leader.id.value").alias("class_id"),
            "class_size",
            (F.col("member.row") != F.col("leader.row")).alias("is_duplicate"),
        )
        return materialize(
            unpack_carried_columns(classes, ["class_id", "class_size", "is_duplicate"])
        )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep the row with the smallest ID in each ``find_near_duplicate_classes`` class, preserving all columns."""
    with work_tables(docs.sparkSession, "near-duplicates") as save:
        _, classes = _cluster_documents(docs, doc_id, text, method, save)
        canonical_digests = materialize(classes.select("leader.digest"))

    tiebreaker = F.to_json(carried([name for name in docs.columns if name != text]))
    sort_key = F.struct(nulls_last_key(named(doc_id)), named(text).isNull(), tiebreaker)
    keyed_docs = docs.select(
        _text_digest(text), carried(docs.columns), sort_key.alias("order")
    )
    deduplicated = keyed_docs.groupBy("digest").agg(
        F.min_by("carried", "order").alias("carried")
    )
    return deduplicated.join(canonical_digests, "digest").select("carried.*")
