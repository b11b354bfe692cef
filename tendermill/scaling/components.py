"""Connected components by iterative local contraction.

In each pass, every task finds the local components of its edges, one bounded chunk at a time, and labels each
with its minimum-hash node. Labels assigned to the same node belong to the same component and form the edges of
the next pass; nodes not used as a label are dropped from the graph. A high-degree node emits only one row per
chunk, and a path shrinks by a constant factor per pass. The same algorithm runs regardless of graph size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize

CHUNK_EDGES = 1_000_000

# A star graph contracts in two passes under a fixed node order. Reseeding after that keeps a bad order from persisting.
_PASSES_PER_ORDER = 3


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``chunk_size`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
            num_rows = num_rows - chunk_size
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _label_local_components(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each node in each chunk with the minimum-hash node of its component within that chunk."""
    for edges in _rechunk_batches(batches, chunk_edges):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        nodes, (src, dst) = endpoints.dictionary.take(hash_order), np.split(
            np.argsort(hash_order)[codes], 2
        )

        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "name": nodes.take(root)})


def connected_components(
    edge_list: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to another node.

    ``edge_list`` must have two node id columns of the same type. Each component is labelled with an arbitrary
    one of its nodes. A task processes ``chunk_edges`` edges at a time.
    """
    edges = materialize(edge_list.toDF("a", "b").filter(F.col("a") != F.col("b")))
    node_type = edges.schema["a"].dataType.simpleString()
    parallelism = edge_list.sparkSession.sparkContext.defaultParallelism
    labels = edges.toDF("node", "component")
    passes = []
    num_edges = edges.count()
    while num_edges:
        # The graph quickly becomes much smaller than the tables the session's shuffle partitions are sized for.
        num_partitions, seed = max(parallelism, num_edges // CHUNK_EDGES), F.lit(
            len(passes) // _PASSES_PER_ORDER
        )
        hashed_edges = edges.coalesce(num_partitions).withColumns(
            {f"{col}_hash": F.xxhash64(seed, col) for col in ("a", "b")}
        )
        local_labels = hashed_edges.mapInArrow(
            partial(_label_local_components, chunk_edges),
            f"node {node_type}, name {node_type}",
        )
        # A node has at most one label per chunk, regardless of its degree.
        label_sets = materialize(
            local_labels.groupBy("node")
            .agg(F.collect_set("name").alias("names"))
            .coalesce(num_partitions)
        )
        labels = label_sets.select("node", F.array_min("names").alias("component"))
        passes.append((labels, num_partitions))

        edges = label_sets.select(
            F.array_min("names").alias("a"), F.explode("names").alias("b")
        ).filter("a != b")
        edges, num_edges = edges.distinct(), edges.count()

    for pass_labels, num_partitions in reversed(passes[:-1]):
        resolved = with_component(
            pass_labels.toDF("member", "target"), "target", labels
        )
        labels = materialize(
            resolved.select(F.col("member").alias("node"), "component").coalesce(
                num_partitions
            )
        )
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. A node without a label is its own component."""
    labelled = skew_safe_join(
        df, labels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))
