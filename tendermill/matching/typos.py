"""Find texts at edit distance 1 using a deletion index instead of pairwise comparison.

Two texts are one edit apart if deleting a character from one gives the other, or if deleting the same position
from both gives equal results. Each text is therefore indexed by itself and by each single-character deletion, and
neighbours are found by shared key. The number of texts per key is bounded by the alphabet, not the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.aggregates import value_at_max_weight
from tendermill.functions.tenders import product_descriptions
from tendermill.scaling.components import connected_components, with_component
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize, with_row_ids

# A key holds one block of the text verbatim and a digest of the rest, so keys of long texts stay short.
_BLOCK_SIZE = 64


def count_descriptions(tenders: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct product description as ``entries``."""
    entries = tenders.select(
        F.explode(product_descriptions(F.col("products"))).alias("description")
    )
    return entries.groupBy("description").agg(F.count("*").alias("entries"))


def _block_context_digest(block_length: int) -> Column:
    """Return a digest of the text before and after a block, or ``''`` if the block covers the whole text."""
    prefix = F.left("text", F.col("start"))
    suffix = F.substr("text", F.col("start") + block_length + 1)
    digest = F.sha2(F.concat_ws(":", "start", prefix, suffix), 256)
    return F.when(
        (F.col("start") == 0) & (F.length("text") <= block_length), ""
    ).otherwise(digest)


def _build_deletion_index(texts: DataFrame) -> DataFrame:
    """Return ``(node, key, position)`` rows indexing each text by its deletions, and by itself at position 0."""
    blocks = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(_BLOCK_SIZE)))
    ).select(
        "node",
        F.substring("text", F.col("start") + 1, _BLOCK_SIZE).alias("block"),
        _block_context_digest(_BLOCK_SIZE).alias("around_block"),
        _block_context_digest(_BLOCK_SIZE - 1).alias("around_shorter_block"),
    )
    position = F.col("position")
    identity_key = F.concat(
        "around_shorter_block", F.left("block", F.lit(_BLOCK_SIZE - 1))
    )
    deletion_key = F.concat("around_block", F.overlay("block", F.lit(""), position, 1))
    return (
        blocks.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.length("block")))
        )
        .filter((position == 0) | ~F.substring("block", position, 1).between("0", "9"))
        .select(
            "node",
            F.when(position == 0, identity_key).otherwise(deletion_key).alias("key"),
            "position",
        )
    )


def find_one_edit_links(texts: DataFrame, column: str, min_length: int) -> DataFrame:
    """Return ``(node, neighbour)`` edges between distinct texts one edit apart, excluding edits that involve a digit.

    Nodes are ``(entries, text_id)`` structs. Not every pair is returned, but the edges give the same connected
    components and always include the edge between a text and its neighbour with the most entries.
    """
    nodes = texts.select(
        F.struct("entries", "text_id").alias("node"), F.col(column).alias("text")
    )
    deletion_index = _build_deletion_index(nodes.filter(F.length("text") >= min_length))

    # Sorting by the hash first is much faster than sorting keys with common prefixes.
    key_cols = ["key_hash", "key"]
    shorter = F.max(F.when(F.col("position") == 0, F.col("node"))).over(
        Window.partitionBy(*key_cols)
    )
    same_length = F.max("node").over(Window.partitionBy(*key_cols, "position"))
    return (
        deletion_index.withColumn("key_hash", F.xxhash64("key"))
        .withColumns(
            {
                "shorter": shorter,
                "texts": F.count("*").over(Window.partitionBy(*key_cols)),
            }
        )
        .filter(F.col("texts") > 1)
        .withColumn("same_length", same_length)
        .select("node", F.explode(F.array("shorter", "same_length")).alias("neighbour"))
        .filter(F.col("node") != F.col("neighbour"))
    )


def group_spelling_variants(tenders: DataFrame, min_length: int = 8) -> DataFrame:
    """Group descriptions connected by single edits, and add each group's most frequent spelling and size.

    Short descriptions and digit edits are not linked, since in those cases one character changes the product.
    """
    descriptions = with_row_ids(count_descriptions(tenders), "text_id")
    links = find_one_edit_links(descriptions, "description", min_length).select(
        "node.text_id", "neighbour.text_id"
    )
    members = materialize(
        with_component(descriptions, "text_id", connected_components(links))
    )
    groups = members.groupBy("component").agg(
        value_at_max_weight("description", "entries").alias("usual_spelling"),
        F.count("*").alias("group_size"),
    )
    grouped = skew_safe_join(members, groups, ["component"])
    return grouped.select("description", "usual_spelling", "entries", "group_size")
