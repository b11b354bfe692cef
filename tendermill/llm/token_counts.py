"""Exact token counts without generating token ids: each distinct pre-token is segmented once per corpus.

Pre-token frequencies are heavily skewed, and one row per document and pre-token would be larger than the text
itself. The piece counts of the most frequent pre-tokens are therefore broadcast, up to a size limit, and joined
map-side. Only the rare pre-tokens, which have no hot keys, go through a shuffle join.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import sizes_to_offsets, to_list_array, records
from tendermill.llm.columns import (
    Kernel,
    carried,
    map_texts,
    unpack_carried_columns,
    sanitize_text,
)
from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.storage.scratch import materialize, work_tables

_FREQUENCIES_SCHEMA = "array<struct<pre_token: string, frequency: int>>"
_SLICE_BYTES = 4 << 20
_ENTRY_OVERHEAD_BYTES = 8


def _count_slice_pre_tokens(split: Kernel, texts: pa.Array) -> pa.Array:
    """Count pre-tokens across all texts in the slice and return the frequencies in the first row."""
    value_counts = pc.value_counts(split(texts).flatten())
    entries = records(
        pre_token=value_counts.field("values"),
        frequency=value_counts.field("counts").cast(pa.int32()),
    )
    return to_list_array(entries, np.append(0, np.full(len(texts), len(entries))))


def _join_frequent(split: Kernel, frequent: pa.Table, texts: pa.Array) -> pa.Array:
    """Return each text's total piece count for frequent pre-tokens, and the frequencies of its rare pre-tokens."""
    pre_tokens = split(texts)
    encoded = pre_tokens.flatten().dictionary_encode()
    offsets = pre_tokens.offsets.to_numpy()
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    pieces = (
        frequent["pieces"]
        .take(pc.index_in(distinct, frequent["pre_token"]))
        .fill_null(-1)
        .to_numpy()[codes]
    )

    rare_indices = np.flatnonzero(pieces < 0)
    text_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
    keys, frequencies = np.unique(
        text_indices << 32 | codes[rare_indices], return_counts=True
    )
    entries = records(
        pre_token=distinct.take(keys & 0xFFFFFFFF),
        frequency=frequencies.astype(np.int32),
    )
    rare = to_list_array(
        entries, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    )
    return records(
        frequent_pieces=np.diff(sizes_to_offsets(np.maximum(pieces, 0))[offsets]),
        rare=rare,
    )


def _collect_most_frequent(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent vocabulary entries, in whole frequency buckets, that fit in ``max_bytes``."""
    frequency_bucket = F.floor(4 * F.log2("frequency"))
    sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("pre_token") + _ENTRY_OVERHEAD_BYTES))
        .collect()
    )
    selected = [
        cutoff
        for cutoff, _ in sizes
        if sum(size for bucket, size in sizes if bucket >= cutoff) <= max_bytes
    ]
    return (
        vocabulary.filter(frequency_bucket.isin(selected))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def build_pre_token_vocabulary(
    docs: DataFrame, tokenizer: TokenizerFile, text: str = "text"
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``frequency`` and number of ``pieces``."""
    slice_counts = map_texts(
        lambda: partial(_count_slice_pre_tokens, tokenizer.pre_tokenizer().split),
        _FREQUENCIES_SCHEMA,
        sanitize_text(text),
        slice_bytes=_SLICE_BYTES,
    )
    totals = (
        docs.select(F.inline(slice_counts))
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
    )
    pieces = map_texts(
        lambda: tokenizer.pre_tokenizer().count_pieces, "int", F.col("pre_token")
    )
    return totals.withColumn("pieces", pieces)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the ``keep`` columns, UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each input row.

    The count matches the tokenizer library's encoding of the whole text, excluding BOS, EOS and padding tokens,
    and does not depend on ``broadcast_bytes``. Null and empty texts count as 0, duplicate rows are counted
    separately, and empty input gives an empty result. Output columns overwrite ``keep`` columns of the same name.
    """
    spark = docs.sparkSession
    with work_tables(spark, "token-counts") as save:
        vocabulary = save(build_pre_token_vocabulary(docs, tokenizer, text))
        frequent = spark.sparkContext.broadcast(
            _collect_most_frequent(vocabulary, broadcast_bytes)
        )
        joined = map_texts(
            lambda: partial(
                _join_frequent, tokenizer.pre_tokenizer().split, frequent.value
            ),
            f"struct<frequent_pieces: long, rare: {_FREQUENCIES_SCHEMA}>",
            sanitize_text(text),
            slice_bytes=_SLICE_BYTES,
        )
        n_bytes = F.octet_length(sanitize_text(text)).cast("long")
        rows = docs.select(
            carried(keep), n_bytes.alias("n_bytes"), joined.alias("joined")
        )
        rows = save(
            rows.select(
                "carried",
                "n_bytes",
                "joined.*",
                F.monotonically_increasing_id().alias("row"),
            )
        )

        rare = rows.select("row", F.inline("rare")).join(
            vocabulary.select("pre_token", "pieces"), "pre_token"
        )
        sums = rare.groupBy("row").agg(
            F.sum(F.col("frequency").cast("long") * F.col("pieces")).alias(
                "rare_pieces"
            )
        )
        total = F.col("frequent_pieces") + F.coalesce("rare_pieces", F.lit(0))
        counts = rows.join(sums, "row", "left").withColumn("n_tokens", total)
        return materialize(unpack_carried_columns(counts, ["n_bytes", "n_tokens"]))
