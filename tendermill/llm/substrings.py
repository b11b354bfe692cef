"""Deduplicate substrings across the corpus, keeping the earliest occurrence of each.

Units of text are normalised, hashed and grouped by digest, and every occurrence but the earliest is marked for
removal. Each line is a unit. Line matching alone would miss a passage pasted into the middle of a line, so each
sliding window of ``passage_words`` words is also a unit.

Shuffling one digest per window would cost more than shuffling the text. Adjacent windows with the same minimum-hash
phrase (their minimiser, or *anchor*) are therefore merged into one *block*. Equal windows always have equal anchors.
A duplicate block is marked in full, and individual windows are hashed only for blocks that share an anchor but
differ, which happens at the boundaries of repeats. The result is equivalent to hashing every window.

Each unit is shuffled once, blocks by anchor and other units by digest, and is compared with adjacent rows in sort
order. To prevent skew from common lines or phrases, each hashed slice of texts contributes at most one row per
group. Duplicates within a slice are flagged ``crowded`` and pre-aggregated to their earliest occurrence. Blocks in
a slice that share an anchor but differ are flagged ``contested``, and all but one are partitioned by digest instead.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.llm.arrays import (
    RangeHashes,
    TokenizedTexts,
    to_list_array,
    mix64,
    ranges,
    records,
)
from tendermill.llm.columns import (
    carried,
    map_texts,
    named,
    nulls_last_key,
    unpack_carried_columns,
    sanitize_text,
)
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize, work_tables

_UNITS_SCHEMA = "array<struct<digest: long, anchor: long, first: int, end: int, crowded: boolean, contested: boolean>>"
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Key columns that identify a document and a word span within it. Ascending order puts the earliest first.
_DOCUMENT_KEY = ["unranked", "rank", "text_hash"]
_SPAN_KEY = [*_DOCUMENT_KEY, "first", "end"]


def _build_unit_lists(
    words: TokenizedTexts,
    first: np.ndarray,
    end: np.ndarray,
    digest: np.ndarray,
    anchor: pa.Array,
    has_conflict: np.ndarray,
) -> pa.Array:
    """Build a list of units for each text, with word positions relative to the start of that text."""
    order = np.argsort(first, kind="stable")
    offsets = np.searchsorted(first[order], words.text_bounds)
    text_starts = np.repeat(words.text_bounds[:-1], np.diff(offsets))
    first, end = (
        (positions[order] - text_starts).astype(np.int32) for positions in (first, end)
    )
    _, group_ids, counts = np.unique(
        digest[order], return_inverse=True, return_counts=True
    )
    units = records(
        digest=digest[order].view(np.int64),
        anchor=anchor.take(order),
        first=first,
        end=end,
        crowded=counts[group_ids] > 1,
        contested=has_conflict[order],
    )
    return to_list_array(units, offsets)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _detect_anchor_conflicts(
    anchors: np.ndarray, digests: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each block's anchor and whether that anchor maps to multiple digests.

    The anchor is set to null for a block whose digest differs from that of the first block with the same anchor.
    """
    _, first_indices, group_ids = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    is_mismatch = digests != digests[first_indices][group_ids]
    return pa.array(anchors.view(np.int64), mask=is_mismatch), np.isin(
        group_ids, group_ids[is_mismatch]
    )


def _extract_lines_and_blocks(width: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    hashes = RangeHashes(words.hashes)
    phrase_words = max(width // 4, 1)
    positions = np.arange(len(words.hashes) - phrase_words + 1)
    phrase_hashes = hashes.of(positions, positions + phrase_words)

    window_starts = words.window_starts(width)
    min_positions = _leftmost_minima(phrase_hashes, width - phrase_words + 1)[
        window_starts
    ]
    anchor_positions, first_indices, window_counts = np.unique(
        min_positions, return_index=True, return_counts=True
    )
    first = np.concatenate([words.line_bounds[:-1], window_starts[first_indices]])
    end = np.concatenate(
        [
            words.line_bounds[1:],
            window_starts[first_indices] + window_counts - 1 + width,
        ]
    )

    digest = hashes.of(first, end)
    n_lines = len(words.line_bounds) - 1
    # Rehash line digests so that a line does not collide with a block of the same words.
    digest[:n_lines] = mix64(digest[:n_lines])
    anchor, has_conflict = _detect_anchor_conflicts(
        phrase_hashes[anchor_positions], digest[n_lines:]
    )
    anchor = pa.concat_arrays([pa.nulls(n_lines, pa.int64()), anchor])
    return _build_unit_lists(
        words,
        first,
        end,
        digest,
        anchor,
        np.concatenate([np.zeros(n_lines, bool), has_conflict]),
    )


def _extract_block_windows(width: int, texts: pa.Array, blocks: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    first, end = (positions.to_numpy() for positions in blocks.flatten().flatten())
    text_starts = np.repeat(words.text_bounds[:-1], blocks.value_lengths().to_numpy())
    starts = ranges(text_starts + first, end - first - width + 1)
    digest = RangeHashes(words.hashes).of(starts, starts + width)
    return _build_unit_lists(
        words,
        starts,
        starts + width,
        digest,
        pa.nulls(len(starts), pa.int64()),
        np.zeros(len(starts), bool),
    )


def _remove_spans(text: str, marks: list[dict], min_words: int) -> dict:
    """Merge the sorted word spans in ``marks`` and remove those of at least ``min_words`` words.

    Whitespace is removed on one side of each span, or on both sides at the start or end of the text.
    """
    merged_spans: list[list[int]] = []
    for span in marks:
        if merged_spans and span["first"] <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], span["end"])
        else:
            merged_spans.append([span["first"], span["end"]])
    merged_spans = [
        merged_span
        for merged_span in merged_spans
        if merged_span[1] - merged_span[0] >= min_words
    ]

    word_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text)] if merged_spans else []
    )
    retained_parts = []
    removed_spans = []
    position = 0
    for first, end in merged_spans:
        start = word_offsets[first][0]
        stop = word_offsets[end - 1][1]
        prev_end = word_offsets[first - 1][1] if first else 0
        next_start = word_offsets[end][0] if end < len(word_offsets) else len(text)
        if first == 0 or end == len(word_offsets):
            start, stop = prev_end, next_start
        elif text.count("\n", stop, next_start) > text.count("\n", prev_end, start):
            start = prev_end
        else:
            stop = next_start
        retained_parts.append(text[position:start])
        removed_spans.append({"start": start, "end": stop})
        position = stop
    return {
        "text": "".join([*retained_parts, text[position:]]),
        "removed": removed_spans,
    }


def _remove_spans_batch(min_words: int, texts: pa.Array, marks: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), marks.to_pylist())
    return pa.array(
        [spans and _remove_spans(text, spans, min_words) for text, spans in rows],
        _REMOVAL_ARROW_TYPE,
    )


def _explode_units(unit_lists_df: DataFrame) -> DataFrame:
    """Explode ``units`` into one row per unit, keeping the document key."""
    return unit_lists_df.select(*_DOCUMENT_KEY, F.inline("units"))


def _get_earliest_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Aggregate the ``crowded`` occurrences to one representative row per digest, with the earliest span."""
    by_digest = occurrences_df.filter("crowded").groupBy("digest")
    earliest_df = by_digest.agg(
        F.max("anchor").alias("anchor"),
        F.bool_or("contested").alias("contested"),
        F.min(F.struct(_SPAN_KEY)).alias("at"),
    )
    return earliest_df.select("digest", "anchor", "contested", "at.*")


def _get_later_spans(occurrences_df: DataFrame, earliest_df: DataFrame) -> DataFrame:
    """Return the spans of all ``crowded`` occurrences except the earliest for each digest."""
    earliest_spans_df = earliest_df.select(
        "digest", F.struct(_SPAN_KEY).alias("earliest")
    )
    joined_df = skew_safe_join(
        occurrences_df.filter("crowded"), earliest_spans_df, ["digest"]
    )
    return joined_df.filter(F.struct(_SPAN_KEY) != F.col("earliest")).select(_SPAN_KEY)


def _get_unresolved_occurrences(
    occurrences_df: DataFrame, earliest_df: DataFrame
) -> DataFrame:
    """Return the occurrences that ``_get_later_spans`` does not identify as duplicates."""
    return (
        occurrences_df.filter(~F.col("crowded"))
        .drop("crowded")
        .unionByName(earliest_df)
    )


def _flag_repeated_units(candidates_df: DataFrame) -> DataFrame:
    """Return the spans of lines and blocks that are full duplicates (``repeated``) or need per-window comparison."""
    digest = F.col("digest")
    window_spec = Window.partitionBy(
        "anchor", F.when(F.isnull("anchor"), digest)
    ).orderBy(digest, *_SPAN_KEY)
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_conflict = F.bool_or("contested").over(full_frame) | (
        F.min(digest).over(full_frame) != F.max(digest).over(full_frame)
    )
    flagged_df = candidates_df.select(
        *_SPAN_KEY,
        digest.eqNullSafe(F.lag(digest).over(window_spec)).alias("repeated"),
        has_conflict.alias("differing"),
        # Duplicate rows of one document tie in the sort order and must not count as repeats of each other.
        (F.rank().over(window_spec) < F.row_number().over(window_spec)).alias("tied"),
    )
    return flagged_df.filter(
        (F.col("repeated") | F.col("differing")) & ~F.col("tied")
    ).select(*_SPAN_KEY, "repeated")


def _find_repeated_windows(candidates_df: DataFrame, width: int) -> DataFrame:
    """Return the spans of all windows except the earliest for each digest."""
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest").orderBy(*_DOCUMENT_KEY, "first")
    )
    duplicates_df = candidates_df.withColumn("order", occurrence_rank).filter(
        F.col("order") > 1
    )
    return duplicates_df.select(
        *_DOCUMENT_KEY, "first", (F.col("first") + width).alias("end")
    )


def _group_ranges_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect each document's distinct word spans into a sorted ``ranges`` array, bounded by the document's length."""
    return spans_df.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("ranges")
    )


def _find_repeated_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return the word ranges of lines and windows with an earlier occurrence, for each document that has any."""
    with work_tables(texts.sparkSession, "substrings") as save:
        units_col = map_texts(
            lambda: partial(_extract_lines_and_blocks, width),
            _UNITS_SCHEMA,
            F.col("text"),
        )
        units_df = _explode_units(
            save(texts.select(*_DOCUMENT_KEY, units_col.alias("units")))
        )
        earliest_units_df = save(_get_earliest_occurrences(units_df))
        flagged_df = save(
            _flag_repeated_units(
                _get_unresolved_occurrences(units_df, earliest_units_df)
            )
        )

        unresolved_df = save(
            _group_ranges_by_document(flagged_df.filter(~F.col("repeated")))
        )
        units_col = map_texts(
            lambda: partial(_extract_block_windows, width),
            _UNITS_SCHEMA,
            F.col("text"),
            F.col("ranges"),
        )
        window_lists_df = skew_safe_join(texts, unresolved_df, _DOCUMENT_KEY).select(
            *_DOCUMENT_KEY, units_col.alias("units")
        )
        windows_df = _explode_units(save(window_lists_df))
        earliest_windows_df = save(_get_earliest_occurrences(windows_df))
        repeated_windows_df = save(
            _find_repeated_windows(
                _get_unresolved_occurrences(windows_df, earliest_windows_df), width
            )
        )

        repeated_spans_df = (
            _get_later_spans(units_df, earliest_units_df)
            .union(flagged_df.filter("repeated").select(_SPAN_KEY))
            .union(_get_later_spans(windows_df, earliest_windows_df))
            .union(repeated_windows_df)
        )
        return materialize(save(_group_ranges_by_document(repeated_spans_df)))


def _with_repeats_removed(
    docs: DataFrame, text: str, rank: str | Column, passage_words: int, min_words: int
) -> DataFrame:
    sort_key = nulls_last_key(named(rank) if isinstance(rank, str) else rank)
    key_exprs = [
        sort_key["is_null"],
        sort_key["value"],
        F.xxhash64(sanitize_text(text)),
    ]
    key_cols = [column.alias(name) for column, name in zip(key_exprs, _DOCUMENT_KEY)]
    ranges_df = _find_repeated_ranges(
        docs.select(*key_cols, sanitize_text(text).alias("text")), passage_words
    )

    original_text = F.col("carried")[text]
    return_type = "struct<text: string, removed: array<struct<start: long, end: long>>>"
    text_with_repeats = F.when(
        F.col("ranges").isNotNull(), F.make_valid_utf8(original_text)
    )
    removal_result = map_texts(
        lambda: partial(_remove_spans_batch, min_words),
        return_type,
        text_with_repeats,
        F.col("ranges"),
    )
    joined_df = skew_safe_join(
        docs.select(carried(docs.columns), *key_cols), ranges_df, _DOCUMENT_KEY, "left"
    )
    return joined_df.select("carried", removal_result.alias("cut")).select(
        F.col("carried")
        .withField(f"`{text}`", F.coalesce("cut.text", original_text))
        .alias("carried"),
        F.coalesce("cut.removed", F.array()).alias("removed"),
        F.coalesce(F.length(original_text) - F.length("cut.text"), F.lit(0))
        .cast("long")
        .alias("n_removed_chars"),
    )


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    rank: str | Column = "doc_id",
    passage_words: int = 50,
    min_words: int = 1,
) -> DataFrame:
    """Remove duplicate lines and passages from each row's text, and record their original offsets in ``removed``.

    A word is a duplicate if its line, or any window of ``passage_words`` words containing it, also occurs in a
    document with a lower ``rank`` or earlier in the same document. Case and whitespace are ignored. By default all
    duplicate words are removed, so only the earliest occurrence of a line is kept, regardless of its length. Increase
    ``min_words`` to preserve contiguous duplicate spans shorter than that, such as a shared heading.

    ``removed`` lists the spans as ``(start, end)`` in code points of the original text, end exclusive, and
    ``n_removed_chars`` is their total length. Both overwrite columns of the same name; other columns are unchanged.

    Null text stays null, and fully duplicated text becomes empty. Null ranks sort last, and ties are broken by text
    hash. Rows with the same rank and text are treated as one document and all get the same result.
    Units are compared by 64-bit digests, so among 10**12 units about one in 20 million is a false positive.
    """
    return unpack_carried_columns(
        _with_repeats_removed(docs, text, rank, passage_words, min_words),
        ["removed", "n_removed_chars"],
    )


def strip_repeats(
    docs: DataFrame,
    text: str = "text",
    rank: str | Column = "doc_id",
    passage_words: int = 50,
    min_words: int = 1,
) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but return only the input columns and drop rows whose text is emptied."""
    is_fully_removed = (F.col("n_removed_chars") > 0) & (F.col("carried")[text] == "")
    # Use a generator because Spark would push a filter below the projection and run the removal twice per text.
    remaining_rows = F.inline(F.when(~is_fully_removed, F.array("carried")))
    return _with_repeats_removed(docs, text, rank, passage_words, min_words).select(
        remaining_rows
    )
