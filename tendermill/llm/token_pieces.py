"""Tokenize documents and split those longer than a training sequence into pieces."""

import json
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendermill.llm.arrays import sizes_to_offsets, to_list_array, ranges, records
from tendermill.llm.columns import (
    carried,
    map_texts,
    unpack_carried_columns,
    sanitize_text,
)
from tendermill.llm.pre_tokens import TokenizerFile

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"

# The byte-level BPE split pattern, and the bytes that map to themselves in its vocabulary files.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Outside these stable blocks, regex engines on different Unicode versions may disagree on what is a letter.
_FAST_PATH_UNSAFE_CHAR = (
    r"[^\x{0}-\x{52F}\x{600}-\x{6FF}\x{900}-\x{97F}\x{1E00}-\x{1EFF}\x{2000}-\x{206F}\x{20A0}-\x{20BF}"
    r"\x{2100}-\x{27BF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}\x{FE00}-\x{FFFD}\x{1F300}-\x{1F6FF}]"
)
# tiktoken's regex backtracking stack overflows on a run of about a million characters of the same class.
_FAST_PATH_MAX_LENGTH = 250_000


def _build_tiktoken_encoder(config: dict) -> Callable[[str], list[int]] | None:
    """Build an equivalent tiktoken encoder (3x as fast), or return None unless this is plain byte-level BPE."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    plain_split = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    if (
        config["normalizer"]
        or not plain_split
        or model["type"] != "BPE"
        or any(map(model.get, unsupported))
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None

    remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(remapped_bytes, 256)
    )
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    encoding = tiktoken.Encoding(
        "fast", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


class _TokenChunker:
    def __init__(self, config: bytes, end_id: int, capacity: int):
        self._end_id, self._capacity = end_id, capacity
        self._tokenizer = Tokenizer.from_buffer(config)
        self._fast = _build_tiktoken_encoder(json.loads(config))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _ids(self, text: str, has_unsafe_char: bool) -> np.ndarray:
        is_safe = not (
            has_unsafe_char
            or len(text) > _FAST_PATH_MAX_LENGTH
            or any(tok in text for tok in self._special)
        )
        if self._fast and is_safe:
            ids = self._fast(text)
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array([*ids, self._end_id], "<u4")

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_unsafe_char = pc.match_substring_regex(texts, _FAST_PATH_UNSAFE_CHAR)
        encoded = list(map(self._ids, texts.to_pylist(), has_unsafe_char.to_pylist()))
        doc_lengths = np.array([len(ids) for ids in encoded])
        piece_counts = -(-doc_lengths // self._capacity)

        piece_index = ranges(np.zeros(len(piece_counts), np.int64), piece_counts)
        end = (
            np.repeat(doc_lengths - (piece_counts - 1) * self._capacity, piece_counts)
            + piece_index * self._capacity
        )
        start = np.maximum(end - self._capacity, 0)
        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(end - start)),
            pa.py_buffer(np.concatenate(encoded)),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(piece_index), buffers).cast(
            pa.binary()
        )
        pieces = records(
            piece=piece_index.astype(np.int32), start=start, length=end - start, ids=ids
        )
        return to_list_array(pieces, sizes_to_offsets(piece_counts))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document piece: the ``keep`` columns, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is the tokenizers library's encoding of its whole text, followed by ``end_id``. Only documents
    longer than ``capacity`` tokens are split: the first piece holds the remainder and the rest are full. ``start``
    is the piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32 values.

    A null or empty text encodes to just ``end_id``. Duplicate rows are tokenized separately. Output columns
    overwrite ``keep`` columns of the same name.
    """
    pieces = map_texts(
        partial(_TokenChunker, tokenizer.content, end_id, capacity),
        _PIECES_SCHEMA,
        sanitize_text(text),
    )
    return unpack_carried_columns(
        docs.select(carried(keep), F.inline(pieces)),
        ["piece", "start", "length", "ids"],
    )
