"""Split text into pre-tokens: the spans, roughly words, that a tokenizer segments independently of each other."""

import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tendermill.llm.arrays import to_list_array, get_bytes_and_offsets

SPACE_MARK = "▁"

# The protobuf message normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
# Appending it to a model overrides those two fields, so a normalised pre-token is encoded unchanged.
_PRESERVE_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. Serialised with the tasks, so executors don't need a local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> Self:
        """Read a file from ``directory`` (default ``$TOKENIZER_DIR``), which is ignored if ``name`` is absolute."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.suffix, path.read_bytes())

    def pre_tokenizer(self) -> "SentencePiecePreTokenizer | JsonPreTokenizer":
        """Build a pre-tokenizer from a SentencePiece ``.model``, or otherwise from Hugging Face tokenizers JSON."""
        return (
            SentencePiecePreTokenizer if self.suffix == ".model" else JsonPreTokenizer
        )(self.content)


class SentencePiecePreTokenizer:
    """Splits normalised text before each run of space markers. Pieces of a word-based model never span these splits."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pieces = self.processor.id_to_piece(
            list(range(self.processor.vocab_size()))
        )
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.pieces):
            raise ValueError(
                "the model has pieces that span words, so it has no pre-tokens"
            )
        self._unprefixed = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_PROTO
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of pre-tokens."""
        normalised = pa.array(
            map(self.processor.normalize, texts.to_pylist()), pa.large_string()
        )
        data, text_offsets = get_bytes_and_offsets(normalised)
        first_byte, second_byte, third_byte = SPACE_MARK.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers[np.diff(markers, prepend=-1) != 3]] = is_boundary[
            text_offsets
        ] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return to_list_array(
            pre_tokens.cast(pa.string()), np.searchsorted(offsets, text_offsets)
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        return pa.array(
            map(len, self._unprefixed.encode(pre_tokens.to_pylist(), num_threads=1)),
            pa.int32(),
        )


class JsonPreTokenizer:
    """Splits text with the file's normaliser and pre-tokenizer. Each special token is a single-piece pre-token."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._special = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of pre-tokens."""
        split_texts = map(self._around_special.split, texts.to_pylist())
        words = [
            [word for segment in segments for word in self._words(segment)]
            for segments in split_texts
        ]
        return pa.array(words, pa.list_(pa.string()))

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token."""
        model = self._tokenizer.model
        words = pre_tokens.to_pylist()
        return pa.array(
            [
                1 if word in self._special else len(model.tokenize(word))
                for word in words
            ],
            pa.int32(),
        )

    def _words(self, segment: str) -> list[str]:
        if segment in self._special:
            return [segment]
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        segment = segment if normalizer is None else normalizer.normalize_str(segment)
        return (
            [segment]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(segment)]
        )
