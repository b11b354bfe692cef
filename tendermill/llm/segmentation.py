"""SentencePiece N-best encoding and decoding.

Subword regularisation trains on alternative segmentations of the same text (Kudo, 2018). A text's lattice is the
concatenation of its word lattices, so the forward pass runs once per distinct word in a batch. Only the N - 1 words
with the smallest gap between their best and second-best scores can differ among a text's N best paths, so backward
A* search is limited to those words. No shuffle is needed.
"""

from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tendermill.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    records,
    get_bytes_and_offsets,
)
from tendermill.llm.columns import (
    carried,
    map_texts,
    unpack_carried_columns,
    sanitize_text,
)
from tendermill.llm.piece_lattice import Lattice, SuffixTable
from tendermill.llm.pre_tokens import (
    SPACE_MARK,
    SentencePiecePreTokenizer,
    TokenizerFile,
)

_SEGMENTATIONS_SCHEMA = (
    "array<struct<rank: int, score: double, ids: array<int>, round_trip: boolean>>"
)
_SLICE_BYTES = 2 << 20


class _Decoder:
    """Decodes token ids by concatenating their bytes, falling back to SentencePiece for irregular sequences."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(piece_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._is_special = np.array(
            [
                processor.is_control(n) or processor.is_unknown(n)
                for n in range(len(pieces))
            ]
        )

    def __call__(self, sequences: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._processor.unk_id()
        )
        data, byte_offsets = get_bytes_and_offsets(self._spellings.take(ids))
        special_token_rows = set(
            np.searchsorted(
                offsets, np.flatnonzero(self._is_special[ids]), side="right"
            )
            - 1
        )

        texts = []
        for row, (start, end) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            text = (
                data[byte_offsets[start] : byte_offsets[end]]
                .tobytes()
                .decode(errors="replace")
            )
            if row in special_token_rows or "\ufffd" in text or text.startswith("  "):
                text = self._processor.decode(ids[start:end].tolist())
            elif text.startswith(" ") and not self._processor.decode(
                [int(ids[start])]
            ).startswith(" "):
                text = text[1:]
            texts.append(text)
        return pc.if_else(sequences.is_valid(), pa.array(texts, pa.string()), None)


class _Encoder:
    """Finds the N best segmentations of each text and checks whether each one round-trips."""

    def __init__(self, model: bytes, n_best: int):
        self._n_best = n_best
        self._words = SentencePiecePreTokenizer(model)
        self._decode = _Decoder(model)
        self._table = SuffixTable(self._words.processor)
        self._byte_ids = np.array(
            self._words.processor.piece_to_id(
                [f"<0x{byte:02X}>" for byte in range(256)]
            )
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = self._words.split(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        lattice = Lattice(self._table, encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        n_best_lists = [
            self._segmentations(lattice, text_word_ids)
            for text_word_ids in np.split(word_ids, offsets[1:-1])
        ]

        counts = [len(segmentations) for segmentations in n_best_lists]
        scores, paths = zip(
            *(
                segmentation
                for segmentations in n_best_lists
                for segmentation in segmentations
            )
        )
        ids = self._with_byte_fallback(
            np.concatenate(paths), sizes_to_offsets([len(path) for path in paths])
        )
        original_texts = texts.take(np.repeat(np.arange(len(texts)), counts))
        entries = records(
            rank=np.array(
                [rank for count in counts for rank in range(count)], np.int32
            ),
            score=np.array(scores),
            ids=ids,
            round_trip=pc.equal(self._decode(ids), original_texts),
        )
        return to_list_array(entries, sizes_to_offsets(counts))

    def _segmentations(
        self, lattice: Lattice, word_ids: np.ndarray
    ) -> list[tuple[float, np.ndarray]]:
        best_path = lattice.best_path(word_ids)
        best_score = lattice.best_scores[word_ids].sum()
        search_indices = np.sort(
            np.argsort(lattice.runner_up_gaps[word_ids], kind="stable")[
                : self._n_best - 1
            ]
        )
        sizes = lattice.best_sizes[word_ids]
        ends = np.cumsum(sizes)[search_indices]
        fixed_parts = [
            best_path[start:stop]
            for start, stop in zip(
                [0, *ends], [*(ends - sizes[search_indices]), len(best_path)]
            )
        ]

        segmentations = []
        for loss, word_paths in islice(
            lattice.paths(word_ids[search_indices].tolist()), self._n_best
        ):
            parts = [
                fixed_parts[0],
                *(part for pair in zip(word_paths, fixed_parts[1:]) for part in pair),
            ]
            segmentations.append(
                (best_score - loss, np.concatenate(parts, dtype=np.int32))
            )
        return segmentations

    def _with_byte_fallback(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode out-of-vocabulary characters as byte pieces, or as the unknown piece if the model has none."""
        oov_indices = np.flatnonzero(ids < 0)
        if not self._words.processor.is_byte(int(self._byte_ids[0])):
            ids[oov_indices] = self._words.processor.unk_id()
            return to_list_array(ids, offsets)
        utf8_bytes = np.frombuffer(
            (~ids[oov_indices]).tobytes().decode("utf-32-le").encode(), np.uint8
        )
        is_continuation = utf8_bytes >> 6 == 0b10
        ids[oov_indices] = self._byte_ids[utf8_bytes[~is_continuation]]
        insert_indices = (
            oov_indices[np.cumsum(~is_continuation)[is_continuation] - 1] + 1
        )
        expanded_ids = np.insert(
            ids, insert_indices, self._byte_ids[utf8_bytes[is_continuation]]
        )
        return to_list_array(
            expanded_ids,
            offsets + np.searchsorted(insert_indices, offsets, side="right"),
        )


def encode_n_best(
    docs: DataFrame,
    model: TokenizerFile,
    n_best: int = 3,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return up to ``n_best`` rows per input row, one for each of its highest-scoring segmentations.

    The output has the ``keep`` columns, a zero-based ``rank``, ``score``, ``ids`` and ``round_trip``. The search is
    exact over the full text, and ``score`` is the sum of the piece scores from ``get_piece_log_probs``. For a BPE
    model, rank 0 is therefore the most likely segmentation, which may differ from the one its merges produce.
    ``round_trip`` is true if the ids decode to the input text. It is false only when the model's normaliser changes
    the text, as with a literal U+2581 space marker. Ties are broken deterministically.

    Null or empty text has one segmentation with no ids. Duplicate rows are each encoded, empty input gives an empty
    result, and output columns overwrite ``keep`` columns of the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encoder_factory = partial(_Encoder, model.content, n_best)
    segmentations = map_texts(
        encoder_factory,
        _SEGMENTATIONS_SCHEMA,
        sanitize_text(text),
        slice_bytes=_SLICE_BYTES,
    )
    return unpack_carried_columns(
        docs.select(carried(keep), F.inline(segmentations)),
        ["rank", "score", "ids", "round_trip"],
    )


def decode(ids: Column, model: TokenizerFile) -> Column:
    """Decode an array of token ids to text, matching SentencePiece's output.

    A null array returns null, and a null or out-of-range id is decoded as the unknown piece.
    """
    return map_texts(partial(_Decoder, model.content), "string", ids.cast("array<int>"))
