"""Segmentation lattices over a SentencePiece vocabulary, with Viterbi decoding and n-best search."""

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tendermill.llm.arrays import sizes_to_offsets, ranges, get_bytes_and_offsets

_CODE_BITS = 21
_WORD_START = 0x110000
_UNKNOWN = -1
_UNKNOWN_PENALTY = 10
# Scores are rounded to multiples of this, so sums are exact and ties don't depend on summation order.
_SCORE_RESOLUTION = 2.0**-20


def get_piece_log_probs(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-special piece.

    Unigram models store these directly. BPE models store merge ranks instead, so the piece of rank r is given a
    probability proportional to 1 / r (Zipf's law).
    """
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        idx
        for idx in range(processor.vocab_size())
        if not any(check(idx) for check in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if not _has_probabilities(processor):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(
        zip(
            processor.id_to_piece(ids),
            (np.round(scores / _SCORE_RESOLUTION) * _SCORE_RESOLUTION).tolist(),
        )
    )


def _has_probabilities(processor: SentencePieceProcessor) -> bool:
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


class SuffixTable:
    """A trie of reversed pieces. Each state lists the pieces that are suffixes of its string.

    One state per position therefore describes all lattice edges that end there. An out-of-vocabulary character gets
    its own edge, scored below every piece.
    """

    def __init__(self, processor: SentencePieceProcessor):
        scores = get_piece_log_probs(processor)
        unk_edges = [(_UNKNOWN, 1, min(scores.values()) - _UNKNOWN_PENALTY)]
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece))}, key=len
        )
        state_ids = {suffix: state for state, suffix in enumerate(["", *suffixes])}

        self.edges = [unk_edges]
        for suffix in suffixes:
            matches = (
                [(processor.piece_to_id(suffix), len(suffix), scores[suffix])]
                if suffix in scores
                else []
            )
            self.edges.append(
                matches + self.edges[state_ids[suffix[1:]]]
                if len(suffix) > 1
                else matches or unk_edges
            )
        self._steps = pd.Index(
            [
                state_ids[suffix[1:]] << _CODE_BITS | ord(suffix[0])
                for suffix in suffixes
            ]
        )

        self.degrees = np.array([len(edges) for edges in self.edges], np.int8)
        padded = np.full(
            (len(self.edges), self.degrees.max() + 1, 3), (_UNKNOWN, 1, -math.inf)
        )
        padded[np.arange(padded.shape[1]) < self.degrees[:, None]] = [
            edge for edges in self.edges for edge in edges
        ]
        self.ids = padded[..., 0].astype(np.int32)
        self.lengths = padded[..., 1].astype(np.int16)
        self.scores = padded[..., 2].copy()

    def states(self, code_points: np.ndarray) -> np.ndarray:
        """Return the deepest trie state reached by scanning backwards from each position."""
        deepest = np.zeros(len(code_points), np.int32)
        positions = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        depth = 0
        while len(positions):
            states = (
                self._steps.get_indexer(
                    states << _CODE_BITS | code_points[positions - depth]
                )
                + 1
            )
            matched = np.flatnonzero(states)
            positions = positions[matched]
            states = states[matched]
            depth = depth + 1
            deepest[positions] = states
        return deepest


class Lattice:
    """Concatenated lattices for a batch of words, scored in a single vectorised forward Viterbi pass.

    Each word has a start node and one node after each character. In paths, an out-of-vocabulary character is encoded
    as ``-1 - code point``.
    """

    def __init__(self, table: SuffixTable, words: pa.Array):
        self._table = table
        self._sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        self._characters = np.insert(
            code_points, sizes_to_offsets(self._sizes)[:-1], _WORD_START
        )
        self._starts, self._states = sizes_to_offsets(self._sizes + 1), table.states(
            self._characters
        )

        self._forward, best_edge, margin = self._viterbi()
        ends = self._starts[1:] - 1
        self.best_scores = self._forward[ends]
        self.runner_up_gaps = margin[ends]
        self._best_ids, self._best_bounds = self._backtrack(ends, best_edge)
        self.best_sizes = np.diff(self._best_bounds)

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best path score, that path's last edge, and its margin over the second-best path."""
        table, num_nodes = self._table, len(self._states)
        forward = np.zeros(num_nodes)
        best_edge = np.zeros(num_nodes, np.int8)
        margin = np.full(num_nodes, math.inf)
        nodes = self._starts[:-1] + 1
        remaining = self._sizes - 1
        while len(nodes):
            states = self._states[nodes]
            rows = np.arange(len(nodes))
            max_degree = table.degrees[states].max()
            sources = nodes[:, None] - table.lengths[states, :max_degree]
            scores = forward[sources] + table.scores[states, :max_degree]
            best_edge[nodes] = best_idx = scores.argmax(axis=1)
            forward[nodes] = best = scores[rows, best_idx]
            scores[rows, best_idx] = -math.inf
            margin[nodes] = np.minimum(
                margin[sources[rows, best_idx]],
                best - scores[rows, scores.argmax(axis=1)],
            )
            nodes = nodes[remaining > 0] + 1
            remaining = remaining[remaining > 0] - 1
        return forward, best_edge, margin

    def _backtrack(
        self, positions: np.ndarray, best_edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        on_path = np.zeros(len(best_edge), bool)
        while len(positions):
            on_path[positions] = True
            positions = (
                positions
                - self._table.lengths[self._states[positions], best_edge[positions]]
            )
            positions = positions[self._characters[positions] != _WORD_START]
        nodes = np.flatnonzero(on_path)
        ids = self._table.ids[self._states[nodes], best_edge[nodes]]
        return np.where(
            ids == _UNKNOWN, ~self._characters[nodes], ids
        ), np.searchsorted(nodes, self._starts)

    def best_path(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the piece ids of the best segmentation of the words at the given indices."""
        return self._best_ids[
            ranges(self._best_bounds[word_indices], self.best_sizes[word_indices])
        ]

    def paths(self, word_indices: list[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield every segmentation of a word sequence, best first, as (score gap to the best, piece ids per word).

        A* search runs from the end to the start. A node's forward score is an exact heuristic for the remaining
        path, so complete paths are dequeued in score order with no unnecessary expansions.
        """
        nodes, word_positions, heuristic = [], [], [0.0]
        for word_pos, word_idx in enumerate(word_indices):
            word_nodes, prefix_score = (
                range(self._starts[word_idx] + 1, self._starts[word_idx + 1]),
                heuristic[-1],
            )
            nodes += word_nodes
            word_positions += [word_pos] * len(word_nodes)
            heuristic += [
                prefix_score + score
                for score in self._forward[word_nodes.start : word_nodes.stop].tolist()
            ]
        states = self._states[nodes].tolist()
        code_points = self._characters[nodes].tolist()

        # Break ties in favour of the position nearest the start, so equal estimates don't widen the search.
        counter = count()
        queue = [(-heuristic[-1], len(nodes), next(counter), 0.0, None)]
        while queue:
            _, position, _, suffix_score, tail = heapq.heappop(queue)
            if position == 0:
                ids: list[list[int]] = [[] for _ in word_indices]
                while tail:
                    end_pos, piece_id, tail = tail
                    ids[word_positions[end_pos]].append(
                        ~code_points[end_pos] if piece_id == _UNKNOWN else piece_id
                    )
                yield heuristic[-1] - suffix_score, ids
                continue
            for piece_id, length, score in self._table.edges[states[position - 1]]:
                source = position - length
                new_score = suffix_score + score
                estimate = new_score + heuristic[source]
                heapq.heappush(
                    queue,
                    (
                        -estimate,
                        source,
                        next(counter),
                        new_score,
                        (position - 1, piece_id, tail),
                    ),
                )
