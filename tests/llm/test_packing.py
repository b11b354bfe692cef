from bisect import bisect_left, insort
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tendermill.llm.packing import assemble_sequences, pack_sequences
from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.llm.queries import build_packing_plan
from tendermill.llm.token_pieces import tokenize_into_pieces
from tests.llm.support import corpus, sort_rows, make_edge_case_rows, generate_text
from tests.support.settings import configured


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read("byte_bpe_50k.json")


def _count_best_fit_decreasing_sequences(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def _validate_and_count_sequences(rows, capacity):
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(
            (row["offset"], row["length"])
        )
    for pieces in map(sorted, sequences.values()):
        *offsets, total_length = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and total_length <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize("shape", ["spread", "one hot length", "tiny"])
def test_packing_is_valid_and_close_to_best_fit_decreasing(spark, as_if_large, shape):
    rng = Random(11)
    lengths = [int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(3000)]
    lengths = {
        "spread": lengths,
        "one hot length": lengths + [300] * 2000,
        "tiny": [1] * 4000 + [2, 1024],
    }[shape]
    rows = pack_sequences(
        spark.createDataFrame([(length,) for length in lengths], "length int"), 1024
    ).collect()
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert _validate_and_count_sequences(
        rows, 1024
    ) <= 1.02 * _count_best_fit_decreasing_sequences(lengths, 1024)


def test_uses_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    lengths = (6, 7, 9, 3, 4, 1, 0, 11, None)
    pieces = spark.createDataFrame(
        [(n, "x", "y") for n in lengths], "n int, row string, offset string"
    )
    packed = pack_sequences(pieces, 10, length="n").select(
        "n", "row", "sequence_id", "offset"
    )
    assigned = [
        (9, "x", 0, 0),
        (1, "x", 0, 9),
        (7, "x", 1, 0),
        (3, "x", 1, 7),
        (6, "x", 2, 0),
        (4, "x", 2, 6),
    ]
    assert sort_rows(packed) == sort_rows(
        [*assigned, *((n, "x", None, None) for n in (0, 11, None))]
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(300).selectExpr("id", "id * id % 61 + 1 AS length")
    expected = sort_rows(pack_sequences(pieces, 64, key=["id"]))
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        assert (
            sort_rows(pack_sequences(pieces.repartition(3), 64, key=["id"])) == expected
        )


def test_packing_plan_matches_reference_tokenizer_on_edge_cases(spark, tokenizer):
    reference_tokenizer = Tokenizer.from_buffer(tokenizer.content)
    expected = []
    code_points = [code for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000]
    unicode_text = "".join(f"a{chr(code)}1 {chr(code)}" for code in code_points)
    rows = [
        *make_edge_case_rows(),
        (7, " a" * 1023),
        (8, " a" * 1024),
        (9, "It's  we'll\n\n 12½ \u00a0 x\u3000"),
    ]
    rows += [
        (start, unicode_text[start : start + 100])
        for start in range(100, len(unicode_text), 100)
    ]
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, crc32(token_ids[start:end]))
            )
    plan = build_packing_plan(corpus(spark, rows)).collect()
    assert sort_rows(row[:5] for row in plan) == sort_rows(expected)
    assert _validate_and_count_sequences(plan, 1024)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, tokenizer):
    docs = corpus(spark, [(size, generate_text(size, size)) for size in range(25)])
    packed = pack_sequences(tokenize_into_pieces(docs, tokenizer, 2, 32), 32)
    sequences = {
        row["sequence_id"]: row for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] in sequence["offsets"] and sequence["ids"].startswith(
            piece["ids"], 4 * piece["offset"]
        )


def test_empty_input_returns_no_rows(spark):
    assert build_packing_plan(corpus(spark, [])).collect() == []
