import struct
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tendermill.llm.piece_lattice import get_piece_log_probs
from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.llm.segmentation import decode, encode_n_best
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return TokenizerFile.read("piece_bpe_32k.model")


def _reference_best_scores(text, scores, n):
    """Compute the top n segmentation scores by dynamic programming over prefixes."""
    unk_score = min(scores.values()) - 10
    best = [[0.0]]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 16, 0), end)
            if text[start:end] in scores or start == end - 1
        ]
        candidates = [
            score + scores.get(text[start:end], unk_score)
            for start in starts
            for score in best[start]
        ]
        best.append(sorted(candidates, reverse=True)[:n])
    return best[-1]


def _group_by_text(df):
    rows_by_text = {}
    for row in df.sort("rank").collect():
        rows_by_text.setdefault(row["text"], []).append(row)
    return rows_by_text


def test_n_best_matches_exhaustive_search(spark, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    texts = [
        *(generate_text(size, size) for size in range(1, 30)),
        "a",
        "the the the the",
        "   x\n\n𝔘😀 aaaaaaaaaaa  ",
    ]
    ranked = _group_by_text(
        encode_n_best(corpus(spark, enumerate(texts)), model, 7, keep=["text"])
    )
    scores = get_piece_log_probs(processor)
    for text in texts:
        assert [row["score"] for row in ranked[text]] == _reference_best_scores(
            processor.normalize(text), scores, 7
        )
        assert len({tuple(row["ids"]) for row in ranked[text]}) == len(ranked[text])
        assert {processor.decode(row["ids"]) for row in ranked[text]} == {text}
    for row in ranked[texts[20]]:
        assert (
            sum(scores[piece] for piece in processor.id_to_piece(row["ids"]))
            == row["score"]
        )


def test_unigram_n_best_matches_sentencepiece(spark):
    def serialize_piece(text, score, piece_type=1):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    # A minimal unigram model, manually serialized as a protobuf message.
    rng = Random(9)
    pieces = [
        serialize_piece(text, -1 - 5 * rng.random())
        for text in "▁ a b c ab bc abc ▁a ▁ab ca ▁c cc".split()
    ]
    model_file = TokenizerFile(
        ".model", serialize_piece("<unk>", 0, piece_type=2) + b"".join(pieces)
    )
    texts = ["abc", "abca cc", " cab   bcc "]
    processor = SentencePieceProcessor(model_proto=model_file.content)
    ranked = _group_by_text(
        encode_n_best(corpus(spark, enumerate(texts)), model_file, 5, keep=["text"])
    )
    for text in texts:
        assert [row["ids"] for row in ranked[text]] == processor.nbest_encode_as_ids(
            text, 5
        )


def test_encode_decode_round_trip_on_edge_case_rows(spark, model):
    docs = corpus(spark, [*make_edge_case_rows(), (7, "a▁b")])
    encoded_df = encode_n_best(docs, model, keep=docs.columns).withColumn(
        "decoded", decode(F.col("ids"), model)
    )
    rows = encoded_df.collect()
    assert sum(
        row["rank"] == 0 for row in rows
    ) == docs.count() and "Exchange" not in get_executed_plan(encoded_df)
    assert all(
        row["round_trip"]
        == (row["decoded"] == (row["text"] or ""))
        == (row["doc_id"] != 7)
        for row in rows
    )
    assert [(row["ids"], row["score"]) for row in rows if row["doc_id"] == 1] == [
        ([], 0)
    ]


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model):
    rng = Random(10)
    processor = SentencePieceProcessor(model_proto=model.content)
    token_ids = [0, 1, 2, 35, 198, 172, 259, 261, 262, 28705, 31999]
    sequences = [rng.choices(token_ids, k=size % 5) for size in range(400)]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, 10**6]]], "ids array<int>"
    )
    decoded = [text for (text,) in df.select(decode(F.col("ids"), model)).collect()]
    assert decoded == [
        *(processor.decode(ids) if ids else "" for ids in sequences),
        None,
        processor.decode([0, 0]),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert encode_n_best(corpus(spark, []), model).collect() == []
