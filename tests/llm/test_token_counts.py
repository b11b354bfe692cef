from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tendermill.llm.pre_tokens import TokenizerFile
from tendermill.llm.token_counts import count_tokens, build_pre_token_vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_rows,
    make_edge_case_rows,
)

MODEL = "piece_bpe_32k.model"


def _reference_token_counts(model_file, texts):
    if model_file.suffix == ".model":
        return map(
            len, SentencePieceProcessor(model_proto=model_file.content).encode(texts)
        )
    return map(
        len,
        Tokenizer.from_buffer(model_file.content).encode_batch(
            texts, add_special_tokens=False
        ),
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        (MODEL, 0),
        (MODEL, 3000),
        ("byte_bpe_50k.json", 1 << 20),
        ("word_bpe_49k.json", 3000),
    ],
)
def test_counts_match_reference_tokenizer_for_any_broadcast_size(
    spark, name, broadcast_bytes
):
    rng = Random(8)
    pieces = [
        " ",
        " ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        "the",
        "'s",
        "12",
        ");",
        "é",
        "精",
        "😀",
        "</s>",
        "<|endoftext|>",
    ]
    rows = [
        *make_edge_case_rows(),
        *((size, "".join(rng.choices(pieces, k=size % 40))) for size in range(300)),
    ]
    model_file = TokenizerFile.read(name)
    texts = [text or "" for _, text in rows]
    docs = corpus(spark, rows).withColumn("n_tokens", F.lit("mine"))

    result = count_tokens(
        docs,
        model_file,
        keep=["doc_id", "n_tokens", *CONFLICTING_COLUMN_NAMES],
        broadcast_bytes=broadcast_bytes,
    )
    assert result.columns == [
        "doc_id",
        *CONFLICTING_COLUMN_NAMES,
        "n_bytes",
        "n_tokens",
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        (len(text.encode()) for text in texts),
        _reference_token_counts(model_file, texts),
    )
    assert sort_rows(result.select("doc_id", "n_bytes", "n_tokens")) == sort_rows(
        expected
    )


def test_vocabulary_has_one_row_per_pre_token(spark):
    vocabulary = build_pre_token_vocabulary(
        corpus(spark, [(1, "the the  12"), (2, "the")]), TokenizerFile.read(MODEL)
    )
    assert sort_rows(vocabulary) == [("▁the", 3, 1), ("▁▁12", 1, 3)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(corpus(spark, []), TokenizerFile.read(MODEL)).collect() == []
