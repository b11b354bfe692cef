import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tendermill.llm.quality import (
    BAD,
    BASE_COUNTS,
    GOOD,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_counts,
)
from tendermill.llm.queries import quality_rules
from tests.llm.support import (
    corpus,
    sort_rows,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)


def _reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = Random(3)
    fragments = ["a", "a", "a", "b", "#|", " ", " ", " ", "\n", "\r", "\u00a0"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            "".join(rng.choices(fragments, k=size)) for size in range(0, 600, 20)
        ),
    ]
    rows += [(size, " ".join(rng.choices("ab", k=size))) for size in range(5, 90)] + [
        (0, "a " * 8),
        (0, "a " * 9),
    ]
    result = score_quality(corpus(spark, rows))
    expected = [(doc_id, *_reference_counts(text or "")) for doc_id, text in rows]
    assert sort_rows(result.select("doc_id", *BASE_COUNTS, "base_failed")) == sort_rows(
        expected
    )
    assert result.where("base_failed AND kept OR NOT quality BETWEEN 0 AND 1").isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = Random(4)
    accuracies = {
        "sharp": (0.98, 0.9),
        "fair": (0.9, 0.7),
        "sloppy": (0.7, 0.6),
        "shy": (0.95, 0.8),
    }

    def sample_vote(is_good, accuracy_on_good, accuracy_on_bad):
        is_correct = rng.random() < (accuracy_on_good if is_good else accuracy_on_bad)
        return 0 if rng.random() < 0.2 else GOOD if is_good == is_correct else BAD

    rows = [
        (i, [sample_vote(i % 10 < 7, *rates) for rates in accuracies.values()])
        for i in range(20_000)
    ]
    votes = spark.createDataFrame(
        rows,
        f"text_hash long, votes struct<{', '.join(f'{n}: byte' for n in accuracies)}>",
    )
    model = fit_label_model(votes, prior_weight=0.001)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for name, rates in accuracies.items():
        assert (
            model.accuracy_on_good[name],
            model.accuracy_on_bad[name],
        ) == pytest.approx(rates, abs=0.04)


def test_keeps_documents_with_one_bad_vote_and_drops_those_with_several(spark):
    clean = [(i, generate_text(i, 80)) for i in range(40)]
    repetitive = [(100 + i, generate_text(-i, 80) + "\nla la" * 5) for i in range(1, 6)]
    all_caps = [
        (200 + i, generate_text(-i, 80).upper().replace(" ", "!! "))
        for i in range(10, 16)
    ]
    docs = corpus(
        spark, [*clean, *repetitive, *all_caps, (300, None), (301, "too short")]
    ).withColumn("kept", F.lit("x"))
    assert score_quality(docs).where(
        F.col("votes.repeated_lines") == BAD
    ).count() == len(repetitive)
    assert sort_rows(drop_low_quality(docs)) == sort_rows(docs.where("doc_id < 200"))


def test_predictions_match_held_out_labels(spark, generated):
    labels = spark.read.parquet(f"{generated}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions = (
        quality_rules(spark, generated).where("n_words >= 20").join(labels, "doc_id")
    )
    assert (
        predictions.agg(F.avg((F.col("kept") == F.col("good")).cast("int"))).first()[0]
        > 0.98
    )


def test_text_counts_use_no_python_udf_or_shuffle(spark, generated):
    plan = get_executed_plan(
        compute_text_counts(
            spark.read.parquet(f"{generated}/documents.parquet"), "text", ["doc_id"]
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1


def test_empty_input_returns_no_rows(spark):
    assert score_quality(corpus(spark, [])).collect() == []
