from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tendermill.llm import near_duplicates
from tendermill.llm.alignment import is_within_edit_distance
from tendermill.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.support import corpus, sort_rows, make_edge_case_rows, generate_text
from tests.support.graphs import reference_components, group_nodes_by_label


def _edit_distance(first, second):
    row = np.arange(len(second) + 1)
    offsets = np.arange(len(second) + 1)
    second = np.array(second)
    for symbol in first:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def _reference_clusters(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]
        for words in tokenized
    ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(shingles), 2)
        if set(first) & set(second)
        and 5 * _edit_distance(first, second) <= max(len(first), len(second))
    ]
    return reference_components(
        [*edges, *((doc_id, doc_id) for doc_id in range(len(texts)))]
    )


def _apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@settings(max_examples=1500)
@given(
    *[st.lists(st.integers(0, 3), max_size=40)] * 2,
    st.integers(-2, 2),
    st.integers(0, 6),
)
def test_banded_alignment_matches_full_edit_distance(first, second, slack, guess):
    distance = int(_edit_distance(first, second))
    max_distance = max(distance + slack, 0)
    assert is_within_edit_distance(first, second, max_distance, guess) == (
        distance <= max_distance
    )


def test_sketches_depend_on_shingle_order_and_frequency():
    parts = [generate_text(seed, 60) for seed in range(12)]
    texts = [
        " ".join(parts),
        "  ".join(parts).title(),
        " ".join(reversed(parts)),
        "ho " * 10,
        "ho " * 500,
    ]
    original, recased, reordered, few_repeats, many_repeats = map(
        set, OrderMinHash().buckets(pa.array(texts)).to_pylist()
    )
    assert (
        len(original & recased) > 4 * len(original & reordered)
        and not few_repeats & many_repeats
    )


def test_clusters_match_all_pairs_alignment(spark, as_if_large):
    rng, texts = Random(6), []
    for group in range(8):
        variants = [generate_text(group, 40 + 25 * group)]
        for _ in range(11):
            variants.append(
                _apply_random_edits(
                    rng.choice(variants), rng.randint(0, 3 + group), rng
                )
            )
        texts += variants
    first = generate_text("first", 100)
    second = generate_text("second", 100)
    texts += [f"{first} {second}", f"{second} {first}", "a b", "A  B", "a c"]
    rng.shuffle(texts)

    rows = find_near_duplicate_classes(corpus(spark, enumerate(texts))).collect()
    expected = _reference_clusters(texts)
    assert (
        group_nodes_by_label((row["doc_id"], row["class_id"]) for row in rows)
        == expected
    )
    assert sorted(row[:3] for row in rows if not row["is_duplicate"]) == [
        (ids[0], ids[0], len(ids)) for ids in expected
    ]


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of candidate pairs sent for alignment in each call to ``_verified``."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return pair_counts


def test_large_buckets_need_few_alignments_without_missing_matches(spark, aligned):
    rng = Random(7)
    passage = generate_text("passage", 100)
    variants = [
        _apply_random_edits(generate_text("original", 200), 1, rng) for _ in range(300)
    ]
    overlapping = [f"{passage} {generate_text(seed, 40)}" for seed in range(300)]
    # With one short sketch, most overlapping texts hash to one bucket whose pivot matches none of them.
    near_copies = [f"{text} end" for text in overlapping[-5:]]
    method = OrderMinHash(sketches=1, shingles_per_sketch=1)
    clusters = find_near_duplicate_classes(
        corpus(spark, enumerate(variants + overlapping + near_copies)), method=method
    )
    assert sort_rows(clusters.filter("doc_id >= 600").select("class_id")) == [
        (doc_id,) for doc_id in range(595, 600)
    ]
    assert clusters.filter("class_id = 0").count() > 270 and sum(aligned) < 700


def test_outliers_join_large_cluster_without_aligning_with_every_member(spark, aligned):
    rng = Random(8)
    original = generate_text("original", 200)
    # The pivot is within the similarity threshold of the cluster's core members, but not of its outliers.
    texts = [
        f"{generate_text('pivot', 40)} {original}",
        *(f"{original} ending{i}" for i in range(200)),
    ]
    texts += [f"{original} {generate_text(rng.random(), 30)}" for _ in range(30)]
    clusters = find_near_duplicate_classes(
        corpus(spark, enumerate(texts)), method=OrderMinHash(5, 0.8, 1, 1)
    )
    assert (
        clusters.filter("class_id = 0 AND doc_id > 200").count() > 20
        and sum(aligned) < 500
    )


def test_edges_between_non_pivot_nodes_merge_clusters(spark, monkeypatch):
    def assign_single_bucket(nodes):
        pivot = nodes.agg(F.min("node")).first()[0]
        return nodes.filter(F.col("node") != pivot).selectExpr(
            "0L AS bucket", "node", f"{pivot}L AS pivot"
        )

    monkeypatch.setattr(near_duplicates, "_shared_buckets", assign_single_bucket)
    # Sliding windows over a text form a chain in which only adjacent windows are near-duplicates.
    chains = [generate_text(seed, 200).split() for seed in range(3)]
    texts = [
        " ".join(words[start : start + 100])
        for words in chains
        for start in (0, 8, 16, 24, 32, 40, 70, 78)
    ]
    rows = find_near_duplicate_classes(corpus(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts) and len(_reference_clusters(texts)) == 6
    assert group_nodes_by_label(
        (row["doc_id"], row["class_id"]) for row in rows
    ) == _reference_clusters(texts)


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    docs = corpus(
        spark, [*make_edge_case_rows(), (7, generate_text("no id", 70) + " more")]
    )
    clusters = find_near_duplicate_classes(docs)
    assert clusters.count() == docs.count()
    expected_duplicates = [(2, 1), (3, 1), (4, 4), (None, 1), (None, 7)]
    assert (
        sort_rows(clusters.filter("is_duplicate").select("doc_id", "class_id"))
        == expected_duplicates
    )
    assert sort_rows(drop_near_duplicates(docs)) == sort_rows(
        docs.filter("doc_id NOT IN (2, 3)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(corpus(spark, [])).collect() == []
