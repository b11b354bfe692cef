import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tendermill.llm.substrings import remove_repeats, strip_repeats
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.metrics import collect_task_metrics
from tests.support.settings import configured


def _reference_remaining_words(texts, width, min_words):
    """Return each document's remaining words after sequentially deduplicating lines and sliding windows."""
    seen_lines = set()
    seen_windows = set()
    remaining = []
    for text in texts:
        words, is_duplicate = text.split(), []
        for line in text.lower().split("\n"):
            is_duplicate += [tuple(line.split()) in seen_lines] * len(line.split())
            seen_lines.add(tuple(line.split()))
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width]).lower()
            if window in seen_windows:
                is_duplicate[start : start + width] = [True] * width
            seen_windows.add(window)
        runs = [
            (flag, [word for _, word in run])
            for flag, run in groupby(zip(is_duplicate, words), lambda x: x[0])
        ]
        remaining.append(
            [
                word
                for flag, run in runs
                if not flag or len(run) < min_words
                for word in run
            ]
        )
    return remaining


@pytest.mark.parametrize(("width", "min_words"), [(50, 20), (9, 1)])
def test_remove_repeats_matches_reference_implementation(
    spark, as_if_large, width, min_words
):
    rng = Random(5)
    source_words = [
        *generate_text("stock", 900).split(),
        *["ho"] * 70,
        *["tic", "tac"] * 40,
    ]

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        words = source_words[
            start : start + rng.choice([3, width - 1, width, width + 1, 130])
        ]
        separators = rng.choices([" ", "\n", "\t "], [30, 1, 1], k=len(words))
        return "".join(
            rng.choice([word] * 9 + [word.replace("é", "É")]) + sep
            for word, sep in zip(words, separators)
        )

    lines = [f"\n{generate_text(size, size)}\n" for size in (1, 4, 19, 20, 35)]
    texts = [
        " ".join(
            rng.choice(
                [sample_excerpt(), rng.choice(lines), generate_text(rng.random(), 15)]
            )
            for _ in range(6)
        )
        for _ in range(70)
    ]
    texts += texts[:3]
    result = remove_repeats(
        corpus(spark, enumerate(texts)), passage_words=width, min_words=min_words
    )
    rows = sorted(result.collect())
    assert [row["text"].split() for row in rows] == _reference_remaining_words(
        texts, width, min_words
    )
    for row, text in zip(rows, texts):
        offsets = [
            0,
            *(offset for span in row["removed"] for offset in span),
            len(text),
        ]
        assert (
            "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
            == row["text"]
        )
        assert row["n_removed_chars"] == len(text) - len(row["text"])


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark):
    # The texts and their licence line are synthetic.
    rows = [
        (1, "one\nAll rights reserved.\ntwo"),
        (2, "three\nall  rights RESERVED.\nfour"),
        (3, "All rights reserved."),
        (4, "Menu\nfive\nMenu\nsix"),
        (5, "Menu of the day"),
    ]
    result = remove_repeats(corpus(spark, rows))
    assert sort_rows(
        result.select(
            "doc_id", "text", "removed.start", "removed.end", "n_removed_chars"
        )
    ) == [
        (*rows[0], [], [], 0),
        (2, "three\nfour", [6], [28], 22),
        (3, "", [0], [20], 20),
        (4, "Menu\nfive\nsix", [10], [15], 5),
        (*rows[4], [], [], 0),
    ]


def test_edge_case_rows_are_unchanged_and_null_rank_sorts_last(spark):
    passage = generate_text("passage", 50)
    rows = [
        *make_edge_case_rows(),
        (None, f"😀 before {passage} after\nend"),
        (9, passage),
    ]
    result = remove_repeats(corpus(spark, rows).withColumn("removed", F.lit(1)))
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed",
        "n_removed_chars",
    ]
    expected = [
        *((*row, []) for row in make_edge_case_rows()),
        (None, "😀 before after\nend", [9]),
        (9, passage, []),
    ]
    assert sort_rows(result.select("doc_id", "text", "removed.start")) == sort_rows(
        expected
    )


def test_strip_repeats_respects_rank_and_drops_fully_duplicated_documents(spark):
    line = generate_text("line", 25)
    docs = corpus(
        spark,
        [
            (1, line),
            (2, f"top\n{re.sub(' ', '  ', line)}\nbottom"),
            (3, line),
            (4, None),
            (5, ""),
        ],
    )
    result = strip_repeats(docs, rank=-F.col("doc_id"))
    assert result.columns == docs.columns
    assert sort_rows(result.select("doc_id", "text")) == [
        (2, "top\nbottom"),
        (3, line),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("texts_per_slice", [1, 4, 1000])
def test_result_is_independent_of_arrow_batch_size(spark, texts_per_slice):
    rng = Random(3)
    texts = [
        " ".join(rng.choices(["a", "b", "c", "d\n"], [6, 6, 1, 1], k=30))
        for _ in range(40)
    ]
    texts += [*texts[:5], "", None]
    rows = [*enumerate(texts), (None, texts[7])]
    expected_words = dict(
        zip(rows, _reference_remaining_words([text or "" for _, text in rows], 8, 1))
    )
    rows += rows[::2]
    rng.shuffle(rows)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(texts_per_slice)}
    ):
        result = remove_repeats(
            corpus(spark, rows).coalesce(1), passage_words=8
        ).collect()
    actual = [
        (row["doc_id"], (row["text"] or "").split(), row["text"] is None)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], expected_words[row], row[1] is None) for row in rows
    )


def test_unique_lines_are_shuffled_once(spark, as_if_large, tmp_path):
    texts = [
        "\n".join(f"{doc_id}.{line}" for line in range(40)) for doc_id in range(100)
    ]
    tasks = collect_task_metrics(
        spark, tmp_path / "log", lambda: remove_repeats(corpus(spark, enumerate(texts)))
    )
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ) <= len(texts) * (40 + 1)


def test_hot_line_phrase_and_window_keys_do_not_cause_skew(spark, tmp_path):
    texts = [
        f"before{doc_id}\n{generate_text('common', 12)}\nafter{doc_id}"
        for doc_id in range(1000)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        docs = corpus(spark, enumerate(texts))
        tasks = collect_task_metrics(
            spark, tmp_path / "log", lambda: remove_repeats(docs, passage_words=12)
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < len(texts) / 4
    )
