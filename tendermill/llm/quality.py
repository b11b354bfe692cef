"""Score document quality with weak supervision: rules vote or abstain, and a label model combines their votes.

Requiring every rule to pass would let the noisiest rule dominate. Instead, expectation-maximisation (EM) estimates
each rule's accuracy without labels (Dawid and Skene, 1979), and a document is kept if its posterior probability of
being good meets a threshold. Documents are processed only by built-in column expressions and are never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.columns import carried, unpack_carried_columns, sanitize_text
from tendermill.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares the ratio ``count / per`` with the ``good`` and ``bad`` thresholds.

    It votes at or beyond either threshold, and abstains between them or if the denominator is below ``least``.
    """

    name: str
    count: str
    per: str
    good: float
    bad: float
    least: int = 1

    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` as an expression over the ``compute_text_counts`` columns."""
        ratio = F.when(
            F.col(self.per) >= self.least, F.try_divide(self.count, self.per)
        )
        scaled_ratio = (ratio - self.good) / (self.bad - self.good)
        return (
            F.when(scaled_ratio >= 1, BAD)
            .when(scaled_ratio <= 0, GOOD)
            .otherwise(ABSTAIN)
            .cast("byte")
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.03, bad=0.15),
    Rule("punctuation", "n_punctuation", "word_chars", good=0.07, bad=0.12),
    Rule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.35),
    Rule("exclamations", "n_exclamations", "n_words", good=0.03, bad=0.2),
    Rule("letterless_words", "n_letterless_words", "n_words", good=0.08, bad=0.2),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        good=0.15,
        bad=0.08,
        least=MIN_WORDS,
    ),
    Rule("word_length", "word_chars", "n_words", good=8, bad=12),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.35, least=5),
    Rule("repeated_passages", "n_repeat_words", "n_words", good=0.1, bad=0.25),
    Rule("stutter", "n_stutters", "n_words", good=0.05, bad=0.2),
    Rule(
        "vocabulary", "n_distinct_words", "n_words", good=0.4, bad=0.25, least=MIN_WORDS
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy per class, excluding abstentions."""

    good_share: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct of its votes. Abstentions are ignored."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, sensitivity in self.accuracy_on_good.items():
            specificity = self.accuracy_on_bad[name]
            log_odds += (
                F.when(votes[name] == GOOD, math.log(sensitivity / (1 - specificity)))
                .when(votes[name] == BAD, math.log((1 - sensitivity) / specificity))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def _characters(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _slice_from(values: Column, index: int) -> Column:
    return F.slice(values, index + 1, F.size(values))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, computed from the ``words`` and ``hashes`` columns.

    Window hashes rule out repeats for most texts in linear time. Only the rest need a sort and an exact comparison.
    """
    df = df.withColumn("windows", F.col("hashes"))
    words = F.col("words")
    width = 1
    while width < REPEAT_WINDOW:
        merged_hashes = F.zip_with(
            "windows",
            _slice_from(F.col("windows"), width),
            lambda left, right: F.xxhash64(left, right),
        )
        df = df.withColumn("windows", merged_hashes)
        width = 2 * width

    def build_window_struct(digest: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(
            digest.alias("digest"), phrase.alias("phrase"), start.alias("start")
        )

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_phrase, next_phrase = (
            F.get("ordered", index + offset)["phrase"] for offset in (-1, 1)
        )
        return (window["phrase"] == prev_phrase) | (window["phrase"] == next_phrase)

    def count_covered_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(REPEAT_WINDOW), F.get("starts", index + 1) - start)

    full_windows = F.slice(
        "windows", 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    may_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    n_repeat_words = F.aggregate(
        F.transform("starts", count_covered_words), F.lit(0), lambda acc, x: acc + x
    )
    return (
        df.withColumn(
            "ordered",
            F.when(
                may_repeat, F.sort_array(F.transform(full_windows, build_window_struct))
            ),
        )
        .withColumn("starts", F.sort_array(F.filter("ordered", is_duplicate)["start"]))
        .withColumn("n_repeat_words", F.coalesce(n_repeat_words, F.lit(0)))
    )


def compute_text_counts(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """Return the ``carried`` columns, a ``text_hash`` and all counts available to the rules."""
    text_col = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    hashes = F.col("hashes")
    tokenized_df = (
        docs.select(carried(keep), sanitize_text(text).alias("text"))
        .withColumn("words", F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(
                F.split(text_col, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        )
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    )
    equals_next = F.zip_with(
        hashes,
        _slice_from(hashes, 1),
        lambda word_hash, next_hash: word_hash.eqNullSafe(next_hash),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _characters(text_col, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_punctuation": _characters(text_col, r"\p{Punct}"),
        "n_capitals": _characters(text_col, r"\p{Lu}"),
        "n_exclamations": F.octet_length(text_col)
        - F.octet_length(F.replace(text_col, F.lit("!"))),
        "n_letterless_words": F.regexp_count(text_col, F.lit(r"\s[^\s\p{L}]++(?!\S)")),
        "n_short_words": F.regexp_count(
            text_col, F.lit(r"\s[\p{Ll}\p{Lo}]{1,3}+(?!\S)")
        ),
        "n_stutters": F.size(F.array_remove(equals_next, False)),
        "n_distinct_words": F.size(F.array_distinct(hashes)),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeat_words(tokenized_df).select(
        "carried", F.xxhash64(text_col).alias("text_hash"), *count_cols
    )


def fit_label_model(
    votes_df: DataFrame, prior_weight: float = 0.02, tolerance: float = 1e-9
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` struct column, counting each distinct ``text_hash`` once.

    Spark aggregates the corpus into counts per vote pattern, at most ``3 ** r`` for ``r`` rules, and EM runs on
    those counts on the driver. The prior, weighted as ``prior_weight`` of the corpus plus two documents, assumes
    that most documents are good, that rules rarely reject a good one, and that each rule detects only some kinds
    of bad ones. It prevents label switching and keeps the model defined for an empty corpus.
    """
    rule_names = votes_df.schema["votes"].dataType.names
    patterns = sorted(
        votes_df.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    )
    votes = np.array([pattern for pattern, _ in patterns], np.int8).reshape(
        len(patterns), len(rule_names)
    )
    doc_counts = np.array([count for _, count in patterns], float)
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    pseudo_count = 2 + prior_weight * doc_counts.sum()
    prior_share = 0.8
    prior_sensitivity = 0.97
    prior_specificity = 0.35
    good_share = prior_share
    sensitivity = np.full(len(rule_names), prior_sensitivity)
    specificity = np.full(len(rule_names), prior_specificity)
    for _ in range(1000):
        log_likelihood_ratio = good_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + bad_votes @ np.log((1 - sensitivity) / specificity)
        good_counts = doc_counts / (
            1 + (1 - good_share) / good_share * np.exp(-log_likelihood_ratio)
        )
        bad_counts = doc_counts - good_counts
        prev_accuracies = np.concatenate([sensitivity, specificity])
        good_share = (good_counts.sum() + pseudo_count * prior_share) / (
            doc_counts.sum() + pseudo_count
        )
        sensitivity = (good_counts @ good_votes + pseudo_count * prior_sensitivity) / (
            good_counts @ (good_votes + bad_votes) + pseudo_count
        )
        specificity = (bad_counts @ bad_votes + pseudo_count * prior_specificity) / (
            bad_counts @ (good_votes + bad_votes) + pseudo_count
        )
        # Give a worse-than-chance rule zero weight instead of inverting its votes.
        specificity = np.maximum(specificity, 1 - sensitivity)
        if (
            np.abs(np.concatenate([sensitivity, specificity]) - prev_accuracies).max()
            < tolerance
        ):
            break
    return LabelModel(
        float(good_share),
        dict(zip(rule_names, sensitivity.tolist())),
        dict(zip(rule_names, specificity.tolist())),
    )


def score_quality(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the ``keep`` columns, text counts, rule ``votes`` and quality verdict for each input row.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any eight-word window that occurs more than once in the text.
    - ``base_failed``: the text has under 20 words, or over 30 percent are repeated. Such a text is never kept.
    - ``quality``: the posterior probability of being good. ``kept`` requires it to be at least ``min_quality``.

    Null text is treated as empty: its counts are 0, all rules abstain and it is not kept. Texts are never truncated.
    Duplicate rows get the same result, and output columns overwrite ``keep`` columns of the same name.
    """
    scored_df = _with_quality_verdict(docs, text, keep, rules, min_quality)
    return unpack_carried_columns(
        scored_df, [*BASE_COUNTS, "base_failed", "kept", "quality", "votes"]
    )


def drop_low_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with all input columns unchanged."""
    return (
        _with_quality_verdict(docs, text, docs.columns, rules, min_quality)
        .filter("kept")
        .select("carried.*")
    )


def _with_quality_verdict(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    rules: Sequence[Rule],
    min_quality: float,
) -> DataFrame:
    votes = F.struct(*(rule.vote().alias(rule.name) for rule in rules))
    votes_df = materialize(compute_text_counts(docs, text, keep)).withColumn(
        "votes", votes
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        votes_df.withColumn(
            "quality", fit_label_model(votes_df).posterior(F.col("votes"))
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality))
    )
