"""Hierarchical language identification: predict the language family, then the language within it.

Families differ broadly, while closely related languages differ only in a few letters and suffixes. A separate linear
SVM is therefore trained for each pair of families and each pair of languages within a family, using hashed character
n-grams of the full text. Training uses a bounded sample; prediction is a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import records, get_bytes_and_offsets
from tendermill.llm.columns import map_texts, named, sanitize_text

UNDETERMINED = "und"
OTHER_FAMILY = "other"

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "ms", "tl"),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPARSE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f2")])
# One odd multiplier per n-gram length, from 2 to 4 bytes.
_NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Sigmoid slope that maps the SVM's target margin of 1 to 95% confidence.
_MARGIN_SLOPE = 3.0


def _iter_feature_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the square roots of each text's hashed n-gram frequencies, ignoring case, digits and punctuation."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.insert(_LETTERS_ONLY[data], offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = data[start : end + 1]
        is_letter = text != ord(" ")
        ngrams = text = text[np.append(True, is_letter[1:] | is_letter[:-1])].astype(
            np.uint32
        )
        hashes = []
        for shift, multiplier in enumerate(_NGRAM_HASH_MULTIPLIERS, 1):
            ngrams = ngrams[:-1] << 8 | text[shift:]
            hashes.append(ngrams * np.uint32(multiplier) >> 32 - _FEATURE_BITS)
        features = np.concatenate(hashes)
        yield np.sqrt(
            np.bincount(features, minlength=_NUM_FEATURES).astype(np.float32)
            / max(len(features), 1)
        )


def _encode_sparse_vectors(texts: pa.Array) -> pa.Array:
    nonzero = (
        (np.flatnonzero(vector), vector[vector > 0])
        for vector in _iter_feature_vectors(texts)
    )
    return pa.array(
        [np.rec.fromarrays(entries, _SPARSE_DTYPE).tobytes() for entries in nonzero],
        pa.binary(),
    )


def _fit_svm(
    examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008).

    Returns the weights followed by the bias. Class weights are balanced, so both classes have the same total weight.
    """
    weights = np.zeros(_NUM_FEATURES + 1)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    upper_bounds = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    for _ in range(30):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            indices = examples[row]["index"].astype(np.intp)
            values = examples[row]["value"].astype(float)
            margin_violation = 1 - labels[row] * (
                weights[indices] @ values + weights[-1]
            )
            # The squared norm of a unit vector with the constant bias feature appended is 2.
            if (
                step := min(
                    max(duals[row] + margin_violation / 2, 0), upper_bounds[row]
                )
                - duals[row]
            ):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                weights[-1] += step * labels[row]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """Multiclass classifier with one binary SVM per pair of labels."""

    labels: tuple[str, ...]
    pairs: np.ndarray
    machines: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, list[np.ndarray]], cost: float) -> Self:
        """Train on sparse feature vectors grouped by label."""
        labels = tuple(sorted(examples))
        pairs = np.array(list(combinations(range(len(labels)), 2)), int).reshape(-1, 2)
        svms = np.zeros((len(pairs), _NUM_FEATURES + 1), np.float32)
        for svm, (first, second) in zip(svms, pairs):
            positives = examples[labels[first]]
            negatives = examples[labels[second]]
            svm[:] = _fit_svm(
                positives + negatives,
                np.repeat([1, -1], [len(positives), len(negatives)]),
                cost,
            )
        return cls(labels, pairs, svms)

    def choose(self, vector: np.ndarray) -> tuple[str, float]:
        """Return the label with the most votes and a confidence from its minimum margin, which also breaks ties."""
        votes = [0] * len(self.labels)
        min_margins = [np.inf] * len(self.labels)
        margins = self.machines[:, :-1] @ vector + self.machines[:, -1]
        for (i, j), margin in zip(self.pairs.tolist(), margins.tolist()):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        best_idx = max(
            range(len(self.labels)), key=lambda idx: (votes[idx], min_margins[idx])
        )
        return self.labels[best_idx], 0.5 + 0.5 * np.tanh(
            _MARGIN_SLOPE * min_margins[best_idx] / 2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Two-stage model with a family classifier and one language classifier per family."""

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``family``, ``lang_pred`` and ``score`` for each text."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        families, languages, scores = zip(
            *map(self._predict_one, _iter_feature_vectors(texts), has_letter)
        )
        return records(
            family=pa.array(families),
            lang_pred=pa.array(languages),
            score=np.array(scores),
        )

    def _predict_one(
        self, vector: np.ndarray, has_letter: bool
    ) -> tuple[str, str, float]:
        if not (has_letter and self.languages):
            return UNDETERMINED, UNDETERMINED, 0.0
        family, family_score = self.families.choose(vector)
        language, language_score = self.languages[family].choose(vector)
        return family, language, family_score * language_score


def _sample_training_texts(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample and featurise up to ``max_examples`` distinct texts by hash, roughly balanced across languages."""
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", sample_key)
    counts = docs.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
    counts = counts.orderBy(F.desc("texts"), "lang").limit(max_examples).collect()
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, n in counts
            for item in (lang, max_examples / len(counts) / n)
        )
    )

    sampled = docs.filter(
        F.col("draw")
        < F.try_element_at(rates.cast("map<string, double>"), F.col("lang"))
    )
    features = map_texts(lambda: _encode_sparse_vectors, "binary", F.col("text")).alias(
        "features"
    )
    examples = sampled.dropDuplicates(["lang", "draw"]).select("lang", "draw", features)
    return examples.orderBy(F.desc("draw"), "lang").limit(max_examples)


def train_language_identifier(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 4000,
    cost: float = 1.0,
) -> LanguageIdentifier:
    """Train on labelled rows whose text contains a letter, collecting at most ``max_examples`` to the driver.

    Texts are deduplicated, and each example uses at most 64 KB regardless of text length. Languages not listed in
    ``families`` share one fallback family. With no training examples, the model predicts ``und`` for every text.
    """
    labelled_docs = docs.select(
        sanitize_text(text).alias("text"), named(lang).cast("string").alias("lang")
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    examples: dict[str, dict[str, list[np.ndarray]]] = {}
    for language, _, features in _sample_training_texts(
        labelled_docs, max_examples
    ).collect():
        family_examples = examples.setdefault(
            family_by_language.get(language, OTHER_FAMILY), {}
        )
        family_examples.setdefault(language, []).append(
            np.frombuffer(features, _SPARSE_DTYPE)
        )

    pooled_examples = {
        family: list(chain.from_iterable(members.values()))
        for family, members in examples.items()
    }
    language_classifiers = {
        family: OneVersusOne.fit(members, cost) for family, members in examples.items()
    }
    return LanguageIdentifier(
        OneVersusOne.fit(pooled_examples, cost), language_classifiers
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted from each row's full text.

    Predictions depend only on the text, so identical texts get identical results. Null texts and texts without letters
    get ``und`` with score 0. Exact ties are broken alphabetically. Existing columns with these names are overwritten.
    """
    prediction = map_texts(
        lambda: model.predict,
        "struct<family: string, lang_pred: string, score: double>",
        sanitize_text(text),
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("family", "lang_pred", "score")}
    )
