"""Predict a product's catalogue segment from its description alone, using naive Bayes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.cells import null_if_missing
from tendermill.functions.tenders import product_kind
from tendermill.functions.text import normalize_wording
from tendermill.storage.scratch import materialize

_NUM_HASH_FEATURES = 1 << 15


def label_lines_with_segment(raw_lines: DataFrame) -> DataFrame:
    """Return lines that have a description, with ``coded_segment`` set to a valid product code's first two digits."""
    code = F.col("codigo_onu")
    return raw_lines.select(
        "snapshot_id",
        "sheet_row",
        null_if_missing(F.col("descripcion_producto")).alias("description"),
        F.when(code.rlike(r"\A[0-9]{8}\z"), code.substr(1, 2)).alias("coded_segment"),
    ).dropna(subset=["description"])


def _with_terms(df: DataFrame) -> DataFrame:
    """Tokenize each description into ``terms``, adding the first word's prefix and suffix to tolerate typos."""
    kind = product_kind(F.col("wording"))
    kind_terms = F.array(
        F.concat(F.lit("^"), kind, F.lit("$")),
        F.concat(F.lit("^"), F.left(kind, F.lit(4))),
        F.concat(F.right(kind, F.lit(4)), F.lit("$")),
    )
    normalized = df.withColumn("wording", normalize_wording(F.col("description")))
    words = F.array_distinct(F.regexp_extract_all("wording", F.lit(r"\p{L}+"), 0))
    return normalized.withColumn("terms", F.concat(words, kind_terms))


@dataclass(frozen=True)
class SegmentModel:
    """Classifier that predicts one of the ``segments`` seen in training, or null if there was no labelled data."""

    segments: Sequence[str]
    stages: PipelineModel | None

    @classmethod
    def fit(cls, lines: DataFrame) -> Self:
        """Train on the lines that have a ``coded_segment``."""
        # Deduplicate before text processing. Repeated listings add little information, so weights are log-scaled.
        counts = (
            lines.dropna(subset=["coded_segment"])
            .groupBy("description", "coded_segment")
            .count()
        )
        examples = (
            _with_terms(counts)
            .groupBy("terms", "coded_segment")
            .agg(F.log1p(F.sum("count")).alias("weight"))
        )
        examples = materialize(examples)

        # Safe to collect: two digits allow at most 100 segments.
        segments = sorted(
            segment
            for (segment,) in examples.select("coded_segment").distinct().collect()
        )
        if not segments:
            return cls([], None)
        label = F.array_position(F.lit(segments), F.col("coded_segment")) - 1
        stages = [
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(
                smoothing=0.5,
                weightCol="weight",
                probabilityCol="",
                rawPredictionCol="",
            ),
        ]
        return cls(
            segments, Pipeline(stages=stages).fit(examples.withColumn("label", label))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_segment`` to a DataFrame with a ``description`` column."""
        if self.stages is None:
            return df.withColumn("predicted_segment", F.lit(None).cast("string"))
        segment = F.lit(list(self.segments))[F.col("prediction").cast("int")]
        return self.stages.transform(_with_terms(df)).select(
            *df.columns, segment.alias("predicted_segment")
        )
