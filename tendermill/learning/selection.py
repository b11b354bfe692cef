"""Predict which tenders the bid team will select, using logistic regression on hashed features."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.tenders import product_descriptions, product_kind, type_code
from tendermill.functions.times import to_local_date
from tendermill.storage.scratch import materialize

_NUM_HASH_FEATURES = 1 << 15


def _log_bucket(amount: Column, base: float) -> Column:
    return F.floor(F.log(base, amount))


def _build_feature_tokens() -> Column:
    """Build an array of feature tokens from the fields that are available before a tender is reviewed."""
    header = {
        "region": F.col("region_name"),
        "type": type_code(F.col("tender_id")),
        "oversize": F.col("filtered_out"),
        "products": _log_bucket(F.array_size("products"), 2.0),
        "budget": F.concat_ws(" ", "currency", _log_bucket(F.col("budget"), 10.0)),
        "notice": _log_bucket(
            F.datediff(to_local_date("close_date"), to_local_date("publish_date")), 2.0
        ),
    }
    descriptions = F.coalesce(product_descriptions(F.col("products")), F.array())
    return F.concat(
        F.array(
            *(
                F.concat_ws(":", F.lit(name), value.cast("string"))
                for name, value in header.items()
            )
        ),
        F.transform(
            descriptions,
            lambda description: F.concat(F.lit("kind:"), product_kind(description)),
        ),
        F.split(F.coalesce("tender_name", F.lit("")), " "),
    )


@dataclass(frozen=True)
class SelectionModel:
    """Scores tenders from their header and products. Notes and the ``selected`` label are never used as features."""

    stages: PipelineModel

    @classmethod
    def fit(cls, tenders: DataFrame, path: str) -> Self:
        """Train on the tenders whose ``selected`` is not null, and save the model to a new folder at ``path``."""
        labelled = tenders.dropna(subset=["selected"])
        examples = labelled.select(
            _build_feature_tokens().alias("traits"),
            F.col("selected").cast("double").alias("label"),
        )
        # Add one featureless example per class, so that fitting works on single-class or empty training data.
        prior = tenders.sparkSession.range(2, numPartitions=1).select(
            F.array(), F.col("id").cast("double")
        )
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.001, standardization=False, maxIter=30, tol=1e-4
            ),
        ]
        Pipeline(stages=stages).fit(materialize(examples.union(prior))).save(path)
        # Reload the model: a freshly fitted one serializes its training summary and SparkSession into every task.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model saved by ``fit``."""
        return cls(PipelineModel.load(path))

    def score(self, tenders: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the tender is selected."""
        scored = self.stages.transform(
            tenders.withColumn("traits", _build_feature_tokens())
        )
        return scored.select(
            *tenders.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )
