"""Build packed training sequences from raw documents: filter, deduplicate, strip repeated text, redact and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm.near_duplicates import drop_near_duplicates
from tendermill.llm.quality import drop_low_quality
from tendermill.llm.queries import build_packing_plan, read_corpus
from tendermill.llm.secret_scans import redact_secrets
from tendermill.llm.substrings import strip_repeats
from tendermill.storage.scratch import materialize, work_tables


def _with_current_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, dropping documents left empty. Null texts pass through."""
    return _with_current_length(strip_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Null texts pass through."""
    return _with_current_length(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. A null text yields only the end-of-document token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_text),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table. Each reads the previous stage's output from the shared folder."""
    docs = read_corpus(spark, sf_dir)
    with work_tables(spark, "corpus") as save:
        for _, stage in STAGES:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(docs)
