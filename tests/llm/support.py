"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ré nu sa to vi ße ço da pe qui zor wen".split()

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "carried",
    "row",
    "digest",
    "node",
    "words",
    "length",
    "rank",
    "document",
    "cut",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, generate_text("twice", 60)),
        (4, generate_text("twice", 60)),
        (5, generate_text("one id", 40)),
        (5, generate_text("same id", 40)),
        (None, generate_text("no id", 70)),
        (None, None),
        (-(2**63), generate_text("long", 30_000)),
        (2**63 - 1, "x" * 5_000),
        (6, "  İstanbul ǅ 精工\x00 😀\u00a0é\r\n\r\n<s> <|endoftext|>  "),
    ]


def corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that expose name collisions in operators."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: object) -> list[tuple]:
    """Return a DataFrame or iterable of rows as a list of tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
