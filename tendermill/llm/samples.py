"""Bounded, deterministic training samples that are independent of partitioning and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_distinct(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct rows with the smallest hashes. Only hashes and the sampled rows are shuffled."""
    row_hash = F.xxhash64(F.struct("*"))
    smallest_hashes_df = (
        df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    return df.filter(
        row_hash <= F.lit(smallest_hashes_df.agg(F.max("draw")).first()[0])
    ).distinct()
