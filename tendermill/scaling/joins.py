"""Join rows to per-group aggregates when the join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that lets adaptive query execution split skewed keys in ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing reuses their
    partitioning. A ``lookup`` just aggregated by the same keys breaks that condition, so one task would process
    the entire group. Null-safe keys are hashed differently, which forces separate shuffles for this join.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
