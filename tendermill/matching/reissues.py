"""Detect tenders that a buyer reissued under new ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.tenders import product_set
from tendermill.functions.text import has_text
from tendermill.functions.times import to_local_date
from tendermill.scaling.components import connected_components
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups, get_max_group_size
from tendermill.storage.scratch import materialize

_ATTEMPT_ORDER = ["publish_date", "tender_id"]


def _build_match_key(name: str, value: Column) -> Column:
    """Build a fixed-size hash key that two tenders share exactly when they have the same organism and value."""
    return F.unhex(F.sha2(F.to_json(F.struct("organism", value.alias(name))), 256))


def _links(tenders: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize tenders by match key and link each one to the first tender of its session.

    A gap of more than ``max_gap_days`` starts a new session. The window runs over each key's distinct days, so its
    partition size is bounded by the date range even for hot keys.
    """
    keys = tenders.select(
        "tender_id",
        to_local_date("publish_date").alias("day"),
        F.explode("traits").alias("trait"),
    )
    days = keys.groupBy("trait", "day").agg(F.min("tender_id").alias("first_of_day"))

    day_window = Window.partitionBy("trait").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(day_window))
    session_starts = days.withColumn(
        "starter", F.when(gap.isNull() | (gap > max_gap_days), F.col("first_of_day"))
    )
    sessions = session_starts.withColumn(
        "starter", F.last("starter", ignorenulls=True).over(day_window)
    )
    return skew_safe_join(keys, sessions, ["trait", "day"]).select(
        "tender_id", "starter"
    )


def reissue_chains(
    tenders: DataFrame, max_gap_days: int = 60, min_products: int = 3
) -> DataFrame:
    """Number the attempts in every chain of two or more tenders.

    Tenders of one organism are chained if published at most ``max_gap_days`` apart with the same name, or with
    the same set of at least ``min_products`` products.
    """
    match_keys = F.array(
        F.when(has_text("tender_name"), _build_match_key("name", F.col("tender_name"))),
        F.when(
            F.array_size("members") >= min_products,
            _build_match_key("products", F.col("members")),
        ),
    )
    keyed_tenders = materialize(
        tenders.filter(has_text("organism") & F.col("publish_date").isNotNull())
        .withColumn("members", product_set(F.col("products")))
        .select(*_ATTEMPT_ORDER, F.array_compact(match_keys).alias("traits"))
    )
    labels = connected_components(_links(keyed_tenders, max_gap_days)).toDF(
        "tender_id", "chain"
    )
    members = materialize(keyed_tenders.drop("traits").join(labels, "tender_id"))

    chains = members.groupBy("chain").agg(
        F.min_by("tender_id", F.struct(*_ATTEMPT_ORDER)).alias("first_tender_id"),
        F.count("*").alias("chain_size"),
    )
    ordered = OrderedGroups.of(
        members,
        ["chain"],
        _ATTEMPT_ORDER,
        largest=get_max_group_size(members, ["chain"]),
    )
    attempts = skew_safe_join(
        ordered.with_row_number("attempt").rows, chains, ["chain"]
    )
    return attempts.select("tender_id", "first_tender_id", "attempt", "chain_size")
