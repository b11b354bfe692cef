"""Tender worklists: the review queue and product search."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import matched_terms
from tendermill.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_between,
)
from tendermill.scaling.ordering import OrderedGroups


def is_pending_review(as_of: datetime) -> Column:
    """Return whether a tender is open at ``as_of``, not oversize and not yet reviewed."""
    return (
        (F.col("publish_date") <= timestamp_ntz_literal(as_of))
        & (F.col("close_date") > timestamp_ntz_literal(as_of))
        & ~F.col("filtered_out").eqNullSafe(True)
        & ~F.col("selected").eqNullSafe(True)
        & (F.coalesce("control_lic_obs", F.lit("")) == "")
    )


def build_review_queue(tenders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the tenders pending review at ``as_of``, ranked by earliest deadline."""
    as_of_ts = timestamp_ntz_literal(as_of)
    pending = tenders.filter(is_pending_review(as_of))
    pending = pending.select(
        "tender_id",
        "tender_name",
        "organism",
        "close_date",
        "budget",
        "currency",
        "link",
    )
    queue = (
        OrderedGroups.of(pending, [], ["close_date", "tender_id"])
        .with_row_number("queue_position")
        .rows
    )
    return queue.select(
        "tender_id",
        "queue_position",
        "tender_name",
        "organism",
        "close_date",
        F.floor(seconds_between(as_of_ts, F.col("close_date")) / SECONDS_PER_HOUR)
        .cast("bigint")
        .alias("hours_left"),
        "budget",
        "currency",
        "link",
    )


def search(tenders: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return tenders with a product matching any of ``terms``, and the fraction of their products that match."""
    terms_per_entry = F.transform(
        F.col("products")["description"], lambda text: matched_terms(text, terms)
    )
    hits = F.filter(terms_per_entry, lambda matches: F.array_size(matches) > 0)
    tender_hits = tenders.select(
        "tender_id", hits.alias("hits"), F.array_size("products").alias("entries")
    )
    matching_entries = F.array_size("hits").cast("bigint")
    return tender_hits.filter(matching_entries > 0).select(
        "tender_id",
        F.sort_array(F.array_distinct(F.flatten("hits"))).alias("terms"),
        matching_entries.alias("matching_entries"),
        (matching_entries / F.col("entries")).alias("coverage"),
    )
