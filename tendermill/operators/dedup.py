"""Deduplication of tender documents. Ids are matched exactly, and all null ids form a single group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.text import has_text
from tendermill.scaling.joins import skew_safe_join
from tendermill.schema import RUN_ORDER


def keep_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns.

    Spark plans this rank filter as a window group limit on both sides of the shuffle, so each map task emits
    at most one row per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def keep_oldest_records(records: DataFrame) -> DataFrame:
    """Return the record with the lowest ``record_id`` for each tender."""
    return keep_first_per_group(records, ["tender_id"], ["record_id"])


def deduplicate_tenders(records: DataFrame) -> DataFrame:
    """Return the oldest record per non-null tender id. Reports and models count each as one tender."""
    return keep_oldest_records(records.filter(F.col("tender_id").isNotNull()))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each tender's document from its latest run."""
    return keep_first_per_group(
        documents, ["tender_id"], [F.desc(name) for name in RUN_ORDER]
    )


def merge_duplicate_reviews(
    retained: DataFrame, duplicates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Give each retained document the oldest note among its duplicates, and mark it selected if any of them is.

    Documents with a null id may be different tenders, so they are left unchanged.
    """
    has_note = has_text("control_lic_obs")
    reviews = (
        duplicates.filter(has_note | F.col("selected"))
        .groupBy("tender_id")
        .agg(
            F.min_by("control_lic_obs", F.when(has_note, F.struct(*order_by))).alias(
                "oldest_note"
            ),
            F.bool_or("selected").alias("any_selected"),
        )
    )
    merged_cols = {
        "control_lic_obs": F.coalesce("oldest_note", "control_lic_obs"),
        "selected": F.when(F.col("any_selected"), True).otherwise(F.col("selected")),
    }
    return (
        retained.join(reviews, "tender_id", "left")
        .withColumns(merged_cols)
        .select(retained.columns)
    )


def count_duplicates(documents: DataFrame) -> DataFrame:
    """Count the documents that deduplication would delete for each tender with duplicates."""
    counts = documents.groupBy("tender_id").agg((F.count("*") - 1).alias("deleted"))
    return counts.filter(F.col("deleted") > 0)


def find_duplicate_records(
    records: DataFrame, retained_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all but each tender's oldest record, with the oldest's id and ``retained_cols`` in the ``kept`` struct.

    ``copies`` is the group size. Unlike ``find_duplicate_groups``, the output is flat, so groups can be any size.
    """
    groups = records.groupBy("tender_id").agg(
        F.min_by(F.struct("record_id", *retained_cols), "record_id").alias("kept"),
        F.count("*").alias("copies"),
    )
    dup_groups = groups.filter(F.col("copies") > 1)
    return skew_safe_join(records, dup_groups, ["tender_id"]).filter(
        F.col("record_id") != F.col("kept.record_id")
    )


def remove_records(records: DataFrame, records_to_remove: DataFrame) -> DataFrame:
    """Return the records whose ``record_id`` is not in ``records_to_remove``."""
    return records.join(records_to_remove.select("record_id"), "record_id", "left_anti")


def find_duplicate_groups(records: DataFrame) -> DataFrame:
    """Return one row per duplicated tender, with the record id to retain and the sorted ids of its duplicates.

    Only the 8-byte ids are collected, with map-side partial aggregation. No job depends on this list: deletion uses
    ``keep_oldest_records`` or ``find_duplicate_records``.
    """
    groups = records.groupBy("tender_id").agg(
        F.count("*").alias("copies"),
        F.sort_array(F.collect_list("record_id")).alias("ids"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "tender_id",
        "copies",
        F.col("ids")[0].alias("kept_record_id"),
        F.slice("ids", 2, F.array_size("ids")).alias("surplus_record_ids"),
    )
