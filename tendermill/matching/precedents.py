"""For each tender, an earlier one with nearly the same products, by MinHash bands and an exact check.

Tenders with equal product sets are first reduced to the earliest. The remaining sets meet only in buckets of equal
bands, whatever the size of the catalogue that they draw on. In each of its buckets a set tries the earliest
members first, then eight times as many, and so on until it has a precedent or has tried all before it. That settles
a large group of near copies in linear time, and no bucket is ever cut short.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.tenders import product_set
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups
from tendermill.storage.scratch import materialize

# LSH false negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 0.001
_MAX_BANDS = 96

_PUBLICATION_ORDER = ["publish_date", "tender_id"]
_SEARCH_GROWTH_FACTOR = 8


def _choose_lsh_params(threshold: Fraction) -> tuple[int, int]:
    """Return the largest band width that meets ``MISS_RATE`` within ``_MAX_BANDS``, and the band count it needs."""

    def required_bands(width: int) -> int:
        return math.ceil(-math.log(MISS_RATE) / threshold**width)

    width = max(
        (width for width in range(1, 17) if required_bands(width) <= _MAX_BANDS),
        default=1,
    )
    return width, required_bands(width)


def _assign_lsh_buckets(product_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to LSH buckets, drop single-date buckets, and add the 1-based publication rank as ``seniority``.

    Each product also flips one bit of ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on
    the number of products in which the sets differ.
    """

    def min_hash(row: int) -> Column:
        return F.array_min(
            F.transform(
                "members",
                lambda member: F.xxhash64(member + F.col("band") * width + row),
            )
        )

    def flip_bit(bitmap: Column, member: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), member.bitwiseAND(63).cast("int")
            )
        )

    width, num_bands = _choose_lsh_params(threshold)
    members = (
        product_sets.withColumn(
            "bitmap", F.aggregate("members", F.lit(0).cast("long"), flip_bit)
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("bucket", F.xxhash64(*map(min_hash, range(width))))
    )
    members = materialize(
        members.select(
            "bucket",
            *_PUBLICATION_ORDER,
            F.array_size("members").alias("size"),
            "bitmap"
        )
    )
    bucket_dates = members.groupBy("bucket").agg(
        (F.min("publish_date") < F.max("publish_date")).alias("differ")
    )
    eligible = skew_safe_join(
        members, bucket_dates.filter("differ"), ["bucket"], "left_semi"
    )
    return (
        OrderedGroups.of(eligible, ["bucket"], _PUBLICATION_ORDER)
        .with_row_number("seniority")
        .rows
    )


def _candidates(seekers: DataFrame, partners: DataFrame) -> DataFrame:
    """Pair each row of ``seekers`` with the rows of ``partners`` in the same bucket that were published earlier."""
    nested = partners.select(
        "bucket", F.struct(*_PUBLICATION_ORDER, "size", "bitmap").alias("partner")
    )
    return skew_safe_join(seekers, nested, ["bucket"]).filter(
        F.col("partner.publish_date") < F.col("publish_date")
    )


def _select_best_precedents(
    candidates: DataFrame, product_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's most similar candidate as ``match``, if its Jaccard similarity meets the threshold."""
    hamming = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("partner.bitmap")))
    max_ratio = (1 - threshold) / (1 + threshold)
    within_bound = (
        hamming * max_ratio.denominator
        <= (F.col("size") + F.col("partner.size")) * max_ratio.numerator
    )
    tender_products = product_sets.select("tender_id", "members")
    pairs = (
        candidates.filter(within_bound)
        .select("tender_id", F.col("partner.tender_id").alias("precedent_id"))
        .distinct()
        .join(tender_products, "tender_id")
        .join(tender_products.toDF("precedent_id", "others"), "precedent_id")
    )
    intersection_size = F.array_size(F.array_intersect("members", "others"))
    similarity = intersection_size / (
        F.array_size("members") + F.array_size("others") - intersection_size
    )
    best_matches = pairs.groupBy("tender_id").agg(
        F.max(F.struct(similarity.alias("similarity"), "precedent_id")).alias("match")
    )
    return best_matches.filter(F.col("match.similarity") >= float(threshold))


def _find_similar_earlier_sets(
    product_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find a ``match`` for each distinct set that shares a bucket with a similar set published earlier."""
    members = materialize(_assign_lsh_buckets(product_sets, threshold))
    rank = F.col("seniority")
    unmatched, matches, prev_max_rank = members, [], 0
    while not matches or not unmatched.isEmpty():
        max_rank = max(prev_max_rank, 1) * _SEARCH_GROWTH_FACTOR
        candidates = _candidates(
            unmatched, members.filter(rank.between(prev_max_rank + 1, max_rank))
        )
        matches.append(
            materialize(_select_best_precedents(candidates, product_sets, threshold))
        )
        unmatched = materialize(
            unmatched.filter(rank > max_rank + 1).join(
                matches[-1], "tender_id", "left_anti"
            )
        )
        prev_max_rank = max_rank
    return reduce(DataFrame.unionByName, matches)


def find_precedents(
    tenders: DataFrame, threshold: Fraction = Fraction(7, 10), min_products: int = 5
) -> DataFrame:
    """Return a similar, strictly earlier tender and the exact Jaccard similarity for each tender that has one.

    There are no false positives, and the false negative rate is at most ``MISS_RATE``.
    """
    hashes = F.transform(
        product_set(F.col("products")),
        lambda description: F.shiftright(F.xxhash64(description), 1),
    )
    eligible = tenders.dropna(subset=["publish_date"]).select(
        *_PUBLICATION_ORDER, hashes.alias("members")
    )
    eligible = materialize(eligible.filter(F.array_size("members") >= min_products))

    earliest = eligible.groupBy("members").agg(
        F.min(F.struct(*_PUBLICATION_ORDER)).alias("first")
    )
    product_sets = materialize(earliest.select("first.*", "members"))
    originals = product_sets.join(
        _find_similar_earlier_sets(product_sets, threshold), "tender_id", "left"
    )
    originals = originals.withColumnsRenamed(
        {"tender_id": "original_id", "publish_date": "original_date"}
    )

    exact_match = F.struct(
        F.lit(1.0).alias("similarity"), F.col("original_id").alias("precedent_id")
    )
    match = F.when(
        F.col("publish_date") > F.col("original_date"), exact_match
    ).otherwise(F.col("match"))
    matched = skew_safe_join(eligible, originals, ["members"]).select(
        "tender_id", match.alias("match")
    )
    return matched.dropna().select(
        "tender_id", "match.precedent_id", "match.similarity"
    )
