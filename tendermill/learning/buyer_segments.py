"""Market segments of buyers, by k-means on the kinds of products they tender."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermill.functions.tenders import product_descriptions, product_kind
from tendermill.functions.text import has_text
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize

# Kinds grow with the data, so profiles are hashed into this many slots for clustering.
_NUM_FEATURES = 1 << 13


def _build_buyer_profiles(tenders: DataFrame, min_entries: int) -> DataFrame:
    """One row per buyer and kind, with the buyer's ``entries`` and the kind's ``count`` and ``share`` of them."""
    entries = tenders.filter(has_text("organism")).select(
        "organism",
        F.explode(product_descriptions(F.col("products"))).alias("description"),
    )
    kinds = materialize(
        entries.groupBy(
            "organism", product_kind(F.col("description")).alias("kind")
        ).count()
    )
    buyers = (
        kinds.groupBy("organism")
        .agg(F.sum("count").alias("entries"))
        .filter(F.col("entries") >= min_entries)
    )
    return skew_safe_join(kinds, buyers, ["organism"]).withColumn(
        "share", F.col("count") / F.col("entries")
    )


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Each buyer's profile as the sparse vector ``features``."""
    slots = profiles.groupBy(
        "organism", "entries", F.pmod(F.hash("kind"), _NUM_FEATURES).alias("slot")
    ).agg((F.sum("count") / F.col("entries")).alias("share"))
    filled = F.sort_array(F.collect_list(F.struct("slot", "share")))
    # SQL has no constructor for sparse vectors, but it can parse their stored form without leaving the JVM.
    stored_form = F.struct(
        F.lit(0).alias("type"),
        F.lit(_NUM_FEATURES).alias("size"),
        filled["slot"].alias("indices"),
        filled["share"].alias("values"),
    )
    as_json = F.to_json(F.struct(stored_form.alias("features")))
    vector = F.from_json(as_json, StructType().add("features", VectorUDT()))["features"]
    return slots.groupBy("organism").agg(vector.alias("features"))


def _compute_centroid_distances(members: DataFrame) -> DataFrame:
    """Each buyer's exact distance from the mean profile of its segment, over all kinds."""
    sizes = members.groupBy("segment").agg(F.count_distinct("organism").alias("buyers"))
    totals = skew_safe_join(
        members.groupBy("segment", "kind").agg(F.sum("share").alias("total")),
        sizes,
        ["segment"],
    )
    means = materialize(
        totals.select(
            "segment", "kind", (F.col("total") / F.col("buyers")).alias("mean")
        )
    )
    whole = means.groupBy("segment").agg(
        F.sum(F.pow("mean", 2)).alias("all_squares"), F.count("*").alias("all_kinds")
    )
    own = (
        members.join(means, ["segment", "kind"])
        .groupBy("organism", "entries", "segment")
        .agg(
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("deviation"),
            F.sum(F.pow("mean", 2)).alias("own_squares"),
            F.count("*").alias("own_kinds"),
        )
    )
    # On a kind that the buyer never tenders, it deviates by the mean itself.
    elsewhere = F.when(
        F.col("own_kinds") < F.col("all_kinds"),
        F.col("all_squares") - F.col("own_squares"),
    )
    distance = F.sqrt(F.col("deviation") + F.greatest(elsewhere, F.lit(0.0)))
    return skew_safe_join(own, whole, ["segment"]).select(
        "organism", "entries", "segment", distance.alias("distance")
    )


def segment_buyers(
    tenders: DataFrame, segments: int = 8, min_entries: int = 10, seed: int = 1
) -> DataFrame:
    """Each buyer with enough product entries, its ``segment``, and its ``distance`` from the segment's mean."""
    profiles = _build_buyer_profiles(tenders, min_entries)
    vectors = materialize(_vectorize_profiles(profiles))
    if vectors.isEmpty():
        assigned = vectors.withColumn("segment", F.lit(0))
    else:
        assigned = (
            KMeans(k=segments, seed=seed, predictionCol="segment")
            .fit(vectors)
            .transform(vectors)
        )
    return _compute_centroid_distances(
        materialize(profiles.join(assigned.drop("features"), "organism"))
    )
