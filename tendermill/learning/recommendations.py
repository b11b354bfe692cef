"""Recommend products that a buyer is likely to tender for the first time.

Each tender is assigned a topic. A product's score for a buyer is the sum over topics of the buyer's tender count times
the share of that topic's buyers who list the product. The exact top k is found by scanning the per-topic rankings
until no lower-ranked product could enter the result (Fagin's threshold algorithm). Unscored products are ranked by
overall popularity as a fallback, so every buyer gets k recommendations as long as enough products exist.

A buyer has hundreds of candidates, each with one score term per topic, which is too much data to shuffle. Buyers are
therefore hash-partitioned into blocks that share one copy of the top-ranked products, and each task emits only the
top k per buyer.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.aggregates import value_at_max_weight
from tendermill.functions.tenders import product_descriptions, product_kind
from tendermill.functions.text import has_text
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups
from tendermill.storage.scratch import SaveTable, materialize, work_tables

_BUYER_PRODUCT_KEY = ["organism", "description"]
# Smoothing term added to a topic's buyer count, so that topics with very few buyers don't inflate product scores.
_PRIOR_BUYERS = 10
# Scores are fixed-point integers with this scale, so that ties are exact regardless of summation order.
_SCORE_SCALE = 1 << 24
_DEPTH_GROWTH_FACTOR = 6
_RANKS_PER_ROW = 1000
# A tile pairs a buyer block with a product shard. The sizes below are its target candidate count and ranks per topic.
_TILE_KEY = ["block", "shard"]
CANDIDATES_PER_TILE = 1_000_000
RANKS_PER_TILE = 1000


def _top_n_per_buyer(df: DataFrame, limit: int) -> DataFrame:
    """Return each buyer's top ``limit`` rows, ranked in ``place``. The limit is also applied before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("organism").orderBy(F.desc("score"), "description")
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def assign_entry_topics(tenders: DataFrame, save: SaveTable = materialize) -> DataFrame:
    """Label each product entry with its tender's ``topic``, derived from all of the tender's entries.

    A tender's ``lead`` is its most frequent product kind, with ties going to the kind that appears in the most tenders.
    Its topic is the kind that co-occurs most often with that lead, which groups related leads together.
    """
    descriptions = product_descriptions(F.col("products")).alias("descriptions")
    product_lists = save(
        tenders.filter(has_text("organism")).select(
            "tender_id", "organism", descriptions
        )
    )
    description = F.explode("descriptions").alias("description")
    entries = product_lists.select("tender_id", description)
    kind_counts = save(
        entries.groupBy(
            "tender_id", product_kind(F.col("description")).alias("kind")
        ).count()
    )
    tenders_per_kind = kind_counts.groupBy("kind").agg(F.count("*").alias("tenders"))
    lead_kind = F.max(F.struct("count", "tenders", "kind"))["kind"].alias("lead")
    lead_kinds = save(
        skew_safe_join(kind_counts, tenders_per_kind, ["kind"])
        .groupBy("tender_id")
        .agg(lead_kind)
    )

    cooccurrence_count = F.sum(
        F.col("count") - (F.col("kind") == F.col("lead")).cast("int")
    ).alias("alongside")
    cooccurrences = (
        kind_counts.join(lead_kinds, "tender_id")
        .groupBy("lead", "kind")
        .agg(cooccurrence_count)
    )
    topics = save(
        cooccurrences.groupBy("lead").agg(
            value_at_max_weight("kind", "alongside").alias("topic")
        )
    )
    lists_with_topic = product_lists.join(
        skew_safe_join(lead_kinds, topics, ["lead"]), "tender_id"
    )
    return lists_with_topic.select("tender_id", "organism", description, "topic")


def compute_topic_weights(entries: DataFrame) -> DataFrame:
    """Compute a ``weight`` per buyer and topic: the score a product gains for each of its buyers in that topic."""
    tender_counts = entries.groupBy("organism", "topic").agg(
        F.count_distinct("tender_id").alias("tenders")
    )
    buyer_counts = tender_counts.groupBy("topic").agg(F.count("*").alias("audience"))
    weight = F.ceil(
        F.col("tenders") * _SCORE_SCALE / (F.col("audience") + _PRIOR_BUYERS)
    )
    return skew_safe_join(tender_counts, buyer_counts, ["topic"]).select(
        "organism", "topic", weight.alias("weight")
    )


def _rank_products(entries: DataFrame, keys: list[str], save: SaveTable) -> DataFrame:
    """Count each product's distinct ``buyers`` per group of ``keys``, and ``rank`` the products by descending count."""
    demand = save(
        entries.groupBy(*keys, "description").agg(
            F.count_distinct("organism").alias("buyers")
        )
    )
    ordered = OrderedGroups.of(
        demand.withColumn("fewer", -F.col("buyers")), keys, ["fewer", "description"]
    )
    return ordered.with_row_number("rank").rows.drop("fewer")


def _group_arrays_by_key(
    keys: pa.ChunkedArray, unique_keys: pa.Array, *columns: pa.ChunkedArray
) -> list[np.ndarray]:
    """Group the columns' values by key, returning one 2D integer array per key in ``unique_keys`` order."""
    key_ids = pc.index_in(keys, unique_keys).to_numpy()
    ends = np.cumsum(np.bincount(key_ids, minlength=len(unique_keys)))
    return np.hsplit(
        np.array([column.to_numpy() for column in columns], np.int64)[
            :, np.argsort(key_ids)
        ],
        ends[:-1],
    )


def _top_candidates_in_tile(
    profiles: pa.Table, demand: pa.Table, top_k: int
) -> pa.Table:
    """Return each buyer's top candidates. A ``profiles`` row holds a topic weight or a previously tendered product."""
    has_weight = pc.is_valid(profiles["weight"])
    weights = profiles.filter(has_weight)
    history = profiles.filter(pc.invert(has_weight))
    top_ranked = demand.filter(demand["is_reached"])
    buyers = pc.unique(profiles["organism"])
    topics = pc.unique(weights["topic"])
    products = pc.unique(demand["description"]).sort()
    demand_by_topic = _group_arrays_by_key(
        demand["topic"],
        topics,
        pc.index_in(demand["description"], products),
        demand["buyers"],
    )
    top_by_topic = _group_arrays_by_key(
        top_ranked["topic"], topics, pc.index_in(top_ranked["description"], products)
    )
    weights_by_buyer = _group_arrays_by_key(
        weights["organism"],
        buyers,
        pc.index_in(weights["topic"], topics),
        weights["weight"],
    )
    history_by_buyer = _group_arrays_by_key(
        history["organism"], buyers, pc.index_in(history["description"], products)
    )

    scores = np.zeros(len(products), np.int64)
    results = []
    for buyer_id, (buyer_weights, seen_ids) in enumerate(
        zip(weights_by_buyer, history_by_buyer)
    ):
        candidates = np.sort(
            np.setdiff1d(
                np.hstack([top_by_topic[topic] for topic in buyer_weights[0]]), seen_ids
            )
        )
        scores[candidates] = 0
        for topic, weight in buyer_weights.T.tolist():
            topic_product_ids, buyer_counts = demand_by_topic[topic]
            scores[topic_product_ids] += weight * buyer_counts
        top_ids = candidates[np.argsort(-scores[candidates], kind="stable")[:top_k]]
        results.append([np.full(len(top_ids), buyer_id), top_ids, scores[top_ids]])
    buyer_ids, product_ids, top_scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "organism": buyers.take(buyer_ids),
            "description": products.take(product_ids),
            "score": top_scores,
        }
    )


def _top_candidates_at_depth(
    depth: int, weights: DataFrame, ranking: DataFrame, history: DataFrame, top_k: int
) -> DataFrame:
    """Return each buyer's best new products from the top ``depth`` of any of its topics, scored over all its topics."""
    num_shards = ceil(depth / RANKS_PER_TILE)
    num_blocks = max(
        1, ceil(weights.count() * min(depth, RANKS_PER_TILE) / CANDIDATES_PER_TILE)
    )
    block = F.pmod(F.xxhash64("organism"), num_blocks)
    shard = F.pmod(F.xxhash64("description"), num_shards).cast("int")
    weights = weights.withColumn("block", block)

    topics = weights.select("block", "topic").distinct()
    within_depth = F.col("rank") <= depth
    candidates = (
        skew_safe_join(topics, ranking.filter(within_depth), ["topic"])
        .select("block", "description")
        .distinct()
    )
    demand = skew_safe_join(candidates, ranking, ["description"]).join(
        topics, ["block", "topic"], "left_semi"
    )
    demand = demand.withColumns({"shard": shard, "is_reached": within_depth}).drop(
        "rank"
    )

    seen_products = history.withColumn("block", block).join(
        candidates, ["block", "description"], "left_semi"
    )
    replicated_weights = weights.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    profiles = replicated_weights.unionByName(
        seen_products.withColumn("shard", shard), allowMissingColumns=True
    )
    # Both sides derive ``block`` from ``weights``, so one needs fresh column IDs to avoid an ambiguous reference.
    tiles = profiles.groupBy(*_TILE_KEY).cogroup(
        demand.toDF(*demand.columns).groupBy(*_TILE_KEY)
    )
    schema = "organism string, description string, score bigint"
    return _top_n_per_buyer(
        tiles.applyInArrow(
            lambda left, right: _top_candidates_in_tile(left, right, top_k), schema
        ),
        top_k,
    )


def _recommend_by_topic(
    entries: DataFrame, history: DataFrame, top_k: int, save: SaveTable
) -> DataFrame:
    """Return each buyer's ``top_k`` new products from its topics, with their ``score`` and ``place``."""
    ranking = save(_rank_products(entries, ["topic"], save))
    weights = save(compute_topic_weights(entries))
    score = F.sum(F.col("weight") * F.col("buyers")).alias("score")
    results = []
    depth = top_k
    while not results or not weights.isEmpty():
        depth *= _DEPTH_GROWTH_FACTOR
        pending_history = (
            history.join(weights, "organism", "left_semi") if results else history
        )
        top_candidates = save(
            _top_candidates_at_depth(depth, weights, ranking, pending_history, top_k)
        )

        # The summed scores at each topic's next rank are an upper bound for any unscanned product.
        # A product that ties this bound cannot sort before any of those next-ranked products.
        next_ranked = skew_safe_join(
            weights, ranking.filter(F.col("rank") == depth + 1), ["topic"]
        )
        upper_bounds = next_ranked.groupBy("organism").agg(
            score, F.max("description").alias("description")
        )
        sort_key = F.struct((-F.col("score")).alias("behind"), "description")
        kth_candidates = top_candidates.filter(F.col("place") == top_k).select(
            "organism", sort_key.alias("last_pick")
        )
        could_change = F.coalesce(sort_key <= F.col("last_pick"), F.lit(True))
        pending_buyers = (
            upper_bounds.join(kth_candidates, "organism", "left")
            .filter(could_change)
            .select("organism")
        )
        weights = save(skew_safe_join(weights, pending_buyers, ["organism"]))
        results.append(top_candidates.join(weights, "organism", "left_anti"))
    return reduce(DataFrame.union, results)


def _score_popular_products(
    history: DataFrame, depths: DataFrame, save: SaveTable
) -> DataFrame:
    """Pair each buyer in ``depths`` with the ``depth`` most popular products, using the negated rank as ``score``."""
    # A buyer that has tendered nearly every product needs a long list, so its ranks are repartitioned across tasks.
    starts = depths.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("start", F.least(F.col("start") + _RANKS_PER_ROW - 1, "depth"))
    buyer_ranks = starts.repartition("organism", "start").select(
        "organism", F.explode(ranks).alias("rank")
    )
    return buyer_ranks.join(_rank_products(history, [], save), "rank").select(
        *_BUYER_PRODUCT_KEY, (-F.col("rank")).alias("score")
    )


def recommend_products(tenders: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend to each buyer the ``top_k`` products that other buyers have tendered and it has not."""
    with work_tables(tenders.sparkSession, "recommendations") as save:
        entries = save(assign_entry_topics(tenders, save))
        history = save(entries.select(*_BUYER_PRODUCT_KEY).distinct())
        scored = save(_recommend_by_topic(entries, history, top_k, save))

        # If a buyer has tendered n products, any n + ``top_k`` products include at least ``top_k`` new ones.
        depths = history.groupBy("organism").agg((F.count("*") + top_k).alias("depth"))
        fallback_depths = depths.join(
            scored.filter(F.col("place") == top_k), "organism", "left_anti"
        )
        popular = _score_popular_products(history, fallback_depths, save)
        fallbacks = save(
            popular.join(
                history.union(scored.select(*_BUYER_PRODUCT_KEY)),
                _BUYER_PRODUCT_KEY,
                "left_anti",
            )
        )

        top_products = _top_n_per_buyer(
            scored.drop("place").unionByName(fallbacks), top_k
        )
        return materialize(
            top_products.select(
                "organism",
                F.col("place").cast("bigint").alias("pick_no"),
                "description",
            )
        )
