"""Frequent itemset mining over tender products, using level-wise Apriori (Agrawal and Srikant, 1994).

Spark's FP-growth can't limit itemset size, so one recurring 30-product basket would yield a billion itemsets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.tenders import product_set
from tendermill.rules import DEFAULT_RULES
from tendermill.storage.scratch import materialize, with_row_ids


def _build_distinct_baskets(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build distinct baskets as sorted ``items`` arrays of frequent products, with their counts in ``copies``."""
    return (
        basket_items.join(products, "description")
        .groupBy("tender_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.array_size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )


def _extend(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Explode each row into one row per basket item after its ``position``, storing the item in ``item_col``."""
    last_position = F.array_size("items") - 1
    next_positions = F.when(
        F.col("position") < last_position,
        F.sequence(F.col("position") + 1, last_position),
    )
    return occurrences.withColumn("position", F.explode(next_positions)).withColumn(
        item_col, F.col("items")[F.col("position")]
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return each frequent itemset (``bundle``) with its ``tenders`` count. Only frequent itemsets are extended."""
    item_cols = ["item_1"]
    occurrences = _extend(baskets.withColumn("position", F.lit(-1)), item_cols[0])
    levels = []
    for size in range(2, max_size + 1):
        item_cols.append(f"item_{size}")
        occurrences = _extend(occurrences, item_cols[-1])
        counts = occurrences.groupBy(*item_cols).agg(F.sum("copies").alias("tenders"))
        frequent_itemsets = materialize(counts.filter(F.col("tenders") >= min_count))
        levels.append(
            frequent_itemsets.select(F.array(*item_cols).alias("bundle"), "tenders")
        )
        occurrences = occurrences.join(frequent_itemsets, item_cols, "left_semi")
    return reduce(DataFrame.union, levels)


def find_frequent_bundles(
    tenders: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_tenders: int = 3,
    max_size: int = 4,
    product_limit: int = DEFAULT_RULES.product_limit,
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` products, with their support and lift.

    Oversize tenders are excluded, which bounds the work per tender by a constant.
    """
    baskets = tenders.select(
        "tender_id", product_set(F.col("products")).alias("basket")
    )
    baskets = materialize(
        baskets.filter(F.array_size("basket").between(1, product_limit))
    )
    basket_count = baskets.count()
    min_count = max(min_tenders, math.ceil(basket_count * min_support))

    basket_items = baskets.select("tender_id", F.explode("basket").alias("description"))
    products = basket_items.groupBy("description").agg(F.count("*").alias("alone"))
    products = with_row_ids(products.filter(F.col("alone") >= min_count), "item")
    itemsets = _mine_frequent_itemsets(
        materialize(_build_distinct_baskets(basket_items, products)),
        min_count,
        max_size,
    )

    itemset_stats = (
        itemsets.withColumn("item", F.explode("bundle"))
        .join(products, "item")
        .groupBy("bundle", "tenders")
        .agg(
            F.sort_array(F.collect_list("description")).alias("descriptions"),
            F.product(F.col("alone") / basket_count).alias("by_chance"),
        )
    )
    support = F.col("tenders") / basket_count
    lift = support / F.col("by_chance")
    return itemset_stats.select(
        "descriptions", "tenders", support.alias("support"), lift.alias("lift")
    )
