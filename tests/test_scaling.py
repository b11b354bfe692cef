from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tendermill.scaling.components import CHUNK_EDGES, connected_components
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.ordering import OrderedGroups
from tendermill.scaling.quantiles import compute_exact_quantiles
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.graphs import reference_components, group_nodes_by_label
from tests.support.settings import configured


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with over half its rows on one hot key, plus some null keys and null values."""
    rng = Random(1)
    keys = ["hot"] * 12 + [None, None, None, "a", "z"]
    rows = [
        (
            rng.choice([*keys, f"k{step % 40}"]),
            step,
            rng.choice([None, 0.0, 1.0, rng.random()]),
        )
        for step in rng.sample(range(600), 600)
    ]
    return spark.createDataFrame(rows, "key string, step bigint, value double")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_native_window_functions(skewed, as_if_large, keys):
    ordered = (
        OrderedGroups.of(skewed, keys, ["step"])
        .with_row_number("place")
        .with_previous("previous", ["value"])
        .with_running_totals(total=F.col("step") * F.col("place"))
    )
    window = Window.partitionBy(*keys).orderBy("step")
    expected = (
        skewed.withColumn("place", F.row_number().over(window))
        .withColumn("previous", F.lag(F.struct("value")).over(window))
        .withColumn("total", F.sum(F.col("step") * F.col("place")).over(window))
    )
    assert_same_rows(ordered.rows, expected)


def test_ordered_groups_split_hot_key_across_partitions(skewed, as_if_large):
    numbered_df = (
        OrderedGroups.of(skewed, ["key"], ["step"]).with_row_number("place").rows
    )
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row["task"] for row in rows if row["key"] == "hot"}) > 2


def test_skew_safe_join_splits_hot_key_when_joining_own_aggregate(spark, as_if_large):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id < 40000, NULL, id) AS key"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_thresholds):
        hot_rows_per_task = Counter(
            row["task"] for row in collect_rows(joined_df) if row["count"] == 40_000
        )
    assert (
        hot_rows_per_task.total() == 40_000
        and max(hot_rows_per_task.values()) <= 15_000
    )


def test_exact_quantiles_match_numpy(skewed, as_if_large):
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    values_by_key = {}
    for key, _, value in skewed.dropna(subset=["value"]).collect():
        values_by_key.setdefault(key, []).append(value)
    expected = [
        {
            "key": key,
            "group_size": len(group),
            **{name: float(np.quantile(group, q)) for name, q in probabilities.items()},
        }
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(skewed, ["key"], "value", probabilities), expected
    )


@pytest.mark.parametrize("chunk_edges", [1, 40, CHUNK_EDGES])
def test_connected_components_of_path_star_and_random_graphs(
    spark, as_if_large, chunk_edges
):
    rng = Random(2)
    path_edges = [(f"c{i}", f"c{i + 1}") for i in range(400)]
    star_edges = [("hub", f"s{i}") for i in range(400)]
    random_edges = [
        (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *star_edges[:5],
        *random_edges,
        ("alone", "alone"),
        ("unlinked", None),
    ]

    labels = connected_components(
        spark.createDataFrame(edges, "x string, y string"), chunk_edges
    )
    assert group_nodes_by_label(collect_sorted_tuples(labels)) == reference_components(
        [edge for edge in edges if edge[1] not in (None, edge[0])]
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        connected_components(
            spark.createDataFrame([(1, 1)], "x long, y long")
        ).collect()
        == []
    )
