from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tendermill.reports import estimates, queries
from tendermill.reports.bundles import find_frequent_bundles
from tendermill.statements import load_statement
from tests.support.compare import collect_rows, run_sql, collect_sorted_tuples
from tests.support.tables import at, make_store_rows, make_df, record, write_tables


@pytest.fixture(params=["awkward", "large"])
def tables(request, data_root):
    return (
        f"{data_root}/sf0.1"
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_search_terms_and_queue_as_of_time_are_configurable(spark, tmp_path):
    records = make_store_rows(
        record(
            "a",
            "te verde",
            "tetera",
            "cafe",
            "te",
            close_date=at("2026-03-03 10:59:59"),
        ),
        record("b", "tetera", close_date=at("2026-03-03 09:00:00.000001")),
        record("c", close_date=at("2026-03-03 09:00")),
    )
    data_dir = write_tables(tmp_path, tender_store=records)
    assert collect_sorted_tuples(
        queries.search_tenders(spark, data_dir, terms=["TÉ", "Café"])
    ) == [("a", ["cafe", "te"], 3, 0.75)]
    assert queries.search_tenders(spark, data_dir, terms=[]).isEmpty()
    queue = queries.open_tender_queue(spark, data_dir, moment=at("2026-03-03 09:00"))
    assert collect_sorted_tuples(
        queue, "queue_position", "tender_id", "hours_left"
    ) == [(1, "b", 0), (2, "a", 1)]


def test_recurring_thirty_product_basket_yields_only_small_itemsets(spark):
    baskets = [range(30)] * 3 + [range(100, 131)] * 3
    records = make_store_rows(
        *(record(str(i), *map(str, products)) for i, products in enumerate(baskets))
    )
    bundles = find_frequent_bundles(make_df(spark, "tender_store", records))
    counts_by_size = bundles.groupBy(
        F.size("descriptions"), "tenders", "support", "lift"
    ).count()
    assert collect_sorted_tuples(counts_by_size) == [
        (2, 3, 1.0, 1.0, 435),
        (3, 3, 1.0, 1.0, 4060),
        (4, 3, 1.0, 1.0, 27405),
    ]


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_rows = run_sql(
        tables,
        f"""
        WITH lines AS MATERIALIZED (
            SELECT started_at::DATE AS day, * FROM ({load_statement("stage_lines")}) JOIN feed_snapshots USING (snapshot_id)
        )
        SELECT day AS run_date, count(*) AS line_count,
            count(DISTINCT tender_id) AS tenders, count(DISTINCT description) AS products,
            (SELECT count(DISTINCT tender_id) FROM lines WHERE day <= today.day) AS tenders_so_far,
            (SELECT count(DISTINCT description) FROM lines WHERE day <= today.day) AS products_so_far
        FROM lines AS today GROUP BY day ORDER BY day
        """,
    )
    estimated_rows = collect_rows(
        queries.approx_distinct_tenders(spark, tables).sort("run_date")
    )
    for estimate, expected in zip(estimated_rows, exact_rows, strict=True):
        assert all(
            estimate.pop(name) == expected.pop(name)
            for name in ("run_date", "line_count")
        )
        assert estimate == pytest.approx(expected, rel=0.05, abs=2)


def test_saved_sketches_merge_without_double_counting_distinct_values(
    spark, awkward, tmp_path
):
    original_df = queries.approx_distinct_tenders(
        spark, awkward, output=f"{tmp_path}/summaries"
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/summaries")
    merged_df = estimates.estimate_distinct_counts(sketches_df.union(sketches_df))
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        original_df.withColumn("line_count", F.col("line_count") * 2)
    )


def _assert_quantiles_within_rank_tolerance(estimate: dict, budgets: list[int]) -> None:
    assert (
        estimate["tenders"] == len(budgets)
        and estimate["p50"] <= estimate["p90"] <= estimate["p99"]
    )
    tolerance = 0.005 * len(budgets) + 1
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        min_rank = bisect_left(budgets, estimate[name]) + 1
        max_rank = bisect_right(budgets, estimate[name])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(budgets) <= max_rank + tolerance
        )


def test_budget_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact_rows = run_sql(
        tables,
        "SELECT region_name, currency, list(budget ORDER BY budget) AS budgets "
        f"FROM ({load_statement('stored_tenders')}) WHERE budget > 0 GROUP BY ALL",
    )
    budgets_by_group = {
        (row["region_name"], row["currency"]): row["budgets"] for row in exact_rows
    }
    for estimate in collect_rows(queries.approx_budget_quantiles(spark, tables)):
        _assert_quantiles_within_rank_tolerance(
            estimate,
            budgets_by_group.pop((estimate["region_name"], estimate["currency"])),
        )
    assert not budgets_by_group


def test_budget_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    tenders = spark.range(1, 500_001).selectExpr(
        "id AS budget", "'norte' AS region_name", "'CLP' AS currency"
    )
    [estimate] = collect_rows(estimates.estimate_budget_quantiles(tenders))
    _assert_quantiles_within_rank_tolerance(estimate, list(range(1, 500_001)))


def _assert_frequent_products(result_df, counts: dict[str, int], total: int) -> None:
    rows = collect_sorted_tuples(result_df)
    assert {text for text, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for description, line_count, total_lines in rows:
        assert total_lines == total and counts[description] >= 0.0015 * total
        assert abs(line_count - counts[description]) <= 0.0005 * total


def test_finds_all_frequent_products_with_counts_within_tolerance(spark, tables):
    from_clause = f"FROM ({load_statement('normalize_text')}) WHERE description <> ''"
    exact_rows = run_sql(
        tables, f"SELECT description, count(*) {from_clause} GROUP BY ALL"
    )
    counts = dict(row.values() for row in exact_rows)
    _assert_frequent_products(
        queries.approx_frequent_products(spark, tables), counts, sum(counts.values())
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(
    spark, as_if_large
):
    description_expr = "if(id < 2000, 'early', if(id >= 998000, 'late', if(id % 700 = 0, 'rare', string(id))))"
    lines = spark.range(1_000_000).selectExpr(f"{description_expr} AS description")
    _assert_frequent_products(
        estimates.estimate_frequent_products(lines),
        {"early": 2000, "late": 2000},
        1_000_000,
    )
