"""Test reports and data quality checks against hand-computed results, which also serve as a baseline for their DuckDB queries."""

from datetime import date, timedelta

import pytest

from tendermill.registry import QUERIES
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    at,
    make_budget_rows,
    make_store_rows,
    line,
    product,
    record,
    run,
    make_sheet_rows,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *records, **tables):
        return collect_sorted_tuples(
            QUERIES[query_name](
                spark,
                write_tables(
                    tmp_path, tender_store=make_store_rows(*records), **tables
                ),
            )
        )

    return run_query


def _make_march_dates(day, **duration):
    publish_date = at(f"2026-03-{day:02d} 09:00")
    return {
        "publish_date": publish_date,
        "close_date": publish_date + timedelta(**duration),
    }


def test_budget_rollup_totals_exclude_unknown_amounts_and_duplicates(answer):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    records = [
        record("a", budget=10, selected=True),
        record("a", budget=999),
        record("b", budget=-5),
    ]
    records += [
        record("c", budget=7, publish_date=at("2026-04-30")),
        record("d", budget=1, region_name="sur"),
    ]
    assert answer("budget_rollup", *records) == [
        ("currency", "CLP", None, None, 4, 1, 3, 18),
        ("month", "CLP", "norte", march, 2, 1, 1, 10),
        ("month", "CLP", "norte", april, 1, 0, 1, 7),
        ("month", "CLP", "sur", march, 1, 0, 1, 1),
        ("region", "CLP", "norte", None, 3, 1, 2, 17),
        ("region", "CLP", "sur", None, 1, 0, 1, 1),
    ]


def test_market_share_denominator_includes_buyers_outside_top_ten(answer):
    small_tenders = [record(name, organism=name, budget=5) for name in "abcdefghijkl"]
    large_tenders = [record(name, organism="z", budget=20) for name in "xy"] + [
        record("w", organism="z", currency="USD")
    ]
    lower_ranked_rows = [
        ("norte", name, rank, 1, 5, 0.05) for rank, name in enumerate("abcdefghi", 2)
    ]
    assert answer("top_buyers_by_region", *small_tenders, *large_tenders) == [
        *lower_ranked_rows,
        ("norte", "z", 1, 2, 40, 0.4),
    ]


def test_open_tender_counts_include_closing_day_and_days_without_activity(answer):
    records = (
        record("a", **_make_march_dates(1, days=1)),
        record("b", **_make_march_dates(4, days=900)),
        record("c", **_make_march_dates(2, days=-1)),
    )
    counts = [
        (day.day, *metrics)
        for _, day, *metrics in answer("open_tenders_per_day", *records)
    ]
    assert counts == [(1, 1, 0, 1), (2, 0, 1, 1), (3, 0, 0, 0), (4, 1, 0, 1)]


def test_bidding_period_percentiles_interpolate_and_exclude_negative_durations(answer):
    records = [
        record(str(days), **_make_march_dates(9, days=days))
        for days in (-1, 1.5, 5, 7, 17)
    ]
    assert answer("bidding_period_stats", *records) == [
        ("liceo", 5, 1, 1, 6.0, pytest.approx(14.0))
    ]


def test_monthly_demand_lag_uses_previous_calendar_month(answer):
    def make_purchase(tender_id, month, *quantities):
        return record(
            tender_id,
            publish_date=at(f"2026-0{month}-15"),
            products=[product("sal", q) for q in quantities],
        )

    records = (
        make_purchase("a", 1, 2.0, 2.0, -1.0),
        make_purchase("b", 2, 1.0),
        make_purchase("c", 2, 5.0),
        make_purchase("d", 4, 3.0),
    )
    demand = [
        (month.month, *metrics)
        for _, _, month, *metrics in answer("product_demand_monthly", *records)
    ]
    assert demand == [(1, 4.0, 1, 1, 0.0), (2, 6.0, 2, 1, 4.0), (4, 3.0, 1, 1, 0.0)]


def test_price_outlier_detection_requires_at_least_three_samples(answer):
    prices = [
        ("sal", 2),
        ("sal", 20),
        ("sal", 40),
        ("sal", 400),
        ("te", 2),
        ("te", 2000),
    ]
    records = [
        record(str(i), products=[product(name, 2.0)], budget=budget)
        for i, (name, budget) in enumerate(prices)
    ]
    assert [
        row[3:]
        for row in answer("unit_price_outliers", *records, record("z", "sal", "te"))
    ] == [
        (1.0, 4, 15.0, True),
        (10.0, 4, 15.0, False),
        (20.0, 4, 15.0, False),
        (200.0, 4, 15.0, True),
        (1.0, 2, 500.5, False),
        (1000.0, 2, 500.5, False),
    ]


def test_next_purchase_date_uses_lower_median_interval(answer):
    records = [
        record(str(i), "sal", *["te"] * (day < 4), **_make_march_dates(day))
        for i, day in enumerate((1, 1, 3, 10, 14, 24))
    ]
    assert answer("repurchase_intervals", *records) == [
        ("liceo", "sal", 5, date(2026, 3, 24), 4, date(2026, 3, 28))
    ]


def test_duplicate_budgets_fan_out_lines_with_or_without_conflicts(answer):
    lines = make_sheet_rows(
        *(line(tender_id, None) for tender_id in ("a", "a", "b", "c", "d", None))
    )
    amounts = [
        ("a", "1.000"),
        ("a", "1000"),
        ("a", "1000"),
        ("b", "1"),
        ("b", "2"),
        ("c", "1"),
        ("e", "1"),
        ("e", "2"),
    ]
    budgets = make_budget_rows(
        *((tender_id, "CLP", amount) for tender_id, amount in amounts)
    )
    assert answer(
        "budget_reconciliation", tender_lines=lines, tender_budgets=budgets
    ) == [(1, 3, 1, 1, 2, 1, 5)]


def test_header_conflicts_ignore_spelling_variants_and_date_formats(answer):
    headers = [
        (None, "2026-06-01"),
        ("Liceo Ñ", "01/06/2026 00:00:00"),
        (" liceo  n", "junk"),
        *[("Hospital", None)] * 2,
    ]
    lines = make_sheet_rows(
        *(line("a", publish_date, organismo=buyer) for buyer, publish_date in headers)
    )
    assert answer("header_conflicts", tender_lines=lines) == [
        (1, "a", "organism", 2, 10, 2)
    ]


def test_category_audit_reports_false_positives_and_false_negatives(answer):
    tender_ids = [
        "1-1-LE26",
        "1-1-LE26",
        "1-2-le26 ",
        "CO7-7-LS26",
        "1-3-LS26",
        "LE",
        None,
    ]
    assert answer(
        "category_filter_audit",
        tender_lines=make_sheet_rows(
            *(line(tender_id, None) for tender_id in tender_ids)
        ),
    ) == [
        ("", True, False, 1, 1),
        ("LE", False, True, 1, 1),
        ("LE", True, True, 1, 2),
        ("LS", False, False, 1, 1),
        ("LS", True, False, 1, 1),
    ]


def test_column_profile_separates_nulls_from_na_markers_and_measures_code_points(
    answer,
):
    lines = make_sheet_rows(
        *(
            line("a", None, unidad_medida=unit)
            for unit in (None, "N/A", "", "año", "año", "AÑO", " NA")
        )
    )
    rows = answer(
        "export_column_profile",
        tender_lines=lines,
        feed_snapshots=[run(1, "2026-06-02")],
    )
    profile = {row[1]: row for row in rows}
    assert profile["unidad_medida"] == (
        date(2026, 6, 2),
        "unidad_medida",
        7,
        1,
        2,
        3,
        3,
    )
    assert profile["cantidad"][2:] == (7, 7, 0, 0, None) and len(profile) == 12


def test_reviews_lost_to_dedup_reports_only_reviews_missing_from_retained_record(
    answer,
):
    retained_record = record("a", control_lic_obs="visto")
    exact_duplicate = record("a", control_lic_obs="visto")
    other_records = (
        record("a", selected=True),
        record("a", control_lic_obs="otra"),
        *[record("b", selected=True)] * 2,
    )
    lost_reviews = answer(
        "reviews_lost_to_dedup", retained_record, exact_duplicate, *other_records
    )
    assert lost_reviews == [
        (3, "a", 1, True, False, ""),
        (4, "a", 1, False, True, "otra"),
    ]
