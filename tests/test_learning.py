"""Evaluate each model on data from after its training cutoff against a naive baseline."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tendermill.inputs import stored_tenders
from tendermill.learning import queries, recommendations
from tendermill.learning.budgets import BudgetModel
from tendermill.learning.recommendations import (
    recommend_products,
    assign_entry_topics,
    compute_topic_weights,
)
from tendermill.learning.selection import SelectionModel
from tendermill.statements import load_statement
from tendermill.storage.scratch import materialize
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    expected_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.metrics import collect_task_metrics
from tests.support.tables import (
    at,
    make_store_rows,
    make_df,
    line,
    record,
    run,
    make_sheet_rows,
    write_tables,
)

CUTOFF = at("2026-04-01")


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(expected_rows(data_dir, name))


def _load_named_entries(data_dir: str) -> pd.DataFrame:
    sql = f"SELECT organism, description, publish_date FROM ({load_statement('stored_entries')})"
    return pd.DataFrame(
        run_sql(data_dir, f"{sql} WHERE organism <> '' AND description <> ''")
    )


def _write_tables_modified_from_cutoff(output_dir, **transforms) -> str:
    """Write the edge-case tables, applying per-field transforms to tenders published on or after the cutoff."""
    records = generate_edge_case_tables(seed=7)["tender_store"]
    for row in records:
        if row["publish_date"] and row["publish_date"] >= CUTOFF:
            row.update(
                {name: transform(row[name]) for name, transform in transforms.items()}
            )
    return write_tables(output_dir, tender_store=records)


@pytest.mark.parametrize("tables", ["generated", "large"])
def test_selection_scores_meet_auc_threshold(spark, request, tables):
    scored = (
        queries.predict_selected(spark, request.getfixturevalue(tables))
        .dropna(subset=["selected"])
        .toPandas()
    )
    n_pos = scored["selected"].sum()
    n_neg = (~scored["selected"]).sum()
    auc = (
        (scored["score"].rank()[scored["selected"]].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )
    assert auc >= 0.75


def test_selection_scores_cover_all_new_tenders_without_label_leakage(
    spark, awkward, tmp_path
):
    scores = dict(
        collect_sorted_tuples(
            queries.predict_selected(spark, awkward, output=f"{tmp_path}/model"),
            "tender_id",
            "score",
        )
    )
    tenders = _table(awkward, "stored_tenders")
    assert scores.keys() == set(tenders[tenders["publish_date"] >= CUTOFF]["tender_id"])
    assert all(0 <= score <= 1 for score in scores.values())

    flipped_dir = _write_tables_modified_from_cutoff(
        tmp_path / "data",
        selected=lambda value: not value,
        control_lic_obs=lambda _: "x",
    )
    assert dict(
        collect_sorted_tuples(
            queries.predict_selected(spark, flipped_dir), "tender_id", "score"
        )
    ) == pytest.approx(scores)

    rescored_df = SelectionModel.load(f"{tmp_path}/model").score(
        stored_tenders(spark, awkward).drop("selected")
    )
    assert (
        scores.items()
        <= dict(collect_sorted_tuples(rescored_df, "tender_id", "score")).items()
    )


@pytest.mark.parametrize("tables", ["generated", "large"])
def test_budget_estimates_beat_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training = _table(data_dir, "stored_tenders").query(
        "currency == 'CLP' and budget > 0 and publish_date < @CUTOFF"
    )
    median = training["budget"].median()
    labeled = queries.estimate_missing_budget(spark, data_dir).dropna().toPandas()
    error, baseline_error = (
        np.log(prediction / labeled["known_budget"]).abs().median()
        for prediction in (labeled["estimate"], median)
    )
    assert error <= 0.7 * baseline_error


def test_budget_estimates_are_finite_without_target_leakage(spark, awkward, tmp_path):
    expected = run_sql(
        awkward,
        f"SELECT tender_id, nullif(budget, 0) AS known_budget FROM ({load_statement('stored_tenders')}) "
        "WHERE coalesce(budget, 0) = 0 OR (currency = 'CLP' AND budget > 0 AND publish_date >= '2026-04-01')",
    )
    estimates_df = queries.estimate_missing_budget(spark, awkward)
    assert_same_rows(estimates_df.drop("estimate"), expected)
    assert all(
        0 < estimate < math.inf
        for (estimate,) in collect_sorted_tuples(estimates_df, "estimate")
    )

    modified_dir = _write_tables_modified_from_cutoff(
        tmp_path, budget=lambda value: 77 if (value or 0) > 0 else value
    )
    rerun_df = queries.estimate_missing_budget(spark, modified_dir)
    assert_same_rows(rerun_df.drop("known_budget"), estimates_df.drop("known_budget"))


def test_models_handle_empty_training_data(spark, tmp_path):
    tenders = make_df(
        spark,
        "tender_store",
        make_store_rows(record("1-1-LE26"), {"tender_id": "bare"}),
    )
    scored = SelectionModel.fit(tenders.limit(0), f"{tmp_path}/model").score(tenders)
    assert collect_sorted_tuples(scored, "score") == [(0.5,), (0.5,)]
    assert collect_sorted_tuples(
        BudgetModel.fit(tenders.limit(0)).estimate(tenders), "estimate"
    ) == [(1.0,), (1.0,)]

    lines = make_sheet_rows(
        line("1-1-LE26", None, descripcion_producto="Arroz", codigo_onu="61101501")
    )
    data_dir = write_tables(
        tmp_path / "data", feed_snapshots=[run(1, "2026-06-08")], tender_lines=lines
    )
    assert collect_sorted_tuples(queries.classify_product_segment(spark, data_dir)) == [
        (1, 9, None, "61")
    ]


@pytest.mark.parametrize("tables", ["generated", "large"])
def test_product_segment_accuracy_overall_and_on_unseen_descriptions(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    join_keys = ["snapshot_id", "sheet_row"]
    sql = f"SELECT snapshot_id, sheet_row, description, started_at FROM ({load_statement('normalize_text')})"
    descriptions = pd.DataFrame(
        run_sql(data_dir, f"{sql} JOIN feed_snapshots USING (snapshot_id)")
    )
    predictions_df = queries.classify_product_segment(spark, data_dir)
    labeled = (
        predictions_df.dropna(subset=["coded_segment"])
        .toPandas()
        .merge(descriptions, on=join_keys)
    )
    is_correct = labeled["predicted_segment"] == labeled["coded_segment"]
    is_unseen = ~labeled["description"].isin(
        descriptions[descriptions["started_at"] < "2026-06-08"]["description"]
    )
    assert is_correct.mean() >= 0.85 and is_correct[is_unseen].mean() >= 0.75


def test_every_new_described_line_gets_a_segment_seen_in_training(spark, awkward):
    expected = run_sql(
        awkward,
        "SELECT snapshot_id, sheet_row, "
        "CASE WHEN regexp_full_match(codigo_onu, '[0-9]{8}') THEN codigo_onu[:2] END AS coded_segment "
        "FROM tender_lines JOIN feed_snapshots USING (snapshot_id) "
        f"WHERE started_at >= '2026-06-08' AND descripcion_producto NOT IN ({load_statement('missing_markers')})",
    )
    predictions_df = queries.classify_product_segment(spark, awkward)
    assert_same_rows(predictions_df.drop("predicted_segment"), expected)
    assert set(collect_sorted_tuples(predictions_df, "predicted_segment")) <= {
        ("07",),
        ("61",),
    }


@pytest.mark.parametrize("tables", ["awkward", "generated", "large"])
def test_buyer_segments_beat_single_cluster_and_report_exact_centroid_distances(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    entries = _load_named_entries(data_dir)
    counts = pd.crosstab(
        entries["organism"], entries["description"].str.split(" ").str[0]
    )
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    segments = queries.segment_buyers(spark, data_dir).toPandas().set_index("organism")
    assert (
        segments["entries"].to_dict() == counts.sum(axis=1).to_dict()
        and segments["segment"].between(0, 7).all()
    )
    distances = (
        (profiles - profiles.groupby(segments["segment"]).transform("mean")) ** 2
    ).sum(axis=1) ** 0.5
    assert segments["distance"].to_dict() == pytest.approx(
        distances.to_dict(), abs=1e-9
    )
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def _group_products_by_buyer(entries: pd.DataFrame) -> dict[str, set[str]]:
    return entries.groupby("organism")["description"].agg(set).to_dict()


@pytest.mark.parametrize("tables", ["awkward", "generated"])
def test_recommends_ten_new_products_per_buyer_or_all_available(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    past_products = _group_products_by_buyer(
        _load_named_entries(data_dir).query("publish_date < @CUTOFF")
    )
    catalogue = set().union(*past_products.values())
    recs = queries.recommend_buyer_products(spark, data_dir).toPandas()
    assert set(recs["organism"]) <= past_products.keys()
    for organism, products in past_products.items():
        buyer_recs = recs[recs["organism"] == organism]
        new_products = catalogue - products
        assert sorted(buyer_recs["pick_no"]) == list(
            range(1, min(10, len(new_products)) + 1)
        )
        assert (
            buyer_recs["description"].is_unique
            and set(buyer_recs["description"]) <= new_products
        )


def test_recommendations_match_brute_force_scoring(spark, generated):
    tenders = stored_tenders(spark, generated)
    entries = materialize(assign_entry_topics(tenders))
    purchases = entries.toPandas()
    demand = (
        purchases.groupby(["topic", "description"])["organism"]
        .nunique()
        .rename("buyers")
        .reset_index()
    )
    topic_scores = (
        compute_topic_weights(entries)
        .toPandas()
        .merge(demand)
        .eval("score = weight * buyers")
    )
    scores = topic_scores.groupby(["organism", "description"])["score"].sum()
    candidates = scores.drop(
        pd.MultiIndex.from_frame(purchases[["organism", "description"]])
    ).reset_index()
    top_k = (
        candidates.sort_values(["score", "description"], ascending=[False, True])
        .groupby("organism")
        .head(10)
    )
    expected = zip(
        top_k["organism"],
        top_k.groupby("organism").cumcount() + 1,
        top_k["description"],
    )
    assert set(expected) <= set(collect_sorted_tuples(recommend_products(tenders)))


def test_recommends_remaining_topic_products_when_buyer_has_top_ranked_ones(spark):
    gauzes, cements = (
        [f"{kind} {i:03d}" for i in range(80)] for kind in ("gasa", "cemento")
    )
    purchases = [
        ("clinic", gauzes[:70]),
        ("hospital", ["lapiz", *gauzes]),
        *((f"builder {n}", cements) for n in range(5)),
    ]
    records = make_store_rows(
        *(record(buyer, *products, organism=buyer) for buyer, products in purchases)
    )
    recs = recommend_products(make_df(spark, "tender_store", records)).where(
        "organism = 'clinic'"
    )
    assert collect_sorted_tuples(recs, "description") == [
        (description,) for description in gauzes[70:]
    ]


def test_recommendations_are_independent_of_tile_size(spark, generated, monkeypatch):
    tenders = stored_tenders(spark, generated)
    expected = collect_sorted_tuples(recommend_products(tenders))
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TILE", 200)
    monkeypatch.setattr(recommendations, "RANKS_PER_TILE", 10)
    assert collect_sorted_tuples(recommend_products(tenders)) == expected


def test_recommender_shuffles_fewer_rows_than_candidate_pairs(
    spark, as_if_large, tmp_path
):
    n_buyers = 200
    n_topics = 12
    products_per_topic = 60
    catalogue = [
        [f"kind{topic} {i}" for i in range(products_per_topic)]
        for topic in range(n_topics)
    ]
    purchases = [("wholesaler", names) for names in catalogue]
    purchases += [
        (f"buyer {i}", names[:1]) for i in range(n_buyers) for names in catalogue
    ]
    records = make_store_rows(
        *(
            record(str(i), *names, organism=buyer)
            for i, (buyer, names) in enumerate(purchases)
        )
    )
    tenders = make_df(spark, "tender_store", records)
    recs = []
    tasks = collect_task_metrics(
        spark,
        tmp_path / "log",
        lambda: recs.extend(recommend_products(tenders).collect()),
    )
    assert len(recs) == n_buyers * 10
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < n_buyers * n_topics * products_per_topic
    )


def test_recommendations_beat_popularity_baseline(spark, large):
    entries = _load_named_entries(large)
    past_products = _group_products_by_buyer(entries.query("publish_date < @CUTOFF"))
    holdout_products = _group_products_by_buyer(
        entries.query("publish_date >= @CUTOFF")
    )
    buyer_counts = Counter(
        description for products in past_products.values() for description in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda description: (-buyer_counts[description], description)
    )
    baseline_hits = sum(
        description in holdout_products.get(organism, ())
        for organism, products in past_products.items()
        for description in [
            name
            for name in popular_products[: len(products) + 10]
            if name not in products
        ][:10]
    )
    recs = collect_sorted_tuples(
        queries.recommend_buyer_products(spark, large), "organism", "description"
    )
    assert (
        sum(
            description in holdout_products.get(organism, ())
            for organism, description in recs
        )
        >= 1.2 * baseline_hits
    )


def test_forecasts_beat_regional_mean_baseline(spark, large):
    tenders = (
        _table(large, "stored_tenders")
        .dropna(subset=["publish_date", "region_name"])
        .query("region_name != ''")
    )
    tenders["day"] = tenders["publish_date"].dt.date
    history = tenders[tenders["day"] < date(2026, 5, 4)]
    means = (
        history.groupby("region_name").size()
        / (date(2026, 5, 4) - history["day"].min()).days
    )

    forecasts = queries.forecast_daily_tenders(spark, large).toPandas()
    actuals = tenders.groupby(["region_name", "day"]).size()
    region_days = [
        (region, date(2026, 5, day)) for region in means.index for day in range(4, 32)
    ]
    reported_actuals = forecasts.set_index(["region_name", "forecast_date"])[
        "actual"
    ].to_dict()
    assert reported_actuals == {key: actuals.get(key, 0) for key in region_days}
    baseline_error = (
        (forecasts["region_name"].map(means) - forecasts["actual"]).abs().sum()
    )
    assert (
        forecasts["forecast"] - forecasts["actual"]
    ).abs().sum() <= 0.7 * baseline_error


def test_forecasts_constant_weekly_pattern_exactly_without_leakage(spark, tmp_path):
    mondays = ["2026-04-13", "2026-04-20", "2026-04-27"]
    days = [*mondays, *mondays, *["2026-05-05"] * 9]
    records = make_store_rows(
        *(record(str(i), publish_date=at(day)) for i, day in enumerate(days))
    )
    forecasts = queries.forecast_daily_tenders(
        spark, write_tables(tmp_path, tender_store=records), days=2
    )
    assert collect_sorted_tuples(forecasts) == [
        ("norte", date(2026, 5, 4), pytest.approx(2), 0),
        ("norte", date(2026, 5, 5), 0, 9),
    ]
