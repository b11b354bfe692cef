"""Queries that train on data before a ``cutoff`` date and predict from that date onwards.

Tenders are read from ``store``, which the load jobs populate, or from the ``tender_store`` table if none is given.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.times import timestamp_ntz_literal
from tendermill.inputs import stored_tenders
from tendermill.learning import buyer_segments
from tendermill.learning.budgets import BudgetModel, is_priced
from tendermill.learning.forecasting import (
    count_daily_publications,
    forecast_publications,
)
from tendermill.learning.product_segments import SegmentModel, label_lines_with_segment
from tendermill.learning.recommendations import recommend_products
from tendermill.learning.selection import SelectionModel
from tendermill.sources.tables import read_table
from tendermill.storage.scratch import (
    materialize,
    resolve_output_folder,
    find_unused_path,
)

TENDER_CUTOFF = date(2026, 4, 1)
FORECAST_CUTOFF = date(2026, 5, 4)
SNAPSHOT_CUTOFF = date(2026, 6, 8)


def _is_before_cutoff(cutoff: date, column: str = "publish_date") -> Column:
    """Return whether a timestamp precedes the cutoff. Nulls match neither this predicate nor its negation."""
    return F.col(column) < timestamp_ntz_literal(cutoff)


def predict_selected(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = TENDER_CUTOFF,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score how likely the team is to bid on each new tender.

    Load a saved model from the ``model`` folder if given. Otherwise, fit a new one and save it in ``output``.
    """
    tenders = stored_tenders(spark, data_dir, store)
    if model:
        scorer = SelectionModel.load(model)
    else:
        model_path = find_unused_path(
            spark, resolve_output_folder(spark, output, "selection-model")
        )
        scorer = SelectionModel.fit(
            tenders.filter(_is_before_cutoff(cutoff)), model_path
        )
    return scorer.score(tenders.filter(~_is_before_cutoff(cutoff))).select(
        "tender_id", "score", "selected"
    )


def estimate_missing_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = TENDER_CUTOFF,
) -> DataFrame:
    """Estimate undisclosed budgets. New priced tenders are estimated too, with ``known_budget`` for validation."""
    tenders = stored_tenders(spark, data_dir, store)
    model = BudgetModel.fit(tenders.filter(_is_before_cutoff(cutoff)))
    is_undisclosed = F.coalesce("budget", F.lit(0)) == 0
    estimates = model.estimate(
        tenders.filter(is_undisclosed | (is_priced() & ~_is_before_cutoff(cutoff)))
    )
    return estimates.select(
        "tender_id",
        "estimate",
        F.when(~is_undisclosed, F.col("budget")).alias("known_budget"),
    )


def classify_product_segment(
    spark: SparkSession, data_dir: str, *, cutoff: date = SNAPSHOT_CUTOFF
) -> DataFrame:
    """Predict each new line's catalogue segment from its description, alongside the segment of its product code."""
    lines = label_lines_with_segment(read_table(spark, data_dir, "tender_lines"))
    lines = lines.join(read_table(spark, data_dir, "feed_snapshots"), "snapshot_id")
    model = SegmentModel.fit(lines.filter(_is_before_cutoff(cutoff, "started_at")))
    predictions = model.predict(lines.filter(~_is_before_cutoff(cutoff, "started_at")))
    return predictions.select(
        "snapshot_id", "sheet_row", "predicted_segment", "coded_segment"
    )


def segment_buyers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Cluster buyers into eight market segments by the kinds of products they tender."""
    return buyer_segments.segment_buyers(stored_tenders(spark, data_dir, store))


def recommend_buyer_products(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = TENDER_CUTOFF,
) -> DataFrame:
    """Recommend the ten products that each buyer is most likely to tender for the first time."""
    return recommend_products(
        stored_tenders(spark, data_dir, store).filter(_is_before_cutoff(cutoff))
    )


def forecast_daily_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
    days: int = 28,
) -> DataFrame:
    """Forecast each region's daily publications, alongside the ``actual`` counts so far."""
    daily_counts = materialize(
        count_daily_publications(stored_tenders(spark, data_dir, store))
    )
    actuals = daily_counts.withColumnsRenamed(
        {"day": "forecast_date", "tenders": "actual"}
    )
    forecasts = forecast_publications(daily_counts, cutoff, days)
    return forecasts.join(actuals, ["region_name", "forecast_date"], "left").fillna(
        0, "actual"
    )
