"""Forecast daily publications per region as the region's market share times the market's average for that weekday.

Both factors are exponentially weighted to track market drift. All regions share the same weekly seasonality, because
most have too little data to estimate their own.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.text import has_text
from tendermill.functions.times import to_local_date

_HALF_LIFE_DAYS = 56


def count_daily_publications(tenders: DataFrame) -> DataFrame:
    """Count ``tenders`` per named region and ``day``. Days without tenders are omitted."""
    valid_df = tenders.filter(
        has_text("region_name") & F.col("publish_date").isNotNull()
    )
    return valid_df.groupBy(
        "region_name", to_local_date("publish_date").alias("day")
    ).agg(F.count("*").alias("tenders"))


def _sum_weekday_weights(weekday: int, history_start: date, start: date) -> float:
    """Sum the decay weights of the dates in ``[history_start, start)`` that fall on ``weekday``."""
    min_age = (start.weekday() - weekday - 1) % 7 + 1
    return sum(
        0.5 ** (age / _HALF_LIFE_DAYS)
        for age in range(min_age, (start - history_start).days + 1, 7)
    )


def forecast_publications(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each region with history. Only rows before ``start`` are used."""
    history = daily_counts.filter(F.col("day") < F.lit(start))
    weighted_sum = F.sum(
        F.col("tenders") * F.pow(0.5, F.datediff(F.lit(start), "day") / _HALF_LIFE_DAYS)
    )

    weekday_stats = (
        history.groupBy(F.weekday("day")).agg(weighted_sum, F.min("day")).collect()
    )
    history_start = min((first_day for _, _, first_day in weekday_stats), default=start)
    total_volume = sum(volume for _, volume, _ in weekday_stats)
    seasonality = [0.0] * 7
    for weekday, volume, _ in weekday_stats:
        if volume:
            seasonality[weekday] = (
                volume
                / total_volume
                / _sum_weekday_weights(weekday, history_start, start)
            )

    dates = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    region_volumes = history.groupBy("region_name").agg(weighted_sum.alias("volume"))
    return region_volumes.withColumn("forecast_date", F.explode(dates)).select(
        "region_name",
        "forecast_date",
        (F.col("volume") * F.lit(seasonality)[F.weekday("forecast_date")]).alias(
            "forecast"
        ),
    )
