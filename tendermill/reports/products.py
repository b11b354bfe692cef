"""Product-level reports on demand, unit prices and repurchase intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.functions.tenders import is_valid_quantity, product_set
from tendermill.functions.text import has_text
from tendermill.functions.times import to_local_date, start_of_month
from tendermill.rules import HOME_CURRENCY
from tendermill.scaling.joins import skew_safe_join
from tendermill.scaling.quantiles import compute_exact_quantiles
from tendermill.storage.scratch import materialize

_PRODUCT_KEY = ["description", "unit"]


def aggregate_monthly_demand(tenders: DataFrame) -> DataFrame:
    """Aggregate quantity and tender and buyer counts per product, unit and month, with the prior month's quantity."""
    entries = tenders.dropna(subset=["publish_date"]).select(
        "tender_id",
        "organism",
        start_of_month("publish_date").alias("publish_month"),
        F.inline("products"),
    )
    entries = entries.filter(
        has_text("description") & is_valid_quantity(F.col("qty"))
    ).fillna("", "unit")

    # Each tender has one buyer, so aggregating in stages gives both distinct counts without expanding the rows.
    group_keys = [*_PRODUCT_KEY, "publish_month"]
    per_tender = entries.groupBy(*group_keys, "organism", "tender_id").agg(
        F.sum("qty").alias("qty")
    )
    per_buyer = per_tender.groupBy(*group_keys, "organism").agg(
        F.sum("qty").alias("qty"), F.count("*").alias("tenders")
    )
    per_month = per_buyer.groupBy(*group_keys).agg(
        F.sum("qty").alias("total_qty"),
        F.sum("tenders").alias("tenders"),
        F.count_if(has_text("organism")).alias("buyers"),
    )

    window = Window.partitionBy(*_PRODUCT_KEY).orderBy("publish_month")
    is_consecutive = F.lag("publish_month").over(window) == F.add_months(
        "publish_month", -1
    )
    return per_month.withColumn(
        "previous_qty",
        F.when(is_consecutive, F.lag("total_qty").over(window)).otherwise(0.0),
    )


def compare_unit_prices(
    tenders: DataFrame,
    outlier_factor: float = 10,
    min_peers: int = 3,
    currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Compare each single-product tender's unit price with the exact median for its product and unit."""
    single_product_tenders = tenders.filter(
        (F.col("currency") == currency)
        & (F.col("budget") > 0)
        & (F.array_size("products") == 1)
    ).select("tender_id", "budget", F.inline("products"))
    valid_tenders = single_product_tenders.filter(
        has_text("description") & has_text("unit") & is_valid_quantity(F.col("qty"))
    )
    prices = materialize(
        valid_tenders.select(
            "tender_id",
            *_PRODUCT_KEY,
            F.try_divide("budget", "qty").alias("unit_price")
        )
    )

    median_prices = compute_exact_quantiles(
        prices, _PRODUCT_KEY, "unit_price", {"median_price": 0.5}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    peer_count = F.col("group_size")
    is_outlier = (price > median * outlier_factor) | (price < median / outlier_factor)
    return skew_safe_join(prices, median_prices, _PRODUCT_KEY).select(
        "tender_id",
        *_PRODUCT_KEY,
        price,
        peer_count.alias("peers"),
        median,
        ((peer_count >= min_peers) & is_outlier).alias("outlier")
    )


def repurchase_intervals(tenders: DataFrame, min_purchase_days: int = 3) -> DataFrame:
    """Compute the median repurchase interval and next expected date for each buyer's recurring products."""
    purchases = tenders.filter(
        has_text("organism") & F.col("publish_date").isNotNull()
    ).select(
        "organism",
        to_local_date("publish_date").alias("day"),
        F.explode(product_set(F.col("products"))).alias("description"),
    )
    # The collected set is bounded by the date range, regardless of the number of tenders.
    purchase_history = purchases.groupBy("organism", "description").agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )

    day_count = F.array_size("days")
    last_date = F.array_max("days")
    gaps = F.zip_with(
        F.slice("days", 2, day_count - 1), F.slice("days", 1, day_count - 1), F.datediff
    )
    lower_median = F.try_element_at(
        F.sort_array(gaps), F.floor(day_count / 2).cast("int")
    )
    return purchase_history.filter(day_count >= min_purchase_days).select(
        "organism",
        "description",
        day_count.cast("bigint").alias("purchase_days"),
        last_date.alias("last_date"),
        lower_median.cast("bigint").alias("median_gap_days"),
        F.date_add(last_date, lower_median).alias("next_due"),
    )
