"""Estimate budgets for tenders that don't disclose one.

A baseline cost is computed from the typical unit price of each product kind. The type code implies a budget range,
so a per-type regression then corrects the baseline. All amounts are modelled in log space.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.tenders import is_valid_quantity, product_kind, type_code
from tendermill.rules import HOME_CURRENCY
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize

# Weight of the global price prior, relative to one single-product tender. Smooths estimates for rare product kinds.
_PRIOR_WEIGHT = 0.05
# Shrinks a type's slope towards zero until it has several tenders of different sizes.
_RIDGE_PENALTY = 2.0
# The logarithm of the largest budget that a document can hold.
_MAX_LOG_BUDGET = 43.6


def is_priced() -> Column:
    """Return whether a tender discloses a positive budget in the home currency."""
    return (F.col("currency") == HOME_CURRENCY) & (F.col("budget") > 0)


def _explode_valid_entries(tenders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per product entry with a valid quantity, including ``kind``, ``qty`` and the given columns."""
    entries = tenders.select(*columns, F.inline("products")).filter(
        is_valid_quantity(F.col("qty"))
    )
    return entries.withColumn(
        "kind", F.rtrim(product_kind(F.col("description")), F.lit(",."))
    )


def _with_log_cost(
    tenders: DataFrame, prices: DataFrame, default_log_price: float
) -> DataFrame:
    """Add ``type`` and ``log_cost`` columns. ``log_cost`` is null if no product entry has a valid quantity."""
    cost = F.sum(
        F.col("qty") * F.exp(F.coalesce("log_price", F.lit(default_log_price)))
    )
    entries = _explode_valid_entries(tenders, "tender_id").join(prices, "kind", "left")
    costs = entries.groupBy("tender_id").agg(
        F.log(F.least(cost, F.exp(F.lit(_MAX_LOG_BUDGET)))).alias("log_cost")
    )
    return tenders.join(costs, "tender_id", "left").withColumn(
        "type", type_code(F.col("tender_id"))
    )


@dataclass(frozen=True)
class BudgetModel:
    """Unit prices per product kind and corrections per tender type, with global means for unseen kinds and types."""

    prices: DataFrame
    types: DataFrame
    usual_log_price: float
    usual_log_budget: float

    @classmethod
    def fit(cls, tenders: DataFrame) -> Self:
        """Fit the model on the tenders that disclose a budget in the home currency."""
        training_df = tenders.filter(is_priced()).select(
            "tender_id", "products", F.log("budget").alias("log_budget")
        )
        training_df = materialize(training_df)

        # Split each budget evenly across its entries. This is less accurate with more entries, so those weigh less.
        entries = _explode_valid_entries(
            training_df, "log_budget", F.array_size("products").alias("entries")
        )
        weight = 1 / F.pow("entries", 2)
        weighted_sum = F.sum(
            weight * (F.col("log_budget") - F.log("entries") - F.log("qty"))
        )
        mean_log_price = entries.agg(weighted_sum / F.sum(weight)).first()[0] or 0.0
        log_price = (weighted_sum + _PRIOR_WEIGHT * mean_log_price) / (
            F.sum(weight) + _PRIOR_WEIGHT
        )
        prices = materialize(entries.groupBy("kind").agg(log_price.alias("log_price")))

        residual = F.col("log_budget") - F.col("log_cost")
        type_stats = (
            _with_log_cost(training_df, prices, mean_log_price)
            .groupBy("type")
            .agg(
                F.avg("log_budget").alias("type_log_budget"),
                F.avg("log_cost").alias("type_log_cost"),
                (F.sum(residual) / (F.count(residual) + 1)).alias("offset"),
                (
                    F.regr_sxy(residual, "log_cost")
                    / (F.regr_sxx(residual, "log_cost") + _RIDGE_PENALTY)
                ).alias("slope"),
            )
        )
        return cls(
            prices,
            type_stats,
            mean_log_price,
            training_df.agg(F.avg("log_budget")).first()[0] or 0.0,
        )

    def estimate(self, tenders: DataFrame) -> DataFrame:
        """Add ``estimate``, a finite positive amount in the home currency. Only ids and products are read."""
        features_df = skew_safe_join(
            _with_log_cost(tenders, self.prices, self.usual_log_price),
            self.types,
            ["type"],
            "left",
        )
        log_cost = F.col("log_cost")
        corrected_log_cost = (
            log_cost
            + F.col("offset")
            + F.col("slope") * (log_cost - F.col("type_log_cost"))
        )
        log_estimate = F.coalesce(
            corrected_log_cost,
            log_cost,
            "type_log_budget",
            F.lit(self.usual_log_budget),
        )
        clipped_log_estimate = F.least(
            F.greatest(log_estimate, F.lit(0.0)), F.lit(_MAX_LOG_BUDGET)
        )
        return features_df.select(
            *tenders.columns, F.exp(clipped_log_estimate).alias("estimate")
        )
