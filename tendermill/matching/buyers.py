"""Resolve each buyer's name variants to one canonical name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.aggregates import value_at_max_weight
from tendermill.functions.tenders import extract_buying_unit
from tendermill.functions.text import has_text
from tendermill.scaling.components import connected_components, with_component
from tendermill.scaling.joins import skew_safe_join
from tendermill.storage.scratch import materialize


def resolve_buyers(tenders: DataFrame) -> DataFrame:
    """Map each organism name to its buyer: the connected component of names linked by shared buying units."""
    usage = tenders.select(
        "organism", extract_buying_unit(F.col("tender_id")).alias("unit")
    )
    usage = materialize(
        usage.filter(has_text("organism") & has_text("unit"))
        .groupBy("organism", "unit")
        .count()
    )

    # Linking a unit's names to a single anchor gives the same components as linking all pairs.
    edges = skew_safe_join(
        usage, usage.groupBy("unit").agg(F.min("organism").alias("anchor")), ["unit"]
    )
    labels = connected_components(edges.select("organism", "anchor"))

    names = edges.groupBy("organism").agg(
        F.sum("count").alias("tenders"),
        F.count_if(F.col("anchor") == F.col("organism")).alias("anchored"),
    )
    names = materialize(with_component(names, "organism", labels))
    buyers = names.groupBy("component").agg(
        value_at_max_weight("organism", "tenders").alias("buyer_name"),
        F.count("*").alias("buyer_names"),
        F.sum("anchored").alias("buyer_units"),
    )
    resolved = skew_safe_join(names, buyers, ["component"])
    return resolved.select(
        "organism", "buyer_name", "tenders", "buyer_names", "buyer_units"
    )
