"""Entity resolution queries for records that cannot be matched by id or exact text.

Tenders are read from ``store``, which the load jobs populate, if given, and otherwise from the ``tender_store`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from tendermill.inputs import stored_tenders
from tendermill.matching import buyers, catalogue, precedents, reissues, typos


def resolve_buyers(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Assign each buyer a canonical name, linking its name variants by shared buying units."""
    return buyers.resolve_buyers(stored_tenders(spark, data_dir, store))


def reissue_chains(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Find the tenders that a buyer reissued under new ids, and number the attempts."""
    return reissues.reissue_chains(stored_tenders(spark, data_dir, store))


def product_variant_groups(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Group product descriptions that differ by typos, and pick each group's most frequent spelling."""
    return typos.group_spelling_variants(stored_tenders(spark, data_dir, store))


def match_equivalent_products(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Map every description to a catalogue product, regardless of wording, brand and pack size."""
    return catalogue.build_product_catalogue(stored_tenders(spark, data_dir, store))


def similar_past_tenders(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """For each tender, an earlier one with nearly the same products, whose bid could be reused."""
    return precedents.find_precedents(stored_tenders(spark, data_dir, store))
