"""Column expressions derived from a tender's id and product list."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermill.functions.text import has_text


def in_categories(tender_id: Column, categories: Sequence[str]) -> Column:
    """Return whether the id contains any of the category codes (case-sensitive), or null for a null id."""
    return reduce(or_, map(tender_id.contains, categories), F.lit(False))


def type_code(tender_id: Column) -> Column:
    """Extract the uppercase type code, e.g. ``LP`` from ``5476-41-lp26``, or ``''`` if the id has no such suffix."""
    return F.upper(
        F.regexp_extract(F.trim(tender_id), r"-([A-Za-z0-9]{2})[0-9]{2}\z", 1)
    )


def extract_buying_unit(tender_id: Column) -> Column:
    """Return the part of the id before the first hyphen, or null if there is no hyphen."""
    return F.when(tender_id.contains("-"), F.substring_index(tender_id, "-", 1))


def build_detail_url(tender_id: Column, prefix: str) -> Column:
    """Build the URL of the tender's detail page. The portal expects the raw id, without URL encoding."""
    return F.concat(F.lit(prefix), tender_id)


def exceeds_product_limit(product_count: Column, limit: int) -> Column:
    """Return whether a tender's distinct product count exceeds the limit."""
    return product_count > limit


def product_descriptions(products: Column) -> Column:
    """Return the non-null, non-empty product descriptions, including duplicates."""
    return F.filter(products["description"], has_text)


def product_set(products: Column) -> Column:
    """Return the distinct ``product_descriptions``, sorted by code point."""
    return F.sort_array(F.array_distinct(product_descriptions(products)))


def product_kind(description: Column) -> Column:
    """Return the first word of a description, which identifies the product kind."""
    return F.substring_index(description, " ", 1)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_valid_quantity(qty: Column) -> Column:
    """Return whether a quantity is finite and positive."""
    return (qty > 0) & is_finite(qty)
