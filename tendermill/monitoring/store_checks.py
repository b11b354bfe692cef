"""Data quality checks on stored records, including duplicates."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.functions.tenders import (
    build_detail_url,
    in_categories,
    exceeds_product_limit,
)
from tendermill.functions.text import has_text
from tendermill.operators.dedup import find_duplicate_records
from tendermill.rules import DEFAULT_RULES, TenderRules
from tendermill.schema import DOCUMENT_COLUMNS, REVIEW_COLUMNS

_NULLABLE_COLUMNS = ("close_date", "currency")


def _build_violation_conditions(rules: TenderRules) -> dict[str, Column]:
    """Map each rule name to its violation condition. A rule is skipped when a null input makes its condition null."""
    tender_id = F.col("tender_id")
    prod_count = F.col("prod_count")
    products_size = F.array_size("products")
    return {
        "missing_field": reduce(
            or_,
            (
                F.isnull(name)
                for name in DOCUMENT_COLUMNS
                if name not in _NULLABLE_COLUMNS
            ),
        ),
        "category": ~in_categories(tender_id, rules.categories),
        "no_products": products_size == 0,
        "bad_product": F.exists(
            "products",
            lambda product: product["description"].isNull() | product["unit"].isNull(),
        ),
        "count": products_size.isNotNull() & ~prod_count.between(0, products_size),
        "flag": F.col("filtered_out")
        != exceeds_product_limit(prod_count, rules.product_limit),
        "link": F.col("link") != build_detail_url(tender_id, rules.link_prefix),
    }


def is_unsound(rules: TenderRules = DEFAULT_RULES) -> Column:
    """Return whether a document violates any validation rule."""
    return reduce(or_, _build_violation_conditions(rules).values()).eqNullSafe(True)


def audit_records(records: DataFrame, rules: TenderRules = DEFAULT_RULES) -> DataFrame:
    """Validate the records, returning one row per record and violated rule."""
    violations = F.array_compact(
        F.array(
            *(
                F.when(cond, name)
                for name, cond in _build_violation_conditions(rules).items()
            )
        )
    )
    return records.select(
        "record_id", F.explode(violations).alias("rule_name"), "tender_id"
    )


def find_at_risk_reviews(records: DataFrame) -> DataFrame:
    """Find duplicate records with a selection or note that is missing from the retained record."""
    note = F.col("control_lic_obs")
    selection_lost = F.col("selected").eqNullSafe(True) & ~F.col(
        "kept.selected"
    ).eqNullSafe(True)
    note_lost = (
        note.isNotNull()
        & has_text(note)
        & ~note.eqNullSafe(F.col("kept.control_lic_obs"))
    )
    duplicates = find_duplicate_records(records, REVIEW_COLUMNS)
    return duplicates.filter(selection_lost | note_lost).select(
        "record_id",
        "tender_id",
        F.col("kept.record_id").alias("kept_record_id"),
        selection_lost.alias("selection_lost"),
        note_lost.alias("note_lost"),
        note,
    )
