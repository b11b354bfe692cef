"""Parse raw export cells into typed values. Invalid values become null instead of raising, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheet tools. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_YEAR_FIRST_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z"
_DAY_FIRST_PATTERN = r"\A *(\d\d)/(\d\d)/(?!0000)(\d{4})( \d\d:\d\d:\d\d) *\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def is_missing_marker(cell: Column) -> Column:
    """Return whether the cell is one of ``MISSING_MARKERS``, or null for a null cell."""
    return cell.isin(*MISSING_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~is_missing_marker(cell), cell)


def parse_timestamp(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) or ``dd/MM/yyyy HH:mm:ss`` as a local timestamp.

    The format is validated first because Spark's cast also accepts bare years, fractional seconds and time zones.
    """
    reordered = F.regexp_replace(cell, _DAY_FIRST_PATTERN, "$3-$2-$1$4")
    return (
        F.when(cell.rlike(_YEAR_FIRST_PATTERN), cell)
        .when(cell.rlike(_DAY_FIRST_PATTERN), reordered)
        .try_cast("timestamp_ntz")
    )


def parse_quantity(cell: Column) -> Column:
    """Parse a number with a dot as the decimal separator, so ``1.200`` is 1.2 and ``1,5`` is null."""
    return F.when(cell.rlike(_DECIMAL_PATTERN), cell).try_cast("double")


def parse_amount(cell: Column) -> Column:
    """Parse an integer with dots as thousands separators. Return null for free text, decimal commas or overflow."""
    text = F.replace(cell, F.lit("."), F.lit(""))
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")
