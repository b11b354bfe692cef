"""Parse and serialize feed state: a JSON object whose ``last_run_date`` is the start of the feed's next window."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermill.functions.cells import parse_timestamp
from tendermill.functions.times import to_local_date

STATE_KEY = "last_run_date"

# Lookback period for feeds with no saved date. On Mondays the window spans the weekend and starts on Thursday.
LOOKBACK_DAYS = 1
MONDAY_LOOKBACK_DAYS = 4

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_enclosed(text: Column, prefix: str, suffix: str, value_type: str) -> Column:
    """Wrap the text in ``prefix`` and ``suffix`` and parse it as JSON. Return null on any syntax or type error."""
    document = F.concat(F.lit('{"value":' + prefix), text, F.lit(suffix + "}"))
    parsed = F.from_json(document, f"value {value_type}, corrupt string", _STRICT_JSON)
    return F.when(parsed["corrupt"].isNull(), parsed["value"])


def parse_state(state_json: Column) -> Column:
    """Return the top-level ``(key, value)`` entries in order, or null unless the text is exactly one JSON object.

    Spark ignores trailing content after a complete JSON value. No trailing content can close both an array and an
    object, so the text is parsed inside each to rule it out.
    """
    is_single_object = (
        F.array_size(_parse_enclosed(state_json, "[", "]", "array<map<string,string>>"))
        == 1
    )
    return F.when(
        is_single_object,
        F.map_entries(_parse_enclosed(state_json, "", "", "map<string,string>")),
    )


def saved_date(entries: Column) -> Column:
    """Return the date in a parsed state, or null if missing or invalid. For duplicate keys, use the last value."""
    last_entry = F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == STATE_KEY), F.lit(-1)
    )
    return to_local_date(parse_timestamp(last_entry["value"]))


def format_state(run_date: Column) -> Column:
    """Build the state JSON that a feed saves after a successful run on ``run_date``."""
    return F.to_json(F.struct(run_date.cast("string").alias(STATE_KEY)))


def fallback_date(run_date: Column) -> Column:
    """Return the window start date for a feed with no saved date."""
    is_monday = F.weekday(run_date) == 0
    return F.date_sub(
        run_date, F.when(is_monday, MONDAY_LOOKBACK_DAYS).otherwise(LOOKBACK_DAYS)
    )
