"""Read a collection dump from JSON Lines in MongoDB Extended JSON format (relaxed or canonical).

Collections enforce no schema, so values of the wrong type are read as null. This includes the NaN that
DataFrame libraries store for missing values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.tenders import is_finite
from tendermill.scaling.ordering import OrderedGroups
from tendermill.schema import DOCUMENT_FIELDS, JSON_KEYS
from tendermill.storage.scratch import materialize


def _get_field(value: Column, key: str) -> Column:
    return F.try_variant_get(value, f"$['{key}']", "variant")


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_number(value: Column, dtype: str) -> Column:
    unwrapped = F.coalesce(
        *(
            _get_field(value, key)
            for key in ("$numberInt", "$numberLong", "$numberDouble")
        ),
        value,
    )
    return F.when(is_finite(unwrapped.try_cast("double")), unwrapped.try_cast(dtype))


def _parse_timestamp(value: Column) -> Column:
    """Parse a date as ``timestamp_ntz``. Local times are stored as if they were UTC, so no time zone is applied."""
    date_value = F.coalesce(_get_field(value, "$date"), value)
    epoch_millis = _get_field(date_value, "$numberLong").try_cast("bigint")
    timestamp = (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 MILLISECOND") * epoch_millis
    )
    return F.coalesce(timestamp, _text(date_value).try_cast("timestamp_ntz"))


def _parse_product(value: Column) -> Column:
    fields = F.struct(
        _text(_get_field(value, "desc")).alias("description"),
        _parse_number(_get_field(value, "qty"), "double").alias("qty"),
        _text(_get_field(value, "unit")).alias("unit"),
    )
    return F.when(~F.is_variant_null(value), fields)


_PARSERS_BY_TYPE = {
    "string": _text,
    "timestamp_ntz": _parse_timestamp,
    "bigint": lambda value: _parse_number(value, "bigint"),
    "boolean": lambda value: F.when(
        F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean")
    ),
    DOCUMENT_FIELDS["products"]: lambda value: F.transform(
        value.try_cast("array<variant>"), _parse_product
    ),
}


def _to_records(documents: DataFrame) -> DataFrame:
    """Parse document fields and assign ``record_id`` in ObjectId order, since ObjectIds grow with insertion time."""
    fields = [
        _PARSERS_BY_TYPE[dtype](
            _get_field(F.col("document"), JSON_KEYS.get(name, name))
        ).alias(name)
        for name, dtype in DOCUMENT_FIELDS.items()
    ]
    typed = documents.select(
        _extract_object_id(F.col("document")).alias("object_id"), *fields
    )
    numbered = (
        OrderedGroups.of(typed, [], ["object_id"]).with_row_number("record_id").rows
    )
    return numbered.select("record_id", *DOCUMENT_FIELDS)


def _extract_object_id(document: Column) -> Column:
    return F.lower(_text(_get_field(_get_field(document, "_id"), "$oid")))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        F.trim("value") != ""
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def read_collection_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump into the ``tender_store`` schema, numbered oldest first. Fails on malformed lines."""
    return _to_records(
        _read_lines(spark, path).withColumn("document", F.parse_json("line"))
    )


def split_collection_dump(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid documents, as in ``read_collection_dump``, and the rejected lines with their ``reason``."""
    has_id = _extract_object_id(F.col("document")).rlike(r"\A[0-9a-f]{24}\z")
    reason = F.when(F.col("document").isNull(), "malformed_json").when(
        ~has_id.eqNullSafe(True), "no_object_id"
    )
    lines = (
        _read_lines(spark, path)
        .withColumn("document", F.try_parse_json("line"))
        .withColumn("reason", reason)
    )
    lines = materialize(
        lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    return (
        _to_records(lines.filter(F.col("reason").isNull())),
        lines.select("path", "line", "reason").dropna(),
    )
