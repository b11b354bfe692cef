"""Read and write tender documents as JSON Lines, in a format that a document database can import."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.tenders import is_finite
from tendermill.schema import DOCUMENT_FIELDS, JSON_KEYS

_JSON_TYPES = {
    **DOCUMENT_FIELDS,
    "products": "array<struct<desc:string,qty:double,unit:string>>",
}
JSON_SCHEMA = ", ".join(
    f"{JSON_KEYS.get(name, name)} {dtype}" for name, dtype in _JSON_TYPES.items()
)


def _product_to_json(product: Column) -> Column:
    qty = F.when(is_finite(product["qty"]), product["qty"])
    fields = F.struct(
        product["description"].alias("desc"),
        qty.alias("qty"),
        product["unit"].alias("unit"),
    )
    return F.when(product.isNotNull(), fields)


def _to_json_value(name: str) -> Column:
    if name == "products":
        return F.transform(name, _product_to_json)
    if DOCUMENT_FIELDS[name] == "timestamp_ntz":
        # Unlike a fixed format pattern, the cast includes fractional seconds only when they are nonzero.
        return F.replace(F.col(name).cast("string"), F.lit(" "), F.lit("T"))
    return F.col(name)


def write_json_documents(documents: DataFrame, path: str) -> None:
    """Write documents to a new folder as JSON Lines. Null fields are included; a non-finite qty becomes null."""
    fields = [
        _to_json_value(name).alias(JSON_KEYS.get(name, name))
        for name in DOCUMENT_FIELDS
    ]
    documents.select(*fields).write.json(path, ignoreNullFields=False, encoding="UTF-8")


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines documents, keeping each raw line as ``document_json``. Fails on malformed lines."""
    parsed = spark.read.text(path).select(
        F.col("value").alias("document_json"),
        F.from_json("value", JSON_SCHEMA, {"mode": "FAILFAST"}).alias("document"),
    )
    fields = [
        F.col("document")[JSON_KEYS.get(name, name)].cast(dtype).alias(name)
        for name, dtype in DOCUMENT_FIELDS.items()
    ]
    return parsed.select(*fields, "document_json")
