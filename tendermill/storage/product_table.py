"""A flattened product table for analysts, partitioned by publication month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.times import start_of_month
from tendermill.storage.committed import VersionedTable

_FIELDS = {
    "tender_id": "string",
    "product_no": "bigint",
    "publish_month": "date",
    "organism": "string",
    "region_name": "string",
    "description": "string",
    "qty": "double",
    "unit": "string",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def explode_products(tenders: DataFrame) -> DataFrame:
    """Explode each tender's ``products`` array into one row per product, numbered from 1."""
    exploded = tenders.select(
        "*", F.posexplode("products").alias("position", "product")
    )
    return exploded.select(
        "tender_id",
        (F.col("position") + 1).cast("bigint").alias("product_no"),
        start_of_month("publish_date").alias("publish_month"),
        "organism",
        "region_name",
        "product.*",
    )


class ProductTable:
    """The output of ``explode_products``, stored at ``path`` and partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items())
        self.table = VersionedTable(spark, path, schema, partition_by=["publish_month"])

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``publish_month`` enables partition pruning."""
        return self.table.read().select(*_FIELDS)

    def write(self, tenders: DataFrame) -> None:
        """Rebuild all partitions from ``tenders``."""
        self.table.commit(
            self.table.head(), self._write_months(explode_products(tenders))
        )

    def rewrite_months(
        self, tenders: DataFrame, months: Collection[date | None]
    ) -> None:
        """Overwrite only the monthly partitions for the given dates. ``None`` selects the undated tenders."""
        base = self.table.head()
        partition_values = [
            month.replace(day=1).isoformat() if month else _NULL_PARTITION
            for month in months
        ]
        partition_col = F.coalesce(
            F.col("publish_month").cast("string"), F.lit(_NULL_PARTITION)
        )
        unchanged = [
            folder
            for folder in base.folders
            if folder.rpartition("=")[2] not in partition_values
        ]
        rewritten = self._write_months(
            explode_products(tenders).filter(partition_col.isin(partition_values))
        )
        self.table.commit(base, unchanged + rewritten)

    def _write_months(self, products: DataFrame) -> list[str]:
        folder = self.table.draft(products)
        return [
            f"{folder.name}/{name}"
            for name in folder.names()
            if name.startswith("publish_month=")
        ]
