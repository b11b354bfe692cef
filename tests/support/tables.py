"""Builders for small input tables. All rows are synthetic test data."""

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendermill.rules import DEFAULT_RULES
from tendermill.schema import TABLE_SCHEMAS


def _make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table. Missing columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def run(snapshot_id: int, started_at: str, feed_id: int = 1) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "feed_id": feed_id,
        "started_at": at(started_at),
    }


def state(feed_id: int, last_run_date: str) -> dict:
    return {
        "feed_id": feed_id,
        "state_json": json.dumps({"last_run_date": last_run_date}, indent=2),
    }


def line(
    tender_id: str | None,
    published_at: str | None,
    snapshot_id: int = 1,
    **cells: str | None,
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "numero_adquisicion": tender_id,
        "fecha_publicacion": published_at,
        **cells,
    }


def make_sheet_rows(*lines: dict) -> list[dict]:
    """Assign sequential ``sheet_row`` numbers to the lines in input order."""
    return [
        {**cells, "sheet_row": row_number}
        for row_number, cells in enumerate(lines, start=9)
    ]


def make_budget_rows(
    *records: tuple[str | None, str | None, str | None], snapshot_id: int = 1
) -> list[dict]:
    """Build budget rows from ``(id, currency, amount)`` tuples, numbered in input order."""
    columns = ("snapshot_id", "csv_row", "id_licitacion", "moneda", "monto_licitacion")
    return [
        dict(zip(columns, (snapshot_id, csv_row, *fields)))
        for csv_row, fields in enumerate(records, start=1)
    ]


def product(
    description: str | None, qty: float | None = 1.0, unit: str | None = "unidad"
) -> dict:
    return {"description": description, "qty": qty, "unit": unit}


def record(tender_id: str | None, *descriptions: str, **fields: object) -> dict:
    """Build a tender store document with valid defaults, which ``fields`` can override."""
    products = [product(description) for description in descriptions or ["arroz"]]
    return {
        "tender_id": tender_id,
        "tender_name": f"compra {tender_id}",
        "organism": "liceo",
        "region_name": "norte",
        "publish_date": at("2026-03-02 09:00"),
        "close_date": at("2026-03-12 15:00"),
        "prod_count": len(products),
        "filtered_out": False,
        "budget": 1000,
        "currency": "CLP",
        "products": products,
        "control_lic_obs": "",
        "selected": False,
        "link": f"{DEFAULT_RULES.link_prefix}{tender_id}",
        **fields,
    }


def make_store_rows(*records: dict) -> list[dict]:
    """Assign sequential ``record_id`` values to the documents in input order."""
    return [
        {**fields, "record_id": record_id}
        for record_id, fields in enumerate(records, start=1)
    ]
