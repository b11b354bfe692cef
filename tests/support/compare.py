"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from collections.abc import Callable, Iterable
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tendermill.schema import TABLE_SCHEMAS
from tendermill.statements import load_statement


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, load_statement(query_name))


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each text and return a mapping from text to result."""
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), pa.string())})
    ).coalesce(1)
    return dict(df.select("text", expression(df["text"])).collect())


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.sort(*range(1, len(selected_df.columns) + 1)).collect()
    ]


def _mask_floats(value: Any) -> Any:
    if isinstance(value, dict):
        return [_mask_floats(item) for item in value.values()]
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring row order. Column names, column order and value types must also match."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=lambda row: (repr(_mask_floats(row)), repr(row)),
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
