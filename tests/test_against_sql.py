"""Check that each query with a DuckDB reference statement returns the same rows as that statement."""

import pytest

from tendermill.registry import QUERIES
from tendermill.statements import has_statement
from tests.support.compare import assert_same_rows, expected_rows

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def _assert_query_matches_sql(spark, data_dir, name):
    expected = expected_rows(data_dir, name)
    assert expected, "the tables should give the query something to find"
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_tables(spark, generated, name):
    _assert_query_matches_sql(spark, generated, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward, name):
    _assert_query_matches_sql(spark, awkward, name)


@pytest.mark.parametrize("name", ["open_tender_queue", "product_variant_groups"])
def test_query_tolerates_shuffle_output_loss_after_checkpoints(
    spark, awkward, as_if_large, monkeypatch, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_simulate_executor_loss)
    _assert_query_matches_sql(spark, awkward, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
