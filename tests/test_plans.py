"""Check the physical plan properties that determine whether a query scales to much larger data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tendermill.registry import QUERIES, get_package_queries
from tests.support.settings import configured

BATCH_QUERIES = [
    name for name in QUERIES if name not in get_package_queries("streaming")
]

# Python UDFs are used only to extract archives, look up characters and contract graph chunks.
PYTHON_ALLOWED_QUERIES = {
    "transliterate_all_scripts",
    "resolve_buyers",
    "reissue_chains",
    "product_variant_groups",
}


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def unbroadcastable(spark):
    """Disable automatic broadcast joins so that only explicit broadcasts remain."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def intermediate_plans(spark, monkeypatch):
    """Capture the plan of every DataFrame checkpointed or written to Parquet while a query is being built."""
    plans, df_class = [], type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_checkpoint(df):
        plans.append(_get_executed_plan(df))
        return original_checkpoint(df)

    def spy_parquet(writer, *args, **kwargs):
        plans.append(_get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cross_join_global_window_or_unexpected_python_udf(
    spark, data_root, intermediate_plans, name
):
    result_df = QUERIES[name](spark, f"{data_root}/sf0.001")
    for plan in [*intermediate_plans, _get_executed_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        assert name in PYTHON_ALLOWED_QUERIES or not re.search(
            "EvalPython|MapInArrow|MapInPandas", plan
        )


def test_build_tenders_shuffles_each_input_once_and_prunes_columns(
    spark, generated, unbroadcastable
):
    plan = _get_executed_plan(QUERIES["build_tenders"](spark, generated))
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 2
    assert "descripcion_producto:string" in plan and "descripcion:string" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "build_tenders",
        "enrich_lines",
        "attach_product_count",
        "first_non_null_header",
        "attach_products",
    ],
)
def test_scans_lines_once_with_category_pushdown_and_parses_dates_once(
    spark, generated, unbroadcastable, intermediate_plans, name
):
    plans = [_get_executed_plan(QUERIES[name](spark, generated)), *intermediate_plans]
    [scan] = _find_file_scans(plans, "numero_adquisicion")
    assert "StringContains(numero_adquisicion,LE)" in scan
    assert (
        len(
            re.findall(
                r"regexp_replace\((fecha_publicacion|publish_date)", "".join(plans)
            )
        )
        == 1
    )


def test_deduplicates_tenders_before_shuffle(spark, generated, unbroadcastable):
    plan = _get_executed_plan(QUERIES["budget_rollup"](spark, generated))
    assert re.search(
        r"Exchange hashpartitioning\(tender_id.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert "PushedFilters: [IsNotNull(tender_id)]" in plan and "products" not in plan


def _find_file_scans(plans: list[str], substring: str) -> list[str]:
    return [
        node
        for plan in plans
        for node in plan.splitlines()
        if "FileScan" in node and substring in node
    ]


@pytest.mark.parametrize("name", ["normalize_text", "store_audit"])
def test_row_level_queries_do_not_shuffle(spark, generated, name):
    assert "Exchange" not in _get_executed_plan(QUERIES[name](spark, generated))
