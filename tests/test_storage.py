import json
import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tendermill.inputs import stored_tenders
from tendermill.plans import queries
from tendermill.schema import DOCUMENT_COLUMNS
from tendermill.storage import committed
from tendermill.storage.committed import VersionedTable
from tendermill.storage.product_table import ProductTable
from tendermill.storage.scratch import materialize, get_shared_folder, work_folder
from tendermill.storage.store import TenderStore
from tests.support.compare import assert_same_rows, expected_rows, collect_sorted_tuples
from tests.support.tables import (
    at,
    make_store_rows,
    make_df,
    product,
    record,
    write_tables,
)


def _make_records_df(spark, *records):
    return make_df(spark, "tender_store", make_store_rows(*records))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(table.head(), spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(table.head(), failing_df)
    uncommitted_draft = table.draft(spark.range(7))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert uncommitted_draft.path in table.obsolete_folders()


def test_head_returns_latest_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(20):
        assert table.head().number == version
        table.commit(table.head(), [])


def test_commit_from_stale_version_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    base_version = table.head()
    table.append(base_version, spark.range(1))
    with pytest.raises(FileExistsError):
        table.append(base_version, spark.range(5))
    assert table.read().count() == 1


def test_next_compaction_does_not_rewrite_compacted_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(committed, "FOLDERS_PER_MERGE", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    folder_history = []
    for row_id in range(12):
        table.append(table.head(), spark.range(row_id, row_id + 1, numPartitions=1))
        table.compact()
        folder_history.append(table.head().folders)
    assert list(map(len, folder_history)) == [1, 2, 3, 2, 3, 4, 3, 4, 5, 4, 3, 4]
    assert folder_history[3] == folder_history[6][:2] == folder_history[9][:2]
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(12)]


def test_appends_are_compacted_without_rewriting_first_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(committed, "FOLDERS_PER_MERGE", 3)
    store = TenderStore(spark, str(tmp_path))
    first_folders = set()
    for tender_id in "abcde":
        assert (
            store.insert_absent(
                _make_records_df(
                    spark, record("a", budget=ord(tender_id)), record(tender_id)
                )
            )
            == 1
        )
        first_folders.add(store.table.head().folders[0])
    assert len(first_folders) == 1 and len(store.table.head().folders) == 3
    assert collect_sorted_tuples(store.read(), "tender_id", "budget") == [
        ("a", ord("a")),
        *((name, 1000) for name in "bcde"),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )

    with work_folder(spark, "trial") as temp_dir:
        spark.range(3).write.parquet(temp_dir)
        assert Path(temp_dir).parent == checkpoint_dir
    assert not Path(temp_dir).exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_appended_documents_are_ordered_after_existing_records(spark, tmp_path):
    def make_batch(snapshot_id, budget):
        documents_df = _make_records_df(
            spark, record("a", budget=budget), record("b", budget=budget)
        )
        return documents_df.drop("record_id").withColumn(
            "snapshot_id", F.lit(snapshot_id)
        )

    store = TenderStore(
        spark, str(tmp_path), _make_records_df(spark, record("a", budget=1))
    )
    assert store.append(make_batch(9, budget=2)) == 2
    existing_files = set(store.read().inputFiles())
    assert store.append(make_batch(5, budget=3)) == 2
    assert existing_files < set(store.read().inputFiles())
    assert collect_sorted_tuples(store.tenders(), "tender_id", "budget") == [
        ("a", 1),
        ("b", 2),
    ]

    head = store.table.head()
    assert store.append(make_batch(6, budget=4).limit(0)) == 0
    assert store.table.head() == head and not store.table.obsolete_folders()

    assert store.insert_absent(make_batch(1, budget=5)) == -3
    assert collect_sorted_tuples(store.read(), "tender_id", "budget") == [
        ("a", 1),
        ("b", 2),
    ]


def test_deduplicate_reports_deletions_and_is_idempotent(spark, tmp_path):
    tender_ids = ["a", "b", "a", "a", None, None, "A", "a "]
    store = TenderStore(
        spark, str(tmp_path), _make_records_df(spark, *map(record, tender_ids))
    )
    deletions = store.deduplicate()
    assert (deletions.total, collect_sorted_tuples(deletions.by_tender)) == (
        3,
        [(None, 1), ("a", 2)],
    )
    assert store.deduplicate().total == 0
    assert collect_sorted_tuples(store.read(), "record_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
        (8,),
    ]


def test_merge_reviews_fills_missing_fields_from_deleted_duplicates(spark, tmp_path):
    records_df = _make_records_df(
        spark,
        record("a", budget=1),
        record("a", control_lic_obs="older"),
        record("a", control_lic_obs="newer", selected=True),
        record("b", control_lic_obs="own", selected=None),
        record("b", control_lic_obs="other"),
        record(None),
        record(None, control_lic_obs="unrelated", selected=True),
    )
    store = TenderStore(spark, str(tmp_path), records_df)
    assert store.deduplicate(merge_reviews=True).total == 4
    assert collect_sorted_tuples(
        store.read(), "tender_id", "budget", "control_lic_obs", "selected"
    ) == [
        (None, 1000, "", False),
        ("a", 1, "older", True),
        ("b", 1000, "own", None),
    ]


def test_json_export_matches_published_format(spark, tmp_path):
    stored_record = record(
        "1-1-LE26",
        tender_name='ñ "a"\n',
        organism="",
        region_name=None,
        close_date=at("2025-09-07 00:30:00.25"),
        products=[product("arroz", 2.5, None), None, product("sal", math.inf, "kg")],
    )
    data_dir = write_tables(
        tmp_path / "data", tender_store=make_store_rows(stored_record)
    )
    [row] = queries.export_documents_json(
        spark, data_dir, output=f"{tmp_path}/json"
    ).collect()

    exported_json = b"".join(
        path.read_bytes() for path in (tmp_path / "json").glob("*.json")
    ).decode("utf-8")
    assert exported_json == row["document_json"] + "\n"
    assert list(json.loads(exported_json).items()) == [
        ("id", "1-1-LE26"),
        ("name", 'ñ "a"\n'),
        ("organism", ""),
        ("region", None),
        ("publishDate", "2026-03-02T09:00:00"),
        ("closeDate", "2025-09-07T00:30:00.25"),
        ("prod_count", 1),
        ("filtered_out", False),
        ("budget", 1000),
        ("currency", "CLP"),
        (
            "products",
            [
                {"desc": "arroz", "qty": 2.5, "unit": None},
                None,
                {"desc": "sal", "qty": None, "unit": "kg"},
            ],
        ),
        ("control_lic_obs", ""),
        ("selected", False),
        ("link", "http://portal.example/tender?id=1-1-LE26"),
    ]


@pytest.mark.parametrize("tables", ["generated", "awkward"])
def test_json_export_round_trips_stored_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        {column: row[column] for column in DOCUMENT_COLUMNS}
        for row in expected_rows(data_dir, "stored_tenders")
    ]
    for entry in (
        entry for row in expected for entry in row["products"] or [] if entry
    ):
        if entry["qty"] is not None and not math.isfinite(entry["qty"]):
            entry["qty"] = None
    assert_same_rows(
        queries.export_documents_json(spark, data_dir).drop("document_json"), expected
    )


def test_rewrite_months_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_tenders_df(description, months):
        publish_dates = {
            month: at(f"2026-{month:02d}-15") if month else None for month in months
        }
        return _make_records_df(
            spark,
            *(
                record(str(month), description, publish_date=publish_dates[month])
                for month in months
            ),
        )

    def list_january_files():
        return [
            path
            for path in table.read().inputFiles()
            if "publish_month=2026-01-01" in path
        ]

    table = ProductTable(spark, str(tmp_path))
    table.write(make_tenders_df("old", [0, 1, 2, 3]))
    original_files = list_january_files()

    table.rewrite_months(
        make_tenders_df("new", [0, 1, 2]), [date(2026, 2, 9), date(2026, 3, 1), None]
    )
    assert original_files and list_january_files() == original_files
    assert collect_sorted_tuples(table.read(), "publish_month", "description") == [
        (None, "new"),
        (date(2026, 1, 1), "old"),
        (date(2026, 2, 1), "new"),
    ]
