from pathlib import Path

import pytest
from tendermill.registry import get_package_queries
from tendermill.storage import committed
from tendermill.streaming import queries
from tendermill.streaming.live_table import LiveTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, expected_rows, collect_sorted_tuples
from tests.support.tables import at, append_table_file, line, run, make_sheet_rows

TABLES = generate_edge_case_tables(seed=7)
STREAMING_QUERIES = get_package_queries("streaming")


def _delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a stream that stopped after processing its last micro-batch but before committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def _batch_runs_by_arrival(runs: list[dict], num_batches: int) -> list[list[dict]]:
    sorted_runs = sorted(runs, key=lambda row: (row["started_at"], row["snapshot_id"]))
    batch_size = len(sorted_runs) // num_batches + 1
    return [
        sorted_runs[start : start + batch_size]
        for start in range(0, len(sorted_runs), batch_size)
    ]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streams_tolerate_out_of_order_data_restarts_and_replayed_batches(
    spark, awkward, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    append_table_file(data_dir, "feed_snapshots", TABLES["feed_snapshots"])
    for batch_index in range(3):
        for table in ("tender_lines", "tender_budgets", "download_listings"):
            append_table_file(data_dir, table, TABLES[table][batch_index::3])
        result_df = STREAMING_QUERIES[name](
            spark, str(data_dir), output=str(output_dir)
        )
        if batch_index == 1:
            _delete_last_commit(output_dir / "checkpoint")

    expected = expected_rows(awkward, name)
    if name == "stream_keyword_alerts":
        # The matching line reported in an alert depends on arrival order.
        result_df = result_df.select("tender_id", "term")
        expected = [
            {"tender_id": row["tender_id"], "term": row["term"]} for row in expected
        ]
    assert_same_rows(result_df, expected)


def test_late_arriving_line_can_retract_deadline_change(spark, tmp_path):
    original_line, late_line, extended_line = make_sheet_rows(
        line("1-1-LE26", None, 1, fecha_cierre="2026-07-01"),
        line("1-1-LE26", None, 2, fecha_cierre="2026-07-01"),
        line("1-1-LE26", None, 2, fecha_cierre="2026-07-09"),
    )
    append_table_file(
        tmp_path, "feed_snapshots", [run(1, "2026-06-01"), run(2, "2026-06-02")]
    )
    append_table_file(tmp_path, "tender_lines", [original_line, extended_line])
    changes_df = queries.stream_deadline_changes(
        spark, str(tmp_path), output=f"{tmp_path}/output"
    )
    assert collect_sorted_tuples(changes_df) == [
        (1, "1-1-LE26", at("2026-07-01"), at("2026-07-09"), 1, 0)
    ]

    append_table_file(tmp_path, "tender_lines", [late_line])
    assert queries.stream_deadline_changes(
        spark, str(tmp_path), output=f"{tmp_path}/output"
    ).isEmpty()


def test_early_lines_are_counted_once_their_snapshot_arrives(spark, tmp_path):
    def run_stream():
        changes_df = queries.stream_deadline_changes(
            spark, str(tmp_path), output=f"{tmp_path}/output"
        )
        return collect_sorted_tuples(changes_df, "extensions")

    lines = make_sheet_rows(
        *(
            line("1-1-LE26", None, snapshot_id, fecha_cierre=f"2026-07-0{snapshot_id}")
            for snapshot_id in (1, 2)
        )
    )
    append_table_file(tmp_path, "feed_snapshots", [run(1, "2026-06-01")])
    append_table_file(tmp_path, "tender_lines", lines)
    assert run_stream() == []
    append_table_file(tmp_path, "feed_snapshots", [run(2, "2026-06-02")])
    assert run_stream() == run_stream() == [(1,)]


def test_small_deadline_batch_writes_one_file_per_feed_bucket(
    spark, as_if_large, tmp_path
):
    lines = (
        line(f"{i}-LE26", None, i % 30, fecha_cierre="2026-07-01") for i in range(90)
    )
    append_table_file(
        tmp_path,
        "feed_snapshots",
        [run(i, "2026-06-01", feed_id=i % 3) for i in range(30)],
    )
    append_table_file(tmp_path, "tender_lines", make_sheet_rows(*lines))
    queries.stream_deadline_changes(spark, str(tmp_path), output=f"{tmp_path}/output")
    buckets = tmp_path.glob("output/seen/data/*/feed_bucket=*")
    assert {len(list(bucket.glob("*.parquet"))) for bucket in buckets} == {1}


def test_deadline_changes_handle_nulls_invalid_dates_and_duplicates(spark, tmp_path):
    deadlines = [
        (1, "soon"),
        (1, None),
        (1, "2026-07-01"),
        (1, "2026-07-30"),
        (2, "N/A"),
        (3, "05/07/2026 00:00:00"),
    ]
    tender_ids = ("A", None, "NULL")
    lines = make_sheet_rows(
        *(
            line(tender_id, None, snapshot_id, fecha_cierre=deadline)
            for tender_id in tender_ids
            for snapshot_id, deadline in deadlines
        )
    )
    later_lines = make_sheet_rows(
        *(
            line("B", None, snapshot_id, fecha_cierre=f"2026-07-0{9 - snapshot_id}")
            for snapshot_id in (2, 3)
        )
    )
    line_without_sheet_row = line("B", None, 1, fecha_cierre="2026-07-01")
    append_table_file(
        tmp_path,
        "feed_snapshots",
        [
            run(snapshot_id, f"2026-06-0{snapshot_id}", feed_id=None)
            for snapshot_id in (1, 2, 3, 3)
        ],
    )
    append_table_file(
        tmp_path, "tender_lines", [*lines, *lines, *later_lines, line_without_sheet_row]
    )
    assert collect_sorted_tuples(
        queries.stream_deadline_changes(spark, str(tmp_path))
    ) == [
        (None, "A", at("2026-07-01"), at("2026-07-05"), 1, 0),
        (None, "B", None, at("2026-07-06"), 0, 1),
    ]


def test_upsert_reads_only_affected_partitions(spark, tmp_path):
    df = spark.range(6).selectExpr("int(id % 3) AS day", "id")
    table = LiveTable(str(tmp_path), df, ["day", "id"], partition="day")
    table.upsert(df)
    # Deliberately corrupt the other partitions so the test fails unless they are pruned.
    for path in tmp_path.glob("data/*/day=[01]/*.parquet"):
        path.write_bytes(b"not Parquet")
    assert collect_sorted_tuples(
        table.read_partitions_of(table.upsert(df.filter("id = 5")))
    ) == [(2, 2), (2, 5)]


def test_late_arriving_partial_file_retracts_ready_status(spark, tmp_path):
    def process_listing(*file_names):
        files = [
            {"snapshot_id": 1, "file_name": name, "modified_at": at("2026-06-01 06:01")}
            for name in file_names
        ]
        append_table_file(tmp_path, "download_listings", files)
        return collect_sorted_tuples(
            queries.stream_download_ready(
                spark, str(tmp_path), output=f"{tmp_path}/output"
            ),
            "zip_file",
        )

    append_table_file(tmp_path, "feed_snapshots", [run(1, "2026-06-01 06:00")])
    assert [
        process_listing("a.csv"),
        process_listing("a.zip", "b.zip"),
        process_listing("c.part"),
    ] == [[], [("b.zip",)], []]


def test_live_table_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(committed, "FOLDERS_PER_MERGE", 3)
    batches = [
        spark.range(start, start + 2).selectExpr("id", f"{start} AS version")
        for start in range(4)
    ]
    table = LiveTable(str(tmp_path), batches[0], ["id"])
    for batch_df in [*batches, batches[0].limit(0)]:
        assert_same_rows(table.upsert(batch_df), batch_df)
    assert collect_sorted_tuples(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(table.table.head().folders) <= 2
