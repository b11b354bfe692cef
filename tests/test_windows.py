import pytest

from tendermill.operators.staging import stage_lines
from tendermill.operators.windows import compute_initial_windows, replay_windows
from tendermill.registry import QUERIES
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, expected_rows, collect_sorted_tuples
from tests.support.tables import (
    make_df,
    line,
    run,
    make_sheet_rows,
    state,
    write_tables,
)


def test_initial_window_start_depends_on_feed_state_and_weekday(spark):
    monday = "2026-06-29 07:00"
    tuesday = "2026-06-30 07:00"
    runs = [
        run(1, monday, 1),
        *(run(feed_id, tuesday, feed_id) for feed_id in range(2, 7)),
    ]
    states = [
        state(3, "2026-06-20"),
        state(4, "ayer"),
        state(5, "2027-01-01"),
        {"feed_id": 6, "state_json": "{"},
    ]
    windows_df = compute_initial_windows(
        make_df(spark, "feed_snapshots", runs), make_df(spark, "feed_states", states)
    )
    assert collect_sorted_tuples(
        windows_df.selectExpr("feed_id", "state_status", "string(from_date)")
    ) == [
        (1, "fallback", "2026-06-25"),
        (2, "fallback", "2026-06-29"),
        (3, "saved", "2026-06-20"),
        (4, "fallback", "2026-06-29"),
        (5, "saved", "2027-01-01"),
        (6, "unreadable", None),
    ]


def test_window_advances_only_when_run_loads_documents(spark):
    steps = [
        ("2026-06-02 06:00", "2026-06-02 00:00:01", "2026-06-01", "empty"),
        ("2026-06-03 06:00", "2026-06-02 00:00:01", "2026-06-02", "loaded"),
        ("2026-06-03 18:00", "2026-06-02 00:00:01", "2026-06-03", "empty"),
        ("2026-06-03 18:00", "2026-06-03 00:00:00", "2026-06-03", "loaded"),
        ("2026-06-05 06:00", "2026-06-02 23:59:59", "2026-06-03", "empty"),
        ("2026-06-09 06:00", "2026-06-03 00:00:00", "2026-06-03", "loaded"),
        ("2026-06-12 06:00", "2026-06-08 12:00:00", "2026-06-09", "empty"),
    ]
    runs_df = make_df(
        spark,
        "feed_snapshots",
        [run(snapshot_id, step[0]) for snapshot_id, step in enumerate(steps)],
    )
    lines = make_sheet_rows(
        *(
            line("1-1-LE26", step[1], snapshot_id)
            for snapshot_id, step in enumerate(steps)
        )
    )
    windows_df = replay_windows(
        runs_df,
        make_df(spark, "feed_states", []),
        stage_lines(make_df(spark, "tender_lines", lines)),
    )
    outcomes = collect_sorted_tuples(
        windows_df.selectExpr("snapshot_id", "string(from_date)", "outcome")
    )
    assert outcomes == [
        (snapshot_id, *step[2:]) for snapshot_id, step in enumerate(steps)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_batch_replay_matches_sequential_processing(spark, tmp_path, seed):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed))
    assert_same_rows(
        QUERIES["replay_windows"](spark, data_dir),
        expected_rows(data_dir, "replay_windows"),
    )
