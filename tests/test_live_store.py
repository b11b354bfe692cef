"""Tests for diagnostics and reviews against the store and state persisted by the loads."""

from datetime import date

import pytest
from tendermill.registry import QUERIES
from tests.support.tables import (
    at,
    make_store_rows,
    line,
    record,
    run,
    make_sheet_rows,
    state,
    write_tables,
)

RUNS = [run(1, "2026-06-02 06:00"), run(2, "2026-06-03 06:00")]
LINES = make_sheet_rows(
    line("1-LE", "2026-06-01", 1, fecha_cierre="2026-07-01"),
    line("1-LE", "2026-06-02", 2, fecha_cierre="2026-07-09"),
    line("2-LE", "2026-06-02", 2, fecha_cierre="2026-07-01"),
    line("late-LE", "2026-06-01", 2),
)


def _write_input_tables(base_dir, runs):
    return write_tables(
        base_dir / "data",
        feed_snapshots=runs,
        feed_states=[state(1, "2026-05-30")],
        tender_lines=LINES,
        tender_store=make_store_rows(record("0-LE")),
    )


def test_missing_state_raises_file_not_found(spark, empty, tmp_path):
    with pytest.raises(FileNotFoundError):
        QUERIES["incremental_window"](spark, empty, state=str(tmp_path))
