from datetime import date

import pytest

from tendermill.cli import main
from tendermill.learning.selection import SelectionModel
from tendermill.registry import QUERIES
from tendermill.storage.journal import RunJournal
from tendermill.storage.product_table import ProductTable
from tendermill.storage.store import TenderStore
from tests.support.compare import collect_sorted_tuples
from tests.support.files import build_export_row
from tests.support.tables import (
    make_store_rows,
    line,
    record,
    run,
    make_sheet_rows,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    lines = make_sheet_rows(
        line("1-1-LE26", "2026-06-01"),
        line("1-2-XX26", "2026-06-01"),
        line("1-3-LE26", "2026-05-20"),
    )
    return write_tables(
        tmp_path / "data",
        feed_snapshots=[run(1, "2026-06-02")],
        tender_lines=lines,
        landed_exports=[build_export_row(run(1, "2026-06-02"), lines)],
        tender_store=make_store_rows(record("9-9-LE26", "cafe")),
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in QUERIES)


def test_passes_options_to_query_and_saves_result(spark, data, tmp_path):
    options = [
        "--window",
        "2026-06-01/2026-06-02",
        "--categories",
        "XX",
        "--link-prefix",
        "portal:",
    ]
    main(["build_tenders", "--data", data, "--save", f"{tmp_path}/result", *options])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "link") == [
        ("portal:1-2-XX26",)
    ]


def test_prints_result_by_default(data, capsys):
    main(["search_tenders", "--data", data, "--terms", "Café", "té"])
    assert "9-9-LE26" in capsys.readouterr().out


@pytest.mark.parametrize("table", ["landed_exports", "feed_snapshots"])
def test_watch_starts_from_manually_set_last_run_date(spark, data, tmp_path, table):
    store = f"{tmp_path}/store"
    state = f"{tmp_path}/state"
    main(
        [
            "set_state",
            "--data",
            data,
            "--state",
            state,
            "--feed",
            "1",
            "--last-run-date",
            "2026-05-15",
        ]
    )
    main(
        [
            "watch",
            table,
            "--data",
            data,
            "--store",
            store,
            "--state",
            state,
            "--checkpoint",
            f"{tmp_path}/progress",
        ]
    )
    assert collect_sorted_tuples(TenderStore(spark, store).read(), "tender_id") == [
        ("1-1-LE26",),
        ("1-3-LE26",),
        ("9-9-LE26",),
    ]
    assert collect_sorted_tuples(RunJournal(spark, state).states()) == [
        (1, '{"last_run_date":"2026-06-02"}')
    ]

    main(
        [
            "list_runs",
            "--data",
            data,
            "--state",
            state,
            "--outcome",
            "loaded",
            "--save",
            f"{tmp_path}/runs",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/runs"), "snapshot_id", "documents"
    ) == [(1, 2)]


def test_rebuilds_single_month_of_product_table(spark, data, tmp_path):
    def rebuild(month):
        main(
            [
                "product_lines_table",
                "--data",
                data,
                "--output",
                f"{tmp_path}/products",
                "--months",
                month,
            ]
        )
        return collect_sorted_tuples(
            ProductTable(spark, f"{tmp_path}/products").read(), "description"
        )

    assert [rebuild("2026-02-01"), rebuild("2026-03-01"), rebuild("2026-04-01")] == [
        [],
        [("cafe",)],
        [("cafe",)],
    ]


def test_saved_model_scores_without_refitting(spark, data, tmp_path, monkeypatch):
    expected_df = QUERIES["predict_selected"](
        spark, data, cutoff=date(2026, 1, 1), output=f"{tmp_path}/model"
    )
    monkeypatch.delattr(SelectionModel, "fit")
    options = [
        "--cutoff",
        "2026-01-01",
        "--model",
        f"{tmp_path}/model",
        "--save",
        f"{tmp_path}/scores",
    ]
    main(["predict_selected", "--data", data, *options])
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/scores"))
        == collect_sorted_tuples(expected_df)
        != []
    )


def test_merges_saved_sketches_with_new_data(spark, data, tmp_path):
    main(
        ["approx_distinct_tenders", "--data", data, "--output", f"{tmp_path}/sketches"]
    )
    lines = make_sheet_rows(line("1-1-LE26", None, 2), line("2-1-LE26", None, 2))
    new_data_dir = write_tables(
        tmp_path / "later", feed_snapshots=[run(2, "2026-06-03")], tender_lines=lines
    )
    options = ["--summaries", f"{tmp_path}/sketches", "--save", f"{tmp_path}/counts"]
    main(["approx_distinct_tenders", "--data", new_data_dir, *options])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/counts"), "tenders", "tenders_so_far"
    ) == [(2, 4), (3, 3)]
