"""Small hand-computed test cases for the monitoring queries, which also serve as ground truth for their DuckDB SQL."""

from datetime import date

from tendermill.monitoring import queries
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    at,
    make_store_rows,
    line,
    product,
    record,
    run,
    make_sheet_rows,
    write_tables,
)


def test_feed_outages_exclude_weekends_and_include_empty_snapshots(spark, tmp_path):
    has_lines_by_day = {
        "2026-06-05": True,
        "2026-06-08": True,
        "2026-06-09": False,
        "2026-06-16": True,
        "2026-06-19": False,
    }
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=[
            run(snapshot_id, day) for snapshot_id, day in enumerate(has_lines_by_day)
        ],
        tender_lines=make_sheet_rows(
            *(
                line(None, None, snapshot_id)
                for snapshot_id, day in enumerate(has_lines_by_day)
                if has_lines_by_day[day]
            )
        ),
    )
    assert collect_sorted_tuples(queries.feed_outages(spark, data_dir)) == [
        (1, date(2026, 6, 9), date(2026, 6, 15), 5, 1)
    ]


def test_snapshot_diff_ignores_line_order_but_detects_duplicates_and_shifted_cells(
    spark, tmp_path
):
    rice = {"descripcion_producto": "arroz"}
    salt = {"descripcion_producto": "sal"}
    snapshots = {
        1: [
            ("moved", rice),
            ("moved", salt),
            ("repeated", rice),
            ("shifted", rice),
            ("gone", rice),
        ],
        3: [
            ("moved", salt),
            ("moved", rice),
            *[("repeated", rice)] * 2,
            ("shifted", {"unidad_medida": "arroz"}),
        ],
    }
    lines = [
        line(tender_id, None, snapshot_id, **cells)
        for snapshot_id, rows in snapshots.items()
        for tender_id, cells in rows
    ]
    runs = [run(snapshot_id, f"2026-06-0{snapshot_id}") for snapshot_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, feed_snapshots=runs, tender_lines=make_sheet_rows(*lines)
    )
    assert collect_sorted_tuples(queries.snapshot_diff(spark, data_dir)) == [
        (3, "gone", 1, 1, "removed", 1, 0),
        (3, "repeated", 1, 1, "changed", 1, 2),
        (3, "shifted", 1, 1, "changed", 1, 1),
    ]


def test_reverted_correction_yields_three_versions_and_no_discarded_corrections(
    spark, tmp_path
):
    names = {1: "Compra", 2: "COMPRA", 3: "Compra rectificada", 5: "Compra"}
    data_dir = write_tables(
        tmp_path,
        feed_snapshots=[run(hour, f"2026-06-02 0{hour}:00") for hour in range(1, 6)],
        tender_lines=make_sheet_rows(
            *(
                line("A-LE", "2026-06-02", hour, nombre_adquisicion=names[hour])
                for hour in names
            )
        ),
    )
    history = queries.tender_version_history(spark, data_dir)
    periods = history.selectExpr(
        "version_no", "tender_name", "hour(valid_from)", "hour(valid_to)", "sightings"
    )
    assert collect_sorted_tuples(periods) == [
        (1, "compra", 1, 3, 2),
        (2, "compra rectificada", 3, 5, 1),
        (3, "compra", 5, None, 1),
    ]
    assert queries.discarded_corrections(spark, data_dir).isEmpty()


def test_store_audit_skips_rules_on_null_columns(spark, tmp_path):
    records = make_store_rows(
        record("A-LE", close_date=None, currency=None),
        record("A-LE", products=None, prod_count=-1),
        record("A-le", products=[]),
        record(
            "A-LE",
            products=[product("sal", unit=None)],
            filtered_out=True,
            link="elsewhere",
        ),
    )
    audit = queries.store_audit(spark, write_tables(tmp_path, tender_store=records))
    assert collect_sorted_tuples(audit, "record_id", "rule_name") == [
        (2, "missing_field"),
        *((3, rule) for rule in ("category", "count", "no_products")),
        *((4, rule) for rule in ("bad_product", "flag", "link")),
    ]
