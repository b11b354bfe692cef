from datetime import date

from tendermill.cli import main
from tendermill.storage.store import TenderStore
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import at, run, state


def test_import_quarantines_invalid_dump_lines(spark, empty, tmp_path):
    documents = [
        f'{{"_id": {{"$oid": "{digit * 24}"}}, "id": "{digit}"}}' for digit in "Fa1"
    ]
    # The last three lines are deliberately invalid.
    (tmp_path / "dump.json").write_text(
        "\n".join([*documents, '{"_id": ', "[]", '{"id": "x"}'])
    )
    options = ["--store", f"{tmp_path}/store", "--output", f"{tmp_path}/unreadable"]
    main(
        [
            "import_collection",
            "--data",
            empty,
            "--dump",
            f"{tmp_path}/dump.json",
            *options,
        ]
    )
    stored_df = TenderStore(spark, f"{tmp_path}/store").read()
    assert collect_sorted_tuples(stored_df, "record_id", "tender_id") == [
        (1, "1"),
        (2, "a"),
        (3, "F"),
    ]
    reasons = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/unreadable"), "reason"
    )
    assert reasons == [("malformed_json",), ("no_object_id",), ("no_object_id",)]
