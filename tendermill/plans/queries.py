"""Jobs that write the document store, feed states or a published table, and return the written data.

``store`` and ``state`` are the directories of the document store and the run journal. New ones are initialized
from the data directory's ``tender_store`` or ``feed_states`` table. Any directory that isn't specified is
created under ``spark.checkpoint.dir``.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.times import timestamp_ntz_literal
from tendermill.inputs import (
    get_replayed_documents,
    get_replayed_runs,
    staged_budgets,
    staged_lines,
    stored_tenders,
)
from tendermill.monitoring.status import summarize_feed_status
from tendermill.operators.dedup import get_latest_documents
from tendermill.operators.documents import build_documents, nest_documents
from tendermill.operators.queries import DEFAULT_WINDOW, build_tenders
from tendermill.operators.windows import (
    filter_eligible_run_lines,
    get_next_runs,
    parse_states,
    replay_windows,
)
from tendermill.rules import DEFAULT_RULES, DateWindow, TenderRules
from tendermill.scaling.joins import skew_safe_join
from tendermill.schema import DOCUMENT_COLUMNS, LISTING_KEY
from tendermill.sources.tables import read_table
from tendermill.storage.journal import RunJournal
from tendermill.storage.json_documents import read_json_documents, write_json_documents
from tendermill.storage.product_table import ProductTable
from tendermill.storage.scratch import (
    materialize,
    resolve_output_folder,
    find_unused_path,
    write_table,
)
from tendermill.storage.store import TenderStore

log = logging.getLogger(__name__)

FILES_WINDOW = DateWindow(date(2026, 5, 28), date(2026, 6, 2))
INTERRUPTED_BEFORE = date(2026, 6, 8)
STATUS_AS_OF = datetime(2026, 6, 15, 9, 0)


def _read_decoded_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tender_lines"), read_table(
        spark, data_dir, "tender_budgets"
    )


def _deduplicate(store: TenderStore, output: str, merge_reviews: bool) -> DataFrame:
    deletions = store.deduplicate(merge_reviews)
    output = find_unused_path(store.table.spark, output)
    write_table(deletions.by_tender, output)
    log.info(
        "Deleted %d duplicate documents; %s has the count for each tender",
        deletions.total,
        output,
    )
    return store.read().select("record_id", *DOCUMENT_COLUMNS)


def export_documents_json(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the stored tenders as JSON Lines for a document database, then read back and return the export."""
    output = find_unused_path(spark, resolve_output_folder(spark, output, "documents"))
    write_json_documents(stored_tenders(spark, data_dir, store), output)
    return read_json_documents(spark, output)


def product_lines_table(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Publish the stored tenders' products as a flat table partitioned by publication month.

    If ``months`` is given, only the partitions containing those dates are overwritten.
    """
    table = ProductTable(spark, resolve_output_folder(spark, output, "products"))
    if months:
        table.rewrite_months(stored_tenders(spark, data_dir, store), months)
    else:
        table.write(stored_tenders(spark, data_dir, store))
    return table.read()
