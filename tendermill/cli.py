"""Command-line interface with one subcommand per query. Options are generated from the query's keyword parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.functions.state import format_state
from tendermill.plans.intake import import_dump, load_pairs, record_reviews
from tendermill.plans.locations import (
    open_journal,
    open_loader,
    open_quarantine,
    open_store,
)
from tendermill.registry import QUERIES
from tendermill.rules import DEFAULT_RULES, DateWindow, TenderRules
from tendermill.schema import EXPORT_PAIR_SCHEMA, REVIEW_SCHEMA
from tendermill.session import build_session
from tendermill.sources.collection_dump import read_collection_dump
from tendermill.sources.landing import ListedPairs
from tendermill.sources.tables import stream_table
from tendermill.storage.scratch import resolve_output_folder
from tendermill.streaming.ingest import ingest_exports, ingest_snapshots

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str | None: {"metavar": "FOLDER"},
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat, "metavar": "DATE"},
    DateWindow: {"type": DateWindow.parse, "metavar": "FROM/TO"},
}
_OPTION_HELP = {
    "advance": "run each feed's earliest snapshot that is not yet consumed",
    "cutoff": "learn from what came before this date",
    "days": "how many days to forecast",
    "feed": "the feed that downloaded the pair",
    "folder": "read the files in this folder instead of the landed_exports table",
    "interrupted_before": "the interrupted load gets the snapshots started before this date",
    "landing": "read the pairs in this landing folder instead of the landed_exports table",
    "model": "score with this saved model instead of fitting one",
    "moment": "the local time at which tenders must be open",
    "months": "rebuild only the months of these dates",
    "output": "where the job keeps what it writes",
    "pair": "read this ZIP file and this CSV file instead of the landed_exports table",
    "quarantine": "where rejected input is kept",
    "state": "the run journal",
    "store": "the document store",
    "summaries": "also count the daily sketches that earlier runs saved in these folders",
    "terms": "the words or phrases to look for",
    "window": "the publication dates to take, from midnight to midnight",
}


def _get_keyword_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_parameter_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help=_OPTION_HELP[parameter.name]
        + (" (default: %(default)s)" if parameter.default else ""),
        **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--categories",
        nargs="+",
        default=DEFAULT_RULES.categories,
        help="type codes to take",
    )
    parser.add_argument(
        "--product-limit",
        type=int,
        default=DEFAULT_RULES.product_limit,
        help="oversize above this",
    )
    parser.add_argument(
        "--link-prefix",
        default=DEFAULT_RULES.link_prefix,
        help="a tender's address, up to its id",
    )


def _build_rules(options: argparse.Namespace) -> TenderRules:
    return TenderRules(
        tuple(options.categories), options.product_limit, options.link_prefix
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print this many rows",
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show, truncate=40)


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    kwargs = {
        parameter.name: (
            _build_rules(options)
            if parameter.annotation is TenderRules
            else getattr(options, parameter.name)
        )
        for parameter in _get_keyword_parameters(query)
    }
    _write_or_show(query(spark, options.data, **kwargs), options)


def _list_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    runs = open_journal(spark, options.data, options.state).runs()
    _write_or_show(
        runs.filter(F.col("outcome") == options.outcome) if options.outcome else runs,
        options,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    loader = open_loader(
        spark, options.data, options.store, options.state, _build_rules(options)
    )
    input_stream = stream_table(
        spark, options.data, options.table, options.files_per_batch
    )
    if options.table == "landed_exports":
        job = ingest_exports(
            input_stream,
            loader,
            open_quarantine(spark, options.quarantine),
            options.checkpoint,
        )
    else:
        job = ingest_snapshots(input_stream, options.data, loader, options.checkpoint)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.drain()


def _set_state(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = spark.range(options.feed, options.feed + 1).toDF("feed_id")
    states = feed.withColumn("state_json", format_state(F.lit(options.last_run_date)))
    open_journal(spark, options.data, options.state).repair(states)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.reviews:
        reviews = spark.read.json(options.reviews, REVIEW_SCHEMA, mode="FAILFAST")
    else:
        reviews = spark.createDataFrame(
            [(options.tender, 0, options.note, options.selected)], REVIEW_SCHEMA
        )
    output_dir = resolve_output_folder(spark, options.output, "rejected-edits")
    if rejected_count := record_reviews(
        open_store(spark, options.data, options.store), reviews, output_dir
    ):
        raise SystemExit(
            f"{rejected_count} of the reviewed tenders are not stored; any other reviews were recorded"
        )


def _load_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    pairs = ListedPairs(
        spark.read.json(options.pairs, EXPORT_PAIR_SCHEMA, mode="FAILFAST"),
        options.folder,
    )
    loader = open_loader(
        spark, options.data, options.store, options.state, _build_rules(options)
    )
    output_dir = resolve_output_folder(spark, options.output, "load-log")
    _write_or_show(
        load_pairs(
            pairs, loader, open_quarantine(spark, options.quarantine), output_dir
        ),
        options,
    )


def _import_collection(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.store:
        import_dump(
            spark,
            options.dump,
            options.store,
            resolve_output_folder(spark, options.output, "unreadable-lines"),
        )
    else:
        read_collection_dump(spark, options.dump).write.parquet(
            f"{options.data}/tender_store.parquet"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tendermill", description="Load, monitor and analyse public-tender exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, action: Callable[..., None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, query in QUERIES.items():
        query_parser = add_command(
            name, inspect.getdoc(query).replace("``", ""), partial(_run_query, query)
        )
        _add_result_options(query_parser)
        for parameter in _get_keyword_parameters(query):
            if parameter.annotation is TenderRules:
                _add_rule_options(query_parser)
            else:
                _add_parameter_option(query_parser, parameter)

    watch_parser = add_command(
        "watch", "Load runs as a stream while files are added to their table.", _watch
    )
    watch_parser.add_argument("table", choices=["landed_exports", "feed_snapshots"])
    for flag in ("--store", "--state", "--checkpoint"):
        watch_parser.add_argument(flag, required=True, metavar="FOLDER")
    watch_parser.add_argument("--quarantine", metavar="FOLDER")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else stop when drained",
    )
    watch_parser.add_argument("--files-per-batch", type=int)
    _add_rule_options(watch_parser)

    runs_parser = add_command(
        "list_runs",
        "List the consumed runs with their windows and why any failed.",
        _list_runs,
    )
    runs_parser.add_argument("--state", required=True, metavar="FOLDER")
    runs_parser.add_argument("--outcome", choices=["loaded", "empty", "failed"])
    _add_result_options(runs_parser)

    state_parser = add_command(
        "set_state",
        "Set a feed's saved date, e.g. to repair an unreadable state.",
        _set_state,
    )
    state_parser.add_argument("--state", required=True, metavar="FOLDER")
    state_parser.add_argument("--feed", required=True, type=int)
    state_parser.add_argument(
        "--last-run-date", required=True, **_ARGPARSE_KWARGS_BY_TYPE[date]
    )

    review_parser = add_command(
        "review",
        "Record the bid team's notes and selections on stored tenders.",
        _review,
    )
    review_parser.add_argument("--store", required=True, metavar="FOLDER")
    input_group = review_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--tender", metavar="ID")
    input_group.add_argument(
        "--reviews", metavar="PATH", help=f"JSON lines of edits: {REVIEW_SCHEMA}"
    )
    review_parser.add_argument(
        "--output", metavar="FOLDER", help="where rejected edits are kept"
    )
    review_parser.add_argument("--note", help="the note on that tender")
    review_parser.add_argument(
        "--selected",
        action=argparse.BooleanOptionalAction,
        help="whether to bid on that tender",
    )

    pairs_parser = add_command(
        "load_pairs",
        "Load runs from two listed paths each, and log what each did.",
        _load_pairs,
    )
    pairs_parser.add_argument(
        "--pairs",
        required=True,
        metavar="PATH",
        help=f"JSON lines of runs: {EXPORT_PAIR_SCHEMA}",
    )
    pairs_parser.add_argument(
        "--folder",
        required=True,
        metavar="FOLDER",
        help="the folder under which all the files lie",
    )
    for flag in ("--store", "--state", "--quarantine", "--output"):
        pairs_parser.add_argument(
            flag, required=flag in ("--store", "--state"), metavar="FOLDER"
        )
    _add_rule_options(pairs_parser)
    _add_result_options(pairs_parser)

    import_parser = add_command(
        "import_collection",
        "Bring a collection along from its JSON dump.",
        _import_collection,
    )
    import_parser.add_argument(
        "--store",
        metavar="FOLDER",
        help="create this store instead of the tender_store table",
    )
    import_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="with --store, where unreadable lines are kept",
    )
    import_parser.add_argument(
        "--dump", required=True, metavar="PATH", help="a file or folder of JSON lines"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tendermill").setLevel(logging.INFO)
    options.action(build_session(options.master), options)
