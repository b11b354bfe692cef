"""Run one corpus job from the command line: ``python -m tendermill.llm JOB --data FOLDER --save FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tendermill.llm import queries
from tendermill.session import build_session

JOBS = (
    queries.quality_rules,
    queries.near_duplicates,
    queries.substring_dedup,
    queries.secret_scan,
    queries.document_fingerprints,
    queries.language_id,
    queries.html_main_text,
    queries.token_counts,
    queries.sentencepiece_n_best,
    queries.best_fit_packing,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        "tendermill.llm", description="Prepare a corpus for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).partition("\n")[0]
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the folder of input tables"
        )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="FOLDER",
            help="the new Parquet table to write",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
