"""Scratch storage in the cluster's shared folder, where intermediate results survive executor loss."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, count

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.storage.files import Folder, UniqueFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

SaveTable = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one. It gets a place among Spark's own files for the session,
    which Spark removes when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = f"{SparkFiles.getRootDirectory()}/tendermill-shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new unique path in the shared folder."""
    if output_dir:
        return output_dir
    path = UniqueFolder(spark, get_shared_folder(spark), f"{purpose}-").path
    log.info("Using the new folder %s", path)
    return path


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    folder = UniqueFolder(spark, get_shared_folder(spark), f"{purpose}-")
    try:
        yield folder.path
    finally:
        folder.discard()


def find_unused_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it doesn't exist, otherwise the first unused of ``path-2``, ``path-3`` and so on."""
    parent, sep, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, f"{parent}{sep}.")
    unused_name = next(
        entry
        for entry in chain([name], (f"{name}-{n}" for n in count(2)))
        if not folder.holds(entry)
    )
    if unused_name != name:
        log.warning(
            "%s holds an earlier result, which stays. This one is in %s beside it",
            path,
            unused_name,
        )
    return f"{parent}{sep}{unused_name}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to the path from ``find_unused_path`` and read it back. Never overwrites data."""
    path = find_unused_path(rows.sparkSession, path)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitions(
    rows: DataFrame, path: str, partition_col: str, max_partitions: int
) -> DataFrame:
    """Write a table as in ``write_table``, partitioned by a column with at most ``max_partitions`` distinct values.

    Keeps one writer open per value, so Spark doesn't have to sort each task's rows by that column first.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_OPEN_WRITERS_SETTING)
    # Allow one extra writer, since a task falls back to sorting as soon as it reaches the limit.
    conf.set(_OPEN_WRITERS_SETTING, max_partitions + 1)
    try:
        return write_table(rows, path, [partition_col])
    finally:
        conf.set(_OPEN_WRITERS_SETTING, previous_value)


@contextmanager
def work_tables(spark: SparkSession, purpose: str) -> Iterator[SaveTable]:
    """Yield a function that saves rows as a temporary table and reads them back. The tables are deleted on exit.

    Unlike checkpoints, these tables support columnar compression and column pruning. Upstream shuffle files are
    released after each write, so a multi-step job needs disk space for its largest step, not the sum of all steps.
    """
    with work_folder(spark, purpose) as folder:
        table_ids = count()

        def save_table(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            try:
                rows.write.parquet(path, compression="zstd")
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
            return spark.read.schema(rows.schema).parquet(path)

        yield save_table


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique 64-bit id to each row, checkpointing the result so that recomputation can't change the ids."""
    return materialize(rows.withColumn(id_col, F.monotonically_increasing_id()))
