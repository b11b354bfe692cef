"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tendermill.schema import TABLE_SCHEMAS
from tendermill.storage.files import count_files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if count_files(df) < parallelism else df
