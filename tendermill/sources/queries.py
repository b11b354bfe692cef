"""Queries that decode and validate the files downloaded by each run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tendermill.sources.tables import read_table
from tendermill.storage.scratch import resolve_output_folder, write_table

log = logging.getLogger(__name__)
