"""Streaming queries that replay a data folder in micro-batches and read back the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.archive import create_landing_folder
from cardmart.sources.scratch import create_scratch_store
from cardmart.sources.store import Store
from cardmart.sources.tables import read_table
from cardmart.streaming import loads, monitors, totals
from cardmart.streaming.sink import Stream
