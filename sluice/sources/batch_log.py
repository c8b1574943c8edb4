"""The processed-batch log: which landing folders each run finished or failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from sluice.sources import files as fsutil
from sluice.sources.schemas import SCHEMAS

LOG_SCHEMA = SCHEMAS["processed_batches"]
LOG_COLUMNS = ("batch_id", "processed_timestamp", "status", "run_id")


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def read_batch_log(spark: SparkSession, path: str | None) -> DataFrame:
    """The log at ``path`` with its fixed columns; an absent log reads as empty,
    and a log written before ``run_id`` existed reads it as null."""
    if path is None or not fsutil.exists(spark, path):
        return empty_log(spark)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
