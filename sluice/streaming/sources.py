"""File-stream sources with declared schemas.

A file stream needs a folder; ``glob`` picks one table's files inside it
(for example ``stream_lines*.parquet`` in a folder of several tables).
Schemas are always declared, never inferred, so a stream starting on an
empty folder still has the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.files import is_folder
from sluice.sources.schemas import SCHEMAS
from sluice.sources.tables import table_path

STREAM_LINES_SCHEMA = SCHEMAS["stream_lines"]
RECORDS_SCHEMA = SCHEMAS["shipment_records"]


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as an unbounded DataFrame."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def text_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (``value`` column), split on
    line feeds only, like the batch text reader."""
    reader = spark.readStream.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The files of the table ``<data_dir>/<name>.parquet`` as a stream.

    A table is a folder of Parquet files, to which more may be added, or one
    file; other tables beside it are never read.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return parquet_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
    return parquet_stream(spark, data_dir, SCHEMAS[name], f"{name}.parquet", max_files_per_trigger)
