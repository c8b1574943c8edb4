"""Plain-text folders: one row per line in, one line per row out.

Reading splits lines on the line feed only (``lineSep='\\n'``), so carriage
returns, vertical tabs, form feeds, U+0085, U+2028 and U+2029 stay inside
their lines. Hadoop's line reader drops a UTF-8 byte-order mark at the very
start of a file; the writer compensates so that a write followed by a read
returns every value exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources import files as fsutil

BOM = "﻿"


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path`` (subfolders included) as ``value``.

    Raises ``ValueError`` when the path does not exist.
    """
    if not fsutil.exists(spark, path):
        raise ValueError(f"text input path does not exist: {path}")
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )


def read_text_folder_with_source(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file they came from: ``file_path``, ``value``."""
    return read_text_folder(spark, path).select(
        F.col("_metadata.file_path").alias("file_path"), "value"
    )


def _protect_leading_bom(value: F.Column) -> F.Column:
    """Double a leading U+FEFF on the first row of each partition.

    Each write task starts its file with its partition's first row, and the
    reader strips exactly one byte-order mark there. Row ids within a task
    are consecutive from ``partition_id << 33``, which identifies that row
    without leaving the JVM.
    """
    first_in_file = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    return F.when(first_in_file & value.startswith(BOM), F.concat(F.lit(BOM), value)).otherwise(value)


def write_text_folder(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one string column as UTF-8 lines ending in a line feed.

    Values must not contain a line feed, which would split them on reading.
    """
    (
        df.select(_protect_leading_bom(F.col(column)).alias("value"))
        .write.mode(mode)
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
