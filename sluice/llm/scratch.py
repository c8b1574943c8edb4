"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sluice.sources.files import delete_folder, fresh_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage, so that a step is computed once even if executors
    are lost, and gives the planner real sizes for the joins that follow.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what ``saved`` wrote for these tables, once nothing reads them any more."""
    for table in tables:
        delete_folder(table.sparkSession, _folders.pop(table))
