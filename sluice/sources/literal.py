"""Rows given in code, with an explicit schema so an empty list still has columns."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession


def lines_from(spark: SparkSession, values: Iterable[str | None], column: str = "value") -> DataFrame:
    """One ``string`` row per value, in order of the input."""
    return spark.createDataFrame([(v,) for v in values], f"{column} string")
