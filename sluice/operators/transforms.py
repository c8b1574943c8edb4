"""Element-wise transforms: one output per element (map) or zero or more (flat map).

Column expressions are the fast path: they stay in the JVM and inside
whole-stage code generation. Python callables are supported for logic that
built-in functions cannot express; they run Arrow-batched in pandas, one
batch of rows at a time, never row by row through Spark's driver.
"""

from __future__ import annotations

from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(column: str, fn: Callable[[object], object], return_type: str = "string") -> Column:
    """``fn`` applied to every value of ``column`` in Arrow batches; null stays null."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return apply(F.col(column))


def map_elements(df: DataFrame, column: str, fn: Callable[[object], object] | Column,
                 return_type: str = "string", alias: str = "value") -> DataFrame:
    """One output row per input row: ``fn`` applied to ``column``.

    ``fn`` is either a Column expression or a Python callable on one value
    (nulls pass through as null without calling it).
    """
    return df.select((fn if isinstance(fn, Column) else map_column(column, fn, return_type)).alias(alias))


def flat_map(df: DataFrame, column: str, fn: Callable[[object], Iterable[object]] | Column,
             return_type: str = "string", alias: str = "value") -> DataFrame:
    """Zero or more output rows per input row.

    With a Column ``fn`` that yields an array, this is ``explode`` on the JVM.
    With a Python callable returning an iterable, batches of rows are expanded
    in pandas inside ``mapInPandas``; null inputs give no rows.
    """
    if isinstance(fn, Column):
        return df.select(F.explode(fn).alias(alias))

    def expand(batches):
        for pdf in batches:
            values = pdf[column]
            out = [item for v in values if v is not None for item in fn(v)]
            yield pd.DataFrame({alias: pd.Series(out, dtype=object)})

    return df.select(column).mapInPandas(expand, f"{alias} {return_type}")


def compose(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A reusable composite step: apply ``steps`` in order (use with ``df.transform``)."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run
