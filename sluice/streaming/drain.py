"""One window over the whole stream, published once when the input is drained.

Spark has no infinite watermark, and no output mode emits an aggregate
exactly once at the end of a stream: ``complete`` re-emits every total per
micro-batch, ``update`` emits running totals, and ``append`` needs a
watermark and closes event-time windows only. So each micro-batch writes
its own partial counts (a *delta*) to ``deltas/epoch=<id>``, replacing that
folder when an epoch is replayed after a restart; the stream is drained with
``trigger(availableNow=True)``; and only then are the deltas summed and the
totals published. No state store grows with the number of keys, no row is
dropped for being late or lacking an event time, and no partial total is
ever published.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources import files as fsutil


def drain_and_count(
    stream: DataFrame,
    count_step: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    count_col: str,
    root: str,
    delta_schema: str,
) -> DataFrame:
    """Run ``count_step`` on every micro-batch of ``stream`` until the available
    input is drained, then write and return the totals per ``keys``.

    ``root`` holds ``checkpoint/``, ``deltas/`` and ``totals/``; restarting with
    the same root resumes from the checkpoint without losing or double
    counting a row.
    """
    deltas = f"{root}/deltas"

    def write_delta(batch: DataFrame, epoch_id: int) -> None:
        count_step(batch).write.mode("overwrite").parquet(f"{deltas}/epoch={epoch_id}")

    query = (
        stream.writeStream.foreachBatch(write_delta)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publish_totals(stream.sparkSession, root, keys, count_col, delta_schema)


def publish_totals(spark, root: str, keys: Sequence[str], count_col: str, delta_schema: str) -> DataFrame:
    """Sum the deltas of every epoch and write ``totals/`` (replacing it)."""
    deltas = f"{root}/deltas"
    if fsutil.exists(spark, deltas):
        parts = spark.read.schema(delta_schema + ", epoch bigint").parquet(deltas)
    else:
        parts = spark.createDataFrame([], delta_schema + ", epoch bigint")
    totals = parts.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
    totals.write.mode("overwrite").parquet(f"{root}/totals")
    return spark.read.schema(delta_schema).parquet(f"{root}/totals")
