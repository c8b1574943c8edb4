"""Console sink: a bounded, ordered, untruncated preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: str | None = None, show: bool = True) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (code-point order), printed in full.

    ``orderBy(...).limit(n)`` runs as a per-task top-n, so at most ``n`` rows
    per task reach the final step and only ``n`` reach Spark's driver.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    rows = df.orderBy(F.col(order_by).asc()).limit(n) if order_by else df.limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows


def console_stream(stream: DataFrame, rows: int = 20, output_mode: str = "append",
                   available_now: bool = False):
    """Start printing each micro-batch of ``stream`` to the console, untruncated
    and at most ``rows`` rows per batch; returns the running query. With
    ``available_now`` the query stops once the available input is printed."""
    writer = (
        stream.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", rows)
        .outputMode(output_mode)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
