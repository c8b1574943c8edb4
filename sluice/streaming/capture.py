"""Exactly-once capture of a stream into a Parquet table.

The file sink records every committed micro-batch in the table's
``_spark_metadata`` log and the source offsets in the checkpoint, so a stop
and restart neither loses nor repeats a row; readers of the table see only
committed files.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def capture(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append every row of ``stream`` to ``table_path`` until the available
    input is drained; returns the table."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)


def capture_distinct(stream: DataFrame, keys: Sequence[str], table_path: str, checkpoint: str) -> DataFrame:
    """Like :func:`capture`, keeping only the first arrival of each key.

    Streaming de-duplication without a watermark keeps every key seen in the
    state store, so copies are dropped however far apart they arrive. The
    state grows with the number of distinct keys; on large streams configure
    the RocksDB state store provider so it lives on local disk, not the heap.
    """
    return capture(stream.dropDuplicates(list(keys)), table_path, checkpoint)
