"""Stream jobs over a folder of named tables (``<data_dir>/<table>.parquet``).

Streams read the table files of ``data_dir`` with Spark's file-stream source
(declared schema) and keep checkpoints, deltas and
captured tables below a fresh folder under ``spark.checkpoint.dir`` unless
a ``root`` is given. Running a job again with the same ``root`` resumes it
from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.tokens import tokens
from sluice.operators.sequence import dense_rank_of, running_max_before
from sluice.operators.text import count_words
from sluice.plans.shipments import landing_run_time
from sluice.plans.store import IngestionStore
from sluice.sources import files as fsutil
from sluice.sources.tables import read_table, table_path
from sluice.streaming.capture import capture, capture_distinct
from sluice.streaming.drain import drain_and_count
from sluice.streaming.snapshot import ingest_stream
from sluice.streaming.sources import STREAM_LINES_SCHEMA, table_stream

# Default start of assigned event times: 2024-01-01 00:00:00 UTC.
DEFAULT_START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or fsutil.fresh_dir(spark, label)


def streaming_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Word totals of the line stream, published once after the drain."""
    root = _root(spark, root, "stream_word_count")
    lines = table_stream(spark, data_dir, "stream_lines").select("value")
    return drain_and_count(lines, count_words, ["word"], "count", root, "word string, count bigint")


def hourly_stream_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Words per UTC hour of event time, however late their lines arrive. Lines
    without an event time count under a null hour."""
    root = _root(spark, root, "stream_hourly_count")

    def step(batch: DataFrame) -> DataFrame:
        seconds = F.unix_seconds("event_time")
        hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("window_start")
        words = batch.select(hour, F.explode(tokens("value")).alias("word"))
        return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))

    lines = table_stream(spark, data_dir, "stream_lines")
    schema = "window_start timestamp, word string, count bigint"
    return drain_and_count(lines, step, ["window_start", "word"], "count", root, schema)


def stream_count_per_producer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines per producer over the whole stream, published once after the drain."""
    root = _root(spark, root, "stream_producer_count")

    def step(batch: DataFrame) -> DataFrame:
        return batch.groupBy("producer").agg(F.count(F.lit(1)).alias("lines"))

    lines = table_stream(spark, data_dir, "stream_lines")
    return drain_and_count(lines, step, ["producer"], "lines", root, "producer string, lines bigint")


def stream_lines_capture(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every delivered line, copied exactly once into a table."""
    root = _root(spark, root, "stream_capture")
    return capture(table_stream(spark, data_dir, "stream_lines"), f"{root}/table", f"{root}/checkpoint")


def stream_replay_dedupe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every line once: later deliveries of a seq are dropped."""
    root = _root(spark, root, "stream_dedupe")
    stream = table_stream(spark, data_dir, "stream_lines")
    return capture_distinct(stream, ["seq"], f"{root}/table", f"{root}/checkpoint")


def event_time_assignment(spark: SparkSession, data_dir: str, start: datetime = DEFAULT_START,
                          root: str | None = None) -> DataFrame:
    """Stamp each delivered line with ``start`` plus the 0-based rank of its seq
    among all distinct seqs of the stream, in seconds.

    The rank depends on the whole input, so the stream is captured first and
    ranked after the drain with a distributed dense rank.
    """
    root = _root(spark, root, "event_time")
    captured = capture(table_stream(spark, data_dir, "stream_lines"), f"{root}/table", f"{root}/checkpoint")
    ranks = dense_rank_of(captured, "seq", "i")
    start_s = int(start.timestamp()) if start.tzinfo else int(start.replace(tzinfo=timezone.utc).timestamp())
    return captured.join(ranks, "seq").select(
        "seq", "value", F.timestamp_seconds(F.lit(start_s) + F.col("i")).alias("assigned_time")
    )


def late_stream_lines(spark: SparkSession, data_dir: str, allowed_lateness_s: int = 600) -> DataFrame:
    """Lines whose event time is more than the allowed lateness before the
    latest event time of all lines with a smaller seq; one row per seq."""
    lines = read_table(spark, data_dir, "stream_lines")
    timed = lines.where(F.col("event_time").isNotNull()).groupBy("seq").agg(F.max("event_time").alias("event_time"))
    scanned = running_max_before(timed, "seq", "event_time")
    lag_us = F.unix_micros("max_before") - F.unix_micros("event_time")
    return scanned.where(lag_us > F.lit(allowed_lateness_s * 1_000_000)).select(
        "seq", "event_time", "max_before", F.floor(lag_us / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def streaming_snapshot_ingestion(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply every landing folder of the record stream in batch_id order to the
    snapshot table; returns the snapshot after the drain."""
    root = _root(spark, root, "stream_ingestion")
    store = IngestionStore(spark, f"{root}/store", initial_snapshot=table_path(data_dir, "shipment_snapshot"))
    stream = table_stream(spark, data_dir, "shipment_records")
    return ingest_stream(stream, store, f"{root}/checkpoint", run_time=landing_run_time(spark, data_dir))


__all__ = [
    "STREAM_LINES_SCHEMA",
    "event_time_assignment",
    "hourly_stream_word_count",
    "late_stream_lines",
    "stream_count_per_producer",
    "stream_lines_capture",
    "stream_replay_dedupe",
    "streaming_snapshot_ingestion",
    "streaming_word_count",
]
