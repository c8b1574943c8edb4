"""Streams: totals published once after the drain, restarts from the
checkpoint, copies across restarts, and the rejected running count."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from sluice.operators.text import count_words
from sluice.plans.store import SNAPSHOT_SCHEMA, IngestionStore
from sluice.streaming.capture import capture, capture_distinct
from sluice.streaming.drain import drain_and_count
from sluice.streaming.snapshot import ingest_stream
from sluice.streaming.sources import RECORDS_SCHEMA, STREAM_LINES_SCHEMA, parquet_stream

LINES_ARROW = pa.schema([("seq", pa.int64()), ("event_time", pa.timestamp("us", tz="UTC")),
                         ("producer", pa.string()), ("value", pa.string())])
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.table([list(c) for c in cols], schema=LINES_ARROW)
    pq.write_table(table, f"{folder}/{name}.parquet")


def ts(s):
    return datetime.fromtimestamp(START.timestamp() + s, tz=timezone.utc)


def word_totals(spark, folder, root):
    lines = parquet_stream(spark, folder, STREAM_LINES_SCHEMA, max_files_per_trigger=1).select("value")
    df = drain_and_count(lines, count_words, ["word"], "count", root, "word string, count bigint")
    return {r.word: r["count"] for r in df.collect()}


def test_three_line_stream_with_restart(spark, scratch):
    src = f"{scratch}/in"
    # the second file arrives out of event-time order, the third has no event time
    write_lines(src, "f0", [(0, ts(0), "p", "parcel at gate")])
    write_lines(src, "f1", [(2, ts(-3600), "p", "gate open")])
    first = word_totals(spark, src, f"{scratch}/q")
    assert first == {"parcel": 1, "at": 1, "gate": 2, "open": 1}
    write_lines(src, "f2", [(1, None, None, "two vans")])
    again = word_totals(spark, src, f"{scratch}/q")
    assert again == first | {"two": 1, "vans": 1}


def test_stream_count_equals_batch_count_for_any_split(spark, scratch, tiny_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny_dir}/stream_lines.parquet").collect()]
    src = f"{scratch}/in"
    for i in range(0, len(rows), 37):
        write_lines(src, f"part-{i:05d}", rows[i:i + 37])
    got = word_totals(spark, src, f"{scratch}/q")
    expect = Counter(w for r in rows for w in r[3].split())
    assert got == dict(expect)


def test_running_count_without_watermark_is_rejected(spark, scratch):
    write_lines(f"{scratch}/in", "f0", [(0, ts(0), "p", "a b")])
    counts = count_words(parquet_stream(spark, f"{scratch}/in", STREAM_LINES_SCHEMA))
    with pytest.raises(AnalysisException):
        counts.writeStream.outputMode("append").format("memory").queryName("rejected").start()


def test_capture_exactly_once_across_restart(spark, scratch):
    src = f"{scratch}/in"
    write_lines(src, "f0", [(0, ts(0), "a", "x"), (1, None, "a", "y")])
    first = capture(parquet_stream(spark, src, STREAM_LINES_SCHEMA), f"{scratch}/t", f"{scratch}/c")
    assert first.count() == 2
    write_lines(src, "f1", [(1, None, "a", "y"), (2, ts(9), None, "z")])
    table = capture(parquet_stream(spark, src, STREAM_LINES_SCHEMA), f"{scratch}/t", f"{scratch}/c")
    assert sorted(r.seq for r in table.collect()) == [0, 1, 1, 2]


def test_dedupe_across_restart(spark, scratch):
    src = f"{scratch}/in"
    write_lines(src, "f0", [(0, ts(0), "a", "x"), (1, ts(1), "a", "y"), (1, ts(1), "a", "y")])
    capture_distinct(parquet_stream(spark, src, STREAM_LINES_SCHEMA), ["seq"], f"{scratch}/t", f"{scratch}/c")
    write_lines(src, "f1", [(1, ts(1), "a", "y"), (2, ts(2), "b", "z")])
    table = capture_distinct(parquet_stream(spark, src, STREAM_LINES_SCHEMA), ["seq"], f"{scratch}/t", f"{scratch}/c")
    assert sorted(r.seq for r in table.collect()) == [0, 1, 2]


RECORDS_ARROW = pa.schema([
    ("batch_id", pa.string()), ("file_name", pa.string()), ("shipment_id", pa.string()),
    ("shipment_last_modified_datetime", pa.string()), ("seq", pa.int64()), ("status", pa.string()),
    ("carrier", pa.string()), ("origin", pa.string()), ("destination", pa.string()),
    ("weight", pa.float64()), ("fragile", pa.bool_()),
    ("items", pa.list_(pa.struct([("sku", pa.string()), ("qty", pa.int64())]))), ("notes", pa.string()),
])


def _records_file(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table([list(c) for c in zip(*rows)], schema=RECORDS_ARROW)
    pq.write_table(table, f"{folder}/{name}.parquet")


def rec(batch, key, hour, seq, status):
    return (batch, "p.parquet", key, f"2024-01-01T{hour:02d}:00:00+0000", seq, status, None, None, None,
            None, None, None, None)


def test_streaming_snapshot_restart_applies_each_folder_once(spark, scratch):
    snap = [("A", datetime(2024, 1, 1, 10), 0, "old", None, None, None, None, None, None, None)]
    spark.createDataFrame(snap, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    src = f"{scratch}/in"
    _records_file(spark, src, "b1", [rec("b1", "A", 12, 1, "b1"), rec("b1", "B", 9, 2, "b1")])
    store = IngestionStore(spark, f"{scratch}/store", initial_snapshot=f"{scratch}/s0")
    stream = parquet_stream(spark, src, RECORDS_SCHEMA, max_files_per_trigger=1)
    ingest_stream(stream, store, f"{scratch}/ckpt", run_time=datetime(2024, 1, 2))
    _records_file(spark, src, "b2", [rec("b2", "A", 12, 7, "b2-equal"), rec("b2", "B", 11, 3, "b2")])
    stream = parquet_stream(spark, src, RECORDS_SCHEMA, max_files_per_trigger=1)
    out = ingest_stream(stream, store, f"{scratch}/ckpt", run_time=datetime(2024, 1, 2))
    assert {r.shipment_id: r.status for r in out.collect()} == {"A": "b1", "B": "b2"}
    audit = sorted((r.shipment_id, r.operation_type, r.batch_id) for r in store.read_audit().collect())
    assert audit == [("A", "UPDATE", "b1"), ("B", "INSERT", "b1"), ("B", "UPDATE", "b2")]
    log = sorted((r.batch_id, r.status) for r in store.read_log().collect())
    assert log == [("b1", "SUCCESS"), ("b2", "SUCCESS")]


def test_text_file_stream_word_count(spark, scratch):
    from sluice.streaming.sources import text_stream

    src = f"{scratch}/text"
    os.makedirs(src)
    # made-up lines; the second file adds repeated lines and odd white space
    with open(f"{src}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("rain over hills\nslow train\n")
    with open(f"{src}/b.txt", "w", encoding="utf-8") as fh:
        fh.write("rain　rain\n\nslow hills\n")
    df = drain_and_count(text_stream(spark, src, max_files_per_trigger=1), count_words, ["word"], "count",
                         f"{scratch}/q", "word string, count bigint")
    assert {r.word: r["count"] for r in df.collect()} == {"rain": 3, "over": 1, "hills": 2, "slow": 2, "train": 1}


def test_streaming_snapshot_survives_a_stop_inside_a_micro_batch(spark, scratch, monkeypatch):
    from pyspark.errors import StreamingQueryException

    from sluice.plans import ingestion

    snap = [("A", datetime(2024, 1, 1, 10), 0, "old", None, None, None, None, None, None, None)]
    spark.createDataFrame(snap, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    src = f"{scratch}/in"
    _records_file(spark, src, "b1", [rec("b1", "A", 12, 1, "b1"), rec("b1", "B", 9, 2, "b1")])
    _records_file(spark, src, "b2", [rec("b2", "B", 11, 3, "b2"), rec("b2", "C", 8, 4, "b2")])

    def run(root):
        store = IngestionStore(spark, f"{root}/store", initial_snapshot=f"{scratch}/s0")
        stream = parquet_stream(spark, src, RECORDS_SCHEMA, max_files_per_trigger=1)
        ingest_stream(stream, store, f"{root}/ckpt", run_time=datetime(2024, 1, 2))
        return store

    clean = run(f"{scratch}/clean")

    original = ingestion.finish
    calls = {"n": 0}

    def stop_once(store, staged, hook=None):
        calls["n"] += 1
        if calls["n"] == 2:
            def stop(step):
                if step == "snapshot_written":
                    raise ingestion.RunInterrupted(step)
            return original(store, staged, stop)
        return original(store, staged)

    monkeypatch.setattr(ingestion, "finish", stop_once)
    with pytest.raises(StreamingQueryException):
        run(f"{scratch}/stopped")
    monkeypatch.setattr(ingestion, "finish", original)
    restarted = run(f"{scratch}/stopped")

    def state(store):
        snapshot = sorted((r.shipment_id, r.status) for r in store.read_snapshot().collect())
        audit = sorted((r.shipment_id, r.operation_type, r.batch_id, r.run_id) for r in store.read_audit().collect())
        log = sorted((r.batch_id, r.status, r.run_id) for r in store.read_log().collect())
        return snapshot, audit, log

    assert state(restarted) == state(clean)
    assert state(clean)[0] == [("A", "b1"), ("B", "b2"), ("C", "b2")]


def test_folder_split_over_micro_batches_is_applied_whole(spark, scratch):
    snap = [("A", datetime(2024, 1, 1, 10), 0, "old", None, None, None, None, None, None, None)]
    spark.createDataFrame(snap, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    src = f"{scratch}/in"
    # two files of folder b1, read one per micro-batch
    _records_file(spark, src, "b1-part0", [rec("b1", "A", 12, 1, "b1-a")])
    _records_file(spark, src, "b1-part1", [rec("b1", "B", 9, 2, "b1-b"), rec("b1", "C", 7, 3, "b1-c")])
    store = IngestionStore(spark, f"{scratch}/store", initial_snapshot=f"{scratch}/s0")
    stream = parquet_stream(spark, src, RECORDS_SCHEMA, max_files_per_trigger=1)
    out = ingest_stream(stream, store, f"{scratch}/ckpt", run_time=datetime(2024, 1, 2))
    assert {r.shipment_id: r.status for r in out.collect()} == {"A": "b1-a", "B": "b1-b", "C": "b1-c"}
    audit = sorted((r.shipment_id, r.operation_type) for r in store.read_audit().collect())
    assert audit == [("A", "UPDATE"), ("B", "INSERT"), ("C", "INSERT")]


def test_console_stream_drains_and_stops(spark, scratch):
    from sluice.sources.console import console_stream

    write_lines(f"{scratch}/in", "f0", [(0, ts(0), "p", "lorem-" * 20), (1, ts(1), "p", "ipsum")])
    query = console_stream(parquet_stream(spark, f"{scratch}/in", STREAM_LINES_SCHEMA), available_now=True)
    query.awaitTermination()
    assert not query.isActive
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_streaming_ingestion_equals_one_folder_at_a_time(spark, scratch):
    import random
    import time as clock

    rnd = random.Random(5)
    keys = [f"K{i}" for i in range(8)]
    folders = ["b1", "b2", "b3"]
    src = f"{scratch}/in"
    rows_of = {}
    for b in folders:
        rows = []
        for _ in range(8):
            k, hour, seq = rnd.choice(keys), rnd.randrange(8, 11), rnd.randrange(1, 4)
            rows.append(rec(b, k, hour, seq, f"{b}-{k}-{hour}-{seq}"))
        rows_of[b] = rows
        _records_file(spark, src, b, rows)
        clock.sleep(1.1)  # files are picked up in write order
    snap = [("K0", datetime(2024, 1, 1, 9), 0, "old", None, None, None, None, None, None, None)]
    spark.createDataFrame(snap, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    expect = {"K0": (9, "old")}
    for b in folders:
        winners = {}
        for r in rows_of[b]:
            v = int(r[3][11:13])
            if r[2] not in winners or (v, r[4]) > winners[r[2]][0]:
                winners[r[2]] = ((v, r[4]), r[5])
        for k, ((v, _), status) in winners.items():
            if k not in expect or v > expect[k][0]:
                expect[k] = (v, status)
    store = IngestionStore(spark, f"{scratch}/store", initial_snapshot=f"{scratch}/s0")
    stream = parquet_stream(spark, src, RECORDS_SCHEMA, max_files_per_trigger=1)
    out = ingest_stream(stream, store, f"{scratch}/ckpt", run_time=datetime(2024, 1, 2))
    got = {r.shipment_id: (r.shipment_last_modified_datetime.hour, r.status) for r in out.collect()}
    assert got == expect
    assert sorted(r.batch_id for r in store.read_log().collect()) == folders
