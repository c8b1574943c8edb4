"""Snapshot ingestion on hand-made shipments: every branch of change
detection, the logs of a run, reruns, and stops or errors at every step."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators import changes as chg
from sluice.operators import ledger
from sluice.operators import records as rec
from sluice.plans import ingestion
from sluice.plans.store import SNAPSHOT_SCHEMA, IngestionStore
from sluice.sources.landing import TableLandingArea
from sluice.streaming.sources import RECORDS_SCHEMA

T = "2024-01-01T{:02d}:00:00+0000"
RUN_TIME = datetime(2024, 1, 2, 0, 0, 0)
FILES_SCHEMA = "file_path string, batch_id string, file_name string, size_bytes bigint, modified_at timestamp"
LOG_SCHEMA = "batch_id string, processed_timestamp timestamp, status string, run_id bigint"


def record(batch, key, hour, seq, status, text=None):
    version = text if text is not None else T.format(hour)
    return (batch, "part-0.parquet", key, version, seq, status, "CARRIER", "AAA-01", "BBB-02", 1.5, False,
            [("SKU-1", 1)], None)


def snapshot_row(key, hour, status):
    return (key, datetime(2024, 1, 1, hour), 0, status, "CARRIER", "AAA-01", "BBB-02", 1.0, True, None, "n")


# A made-up scenario: snapshot keys A-D at 10:00, one folder b1 with every case.
RECORDS = [
    record("b1", "A", 11, 1, "packed"),   # loses to seq 2 inside the folder
    record("b1", "A", 12, 2, None),       # UPDATE: the null replaces 'old'
    record("b1", "B", 10, 3, "equal"),    # SKIP: not later
    record("b1", "C", 9, 4, "stale"),     # SKIP: older
    record("b1", "E", 8, 5, "first"),     # loses the version tie on seq
    record("b1", "E", 8, 6, "second"),    # INSERT
    record("b1", None, 13, 7, "nokey"),   # quarantined: null key
    record("b1", "F", 0, 8, "bad", text="2024-01-01T10:00:00Z"),  # quarantined: bad version
    record("b1", "G", 0, 9, "none", text=""),                     # quarantined: bad version
]
SNAPSHOT = [snapshot_row(k, 10, "old") for k in "ABCD"]


@pytest.fixture()
def setup(spark, scratch):
    records = spark.createDataFrame(RECORDS, RECORDS_SCHEMA)
    files = spark.createDataFrame(
        [("landing/b1/part-0.parquet", "b1", "part-0.parquet", 10, RUN_TIME),
         ("landing/b0/part-0.parquet", "b0", "part-0.parquet", 10, RUN_TIME)], FILES_SCHEMA)
    log = spark.createDataFrame([("b0", datetime(2024, 1, 1), "SUCCESS", 1)], LOG_SCHEMA)
    spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/snapshot0")
    log.write.parquet(f"{scratch}/log0")
    landing = TableLandingArea(records, files)

    def new_store(name="store"):
        return IngestionStore(spark, f"{scratch}/{name}", initial_snapshot=f"{scratch}/snapshot0",
                              initial_log=f"{scratch}/log0")

    return landing, new_store


def snapshot_dict(store):
    return {r.shipment_id: r.status for r in store.read_snapshot().collect()}


def test_every_branch(spark, setup):
    landing, new_store = setup
    store = new_store()
    result = ingestion.run_ingestion(landing, store, run_time=RUN_TIME)
    assert result.status == "SUCCESS"
    assert (result.run_id, result.batch_ids) == (2, ["b1"])
    assert (result.records_added, result.records_updated) == (1, 1)
    assert snapshot_dict(store) == {"A": None, "B": "old", "C": "old", "D": "old", "E": "second"}
    audit = sorted((r.shipment_id, r.operation_type, r.batch_id, r.run_id) for r in store.read_audit().collect())
    assert audit == [("A", "UPDATE", "b1", 2), ("E", "INSERT", "b1", 2)]
    summary = [tuple(r) for r in store.read_summary().collect()]
    assert summary == [(2, 1, 1, 1, RUN_TIME)]
    log = sorted((r.batch_id, r.status, r.run_id) for r in store.read_log().collect())
    assert log == [("b0", "SUCCESS", 1), ("b1", "SUCCESS", 2)]
    reasons = sorted((r.seq, r.shipment_id, r.reason) for r in store.read_quarantine(2).collect())
    assert reasons == [(7, None, "NULL_KEY"), (8, "F", "BAD_VERSION"), (9, "G", "BAD_VERSION")]


def tables(store):
    snap = sorted((tuple(r) for r in store.read_snapshot().collect()), key=repr)
    audit = sorted(tuple(r) for r in store.read_audit().collect())
    summary = sorted(tuple(r) for r in store.read_summary().collect())
    success = sorted(tuple(r) for r in store.read_log().where("status = 'SUCCESS'").collect())
    return snap, audit, summary, success


def test_rerun_changes_nothing(spark, setup):
    landing, new_store = setup
    store = new_store()
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME)
    before = tables(store)
    again = ingestion.run_ingestion(landing, store, run_time=RUN_TIME)
    assert again.status == ingestion.NOTHING_PENDING
    assert tables(store) == before


@pytest.mark.parametrize("step", ingestion.STEPS)
def test_stop_then_retry_gives_the_same_tables(spark, setup, step):
    landing, new_store = setup
    uninterrupted = new_store("uninterrupted")
    ingestion.run_ingestion(landing, uninterrupted, run_time=RUN_TIME)

    store = new_store("stopped")

    def stop(at):
        if at == step:
            raise ingestion.RunInterrupted(at)

    with pytest.raises(ingestion.RunInterrupted):
        ingestion.run_ingestion(landing, store, run_time=RUN_TIME, hook=stop)
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME)
    assert tables(store) == tables(uninterrupted)


@pytest.mark.parametrize("step", ["quarantined", "staged", "snapshot_written", "audit_written"])
def test_error_logs_failed_and_retry_succeeds(spark, setup, step):
    landing, new_store = setup
    uninterrupted = new_store("uninterrupted")
    ingestion.run_ingestion(landing, uninterrupted, run_time=RUN_TIME)

    store = new_store("failing")

    def fail(at):
        if at == step:
            raise RuntimeError("injected failure")

    result = ingestion.run_ingestion(landing, store, run_time=RUN_TIME, hook=fail)
    assert result.status == "FAILED"
    failed = [(r.batch_id, r.status) for r in store.read_log().where("status = 'FAILED'").collect()]
    assert failed == [("b1", "FAILED")]
    if step in ("quarantined",):
        # nothing staged: the old snapshot is current and the folder is still pending
        assert snapshot_dict(store) == {k: "old" for k in "ABCD"}
    retry = ingestion.run_ingestion(landing, store, run_time=RUN_TIME)
    assert retry.status == "SUCCESS"
    assert tables(store)[0] == tables(uninterrupted)[0]
    assert sorted(r[:2] for r in tables(store)[1]) == sorted(r[:2] for r in tables(uninterrupted)[1])


def test_empty_folders_fail_the_run(spark, setup, scratch):
    landing, new_store = setup
    empty = TableLandingArea(landing.records_table.limit(0), landing.files_table)
    store = new_store()
    result = ingestion.run_ingestion(empty, store, run_time=RUN_TIME)
    assert result.status == "FAILED"
    assert snapshot_dict(store) == {k: "old" for k in "ABCD"}


def test_pending_and_status(spark):
    files = spark.createDataFrame([(f"landing/b{i}/x.parquet", f"b{i}", "x.parquet", 1, RUN_TIME) for i in range(4)], FILES_SCHEMA)
    log = spark.createDataFrame([
        ("b0", datetime(2024, 1, 1, 1), "SUCCESS", 1),
        ("b1", datetime(2024, 1, 1, 2), "FAILED", 2),
        ("b2", datetime(2024, 1, 1, 3), "FAILED", 3),
        ("b2", datetime(2024, 1, 1, 4), "SUCCESS", 4),
        ("b2", datetime(2024, 1, 1, 4), "SUCCESS", 4),
        ("gone", datetime(2024, 1, 1, 5), "SUCCESS", 5),
    ], LOG_SCHEMA)
    pending = sorted(tuple(r) for r in ledger.pending_batches(files, log).collect())
    assert pending == [("b1", True), ("b3", False)]
    empty_log = spark.createDataFrame([], LOG_SCHEMA)
    assert sorted(r.batch_id for r in ledger.pending_batches(files, empty_log).collect()) == ["b0", "b1", "b2", "b3"]
    status = {r.batch_id: (r.succeeded, r.attempts, r.failures, r.last_status) for r in ledger.batch_status(log).collect()}
    assert status["b2"] == (True, 2, 1, "SUCCESS")
    assert status["b1"] == (False, 1, 1, "FAILED")
    states = {r.batch_id: r.state for r in ledger.reconcile(files, log).collect()}
    assert states == {"b0": "DONE", "b1": "RETRY", "b2": "DONE", "b3": "NEW", "gone": "GONE"}


def test_validate_fields_strict_and_missing_column(spark):
    records = spark.createDataFrame(RECORDS, RECORDS_SCHEMA)
    reasons = sorted((r.seq, r.reason) for r in rec.validate_fields(records).collect())
    assert reasons == [(7, "NULL_KEY"), (8, "BAD_VERSION"), (9, "BAD_VERSION")]
    with pytest.raises(ValueError):
        rec.validate_fields(records, strict=True)
    with pytest.raises(ValueError):
        rec.validate_fields(records.drop("shipment_id"))
    null_version = spark.createDataFrame([record("b", "K", 0, 1, "x", text=None)], RECORDS_SCHEMA)
    null_version = null_version.withColumn("shipment_last_modified_datetime", F.lit(None).cast("string"))
    assert [r.reason for r in rec.validate_fields(null_version).collect()] == ["NULL_VERSION"]


def test_upsert_does_not_compare_versions(spark):
    snapshot = spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA)
    stale = spark.createDataFrame([snapshot_row("C", 9, "stale")], SNAPSHOT_SCHEMA)
    out = {r.shipment_id: r.status for r in chg.upsert(snapshot, stale).collect()}
    assert out == {"A": "old", "B": "old", "C": "stale", "D": "old"}
    out = {r.shipment_id: r.status for r in chg.upsert(snapshot, stale).collect()}
    assert out["C"] == "stale"


def test_sequential_replay_keeps_earlier_folder_on_equal_versions(spark, scratch):
    records = spark.createDataFrame([
        record("b1", "A", 12, 1, "first"),
        record("b2", "A", 12, 9, "second"),   # equal version later: ignored
        record("b2", "B", 11, 2, "b-new"),
        record("b3", "B", 10, 3, "b-stale"),  # older than b2: ignored
        record("b3", "Z", 10, 4, "z-new"),
    ], RECORDS_SCHEMA)
    files = spark.createDataFrame([(f"landing/{b}/p", b, "p.parquet", 1, RUN_TIME) for b in ("b1", "b2", "b3")], FILES_SCHEMA)
    spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    store = IngestionStore(spark, f"{scratch}/store", initial_snapshot=f"{scratch}/s0")
    result = ingestion.replay_sequentially(TableLandingArea(records, files), store, run_time=RUN_TIME)
    assert result.status == "SUCCESS"
    assert snapshot_dict(store) == {"A": "first", "B": "b-new", "C": "old", "D": "old", "Z": "z-new"}
    summary = sorted((r.run_id, r.records_added, r.records_updated) for r in store.read_summary().collect())
    assert summary == [(1, 0, 1), (2, 0, 1), (3, 1, 0)]
    log = sorted((r.batch_id, r.run_id) for r in store.read_log().collect())
    assert log == [("b1", 1), ("b2", 2), ("b3", 3)]


def test_log_append_is_idempotent_per_run_and_keeps_earlier_entries(spark, scratch):
    store = IngestionStore(spark, f"{scratch}/store")

    def entries(ids, run_id, status="SUCCESS"):
        frame = spark.createDataFrame([(b,) for b in ids], "batch_id string")
        return ledger.log_entries(frame, status, run_id, RUN_TIME)

    store.append_log(entries(["a", "b", "b"], 7))
    store.append_log(entries(["a", "b"], 7))
    store.append_log(entries(["a", "c"], 7))
    store.append_log(entries(["a"], 8, "FAILED"))
    got = sorted((r.batch_id, r.run_id, r.status) for r in store.read_log().collect())
    assert got == [("a", 7, "SUCCESS"), ("a", 8, "FAILED"), ("b", 7, "SUCCESS"), ("c", 7, "SUCCESS")]


def test_without_ties_the_snapshot_does_not_depend_on_how_folders_are_grouped(spark, scratch):
    rows = []
    # made-up landing rows: three folders, distinct versions per key
    for i, b in enumerate(["b1", "b2", "b3"]):
        for k in "ABCDEF":
            hour = (i * 7 + ord(k)) % 20
            rows.append(record(b, k, hour, i * 100 + ord(k), f"{b}-{k}"))
    records = spark.createDataFrame(rows, RECORDS_SCHEMA)
    files = spark.createDataFrame([(f"landing/{b}/p", b, "p.parquet", 1, RUN_TIME) for b in ("b1", "b2", "b3")], FILES_SCHEMA)
    spark.createDataFrame(SNAPSHOT, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    landing = TableLandingArea(records, files)

    def store(name):
        return IngestionStore(spark, f"{scratch}/{name}", initial_snapshot=f"{scratch}/s0")

    together = store("together")
    ingestion.run_ingestion(landing, together, run_time=RUN_TIME)
    forward = store("forward")
    for b in ("b1", "b2", "b3"):
        ingestion.run_ingestion(landing, forward, run_time=RUN_TIME, batch_ids=[b])
    backward = store("backward")
    for b in ("b3", "b1", "b2"):
        ingestion.run_ingestion(landing, backward, run_time=RUN_TIME, batch_ids=[b])
    sequential = store("sequential")
    ingestion.replay_sequentially(landing, sequential, run_time=RUN_TIME)
    expect = tables(together)[0]
    assert tables(forward)[0] == expect
    assert tables(backward)[0] == expect
    assert tables(sequential)[0] == expect


def test_real_landing_folders_give_the_same_run_as_tables(spark, scratch, tiny_dir):
    from sluice.sources.landing import ParquetLandingArea
    from sluice.sources.tables import read_table

    records = read_table(spark, tiny_dir, "shipment_records")
    files = read_table(spark, tiny_dir, "landing_files")
    ids = sorted(r.batch_id for r in records.select("batch_id").distinct().collect())
    for b in ids:
        records.where(F.col("batch_id") == b).drop("batch_id", "file_name").coalesce(1).write.parquet(
            f"{scratch}/landing/{b}"
        )

    def new_store(name):
        return IngestionStore(spark, f"{scratch}/{name}", initial_snapshot=f"{tiny_dir}/shipment_snapshot.parquet",
                              initial_log=f"{tiny_dir}/processed_batches.parquet")

    from_tables = new_store("tables")
    a = ingestion.run_ingestion(TableLandingArea(records, files), from_tables, run_time=RUN_TIME)
    from_folders = new_store("folders")
    b = ingestion.run_ingestion(ParquetLandingArea(spark, f"{scratch}/landing"), from_folders, run_time=RUN_TIME)
    assert a.status == b.status == "SUCCESS"
    # folders without data files are not in the real listing, so they are not logged here
    assert set(b.batch_ids) <= set(a.batch_ids)
    assert (a.records_added, a.records_updated) == (b.records_added, b.records_updated)
    assert tables(from_tables)[0] == tables(from_folders)[0]
    assert tables(from_tables)[1] == tables(from_folders)[1]


def test_default_run_time_is_now(spark, setup):
    from datetime import timedelta

    landing, new_store = setup
    store = new_store()
    before = datetime.now()
    assert ingestion.run_ingestion(landing, store).status == "SUCCESS"
    logged = [r.logged_at for r in store.read_audit().collect()]
    assert logged and all(before - timedelta(minutes=1) <= t <= datetime.now() + timedelta(minutes=1) for t in logged)


def test_snapshot_diff(spark):
    old = spark.createDataFrame([
        snapshot_row("A", 10, "same"),
        snapshot_row("B", 10, None),
        ("C", datetime(2024, 1, 1, 10), 0, "x", "CARRIER", "AAA-01", "BBB-02", 1.0, True, [("S", 1)], "n"),
        snapshot_row("D", 10, "gone"),
    ], SNAPSHOT_SCHEMA)
    new = spark.createDataFrame([
        snapshot_row("A", 10, "same"),
        snapshot_row("B", 11, None),
        ("C", datetime(2024, 1, 1, 10), 0, "x", "CARRIER", "AAA-01", "BBB-02", 1.0, True, [("S", 2)], "n"),
        snapshot_row("E", 10, "new"),
    ], SNAPSHOT_SCHEMA)
    got = sorted((r.shipment_id, r.change, list(r.changed_columns)) for r in chg.snapshot_diff(old, new).collect())
    assert got == [
        ("B", "CHANGED", ["shipment_last_modified_datetime"]),
        ("C", "CHANGED", ["items"]),
        ("D", "REMOVED", []),
        ("E", "ADDED", []),
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_equal_a_plain_python_simulation(spark, scratch, seed):
    import random

    rnd = random.Random(seed)
    keys = [f"K{i}" for i in range(12)]
    folders = [f"b{i}" for i in range(4)]
    # made-up landing rows: few distinct versions so that ties are common
    rows = []
    for b in folders:
        for _ in range(rnd.randrange(5, 15)):
            k = rnd.choice(keys)
            hour = rnd.randrange(8, 12)
            seq = rnd.randrange(1, 6)
            rows.append(record(b, k, hour, seq, f"{b}-{k}-{hour}-{seq}"))
    snap = [snapshot_row(k, rnd.randrange(8, 12), f"old-{k}") for k in keys if rnd.random() < 0.5]
    records = spark.createDataFrame(rows, RECORDS_SCHEMA)
    files = spark.createDataFrame([(f"landing/{b}/p", b, "p.parquet", 1, RUN_TIME) for b in folders], FILES_SCHEMA)
    spark.createDataFrame(snap, SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/s0")
    landing = TableLandingArea(records, files)

    def version(r):
        return int(r[3][11:13])

    start = {s[0]: (s[1].hour, s[3]) for s in snap}
    # one combined run: per key the latest version, then highest seq, then greatest folder
    combined = dict(start)
    best = {}
    for r in rows:
        rank = (version(r), r[4], r[0])
        if r[2] not in best or rank > best[r[2]][0]:
            best[r[2]] = (rank, r[5])
    for k, ((v, _, _), status) in best.items():
        if k not in combined or v > combined[k][0]:
            combined[k] = (v, status)
    # one folder at a time: the folder winner replaces only when strictly later
    sequential = dict(start)
    for b in folders:
        winners = {}
        for r in rows:
            if r[0] == b and (r[2] not in winners or (version(r), r[4]) > winners[r[2]][0]):
                winners[r[2]] = ((version(r), r[4]), r[5])
        for k, ((v, _), status) in winners.items():
            if k not in sequential or v > sequential[k][0]:
                sequential[k] = (v, status)

    def got(store):
        return {r.shipment_id: (r.shipment_last_modified_datetime.hour, r.status) for r in store.read_snapshot().collect()}

    one = IngestionStore(spark, f"{scratch}/one", initial_snapshot=f"{scratch}/s0")
    ingestion.run_ingestion(landing, one, run_time=RUN_TIME)
    assert got(one) == combined
    each = IngestionStore(spark, f"{scratch}/each", initial_snapshot=f"{scratch}/s0")
    ingestion.replay_sequentially(landing, each, run_time=RUN_TIME)
    assert got(each) == sequential


def landing_of(spark, rows):
    folders = sorted({r[0] for r in rows})
    files = [(f"landing/{b}/part-0.parquet", b, "part-0.parquet", 1, RUN_TIME) for b in folders]
    return TableLandingArea(spark.createDataFrame(rows, RECORDS_SCHEMA), spark.createDataFrame(files, FILES_SCHEMA))


def stop_when_staged(step):
    if step == "staged":
        raise ingestion.RunInterrupted(step)


def test_named_folders_are_loaded_after_an_interrupted_run(spark, scratch):
    landing = landing_of(spark, [record("b1", "A", 9, 1, "one"), record("b2", "B", 9, 2, "two"),
                                 record("b3", "C", 9, 3, "three")])
    store = IngestionStore(spark, f"{scratch}/store")
    with pytest.raises(ingestion.RunInterrupted):
        ingestion.run_ingestion(landing, store, run_time=RUN_TIME, batch_ids=["b1"], hook=stop_when_staged)
    result = ingestion.run_ingestion(landing, store, run_time=RUN_TIME, batch_ids=["b2"])
    assert (result.status, result.batch_ids) == ("SUCCESS", ["b2"])
    assert snapshot_dict(store) == {"A": "one", "B": "two"}


def test_used_and_lower_run_ids_are_rejected(spark, scratch):
    landing = landing_of(spark, [record("b1", "A", 9, 1, "one"), record("b2", "A", 10, 2, "two")])
    store = IngestionStore(spark, f"{scratch}/store")
    ingestion.run_ingestion(landing, store, run_id=5, run_time=RUN_TIME, batch_ids=["b1"])
    before = tables(store)
    for run_id in (5, 4):
        with pytest.raises(ValueError, match="run id"):
            ingestion.run_ingestion(landing, store, run_id=run_id, run_time=RUN_TIME)
    assert tables(store) == before
    ingestion.run_ingestion(landing, store, run_id=9, run_time=RUN_TIME)
    assert snapshot_dict(store) == {"A": "two"}
    assert sorted(r.run_id for r in store.read_audit().collect()) == [5, 9]


def test_retry_after_an_error_quarantines_each_row_once(spark, setup):
    landing, new_store = setup
    store = new_store()

    def fail(step):
        if step == "quarantined":
            raise RuntimeError("injected failure")

    failed = ingestion.run_ingestion(landing, store, run_time=RUN_TIME, hook=fail)
    with pytest.raises(RuntimeError, match="injected failure"):
        failed.or_raise()
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME).or_raise()
    assert sorted(r.seq for r in store.read_quarantine().collect()) == [7, 8, 9]


def test_a_failed_replay_raises(spark, tiny_dir, monkeypatch):
    from sluice.plans import shipments

    def broken(*args, **kwargs):
        raise OSError("injected failure")

    monkeypatch.setattr(IngestionStore, "stage_checked", broken)
    for job in (shipments.sequential_batch_replay, shipments.ingestion_history, shipments.retry_failed_batches):
        with pytest.raises(RuntimeError, match="injected failure"):
            job(spark, tiny_dir)


def test_a_second_stream_on_one_store_is_applied(spark, scratch):
    from sluice.streaming.snapshot import ingest_stream

    store = IngestionStore(spark, f"{scratch}/store")
    for name, row in (("first", record("b1", "A", 9, 1, "one")), ("second", record("b2", "B", 9, 2, "two"))):
        spark.createDataFrame([row], RECORDS_SCHEMA).write.parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(RECORDS_SCHEMA).parquet(f"{scratch}/{name}")
        ingest_stream(stream, store, f"{scratch}/checkpoint-{name}")
    assert snapshot_dict(store) == {"A": "one", "B": "two"}


def test_landing_folders_without_a_column_or_without_data(spark, scratch):
    from sluice.sources.files import write_marker
    from sluice.sources.landing import ParquetLandingArea

    base = f"{scratch}/landing"
    rows = spark.createDataFrame([record("b1", "A", 9, 1, "one")], RECORDS_SCHEMA)
    rows.drop("batch_id", "file_name", "notes").write.parquet(f"{base}/b1")
    write_marker(spark, f"{base}/b2")
    landing = ParquetLandingArea(spark, base)
    log = spark.createDataFrame([], LOG_SCHEMA)
    assert ingestion.select_batches(landing, log) == ["b1", "b2"]
    assert landing.records(["b2"]).count() == 0
    store = IngestionStore(spark, f"{scratch}/store")
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME).or_raise()
    assert [(r.shipment_id, r.notes) for r in store.read_snapshot().collect()] == [("A", None)]


def test_run_parameters_and_given_changes(spark, tiny_dir):
    from sluice.plans import shipments

    summary = shipments.change_summary(spark, tiny_dir, run_id=900, run_time=RUN_TIME).collect()
    assert [(r.run_id, r.batch_processed_timestamp) for r in summary] == [(900, RUN_TIME)]
    audit = shipments.audit_trail(spark, tiny_dir, run_id=901, run_time=RUN_TIME)
    assert [tuple(r) for r in audit.select("run_id", "logged_at").distinct().collect()] == [(901, RUN_TIME)]
    changes = spark.createDataFrame([snapshot_row("made-up key", 9, "new")], SNAPSHOT_SCHEMA)
    after = shipments.snapshot_upsert(spark, tiny_dir, changes=changes)
    before = spark.read.parquet(f"{tiny_dir}/shipment_snapshot.parquet")
    assert after.count() == before.count() + 1
