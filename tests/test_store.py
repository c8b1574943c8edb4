"""The snapshot store on hand-made rows: buckets, columns that come and go,
recovery, withdrawal and expiry, streams that stop, and other feeds."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators import ledger
from sluice.operators.records import Feed
from sluice.operators.sequence import next_in_group
from sluice.plans import ingestion, shipments
from sluice.plans.store import SNAPSHOT_SCHEMA, IngestionStore
from sluice.sources import files as fsutil
from sluice.sources.landing import FeedLandingArea
from sluice.streaming.snapshot import ingest_stream
from sluice.streaming.sources import RECORDS_SCHEMA
from test_ingestion import FILES_SCHEMA, LOG_SCHEMA, RUN_TIME, landing_of, record, snapshot_dict, snapshot_row


def loaded(spark, root, rows, **options):
    """A store after one run over made-up rows, and the landing area."""
    store, landing = IngestionStore(spark, root, **options), landing_of(spark, rows)
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME, batch_ids=["b1"]).or_raise()
    return store, landing


def write_tables(spark, folder, rows, batch_ids, snapshot):
    """Made-up tables: landing rows, the listing of their folders, an empty log and a snapshot."""
    files = [(f"landing/{b}/part-0.parquet", b, "part-0.parquet", 10, RUN_TIME) for b in batch_ids]
    spark.createDataFrame(rows, RECORDS_SCHEMA).write.parquet(f"{folder}/shipment_records.parquet")
    spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{folder}/processed_batches.parquet")
    spark.createDataFrame(snapshot, SNAPSHOT_SCHEMA).write.parquet(f"{folder}/shipment_snapshot.parquet")
    return folder


def test_named_folders_without_rows_leave_the_snapshot(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", [record("b3", "A", 12, 1, "new")], ["b1", "b2", "b3"], [snapshot_row("A", 10, "old")])
    after = shipments.explicit_batch_ingestion(spark, tables, store_root=f"{scratch}/store")
    assert [(r.shipment_id, r.status) for r in after.collect()] == [("A", "old")]
    log = shipments.store_for(spark, tables, f"{scratch}/store").read_log().collect()
    assert sorted((r.batch_id, r.status) for r in log) == [("b1", "FAILED"), ("b2", "FAILED")]
    after = shipments.explicit_batch_ingestion(spark, tables, ["b2", "b3"], f"{scratch}/store")
    assert [(r.shipment_id, r.status) for r in after.collect()] == [("A", "new")]


def test_a_changed_row_rewrites_one_bucket_and_rows_are_read_once(spark, scratch):
    rows = [record("b1", f"K{i}", 9, i, "old") for i in range(40)] + [record("b2", "K7", 10, 99, "new")]
    store, landing = loaded(spark, f"{scratch}/store", rows, buckets=8)
    first = store.snapshot_path(store.current_version())
    assert len([n for n in fsutil.list_subdirs(spark, first) if n.startswith("bucket=")]) == 8
    reads = spark.sparkContext.accumulator(0)

    def counted(key):
        reads.add(1)
        return key

    read = landing.records
    seen = F.udf(counted).asNondeterministic()("shipment_id")
    landing.records = lambda batch_ids: read(batch_ids).withColumn("shipment_id", seen)
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME).or_raise()
    assert reads.value == 1
    second = store.snapshot_path(store.current_version())
    assert len([n for n in fsutil.list_subdirs(spark, second) if n.startswith("bucket=")]) == 1
    assert snapshot_dict(store) == {f"K{i}": "new" if i == 7 else "old" for i in range(40)}


def test_old_versions_expire_and_shared_buckets_stay(spark, scratch):
    rows = [record("b1", f"K{i}", 9, i, "old") for i in range(20)]
    rows += [record("b2", "K1", 10, 99, "newer"), record("b3", "K1", 11, 99, "newest")]
    store, landing = loaded(spark, f"{scratch}/store", rows, buckets=4)
    for batch in ("b2", "b3"):
        ingestion.run_ingestion(landing, store, run_time=RUN_TIME, batch_ids=[batch]).or_raise()
    log, before = store.read_log().count(), snapshot_dict(store)
    with pytest.raises(ValueError):
        store.expire_versions(0)
    assert IngestionStore(spark, f"{scratch}/store").versions() == [3, 2, 1]
    assert store.expire_versions(1) == []
    assert store.versions() == [3]
    assert snapshot_dict(store) == before
    assert len(fsutil.list_subdirs(spark, store.snapshot_path(1))) == 3  # the current version shares these
    assert fsutil.list_subdirs(spark, store.snapshot_path(2)) == []
    assert (store.read_log().count(), store.read_audit().count()) == (log, 22)


def test_folders_of_other_runs_are_named_not_deleted(spark, scratch):
    store, landing = loaded(spark, f"{scratch}/store", [record("b1", "A", 9, 1, "old"), record("b2", "A", 10, 2, "new")])
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME).or_raise()
    left = IngestionStore(spark, f"{scratch}/store").expire_versions(1)
    assert [path.split("/snapshot/")[1] for path in left] == ["v=0000000001/bucket=0"]
    assert fsutil.exists(spark, left[0])
    assert store.versions() == [2]


def test_a_folder_in_two_micro_batches_keeps_its_highest_seq(spark, scratch):
    folder = f"{scratch}/stream"
    store = IngestionStore(spark, f"{scratch}/store")
    for seq in (1, 9, 5):  # equal versions of one folder, in three parts; another folder with that version loses
        spark.createDataFrame([record("b1", "A", 9, seq, f"seq {seq}")], RECORDS_SCHEMA).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(RECORDS_SCHEMA).parquet(folder)
        ingest_stream(stream, store, f"{scratch}/checkpoint", RUN_TIME)
    assert snapshot_dict(store) == {"A": "seq 9"}
    spark.createDataFrame([record("b2", "A", 9, 50, "other")], RECORDS_SCHEMA).write.mode("append").parquet(folder)
    ingest_stream(spark.readStream.schema(RECORDS_SCHEMA).parquet(folder), store, f"{scratch}/checkpoint", RUN_TIME)
    assert snapshot_dict(store) == {"A": "seq 9"}


@pytest.mark.parametrize("step", ["stage_checked", "stage", "write_snapshot", "write_audit", "append_log"])
def test_a_stream_resumes_after_a_stop_in_its_first_micro_batch(spark, scratch, monkeypatch, step):
    rows = [record("b1", "A", 9, 1, "one"), record("b1", None, 9, 2, "no key")]
    spark.createDataFrame(rows, RECORDS_SCHEMA).write.parquet(f"{scratch}/stream")
    store = IngestionStore(spark, f"{scratch}/store")

    def drain():
        ingest_stream(spark.readStream.schema(RECORDS_SCHEMA).parquet(f"{scratch}/stream"), store, f"{scratch}/checkpoint", RUN_TIME)

    done = getattr(IngestionStore, step)

    def stopped(*args, **kwargs):
        if step == "stage_checked":  # the rows are staged, then the process stops
            done(*args, **kwargs)
        raise OSError("injected stop")

    with monkeypatch.context() as patch:
        patch.setattr(IngestionStore, step, stopped)
        with pytest.raises(Exception, match="injected stop"):
            drain()
    drain()
    assert snapshot_dict(store) == {"A": "one"}
    assert store.read_audit().count() == 1
    assert store.read_quarantine().count() == 1


def test_payload_columns_come_and_go(spark, scratch):
    store, landing = loaded(spark, f"{scratch}/store", [record("b1", "A", 9, 1, "a"), record("b1", "B", 9, 2, "b"),
                                                        record("b2", "A", 10, 3, "c"), record("b2", None, 10, 4, "d")])
    landing.records_table = landing.records_table.drop("carrier").withColumn("dock", F.col("seq") * 10)
    ingestion.run_ingestion(landing, store, run_time=RUN_TIME).or_raise()
    got = {r.shipment_id: (r.carrier, r.dock) for r in store.read_snapshot().collect()}
    assert got == {"A": (None, 30), "B": ("CARRIER", None)}
    assert [r.dock for r in store.read_quarantine().collect()] == [40]


def test_quarantined_rows_are_recovered_once(spark, scratch):
    rows = [record("b1", "A", 9, 1, "old"), record("b1", "A", 0, 2, "new", text="2024-01-01T10:00:00Z"),
            record("b1", "A", 0, 2, "new", text="2024-01-01T10:00:00Z"), record("b1", "B", 0, 3, "added", text="2024-01-01T10:00:00+01:00"),
            record("b1", "C", 0, 4, "lost", text="N/A"), record("b1", None, 9, 5, "no key")]
    store, _ = loaded(spark, f"{scratch}/store", rows)
    assert store.read_quarantine().count() == 5
    assert ingestion.reprocess_quarantine(store, run_time=RUN_TIME).or_raise().records_added == 1
    assert snapshot_dict(store) == {"A": "new", "B": "added"}
    assert sorted(r.seq for r in store.read_quarantine().collect()) == [4, 5]
    audit = sorted((r.shipment_id, r.operation_type, r.run_id) for r in store.read_audit().collect())
    assert audit == [("A", "INSERT", 1), ("A", "UPDATE", 2), ("B", "INSERT", 2)]
    assert ingestion.reprocess_quarantine(store, run_time=RUN_TIME).status == ingestion.NOTHING_PENDING


def test_a_folder_is_withdrawn(spark, scratch):
    rows = [record("b1", "A", 9, 1, "first"), record("b2", "A", 12, 2, "bad"), record("b2", "B", 9, 3, "only here"),
            record("b3", "A", 10, 4, "lost to bad"), record("b3", "C", 9, 5, "other")]
    store, landing = loaded(spark, f"{scratch}/store", rows)
    ingestion.replay_sequentially(landing, store, run_time=RUN_TIME).or_raise()
    assert snapshot_dict(store) == {"A": "bad", "B": "only here", "C": "other"}
    ingestion.withdraw_folder(store, "b2", RUN_TIME).or_raise()
    assert snapshot_dict(store) == {"A": "lost to bad", "C": "other"}
    audit = sorted((r.shipment_id, r.operation_type) for r in store.read_audit().where("run_id = 4").collect())
    assert audit == [("A", "UPDATE"), ("B", "DELETE")]
    assert ingestion.run_ingestion(landing, store, run_time=RUN_TIME).status == ingestion.NOTHING_PENDING
    with pytest.raises(ValueError, match="b2"):
        ingestion.withdraw_folder(store, "b2")
    assert store.read_log().where(F.col("status") == ledger.WITHDRAWN).count() == 1


def test_another_feed_by_the_names_of_its_columns(spark, scratch):
    columns = "sensor bigint, version timestamp, reading double"
    feed = Feed("sensor", "version", ("reading",), columns)
    at = datetime(2024, 1, 1, 9)
    rows = [(1, at, 1.0), (1, at, float("nan")), (1, at, None), (None, at, 2.0), (2, None, 3.0), (3, at, None), (3, at, None)]
    table = spark.createDataFrame(rows, columns)
    store = IngestionStore(spark, f"{scratch}/store", feed=feed)
    for name in ("first", "again"):
        ingestion.run_ingestion(FeedLandingArea(table, name), store, run_time=RUN_TIME).or_raise()
        assert sorted((r.sensor, str(r.reading)) for r in store.read_snapshot().collect()) == [(1, "nan"), (3, "None")]
    assert store.versions() == [1]
    assert store.read_audit().count() == 2
    assert sorted(r.reason for r in store.read_quarantine(1).collect()) == ["NULL_KEY", "NULL_VERSION"]
    with pytest.raises(ValueError, match="reading"):
        raise ingestion.run_ingestion(FeedLandingArea(table.drop("reading"), "third"), store).error


def test_next_in_group_across_partitions(spark):
    rows = [("hot", i) for i in range(50)] + [("a", 1), ("z", 1), ("z", 5)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = next_in_group(spark.createDataFrame(rows, "g string, n bigint"), "g", "n", "following")
        assert found.rdd.getNumPartitions() > 1
        got = {(r.g, r.n): r.following for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {("hot", i): i + 1 if i < 49 else None for i in range(50)} | {("a", 1): None, ("z", 1): 5, ("z", 5): None}
    assert got == want


def test_each_replayed_folder_leaves_a_version(spark, scratch):
    rows = [record("b1", "A", 11, 1, "b1"), record("b1", "C", 11, 2, "b1"), record("b2", "A", 9, 3, "too old"),
            record("b3", "A", 12, 4, "b3"), record("b3", "D", 9, 5, "b3"), record("b4", "A", 13, 6, "b4"), record("b5", None, 9, 7, "no key")]
    spark.createDataFrame([snapshot_row(k, 10, "old") for k in "AB"], SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/first")
    store = IngestionStore(spark, f"{scratch}/store", initial_snapshot=f"{scratch}/first", buckets=2)
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("replay", "replay")
    ingestion.replay_sequentially(landing_of(spark, rows), store, run_time=RUN_TIME, every_version=True).or_raise()
    assert len(jobs.getJobIdsForGroup("replay")) < 60  # however many folders there are
    assert store.versions() == [4, 3, 1, 0]  # b2 and b5 changed nothing

    def at(version):
        return {r.shipment_id: r.status for r in store.read_snapshot(version).collect()}

    want = {4: {"A": "b4", "B": "old", "C": "b1", "D": "b3"}, 3: {"A": "b3", "B": "old", "C": "b1", "D": "b3"},
            1: {"A": "b1", "B": "old", "C": "b1"}, 0: {"A": "old", "B": "old"}}
    assert {v: at(v) for v in store.versions()} == want
    assert store.read_snapshot(3).columns == store.read_snapshot().columns
    files = {n for n in fsutil.list_subdirs(spark, store.snapshot_path(4))}
    assert store.expire_versions(2) == []
    assert {v: at(v) for v in store.versions()} == {v: want[v] for v in (4, 3)}
    left = {n for n in fsutil.list_subdirs(spark, store.snapshot_path(4))}
    assert files - left == {"bucket=3", "bucket=5"}  # rows that b1 and b3 replaced; those that b4 replaced are in version 3
    ingestion.run_ingestion(landing_of(spark, [record("b6", "B", 12, 8, "b6")]), store, run_time=RUN_TIME).or_raise()
    assert at(None) == want[4] | {"B": "b6"}
    assert at(3) == want[3]


def test_snapshot_expiry_lists_the_newest_versions(spark, scratch):
    rows = [record("b1", "A", 11, 1, "b1"), record("b3", "B", 12, 2, "b3"), record("b4", "B", 9, 3, "too old")]
    tables = write_tables(spark, f"{scratch}/tables", rows, ["b1", "b2", "b3", "b4"], [snapshot_row("A", 10, "old")])
    for keep, want in ((2, [(0, "b3", 2), (1, "b1", 1)]), (9, [(0, "b3", 2), (1, "b1", 1), (2, None, 1)])):
        assert sorted(tuple(r) for r in shipments.snapshot_expiry(spark, tables, keep).collect()) == want


def test_a_run_has_one_audit_file_however_many_tasks_write(spark, scratch):
    rows = [record(f"b{f}", f"K{f}-{i}", 9, i, "new") for f in range(3) for i in range(20)]
    store, changes = IngestionStore(spark, f"{scratch}/store"), spark.createDataFrame(rows, RECORDS_SCHEMA)
    audit = changes.withColumns({"operation_type": F.lit("INSERT"), "run_id": F.substring("batch_id", 2, 1).cast("bigint"), "logged_at": F.lit(RUN_TIME)})
    store.write_audit(audit.repartition(6))
    files = [n for run in range(3) for n in fsutil.list_files(spark, f"{scratch}/store/audit/run_id={run}") if n.endswith(".parquet")]
    assert len(files) == 3
    assert store.read_audit().count() == 60


def test_several_tasks_write_a_large_snapshot(spark, scratch):
    store = IngestionStore(spark, f"{scratch}/store", feed=Feed("id", "version", (), "id bigint, version timestamp"))
    store.write_snapshot(spark.range(600_000).withColumn("version", F.lit(RUN_TIME)), 1, None, added=600_000)
    assert len(fsutil.list_subdirs(spark, store.snapshot_path(1))) == 3
    assert store.read_snapshot().count() == 600_000
