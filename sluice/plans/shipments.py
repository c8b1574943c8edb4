"""Shipment jobs over a folder of named tables (``<data_dir>/<table>.parquet``).

Tables: ``shipment_records`` (landing rows with ``batch_id``/``file_name``),
``landing_files`` (the landing listing), ``processed_batches`` (the batch log
of earlier runs) and ``shipment_snapshot`` (the current state).

Ingestion jobs keep their output tables in an :class:`IngestionStore` below
a fresh folder under ``spark.checkpoint.dir`` (or a given ``store_root``),
starting from the snapshot and log tables, which they never modify. When no
run time is given they use the write time of the newest landing file, so
that repeating a job over the same tables gives identical logs.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.versions import DEFAULT_FORMATS
from sluice.operators import analysis
from sluice.operators import changes as chg
from sluice.operators import history
from sluice.operators import ledger
from sluice.operators import records as rec
from sluice.operators.text import count_per_element as _count_per_element
from sluice.plans import ingestion
from sluice.plans.store import IngestionStore
from sluice.sources import files as fsutil
from sluice.sources.batch_log import read_batch_log
from sluice.sources.console import preview
from sluice.sources.landing import FeedLandingArea, TableLandingArea
from sluice.sources.tables import read_table, table_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_records")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per landing file: small enough that spreading it gains nothing.
    return read_table(spark, data_dir, "landing_files")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batch_log(spark, table_path(data_dir, "processed_batches"))


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_snapshot")


def landing_of(spark: SparkSession, data_dir: str) -> TableLandingArea:
    return TableLandingArea(_records(spark, data_dir), _files(spark, data_dir))


def store_for(spark: SparkSession, data_dir: str, store_root: str | None = None) -> IngestionStore:
    """A store that starts from the snapshot and batch log tables of ``data_dir``."""
    return IngestionStore(
        spark,
        store_root or fsutil.fresh_dir(spark, "ingestion"),
        initial_snapshot=table_path(data_dir, "shipment_snapshot"),
        initial_log=table_path(data_dir, "processed_batches"),
    )


def landing_run_time(spark: SparkSession, data_dir: str) -> datetime:
    """Write time of the newest landing file: a repeatable run time."""
    return _files(spark, data_dir).agg(F.max("modified_at")).first()[0]


def _ingest(spark, data_dir, store_root=None, run_time=None, tolerated=(), **kwargs) -> tuple[IngestionStore, ingestion.RunResult]:
    store = store_for(spark, data_dir, store_root)
    result = ingestion.run_ingestion(
        landing_of(spark, data_dir),
        store,
        run_time=run_time or landing_run_time(spark, data_dir),
        **kwargs,
    )
    return store, result.or_raise(tolerated)


# ---- end-to-end ingestion ------------------------------------------------------

def snapshot_ingestion(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       run_id: int | None = None, run_time: datetime | None = None) -> DataFrame:
    """Load every pending folder into the snapshot; returns the new snapshot."""
    store, _ = _ingest(spark, data_dir, store_root, run_time, run_id=run_id)
    return store.read_snapshot()


def explicit_batch_ingestion(spark: SparkSession, data_dir: str, batch_ids: Iterable[str] | None = None,
                             store_root: str | None = None) -> DataFrame:
    """Ingest only the named folders (default: the two smallest pending ones). When
    none of them holds a row, they get a FAILED entry and the snapshot stays unchanged."""
    if batch_ids is None:
        batch_ids = ingestion.select_batches(landing_of(spark, data_dir), _log(spark, data_dir))[:2]
    store, _ = _ingest(spark, data_dir, store_root, batch_ids=list(batch_ids), tolerated=(ingestion.NoRows,))
    return store.read_snapshot()


def retry_failed_batches(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rerun only folders whose every earlier attempt failed. When they still hold
    no rows, they get a new FAILED entry and the snapshot stays unchanged; any
    other error is raised."""
    store, _ = _ingest(spark, data_dir, store_root, mode="failed", tolerated=(ingestion.NoRows,))
    return store.read_snapshot()


def sequential_batch_replay(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply pending folders one at a time in batch_id order; the final snapshot."""
    store = store_for(spark, data_dir, store_root)
    ingestion.replay_sequentially(
        landing_of(spark, data_dir), store, run_time=landing_run_time(spark, data_dir)
    ).or_raise()
    return store.read_snapshot()


def ingestion_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Replay the pending folders one run per folder, then report every run:
    status, folders, quarantined rows, inserts, updates, snapshot version
    written and run time."""
    store = store_for(spark, data_dir, store_root)
    ingestion.replay_sequentially(landing_of(spark, data_dir), store,
                                  run_time=landing_run_time(spark, data_dir)).or_raise()
    return store.history()


def snapshot_diff(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Run an ingestion over the pending folders, then list the keys whose
    row differs between the snapshot table and the new snapshot."""
    store, _ = _ingest(spark, data_dir, store_root)
    return chg.snapshot_diff(_snapshot(spark, data_dir), store.read_snapshot())


def quarantine_reprocessing(spark: SparkSession, data_dir: str, store_root: str | None = None, formats=DEFAULT_FORMATS) -> DataFrame:
    """Load the pending folders, then recover quarantined records whose version is
    readable in another known notation; returns the snapshot after both."""
    store, _ = _ingest(spark, data_dir, store_root)
    ingestion.reprocess_quarantine(store, formats, landing_run_time(spark, data_dir)).or_raise()
    return store.read_snapshot()


def folder_withdrawal(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                      store_root: str | None = None) -> DataFrame:
    """Apply the pending folders one at a time, then take one back out (default: the
    first that has rows); returns the snapshot without it."""
    store = store_for(spark, data_dir, store_root)
    run_time = landing_run_time(spark, data_dir)
    result = ingestion.replay_sequentially(landing_of(spark, data_dir), store, run_time=run_time).or_raise()
    if batch_id is None:
        batch_id = landing_of(spark, data_dir).records(result.batch_ids).agg(F.min("batch_id")).first()[0]
    ingestion.withdraw_folder(store, batch_id, run_time).or_raise()
    return store.read_snapshot()


def snapshot_expiry(spark: SparkSession, data_dir: str, keep: int = 2, store_root: str | None = None) -> DataFrame:
    """Load the pending folders in runs of their own that each leave a snapshot
    version, delete all but the newest ``keep`` versions and list the rest: ``age``
    (0 is the current one), the folder that led to the version and its number of
    shipments."""
    store = store_for(spark, data_dir, store_root)
    ingestion.replay_sequentially(landing_of(spark, data_dir), store, run_time=landing_run_time(spark, data_dir),
                                  every_version=True).or_raise()
    store.expire_versions(keep)
    runs = store.read_log().where(F.col("run_id").isin(store.versions())).collect()  # one row per kept version
    folder_of = {r.run_id: r.batch_id for r in runs}
    rows = [(age, folder_of.get(v), store.read_snapshot(v).count()) for age, v in enumerate(store.versions())]
    return spark.createDataFrame(rows, "age int, batch_id string, shipments bigint")


def keyed_feed_ingestion(
    spark: SparkSession, data_dir: str, table: str = "events", key: str = "user_id", version: str = "ts",
    ties: Iterable[str] = ("event_id", "event_type", "value", "props"), store_root: str | None = None,
) -> DataFrame:
    """Keep the latest row per key of any table, with the same protocol and logs as
    for shipments; returns the new snapshot. Every run takes in the whole table,
    so a run over the same rows changes nothing."""
    rows = read_table(spark, data_dir, table)
    rec.require_columns(rows, (key, version, *ties))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    columns = f"`{key}` {types[key]}, `{version}` timestamp, " + ", ".join(f"`{c}` {types[c]}" for c in ties)
    store = IngestionStore(spark, store_root or fsutil.fresh_dir(spark, table), feed=rec.Feed(key, version, tuple(ties), columns))
    run_id = store.next_run_id()
    ingestion.run_ingestion(FeedLandingArea(rows, f"{table}-{run_id}"), store, run_id=run_id).or_raise()
    return store.read_snapshot()


def shipment_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every version of every shipment with the period in which it was current."""
    out = output_path or fsutil.fresh_dir(spark, "shipment_history")
    periods = history.version_history(_records(spark, data_dir))
    periods.write.mode("overwrite").parquet(out)
    return spark.read.schema(periods.schema).parquet(out)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shipments stood in each status at the end of each day."""
    return history.status_at_day_ends(_records(spark, data_dir))


def ingestion_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a run over the pending folders would do per key; writes nothing."""
    return ingestion.dry_run(landing_of(spark, data_dir), _log(spark, data_dir), _snapshot(spark, data_dir))


def audit_trail(spark: SparkSession, data_dir: str, store_root: str | None = None,
                run_id: int | None = None, run_time: datetime | None = None) -> DataFrame:
    """Run an ingestion and return the audit rows it wrote."""
    store, result = _ingest(spark, data_dir, store_root, run_time, run_id=run_id)
    return store.read_audit().where(F.col("run_id") == F.lit(result.run_id))


def change_summary(spark: SparkSession, data_dir: str, store_root: str | None = None,
                   run_id: int | None = None, run_time: datetime | None = None) -> DataFrame:
    """Run an ingestion and return its change-summary row."""
    store, result = _ingest(spark, data_dir, store_root, run_time, run_id=run_id)
    return store.read_summary().where(F.col("run_id") == F.lit(result.run_id))


def batch_log_append(spark: SparkSession, data_dir: str, batch_ids: Iterable[str] | None = None,
                     status: str = ledger.SUCCESS, run_id: int | None = None,
                     run_time: datetime | None = None, store_root: str | None = None) -> DataFrame:
    """Append one entry per distinct given folder (default: the pending ones,
    as SUCCESS) and return the whole log after the append."""
    store = store_for(spark, data_dir, store_root)
    log = store.read_log()
    if batch_ids is None:
        ids = ledger.pending_batches(_files(spark, data_dir), log).select("batch_id")
    else:
        ids = spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
    run_id = run_id if run_id is not None else store.next_run_id()
    run_time = run_time or landing_run_time(spark, data_dir)
    store.append_log(ledger.log_entries(ids, status, run_id, run_time))
    return store.read_log()


# ---- steps of a run, each on its own -------------------------------------------

def pending_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """INSERT/UPDATE winners of the pending folders against the snapshot table."""
    landing = landing_of(spark, data_dir)
    ids = ingestion.select_batches(landing, _log(spark, data_dir))
    return ingestion.plan_changes(landing, ids, _snapshot(spark, data_dir))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_change_set(spark, data_dir)


def snapshot_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None,
                    changes: DataFrame | None = None) -> DataFrame:
    """Write a new snapshot version: ``changes`` (one row per key; default: the
    pending change set) upserted without comparing versions; returns the
    written version."""
    store = store_for(spark, data_dir, store_root)
    changes_path = store.root + "/changes"
    if changes is None:
        changes = pending_change_set(spark, data_dir)
    changes.write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    version = (store.current_version() or 0) + 1
    new = changes.select(rec.KEY).join(store.read_snapshot().select(rec.KEY), rec.KEY, "left_anti").count()
    store.write_snapshot(changes, version, store.current_version(), added=new)
    return store.read_snapshot()


def change_summary_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pending folder: valid and invalid rows, and the inserts and updates it won."""
    landing = landing_of(spark, data_dir)
    ids = ingestion.select_batches(landing, _log(spark, data_dir))
    checked = ingestion.checked_records(landing, ids)
    changes = chg.detect_changes(ingestion.winners_of(checked), _snapshot(spark, data_dir))
    id_frame = spark.createDataFrame([(b,) for b in ids], "batch_id string")
    return ledger.summary_per_batch(checked, changes, id_frame)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key: the valid record with the latest version, seq, batch_id."""
    valid = rec.valid_records(_records(spark, data_dir))
    keep = [rec.VERSION, "seq", "batch_id", *rec.PAYLOAD_COLUMNS]
    return rec.latest_per_key(valid, keep=keep)


def validate_fields(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return rec.validate_fields(_records(spark, data_dir), strict=strict)


def parse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.parse_versions(_records(spark, data_dir))


def parse_versions_multi_format(spark: SparkSession, data_dir: str, formats=None) -> DataFrame:
    return analysis.parse_versions_multi(_records(spark, data_dir), formats)


# ---- folders and the batch log ---------------------------------------------------

def batch_folder_scan(spark: SparkSession, data_dir: str, batch_ids: Iterable[str] | None = None) -> DataFrame:
    """Rows of the chosen folders (default: all pending), all columns, repeats kept."""
    landing = landing_of(spark, data_dir)
    if batch_ids is None:
        batch_ids = ingestion.select_batches(landing, _log(spark, data_dir))
    return landing.records(batch_ids)


def landing_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.landing_input_check(_files(spark, data_dir), _records(spark, data_dir))


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.batch_status(_log(spark, data_dir))


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.pending_batches(_files(spark, data_dir), _log(spark, data_dir))


def landing_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.reconcile(_files(spark, data_dir), _log(spark, data_dir))


# ---- reports ------------------------------------------------------------------------

def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.batch_profile(_records(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.quarantine_report(_records(spark, data_dir))


def updates_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.updates_per_shipment(_records(spark, data_dir))


def busiest_shipments(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return analysis.busiest_shipments(_records(spark, data_dir), n)


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.exact_duplicate_records(_records(spark, data_dir))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.redelivered_records(_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.late_records(_records(spark, data_dir))


def snapshot_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.snapshot_freshness(_records(spark, data_dir), _log(spark, data_dir), _snapshot(spark, data_dir))


def shipment_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.shipment_items_flat(_snapshot(spark, data_dir))


def items_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.items_per_sku(_snapshot(spark, data_dir))


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw status value occurs, exactly as stored."""
    return _count_per_element(_records(spark, data_dir), "status")


def versions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.versions_per_day(_records(spark, data_dir))


def landing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.landing_lag_quantiles(_records(spark, data_dir), _files(spark, data_dir))


def approx_distinct_shipments_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.approx_distinct_keys_per_batch(_records(spark, data_dir))


def console_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Print the ``n`` shipments with the smallest ids, values untruncated, and
    return those rows."""
    return preview(_snapshot(spark, data_dir), n, order_by=rec.KEY)
