"""Incremental snapshot ingestion: pending landing folders into the shipment snapshot.

One run:

1. finish a staged run that has no SUCCESS entry yet, then pick the folders to
   load - by default every pending folder (no SUCCESS entry in the batch log);
2. read only those folders, once: stage the invalid rows with their reason and
   the latest valid row of each key and folder. From the staged rows, keep the
   latest per key (latest version, then highest seq, then greatest batch_id),
   classify it against the snapshot and stage the INSERT/UPDATE set together
   with the folder list, base version and run time;
3. publish the staged invalid rows in the quarantine and write the changed
   buckets of the snapshot, unless they already committed or nothing changed;
4. overwrite the run's audit and change-summary partitions from the staged set;
5. append SUCCESS for the run's folders last. On an error, append FAILED
   instead and report the failure.

A sequential run applies several folders as separate runs (one run id per
folder, in ascending ``batch_id`` order) with the same protocol; see
:func:`stage_sequential`.

Only folder ids, counts and run metadata reach Spark's driver; every row of
data stays in DataFrames. A retry after a stop at any step resumes the
staged run with the same run ids and run time, so every table ends up as an
uninterrupted run would have left it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.versions import DEFAULT_FORMATS, VersionFormat, parse_version_multi
from sluice.operators import changes as chg
from sluice.operators import ledger
from sluice.operators import records as rec
from sluice.plans.store import IngestionStore, StagedRun
from sluice.sources.landing import LandingArea

Hook = Callable[[str], None]

SUMMARY_ROW = (
    "run_id bigint, records_added bigint, records_updated bigint, batches_processed bigint, "
    "batch_processed_timestamp timestamp"
)

# Step names passed to a hook, in order.
STEPS = ("discovered", "quarantined", "staged", "snapshot_written", "audit_written", "summary_written", "logged")

NOTHING_PENDING = "NOTHING_PENDING"


class RunInterrupted(Exception):
    """Raised by a hook to simulate a stop: nothing more is written, not even FAILED."""


class NoRows(ValueError):
    """The chosen landing folders hold no rows."""


@dataclass
class RunResult:
    status: str
    run_id: int | None = None
    batch_ids: list[str] = field(default_factory=list)
    records_added: int = 0
    records_updated: int = 0
    snapshot_version: int | None = None
    resumed: bool = False
    message: str = ""
    error: Exception | None = None

    def or_raise(self, tolerated: tuple[type[Exception], ...] = ()) -> RunResult:
        """This result, unless the run failed with an error that is not tolerated."""
        if self.error is not None and not isinstance(self.error, tolerated):
            raise RuntimeError(f"ingestion run {self.run_id} failed: {self.message}") from self.error
        return self


def utc_now() -> datetime:
    """The current time as an aware UTC datetime, so Spark stores the same
    instant whatever the time zone of the Python process."""
    return datetime.now(timezone.utc)


def _no_hook(step: str) -> None:
    return None


def select_batches(
    landing: LandingArea,
    log: DataFrame,
    mode: str = "pending",
    batch_ids: Iterable[str] | None = None,
) -> list[str]:
    """Folder ids a run should load, ascending.

    ``pending``: folders without a SUCCESS entry; ``failed``: pending folders
    with at least one FAILED entry. ``batch_ids`` restricts the choice to the
    named folders (repeats ignored, names that are not pending skipped).
    The list is bounded by the number of folders, not by rows.
    """
    pending = ledger.pending_batches(landing.files(), log)
    if mode == "failed":
        pending = pending.where("ever_failed")
    elif mode != "pending":
        raise ValueError(f"unknown selection mode: {mode}")
    ids = sorted(r.batch_id for r in pending.select("batch_id").collect())
    if batch_ids is not None:
        wanted = set(batch_ids)
        ids = [b for b in ids if b in wanted]
    return ids


def checked_records(landing: LandingArea, batch_ids: list[str], feed: rec.Feed = rec.SHIPMENTS) -> DataFrame:
    """Rows of the folders with ``parsed_version`` and ``reason`` (null when valid)."""
    records = landing.records(batch_ids)
    rec.require_columns(records, (feed.key, *feed.order))
    return rec.with_validation(records, feed)


def winners_of(checked: DataFrame, feed: rec.Feed = rec.SHIPMENTS) -> DataFrame:
    """Latest valid row per key over all chosen folders, with all columns of their files."""
    valid = rec.valid_of(checked, feed)
    first = [*feed.order, "batch_id"]
    keep = [*first, *(c for c in valid.columns if c not in (feed.key, "file_name", *first))]
    return rec.latest_per_key(valid, (*feed.order, "batch_id"), keep, feed.key)


def plan_changes(landing: LandingArea, batch_ids: list[str], snapshot: DataFrame) -> DataFrame:
    """The run's INSERT/UPDATE set: winners classified against the snapshot."""
    return chg.detect_changes(winners_of(checked_records(landing, batch_ids)), snapshot)


def quarantine_of(checked: DataFrame) -> DataFrame:
    """Invalid rows, all columns, with ``reason``."""
    return checked.where(F.col("reason").isNotNull()).drop(rec.PARSED)


# ---- finishing a staged run ----------------------------------------------------------

def _runs_frame(spark: SparkSession, staged: StagedRun) -> DataFrame:
    return spark.createDataFrame(
        [(b, staged.run_id_of(b)) for b in staged.batch_ids], "batch_id string, run_id bigint"
    )


def finish(store: IngestionStore, staged: StagedRun, hook: Hook = _no_hook) -> RunResult:
    """Steps 3-5 for a staged run; each is skipped or idempotent on a retry."""
    spark, feed = store.spark, store.feed
    runs = _runs_frame(spark, staged)
    checked = store.staged_checked(staged.run_id).drop("staged_run")
    store.write_quarantine(quarantine_of(checked).drop("run_id").join(F.broadcast(runs), "batch_id"))
    store.publish_recovered(staged.run_id)
    run_time = staged.run_time
    changes = store.staged_changes(staged)
    # one row per folder and operation
    counted = changes.groupBy("batch_id", "operation_type").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: Counter[tuple[int, str]] = Counter()
    for r in counted:
        counts[staged.run_id_of(r.batch_id) if staged.sequential else staged.run_id, r.operation_type] += r.n
    added, updated, deleted = (
        sum(n for (_, operation), n in counts.items() if operation == kind) for kind in (chg.INSERT, chg.UPDATE, chg.DELETE)
    )

    version = store.current_version()
    changing = sorted({run for run, _ in counts})
    written = changing[-1] if changing and staged.every_version else staged.run_id
    if changing and not store.has_version(written):
        if staged.sequential:
            in_order = changes.join(F.broadcast(runs.withColumnRenamed("run_id", "_run")), "batch_id")
            earlier = {run: counts[run, chg.INSERT] for run in changing[:-1]} if staged.every_version else None
            in_order = in_order if earlier else in_order.where("is_last")
            store.write_snapshot(in_order, written, staged.base_version, added=added, earlier=earlier)
        else:
            gone = changes.where(F.col("operation_type") == chg.DELETE) if deleted else None
            kept = changes.where(F.col("operation_type") != chg.DELETE)
            store.write_snapshot(kept, written, staged.base_version, gone, added - deleted)
        version = written
    hook("snapshot_written")

    if staged.sequential:
        with_run = changes.drop("run_id").join(F.broadcast(runs), "batch_id")
    else:
        with_run = changes.withColumn("run_id", F.lit(staged.run_id).cast("bigint"))
    store.write_audit(
        with_run.select(
            feed.key, "operation_type", "batch_id", "run_id",
            F.lit(run_time).cast("timestamp").alias("logged_at"),
        )
    )
    hook("audit_written")

    folders = Counter(staged.run_id_of(b) for b in staged.batch_ids)
    summary = [(run, counts[run, chg.INSERT], counts[run, chg.UPDATE], n, run_time) for run, n in folders.items()]
    store.write_summary(spark.createDataFrame(summary, SUMMARY_ROW))
    hook("summary_written")

    store.append_log(
        runs.select(
            "batch_id",
            F.lit(run_time).cast("timestamp").alias("processed_timestamp"),
            F.lit(staged.log_status).alias("status"),
            "run_id",
        )
    )
    hook("logged")
    return RunResult(ledger.SUCCESS, staged.run_id, list(staged.batch_ids), added, updated, version)


def unfinished_run(store: IngestionStore) -> StagedRun | None:
    """The staged run whose last run id has no entry for its success in the log, if any."""
    staged = store.latest_staged_run()
    if staged is None:
        return None
    done = (
        store.read_log()
        .where((F.col("status") == staged.log_status) & (F.col("run_id") == F.lit(staged.run_id)))
        .limit(1)
        .count()
    )
    return None if done else staged


def _log_failed(store: IngestionStore, staged: StagedRun) -> None:
    runs = _runs_frame(store.spark, staged)
    store.append_log(
        runs.select(
            "batch_id",
            F.lit(staged.run_time).cast("timestamp").alias("processed_timestamp"),
            F.lit(ledger.FAILED).alias("status"),
            "run_id",
        )
    )


def _guarded(store: IngestionStore, staged: StagedRun, work: Callable[[], RunResult]) -> RunResult:
    """Run ``work``; on an error append FAILED for the run's folders and report it."""
    try:
        return work()
    except RunInterrupted:
        raise
    except Exception as exc:  # the run failed: record it, keep the snapshot
        _log_failed(store, staged)
        return RunResult(ledger.FAILED, staged.run_id, list(staged.batch_ids), message=str(exc), error=exc)


def resume(store: IngestionStore, hook: Hook | None = None) -> RunResult | None:
    """Finish the oldest staged run without a SUCCESS entry; None when there is none."""
    staged = unfinished_run(store)
    if staged is None:
        return None
    result = _guarded(store, staged, lambda: finish(store, staged, hook or _no_hook))
    result.resumed = True
    return result


def _stage_checked(store: IngestionStore, run_id: int, checked: DataFrame) -> None:
    """Read the landing rows, once, and stage what later steps need of them. An
    observation counts the rows on the way."""
    seen = Observation("rows read")
    observed = checked.observe(seen, F.count(F.lit(1)).alias("rows"))
    store.stage_checked(run_id, rec.reduced_per_folder(observed, store.feed))
    if not seen.get["rows"]:
        raise NoRows("the chosen landing folders hold no rows")


def _stage_changes(store: IngestionStore, staged: StagedRun) -> None:
    """Classify the staged rows against the snapshot and stage the outcome."""
    feed = store.feed
    checked = store.staged_checked(staged.run_id).drop("staged_run")
    snapshot = store.read_snapshot(staged.base_version, with_folders=True)
    if staged.sequential:
        per_folder = chg.sequential_classify(rec.valid_of(checked, feed).drop("file_name"), snapshot, feed)
        changes = per_folder.where(F.col("operation_type") != chg.SKIP)
    else:
        changes = chg.detect_changes(winners_of(checked, feed), snapshot, feed)
    store.stage(staged, changes)


# ---- a combined run -------------------------------------------------------------------

def run_ingestion(
    landing: LandingArea,
    store: IngestionStore,
    run_id: int | None = None,
    run_time: datetime | None = None,
    mode: str = "pending",
    batch_ids: Iterable[str] | None = None,
    hook: Hook | None = None,
) -> RunResult:
    """Run one ingestion (see the module docstring); returns its summary.

    ``mode`` and ``batch_ids`` choose the folders (see :func:`select_batches`).
    ``hook`` is called after each step named in ``STEPS``; raising
    :class:`RunInterrupted` from it simulates a stop, any other exception an error.

    A staged run that was stopped is finished first. Its result is returned
    when it failed, when it has the given ``run_id``, or when no chosen folder
    is left to load. Raises ``ValueError`` for a ``run_id`` that cannot be
    used (see :meth:`IngestionStore.check_run_id`).
    """
    hook = hook or _no_hook
    resumed = resume(store, hook)
    if resumed is not None and (resumed.status == ledger.FAILED or resumed.run_id == run_id):
        return resumed

    ids = select_batches(landing, store.read_log(), mode, batch_ids)
    if not ids:
        return resumed or RunResult(NOTHING_PENDING, message="no folder to load")
    if run_id is not None:
        store.check_run_id(run_id)
    staged = StagedRun(
        run_id=run_id if run_id is not None else store.next_run_id(),
        batch_ids=ids,
        base_version=store.current_version(),
        run_time=run_time or utc_now(),
    )

    def work() -> RunResult:
        hook("discovered")
        _stage_checked(store, staged.run_id, checked_records(landing, ids, store.feed))
        hook("quarantined")
        _stage_changes(store, staged)
        hook("staged")
        return finish(store, staged, hook)

    return _guarded(store, staged, work)


# ---- sequential runs --------------------------------------------------------------------

def stage_sequential(
    store: IngestionStore,
    checked: DataFrame,
    batch_ids: list[str],
    first_run_id: int,
    run_time: datetime,
    epoch: int | None = None,
    stream: str | None = None,
    every_version: bool = False,
) -> StagedRun:
    """Stage folders to be applied one at a time in ascending ``batch_id`` order,
    each as its own run (run ids ``first_run_id``, ``first_run_id + 1``, ...).

    The outcome equals applying the folders one after another: per key the
    folder winner (latest version, then highest seq) replaces the stored row
    only when strictly later, so on equal versions the earlier folder's row
    stays. It is computed in one pass over the folders (see
    :func:`sluice.operators.changes.sequential_classify`); the snapshot is
    written once, as the version of the last run. With ``every_version``, the
    same write leaves a version for each folder that changes a row.
    """
    ids = sorted(set(batch_ids))
    run_of = {b: first_run_id + i for i, b in enumerate(ids)}
    staged = StagedRun(
        run_id=run_of[ids[-1]],
        batch_ids=ids,
        base_version=store.current_version(),
        run_time=run_time,
        sequential=True,
        run_of=run_of,
        epoch=epoch,
        stream=stream,
        every_version=every_version,
    )
    store.stage_checked(staged.run_id, rec.reduced_per_folder(checked, store.feed))
    _stage_changes(store, staged)
    return staged


def replay_sequentially(
    landing: LandingArea,
    store: IngestionStore,
    first_run_id: int | None = None,
    run_time: datetime | None = None,
    hook: Hook | None = None,
    every_version: bool = False,
) -> RunResult:
    """Apply every pending folder one at a time in ascending ``batch_id`` order,
    each as its own run with its own audit rows, summary row and SUCCESS entry,
    and with ``every_version`` its own snapshot version, if it changes a row.
    A staged run that was stopped is finished first."""
    hook = hook or _no_hook
    resumed = resume(store, hook)
    if resumed is not None and resumed.status == ledger.FAILED:
        return resumed
    ids = select_batches(landing, store.read_log())
    if not ids:
        return resumed or RunResult(NOTHING_PENDING, message="no folder to load")
    if first_run_id is not None:
        store.check_run_id(first_run_id)
    first = first_run_id if first_run_id is not None else store.next_run_id()
    placeholder = StagedRun(first + len(ids) - 1, ids, store.current_version(), run_time or utc_now(), True,
                            {b: first + i for i, b in enumerate(ids)})

    def work() -> RunResult:
        checked = checked_records(landing, ids, store.feed)
        staged = stage_sequential(store, checked, ids, first, placeholder.run_time, every_version=every_version)
        hook("staged")
        return finish(store, staged, hook)

    return _guarded(store, placeholder, work)


# ---- runs without new folders -----------------------------------------------------------

def reprocess_quarantine(
    store: IngestionStore, formats: Sequence[VersionFormat | str] = DEFAULT_FORMATS, run_time: datetime | None = None
) -> RunResult:
    """Bring quarantined records whose version fits one of ``formats`` into the
    snapshot, in a run of their own, and take them out of the quarantine.

    They compete like new landing rows. Records without a key or with another
    version text stay. A second call finds nothing to do."""
    resumed = resume(store)
    if resumed is not None and resumed.status == ledger.FAILED:
        return resumed
    quarantined = store.read_quarantine()
    version = parse_version_multi(F.col(store.feed.version), formats)["version"]
    readable = quarantined.where(F.col(store.feed.key).isNotNull() & version.isNotNull())
    ids = sorted(r.batch_id for r in readable.select("batch_id").distinct().collect())
    if not ids:
        return resumed or RunResult(NOTHING_PENDING, message="no record to recover")
    staged = StagedRun(store.next_run_id(), ids, store.current_version(), run_time or utc_now())

    def work() -> RunResult:
        store.stage_recovered(staged.run_id, readable)
        checked = readable.drop("run_id").withColumn("reason", F.lit(None).cast("string")).withColumn(rec.PARSED, version)
        _stage_checked(store, staged.run_id, checked)
        _stage_changes(store, staged)
        return finish(store, staged)

    return _guarded(store, staged, work)


def _applied(store: IngestionStore) -> dict[int, dict[str, int]]:
    """Folders that the snapshot holds, by staged run, with the run that applied each."""
    log = store.read_log().where(F.col("run_id").isin(store.logged_run_ids())).collect()  # one row per folder and run
    withdrawn = {r.batch_id for r in log if r.status == ledger.WITHDRAWN}
    staged, found = store.staged_runs(), {}
    for entry in log:
        at = bisect_left(staged, entry.run_id)  # a sequential run is staged under the last of its ids
        if entry.status == ledger.SUCCESS and entry.batch_id not in withdrawn and at < len(staged):
            found.setdefault(staged[at], {})[entry.batch_id] = entry.run_id
    return found


def withdraw_folder(store: IngestionStore, batch_id: str, run_time: datetime | None = None) -> RunResult:
    """Make the snapshot what it would be had ``batch_id`` never been loaded.

    Only keys whose stored row came from the folder are worked out anew, from
    the initial snapshot and the staged rows of all other folders: the latest
    version wins, and of equal ones that of the earlier run. Keys that no other
    folder brought disappear. The folder gets a WITHDRAWN entry in the batch log
    and is not loaded again. Raises ``ValueError`` if it was never loaded."""
    resumed = resume(store)
    if resumed is not None and resumed.status == ledger.FAILED:
        return resumed
    feed, applied = store.feed, _applied(store)
    if not any(batch_id in folders for folders in applied.values()):
        raise ValueError(f"landing folder {batch_id} is not in the snapshot")
    staged = StagedRun(
        store.next_run_id(), [batch_id], store.current_version(), run_time or utc_now(), log_status=ledger.WITHDRAWN
    )

    def work() -> RunResult:
        current = store.read_snapshot(with_folders=True)
        keys = current.where(F.col("batch_id") == batch_id).select(feed.key)
        others = [(run, b, by) for run, folders in applied.items() for b, by in folders.items() if b != batch_id]
        runs = store.spark.createDataFrame(others, "staged_run int, batch_id string, _run bigint")
        landed = rec.valid_of(store.staged_checked(*applied), feed).drop("file_name")
        landed = landed.join(F.broadcast(runs), ["staged_run", "batch_id"]).drop("staged_run")
        latest = rec.top_row_per(landed.join(keys, feed.key, "left_semi"), [feed.key, "_run"], [*feed.order, "batch_id"])
        before = store.read_initial().join(keys, feed.key, "left_semi").withColumn("_run", F.lit(-1).cast("bigint"))
        rows = before.unionByName(latest, allowMissingColumns=True).withColumn("_earliest", -F.col("_run"))
        rows = rec.top_row_per(rows, [feed.key], [feed.version, "_earliest"]).drop("_run", "_earliest")
        gone = keys.join(rows.select(feed.key), feed.key, "left_anti").withColumn("operation_type", F.lit(chg.DELETE))
        changes = rows.withColumn("operation_type", F.lit(chg.UPDATE)).unionByName(gone, allowMissingColumns=True)
        store.stage_checked(staged.run_id, store.staged_checked().drop("staged_run"))
        store.stage(staged, changes)
        return finish(store, staged)

    return _guarded(store, staged, work)


def dry_run(landing: LandingArea, log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What a run over the pending folders would do to each key; writes nothing.

    One row per key with a valid pending row: operation (INSERT, UPDATE or
    SKIP), the winner's version, the stored version, and the winning row's
    batch_id and seq.
    """
    ids = select_batches(landing, log)
    if not ids:
        return snapshot.sparkSession.createDataFrame(
            [], "shipment_id string, operation string, incoming_version timestamp, "
            "current_version timestamp, batch_id string, seq bigint"
        )
    winners = winners_of(checked_records(landing, ids))
    return chg.classify(winners, snapshot, op_col="operation").select(
        rec.KEY,
        "operation",
        F.col(rec.VERSION).alias("incoming_version"),
        "current_version",
        "batch_id",
        "seq",
    )
