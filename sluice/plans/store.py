"""Where the ingestion job keeps its tables, on plain Parquet folders.

Layout below ``root`` (a shared folder, e.g. under ``spark.checkpoint.dir``)::

    snapshot/v=<run>/            the buckets of the snapshot that the run changed, and the
                                 list of where all buckets of this version lie
    staging/run_id=<run>/        the run's checked records, classified change set and folders
    quarantine/run_id=<run>/     invalid records with batch_id and reason, per run
    recovered/run_id=<run>/      what the run took out of the quarantine
    audit/run_id=<run>/          shipment_operations_log, one partition per run
    summary/run_id=<run>/        change summary, one partition per run
    batch_log/run_id=<run>/status=<S>/   processed_batches entries, append-only

Plain Parquet has no MERGE and overwriting a folder that the plan is still
reading destroys it. So the snapshot is cut into buckets by a hash of its key,
and a run writes only the buckets that hold changed keys, to a new folder. A
version's list is written last and names the folder of every bucket, so that
versions share the buckets that did not change. The current snapshot is the
highest version with a list; a failed write leaves the previous one in place.
Each stored row keeps the ``batch_id`` of the folder it came from.

Folders that are replayed one by one can each leave a version. They are all
written at once: rows that a later folder replaced lie in a bucket of their own
for each run that replaced some, and a version reads those of the later runs.

Every per-run output overwrites its own partition, so a retry of the same run
rewrites rather than doubles its rows; the batch log only ever gains entries it
does not hold yet. The store assumes one writer at a time.

A store can start from tables written before it existed: ``initial_snapshot``
is read while no version exists, and ``initial_log`` entries are always part
of the batch log (they are never rewritten).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.changes import ABOUT_CHANGE, upsert, with_replacing_run
from sluice.operators.ledger import AUDIT_COLUMNS, SUCCESS, SUMMARY_COLUMNS
from sluice.operators.records import PARSED, SHIPMENTS, Feed
from sluice.sources import files as fsutil
from sluice.sources.batch_log import LOG_COLUMNS, read_batch_log
from sluice.sources.schemas import SCHEMAS

SNAPSHOT_SCHEMA = SCHEMAS["shipment_snapshot"]
#: Rows of a snapshot bucket, about: one task writes a bucket. When a snapshot has outgrown twice that, it gets more buckets.
BUCKET_ROWS = 250_000
_VERSION_LIST = "_BUCKETS"
_EXPIRED = "_EXPIRED"
AUDIT_SCHEMA = "operation_type string, batch_id string, logged_at timestamp, run_id bigint"
SUMMARY_SCHEMA = (
    "records_added bigint, records_updated bigint, batches_processed bigint, "
    "batch_processed_timestamp timestamp, run_id bigint"
)
STAGED_BATCHES_SCHEMA = (
    "batch_id string, run_id bigint, base_version bigint, run_time timestamp, sequential boolean, "
    "epoch bigint, stream string, changes_schema string, log_status string, every_version boolean"
)
HISTORY_SCHEMA = (
    "run_id bigint, status string, folders bigint, quarantined_rows bigint, records_added bigint, "
    "records_updated bigint, snapshot_version bigint, run_time timestamp"
)
_RECOVERED_SCHEMA = "quarantined_by bigint, digest bigint, run_id bigint"
_LOG_FILE_SCHEMA = "batch_id string, processed_timestamp timestamp, run_id bigint, status string"


def row_digest(rows: DataFrame) -> F.Column:
    """A hash of all columns of a quarantined record. Columns that are null do not
    count, so files that bring new columns leave it as it is."""
    return F.xxhash64(*sorted(set(rows.columns) - {"run_id"}))


@dataclass
class StagedRun:
    """A run whose change set is staged. ``run_id`` names the staging and the
    snapshot version it writes; in a sequential run every folder is its own
    run (``run_of``) and ``run_id`` is the last of them. ``stream`` and ``epoch``
    name the streaming query and the micro-batch that staged it, for runs
    started by a stream. With ``every_version``, each folder of a sequential run
    that changes a row leaves a snapshot version."""

    run_id: int
    batch_ids: list[str]
    base_version: int | None
    run_time: datetime
    sequential: bool = False
    run_of: dict[str, int] = field(default_factory=dict)
    epoch: int | None = None
    stream: str | None = None
    changes_schema: str | None = None
    log_status: str = SUCCESS
    every_version: bool = False

    def run_id_of(self, batch_id: str) -> int:
        return self.run_of.get(batch_id, self.run_id)


@dataclass
class IngestionStore:
    spark: SparkSession
    root: str
    initial_snapshot: str | None = None
    initial_log: str | None = None
    feed: Feed = SHIPMENTS
    #: Buckets of the snapshot; by default as many as its size needs.
    buckets: int | None = None
    _written: set[int] = field(default_factory=set, repr=False)  # snapshot versions that this object wrote

    # ---- paths -------------------------------------------------------------
    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def snapshot_path(self, version: int) -> str:
        return self._p("snapshot", f"v={version:010d}")

    def staging_path(self, run_id: int) -> str:
        return self._p("staging", f"run_id={run_id}")

    # ---- snapshot ------------------------------------------------------------
    def _ids_under(self, folder: str, prefix: str) -> list[int]:
        names = fsutil.list_subdirs(self.spark, self._p(folder))
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    def has_version(self, version: int) -> bool:
        """True when snapshot version ``version`` committed and has not expired."""
        path = self.snapshot_path(version)
        return fsutil.exists(self.spark, f"{path}/{_VERSION_LIST}") and not fsutil.exists(self.spark, f"{path}/{_EXPIRED}")

    def current_version(self) -> int | None:
        """The highest committed snapshot version. Only folders from the newest
        down are checked until one committed, so this stays cheap however many
        versions the store keeps."""
        for version in reversed(self._ids_under("snapshot", "v=")):
            if self.has_version(version):
                return version
        return None

    def versions(self) -> list[int]:
        """Snapshot versions that can be read, newest first; 0 is the initial snapshot."""
        found = [v for v in reversed(self._ids_under("snapshot", "v=")) if self.has_version(v)]
        expired = fsutil.exists(self.spark, f"{self.snapshot_path(0)}/{_EXPIRED}")
        return found if self.initial_snapshot is None or expired else [*found, 0]

    def _bucket_list(self, version: int) -> dict:
        return json.loads(fsutil.read_text(self.spark, f"{self.snapshot_path(version)}/{_VERSION_LIST}"))

    def read_initial(self) -> DataFrame:
        """The snapshot that the store started from."""
        if self.initial_snapshot is None:
            return self.spark.createDataFrame([], self.feed.columns)
        columns = StructType.fromDDL(self.feed.columns)
        return self.spark.read.schema(columns).parquet(self.initial_snapshot).select(*columns.names)

    def _read_buckets(self, listed: dict, only: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(listed["schema"])
        paths = [
            f"{self.snapshot_path(version)}/bucket={bucket}"
            for bucket, version in listed["versions"].items()
            if only is None or int(bucket) in only
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        if "until" not in listed:
            return rows
        return rows.where(F.coalesce("_run", F.lit(0)) <= listed["until"]).drop("_run")

    def read_snapshot(self, version: int | None = None, with_folders: bool = False) -> DataFrame:
        """A committed snapshot version; the current one by default. With no
        version yet, the initial snapshot (or an empty table). ``with_folders``
        keeps the column ``batch_id`` of runs that wrote one."""
        if version is None:
            version = self.current_version()
        if not version:
            return self.read_initial()
        snapshot = self._read_buckets(self._bucket_list(version))
        return snapshot if with_folders else snapshot.drop("batch_id")

    def write_snapshot(
        self, changes: DataFrame, version: int, base: int | None, removed: DataFrame | None = None, added: int = 0,
        earlier: dict[int, int] | None = None,
    ) -> None:
        """Write version ``version``: version ``base`` with the rows of ``changes``
        (one per key) in place of those with the same keys, and without the keys
        ``removed``. ``added`` is the number of new keys.

        Changes of several runs have a column ``_run``; of a key's rows, that of the
        highest run counts. ``earlier`` names runs before the last that get a version
        too, with the number of keys that each added.

        Only buckets with such keys are read and written. The version becomes
        current once the list of its buckets is written."""
        key = self.feed.key
        listed = self._bucket_list(base) if base else None
        rows = (listed["rows"] if listed else self.read_initial().count()) + added
        buckets = listed["buckets"] if listed else self.buckets or -(-rows // BUCKET_ROWS) or 1
        if not self.buckets and rows > 2 * BUCKET_ROWS * buckets:
            buckets = -(-rows // BUCKET_ROWS)
        gone = changes.select(key) if removed is None else changes.select(key).unionByName(removed.select(key))
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        if listed and buckets == listed["buckets"]:
            touched = {row[0] for row in gone.select(bucket).distinct().collect()}
            old, versions = self._read_buckets(listed, touched), listed["versions"]
        else:
            touched, versions = set(range(buckets)), {}
            old = self.read_snapshot(base, with_folders=True)
        if removed is not None:
            old = old.join(removed.select(key), key, "left_anti")
        if "_run" in changes.columns:
            # Dealt by bucket once: the rows of a key meet where they are written.
            both = old.withColumn("_run", F.lit(0).cast("bigint")).unionByName(changes.drop(*ABOUT_CHANGE), allowMissingColumns=True)
            new = with_replacing_run(both.withColumn("bucket", bucket).repartition("bucket"), ["bucket", key])
            if earlier:
                replaced = (F.col("_until") + buckets).cast("int")
                new = new.withColumn("bucket", F.coalesce(replaced, "bucket")).drop("_until").repartition("bucket")
            else:
                new = new.where(F.col("_until").isNull()).drop("_until", "_run")
        else:
            new = upsert(old, changes, key).withColumn("bucket", bucket).repartition("bucket")
        path = self.snapshot_path(version)
        self._written.add(version)
        new.write.mode("overwrite").partitionBy("bucket").parquet(path)
        filled = {int(name.removeprefix("bucket=")) for name in fsutil.list_subdirs(self.spark, path) if name.startswith("bucket=")}
        versions = {b: v for b, v in versions.items() if int(b) not in touched}
        versions |= {str(b): version for b in sorted(filled) if b < buckets}
        listed = {"buckets": buckets, "versions": versions}
        before = rows - added
        for run, new_keys in sorted((earlier or {}).items()):
            before += new_keys
            later = {str(b): version for b in sorted(filled) if b - buckets > run}
            self._write_list(run, listed | {"rows": before, "versions": versions | later, "until": run}, new.drop("bucket"))
        self._write_list(version, listed | {"rows": rows}, new.drop("bucket", "_run"))

    def _write_list(self, version: int, listed: dict, rows: DataFrame) -> None:
        """Make a version whose rows are written readable."""
        if not self.has_version(version):
            text = json.dumps(listed | {"schema": rows.schema.jsonValue()})
            fsutil.write_text(self.spark, f"{self.snapshot_path(version)}/{_VERSION_LIST}", text)

    def expire_versions(self, keep: int = 2) -> list[str]:
        """Keep the newest ``keep`` snapshot versions; the others can't be read any more.

        Deletes the files of expired versions that no kept version shares, as
        far as this object wrote them. Returns the folders of other runs that no
        version needs any longer, for the caller to delete. The initial
        snapshot expires like any version, but its files are never touched, nor
        are the audit trail and the logs."""
        if keep < 1:
            raise ValueError("the current snapshot version must be kept")
        versions = self.versions()
        for version in versions[keep:]:
            fsutil.write_marker(self.spark, self.snapshot_path(version), _EXPIRED)
        needed = {(v, b) for kept in versions[:keep] if kept for b, v in self._bucket_list(kept)["versions"].items()}
        left = []
        for version in self._ids_under("snapshot", "v="):
            path = self.snapshot_path(version)
            for name in fsutil.list_subdirs(self.spark, path):
                if (version, name.removeprefix("bucket=")) in needed:
                    continue
                if version in self._written:
                    fsutil.delete_folder(self.spark, f"{path}/{name}")
                else:
                    left.append(f"{path}/{name}")
        return left

    # ---- batch log -----------------------------------------------------------
    def read_log(self) -> DataFrame:
        """Initial entries plus every entry appended by runs of this store."""
        initial = read_batch_log(self.spark, self.initial_log)
        path = self._p("batch_log")
        if not fsutil.exists(self.spark, path):
            return initial
        appended = self.spark.read.schema(_LOG_FILE_SCHEMA).parquet(path).select(*LOG_COLUMNS)
        return initial.unionByName(appended)

    def append_log(self, entries: DataFrame) -> None:
        """Append log entries (with ``run_id`` and ``status``) that the log does
        not hold yet for the same folder, run and status: repeating an append
        adds nothing, and earlier entries are never rewritten. Appending while
        the plan reads the log is safe because no file is replaced."""
        keys = ["batch_id", "run_id", "status"]
        new = entries.select(*LOG_COLUMNS).dropDuplicates(keys)
        seen = self.read_log().select(*keys)
        (
            new.join(seen, keys, "left_anti")
            .select(*LOG_COLUMNS)
            .write.mode("append")
            .partitionBy("run_id", "status")
            .parquet(self._p("batch_log"))
        )

    def logged_run_ids(self) -> list[int]:
        return self._ids_under("batch_log", "run_id=")

    # ---- per-run tables ------------------------------------------------------
    def _write_runs(self, name: str, rows: DataFrame, partition_cols: list[str]) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic overwrite). Rows
        of a partition are brought together, or every task would write a file to each."""
        (
            rows.hint("rebalance", *partition_cols).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(self._p(name))
        )

    def _read_partitioned(self, name: str, schema: str, columns) -> DataFrame:
        path = self._p(name)
        if not fsutil.exists(self.spark, path):
            return self.spark.createDataFrame([], schema).select(*columns)
        return self.spark.read.schema(schema).parquet(path).select(*columns)

    def write_audit(self, rows: DataFrame) -> None:
        """Audit rows of one or more runs, one partition per run."""
        self._write_runs("audit", rows.select(self.feed.key, *AUDIT_COLUMNS[1:]), ["run_id"])

    def read_audit(self) -> DataFrame:
        key = StructType.fromDDL(self.feed.columns)[self.feed.key]
        schema = f"`{key.name}` {key.dataType.simpleString()}, {AUDIT_SCHEMA}"
        return self._read_partitioned("audit", schema, (key.name, *AUDIT_COLUMNS[1:]))

    def write_summary(self, rows: DataFrame) -> None:
        """Summary rows of one or more runs, one partition per run."""
        self._write_runs("summary", rows.select(*SUMMARY_COLUMNS), ["run_id"])

    def read_summary(self) -> DataFrame:
        return self._read_partitioned("summary", SUMMARY_SCHEMA, SUMMARY_COLUMNS)

    def write_quarantine(self, rows: DataFrame) -> None:
        """Invalid records (with ``run_id`` and ``reason``), one partition per run."""
        self._write_runs("quarantine", rows, ["run_id"])

    def read_quarantine(self, run_id: int | None = None) -> DataFrame:
        """Quarantined records of one run, or of every run, with the columns of
        all their files; without those that were recovered since."""
        path = self._p("quarantine")
        if not fsutil.list_subdirs(self.spark, path):
            landed = SCHEMAS["shipment_records"] if self.feed == SHIPMENTS else self.feed.columns
            return self.spark.createDataFrame([], landed + ", reason string, run_id bigint")
        df = self.spark.read.option("mergeSchema", "true").parquet(path).withColumn("run_id", F.col("run_id").cast("bigint"))
        if fsutil.exists(self.spark, self._p("recovered")):
            recovered = self.spark.read.schema(_RECOVERED_SCHEMA).parquet(self._p("recovered")).select("quarantined_by", "digest")
            df = df.withColumn("_digest", row_digest(df))
            same = (F.col("run_id") == F.col("quarantined_by")) & (F.col("_digest") == F.col("digest"))
            df = df.join(recovered, same, "left_anti").drop("_digest")
        return df if run_id is None else df.where(F.col("run_id") == F.lit(run_id))

    def history(self) -> DataFrame:
        """One row per run of this store: status (FAILED when all folders of the
        run failed, else SUCCESS), folders, quarantined rows, inserts and
        updates, the snapshot version it wrote (null when none) and its time.
        Every input is one row per run or per folder, except the quarantine,
        which is counted per run in one aggregate."""
        log_path = self._p("batch_log")
        if not fsutil.exists(self.spark, log_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        log = self.spark.read.schema(_LOG_FILE_SCHEMA).parquet(log_path)
        runs = log.groupBy("run_id").agg(
            F.max(F.col("status") != "FAILED").alias("ok"),
            F.count_distinct("batch_id").alias("folders"),
            F.max("processed_timestamp").alias("run_time"),
        )
        quarantined = self.read_quarantine().groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
        versions = self.spark.createDataFrame(
            [(v,) for v in self._ids_under("snapshot", "v=") if self.has_version(v)], "run_id bigint"
        ).withColumn("snapshot_version", F.col("run_id"))
        summary = self.read_summary().select("run_id", "records_added", "records_updated")
        return (
            runs.join(quarantined, "run_id", "left")
            .join(summary, "run_id", "left")
            .join(versions, "run_id", "left")
            .select(
                "run_id",
                F.when(F.col("ok"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
                "folders",
                F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
                "records_added",
                "records_updated",
                "snapshot_version",
                "run_time",
            )
        )

    # ---- staging -------------------------------------------------------------
    def stage(self, run: StagedRun, changes: DataFrame) -> None:
        """Write a run's change set and folder list; the run counts as staged
        only once the marker is written after both."""
        path = self.staging_path(run.run_id)
        changes.write.mode("overwrite").parquet(path + "/changes")
        schema = changes.schema.json()
        run.changes_schema = schema
        rows = [
            (b, run.run_of.get(b, run.run_id), run.base_version, run.run_time, run.sequential, run.epoch,
             run.stream, schema, run.log_status, run.every_version)
            for b in sorted(set(run.batch_ids))
        ]
        self.spark.createDataFrame(rows, STAGED_BATCHES_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path + "/batches")
        if run.stream is not None:
            fsutil.write_marker(self.spark, self._epoch_path(run.stream, run.epoch), f"run_id={run.run_id}")
        fsutil.write_marker(self.spark, path, "_STAGED")

    def stage_checked(self, run_id: int, rows: DataFrame) -> None:
        """Keep a run's checked records: the only pass over its landing folders.
        Invalid ones are published once the run is staged; valid ones, at most one
        per key and folder, stay as a record of what each folder brought."""
        valid = F.col("reason").isNull().alias("valid")
        rows.select("*", valid).write.mode("overwrite").partitionBy("valid").parquet(self.staging_path(run_id) + "/checked")

    def staged_checked(self, *run_ids: int) -> DataFrame:
        """Checked records of staged runs, with ``staged_run``."""
        parts = [
            self.spark.read.parquet(self.staging_path(run_id) + "/checked").drop("valid").withColumn("staged_run", F.lit(run_id))
            for run_id in run_ids
            if fsutil.list_subdirs(self.spark, self.staging_path(run_id) + "/checked")
        ]
        if not parts:
            landed = self.feed.columns + f", batch_id string, {PARSED} timestamp, reason string, staged_run int"
            return self.spark.createDataFrame([], landed)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def stage_recovered(self, run_id: int, quarantined: DataFrame) -> None:
        """Note which quarantined records a run recovers."""
        rows = quarantined.select(F.col("run_id").alias("quarantined_by"), row_digest(quarantined).alias("digest"))
        rows.distinct().write.mode("overwrite").parquet(self.staging_path(run_id) + "/recovered")

    def publish_recovered(self, run_id: int) -> None:
        """Take the records that a staged run recovers out of the quarantine."""
        path = self.staging_path(run_id) + "/recovered"
        if fsutil.exists(self.spark, path):
            rows = self.spark.read.schema(_RECOVERED_SCHEMA).parquet(path).withColumn("run_id", F.lit(run_id))
            self._write_runs("recovered", rows, ["run_id"])

    def staged_changes(self, run: StagedRun) -> DataFrame:
        """The staged change set, read with the schema recorded at staging."""
        reader = self.spark.read
        if run.changes_schema:
            reader = reader.schema(StructType.fromJson(json.loads(run.changes_schema)))
        return reader.parquet(self.staging_path(run.run_id) + "/changes")

    def _staged(self, run_id: int) -> bool:
        return fsutil.exists(self.spark, self.staging_path(run_id) + "/_STAGED")

    def read_staged(self, run_id: int) -> StagedRun:
        """Metadata of a staged run. Its folder list is bounded by the number
        of folders, so it is read to Spark's driver."""
        path = self.staging_path(run_id)
        rows = self.spark.read.schema(STAGED_BATCHES_SCHEMA).parquet(path + "/batches").collect()
        return StagedRun(
            run_id=run_id,
            batch_ids=sorted(r.batch_id for r in rows),
            base_version=rows[0].base_version,
            run_time=rows[0].run_time,
            sequential=bool(rows[0].sequential),
            run_of={r.batch_id: int(r.run_id) for r in rows},
            epoch=rows[0].epoch,
            stream=rows[0].stream,
            changes_schema=rows[0].changes_schema,
            log_status=rows[0].log_status,
            every_version=bool(rows[0].every_version),
        )

    def latest_staged_run(self) -> StagedRun | None:
        """The staged run with the highest run id. A new run starts only after
        every earlier staged run finished, so it is the only one that can still
        be unfinished."""
        for run_id in reversed(self._ids_under("staging", "run_id=")):
            if self._staged(run_id):
                return self.read_staged(run_id)
        return None

    def staged_runs(self) -> list[int]:
        """Ids of all completely staged runs, ascending."""
        return [run_id for run_id in self._ids_under("staging", "run_id=") if self._staged(run_id)]

    def _epoch_path(self, stream: str, epoch: int | None) -> str:
        return self._p("streams", stream, f"epoch={epoch}")

    def has_staged_epoch(self, stream: str | None, epoch: int) -> bool:
        """True when a run of this streaming query's micro-batch was completely staged."""
        names = fsutil.list_files(self.spark, self._epoch_path(str(stream), epoch))
        return any(self._staged(int(name.removeprefix("run_id="))) for name in names)

    def _last_own_run_id(self) -> int:
        """The highest run id with a log entry, a snapshot version or a completed
        staging in this store; 0 when there is none."""
        top = max([0, *self.logged_run_ids(), self.current_version() or 0])
        for run_id in reversed(self._ids_under("staging", "run_id=")):
            if run_id <= top:
                break
            if self._staged(run_id):
                top = run_id
                break
        return top

    def next_run_id(self) -> int:
        """One more than any run id in the log or in a completed staging. A
        staging that never completed is reused, so a run retried after a stop
        before its staging finished keeps its run id."""
        initial = read_batch_log(self.spark, self.initial_log).agg(F.max("run_id")).first()[0]
        return max(self._last_own_run_id(), initial or 0) + 1

    def check_run_id(self, run_id: int) -> None:
        """Raise ``ValueError`` unless a new run can take ``run_id``: it names the
        run's snapshot version and log partitions, so it must be positive, higher
        than that of every earlier run of this store and not in the initial log."""
        last = self._last_own_run_id()
        if run_id <= last:
            raise ValueError(f"run id {run_id} is not higher than the last one, {last}")
        initial = read_batch_log(self.spark, self.initial_log)
        if not initial.where(F.col("run_id") == F.lit(run_id)).isEmpty():
            raise ValueError(f"run id {run_id} is already in the batch log")
