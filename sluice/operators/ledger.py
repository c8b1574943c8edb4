"""The three logs of an ingestion run and the folder bookkeeping around them.

* batch log (``processed_batches``): one entry per folder and run outcome;
* audit trail (``shipment_operations_log``): one row per key a run changed;
* change summary: one row per run with insert and update counts.

All functions are lazy DataFrame transformations; the log tables grow with
the number of folders and runs, so none of them is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.changes import INSERT, UPDATE

SUCCESS = "SUCCESS"
FAILED = "FAILED"
#: The folder was loaded, then taken back out of the snapshot.
WITHDRAWN = "WITHDRAWN"

AUDIT_COLUMNS = ("shipment_id", "operation_type", "batch_id", "run_id", "logged_at")
SUMMARY_COLUMNS = ("run_id", "records_added", "records_updated", "batches_processed", "batch_processed_timestamp")


def folders(files: DataFrame) -> DataFrame:
    """Distinct ``batch_id`` values of a landing listing."""
    return files.select("batch_id").distinct()


def log_flags(log: DataFrame) -> DataFrame:
    """Per logged folder: whether any entry is SUCCESS, and whether any is FAILED."""
    return log.groupBy("batch_id").agg(
        F.max(F.col("status") == SUCCESS).alias("succeeded"),
        F.max(F.col("status") == FAILED).alias("ever_failed"),
    )


def pending_batches(files: DataFrame, log: DataFrame) -> DataFrame:
    """``batch_id, ever_failed`` for landing folders with no SUCCESS entry.

    Failed folders stay pending (they are retried); entries for folders that
    are no longer in the landing area are ignored.
    """
    flags = log_flags(log)
    return (
        folders(files)
        .join(flags, "batch_id", "left")
        .where(~F.coalesce(F.col("succeeded"), F.lit(False)))
        .select("batch_id", F.coalesce(F.col("ever_failed"), F.lit(False)).alias("ever_failed"))
    )


def batch_status(log: DataFrame) -> DataFrame:
    """One row per logged folder: succeeded, attempts and failures (distinct
    entries), and the status of the latest entry, SUCCESS winning a tie."""
    entries = log.select("batch_id", "processed_timestamp", "status", "run_id").distinct()
    latest = F.struct(F.col("processed_timestamp"), (F.col("status") == SUCCESS))
    return entries.groupBy("batch_id").agg(
        F.coalesce(F.max(F.col("status") == SUCCESS), F.lit(False)).alias("succeeded"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.max_by("status", latest).alias("last_status"),
        F.max("processed_timestamp").alias("last_processed"),
    )


def reconcile(files: DataFrame, log: DataFrame) -> DataFrame:
    """Landing folders against the log: DONE, NEW, RETRY (only failures) or GONE."""
    landing = folders(files).withColumn("in_landing", F.lit(True))
    logged = log_flags(log).withColumn("in_log", F.lit(True))
    both = landing.join(logged, "batch_id", "full_outer")
    in_landing = F.coalesce(F.col("in_landing"), F.lit(False))
    in_log = F.coalesce(F.col("in_log"), F.lit(False))
    state = (
        F.when(~in_landing, F.lit("GONE"))
        .when(F.coalesce(F.col("succeeded"), F.lit(False)), F.lit("DONE"))
        .when(~in_log, F.lit("NEW"))
        .otherwise(F.lit("RETRY"))
    )
    return both.select("batch_id", in_landing.alias("in_landing"), in_log.alias("in_log"), state.alias("state"))


def log_entries(batch_ids: DataFrame, status: str, run_id: int, run_time: datetime) -> DataFrame:
    """New log rows: one per distinct given folder."""
    if status not in (SUCCESS, FAILED):
        raise ValueError(f"status must be {SUCCESS} or {FAILED}")
    return batch_ids.select("batch_id").distinct().select(
        "batch_id",
        F.lit(run_time).cast("timestamp").alias("processed_timestamp"),
        F.lit(status).alias("status"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def summary_per_batch(checked_records: DataFrame, changes: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Per folder of a run: valid and invalid rows, and the inserts and updates
    whose winning row came from it. Folders without rows give zeros.

    ``checked_records`` carries the ``reason`` column of validation (null when valid).
    """
    rows = checked_records.groupBy("batch_id").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_rows"),
    )
    won = changes.groupBy("batch_id").agg(
        F.count_if(F.col("operation_type") == INSERT).alias("records_added"),
        F.count_if(F.col("operation_type") == UPDATE).alias("records_updated"),
    )
    cols = ("valid_rows", "invalid_rows", "records_added", "records_updated")
    return (
        batch_ids.select("batch_id").distinct()
        .join(rows, "batch_id", "left")
        .join(won, "batch_id", "left")
        .select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    )
