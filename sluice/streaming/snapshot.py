"""Streaming snapshot ingestion: landing folders arriving as a file stream.

Each micro-batch is handled by ``foreachBatch``:

1. a replayed micro-batch (after a stop) only finishes the run it staged
   before, if that run is unfinished, so its rows are never applied twice;
2. otherwise the folders of the micro-batch are applied one at a time in
   ascending ``batch_id`` order with the strictly-later-version rule, each as
   its own run with audit rows, a summary row and a SUCCESS entry, through
   the same staged protocol as batch runs.

The snapshot stays readable between micro-batches: every change writes a new
committed version and readers use the highest committed one. A folder whose
files arrive over several micro-batches is applied part by part; folders are
applied in ``batch_id`` order within a micro-batch and in arrival order across
micro-batches.
"""

from __future__ import annotations

from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame

from sluice.operators import records as rec
from sluice.plans import ingestion
from sluice.plans.store import IngestionStore


def apply_micro_batch(store: IngestionStore, batch: DataFrame, epoch_id: int,
                      run_time: datetime | None = None, stream: str | None = None) -> None:
    """Apply the folders of one micro-batch to the store's snapshot.

    The staged run records the micro-batch's epoch and its streaming query,
    ``stream``, since every query counts its epochs from 0. When an epoch is
    replayed after a stop, its staged run is finished if it was not, and
    skipped if it was, so its rows are never applied twice; a folder whose
    files arrive over several micro-batches is applied part by part. Raises
    when a run fails, so the stream stops and retries from its checkpoint.
    """
    resumed = ingestion.resume(store)
    if resumed is not None:
        resumed.or_raise()
    if store.has_staged_epoch(stream, epoch_id):
        return
    ids = sorted(r.batch_id for r in batch.select("batch_id").distinct().collect())
    if not ids:
        return
    checked = rec.with_validation(batch)
    staged = ingestion.stage_sequential(
        store, checked, ids, store.next_run_id(), run_time or ingestion.utc_now(), epoch=epoch_id,
        stream=stream,
    )
    ingestion.finish(store, staged)


def ingest_stream(records: DataFrame, store: IngestionStore, checkpoint: str,
                  run_time: datetime | None = None) -> DataFrame:
    """Apply every folder of the ``records`` stream until the available input is
    drained; returns the current snapshot."""
    query_id: Future[str] = Future()  # known once the query has started

    def each(batch: DataFrame, epoch_id: int) -> None:
        apply_micro_batch(store, batch, epoch_id, run_time, query_id.result())

    query = (
        records.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query_id.set_result(str(query.id))
    query.awaitTermination()
    return store.read_snapshot()
