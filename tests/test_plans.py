"""Physical plans: counting stays on the JVM with one shuffle, reads are
pruned, and the latest-row step aggregates before it shuffles."""

from __future__ import annotations

from sluice.operators import changes as chg
from sluice.operators import records as rec
from sluice.operators import text as ops
from sluice.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_one_shuffle(spark, tiny_dir):
    plan = plan_of(ops.count_words(read_table(spark, tiny_dir, "text_lines")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
    assert "HashAggregate" in plan
    # a single-task scan is spread round-robin first; the count still has one hash shuffle
    spread = plan_of(ops.count_words(read_table(spark, tiny_dir, "text_lines")))
    assert spread.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    df = ops.count_words(read_table(spark, tiny_dir, "text_lines"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_latest_per_key_limits_before_the_shuffle(spark, tiny_dir):
    records = read_table(spark, tiny_dir, "shipment_records")
    plan = plan_of(rec.latest_per_key(rec.valid_records(records)))
    assert "Python" not in plan
    assert plan.count("Exchange") == 1
    # printed top-down: the partial top-1 limit sits below the shuffle
    below = plan.split("Exchange hashpartitioning", 1)[1]
    assert "WindowGroupLimit" in below and "Partial" in below


def test_change_detection_reads_key_and_version_of_the_snapshot(spark, tiny_dir):
    records = read_table(spark, tiny_dir, "shipment_records")
    snapshot = read_table(spark, tiny_dir, "shipment_snapshot")
    df = chg.detect_changes(rec.latest_per_key(rec.valid_records(records)), snapshot)
    plan = plan_of(df)
    assert "ReadSchema: struct<shipment_id:string,shipment_last_modified_datetime:timestamp>" in plan


def test_small_change_set_is_broadcast_to_the_upsert(spark, tiny_dir):
    snapshot = read_table(spark, tiny_dir, "shipment_snapshot")
    changes = snapshot.limit(5)
    plan = plan_of(chg.upsert(snapshot, changes))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_ingestion_change_set_has_no_python(spark, tiny_dir):
    from sluice.plans import shipments

    plan = plan_of(shipments.detect_changes(spark, tiny_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_records_scan(spark, tiny_dir):
    from sluice.plans import shipments

    plan = shipments.batch_folder_scan(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(batch_id" in plan


def test_no_query_pairs_rows_without_a_key(spark, tiny_dir):
    from sluice.plans import shipments, streams, text

    jobs = [
        text.tokenize, text.line_stats, text.word_count_per_file, text.document_frequency, text.top_words,
        text.corpus_totals, text.normalized_word_count, text.bigram_count, text.repeated_lines,
        text.file_text_stats, text.word_count_by_source, text.approx_vocabulary_size,
        shipments.latest_per_key, shipments.detect_changes, shipments.ingestion_dry_run,
        shipments.validate_fields, shipments.batch_profile, shipments.quarantine_report,
        shipments.updates_per_shipment, shipments.busiest_shipments, shipments.exact_duplicate_records,
        shipments.redelivered_records, shipments.late_records, shipments.snapshot_freshness_check,
        shipments.items_per_sku, shipments.versions_per_day, shipments.landing_lag_quantiles,
        shipments.pending_batches, shipments.batch_status, shipments.landing_log_reconcile,
        shipments.change_summary_per_batch, shipments.console_preview, streams.late_stream_lines,
    ]
    for job in jobs:
        plan = plan_of(job(spark, tiny_dir))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
