"""Reports without a fixed SQL statement: approximate ones against exact
counts, real landing folders, and the global-order helpers."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sluice.operators import analysis
from sluice.operators import records as rec
from sluice.operators.sequence import dense_rank_of, running_max_before
from sluice.sources.landing import ParquetLandingArea
from sluice.sources.tables import read_table


def test_lag_quantiles_within_rank_error(spark, small_dir):
    records = read_table(spark, small_dir, "shipment_records")
    files = read_table(spark, small_dir, "landing_files")
    got = {r.batch_id: r for r in analysis.landing_lag_quantiles(records, files).collect()}
    valid = rec.valid_records(records).join(files, ["batch_id", "file_name"])
    lags = defaultdict(list)
    for r in valid.select("batch_id", (F.unix_seconds("modified_at") - F.unix_seconds(rec.VERSION)).alias("lag")).collect():
        lags[r.batch_id].append(r.lag)
    assert set(got) == set(lags)
    for b, values in lags.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = got[b][name]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_distinct_keys_per_batch(spark, small_dir):
    records = read_table(spark, small_dir, "shipment_records")
    got = {r.batch_id: r.est_keys for r in analysis.approx_distinct_keys_per_batch(records).collect()}
    exact = {r.batch_id: r.n for r in records.groupBy("batch_id").agg(F.count_distinct(rec.KEY).alias("n")).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= (2 if n < 40 else 0.05 * n)


def test_parquet_landing_area_reads_only_chosen_folders(spark, scratch, tiny_dir):
    records = read_table(spark, tiny_dir, "shipment_records")
    ids = sorted(r.batch_id for r in records.select("batch_id").distinct().collect())
    # plain folder names for the first half, batch_id=<id> names for the rest
    for i, b in enumerate(ids):
        name = b if i < len(ids) // 2 else f"batch_id={b}"
        part = records.where(F.col("batch_id") == b).drop("batch_id", "file_name")
        if i % 2:
            part = part.drop("notes")
        part.coalesce(1).write.parquet(f"{scratch}/{name}")
    area = ParquetLandingArea(spark, scratch)
    listing = area.files().collect()
    assert {r.batch_id for r in listing} == set(ids)
    assert all(r.file_name.endswith(".parquet") and not r.file_name.startswith(("_", ".")) for r in listing)
    chosen = ids[1:3]
    rows = area.records(chosen)
    assert "notes" in rows.columns
    got = sorted((r.batch_id, r.seq) for r in rows.collect())
    expect = sorted((r.batch_id, r.seq) for r in records.where(F.col("batch_id").isin(chosen)).collect())
    assert got == expect


def test_landing_input_check_failures(spark):
    files = spark.createDataFrame(
        [("landing/b/_SUCCESS", "b", "_SUCCESS", 0, datetime(2024, 1, 1))],
        "file_path string, batch_id string, file_name string, size_bytes bigint, modified_at timestamp",
    )
    records = spark.createDataFrame([], "batch_id string, file_name string")
    with pytest.raises(ValueError):
        analysis.landing_input_check(files, records)
    zero = spark.createDataFrame(
        [("landing/b/p.parquet", "b", "p.parquet", 10, datetime(2024, 1, 1))], files.schema
    )
    with pytest.raises(ValueError):
        analysis.landing_input_check(zero, records)


def test_missing_landing_path(spark, scratch):
    with pytest.raises(ValueError):
        ParquetLandingArea(spark, scratch + "/nowhere").files()


def test_dense_rank_and_running_max_match_brute_force(spark):
    rnd = random.Random(7)
    seqs = [rnd.randrange(0, 500) for _ in range(900)]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    ranks = {r.seq: r.i for r in dense_rank_of(df, "seq", "i", partitions=7).collect()}
    ordered = sorted(set(seqs))
    assert ranks == {s: i for i, s in enumerate(ordered)}

    values = {s: rnd.randrange(0, 10_000) for s in ordered}
    vdf = spark.createDataFrame(list(values.items()), "seq bigint, v bigint")
    got = {r.seq: r.max_before for r in running_max_before(vdf, "seq", "v", partitions=6).collect()}
    best = None
    for s in ordered:
        assert got[s] == best
        best = values[s] if best is None else max(best, values[s])


def test_check_landing_path(spark, scratch, tiny_dir):
    from sluice.sources.landing import check_landing_path

    with pytest.raises(ValueError):
        check_landing_path(spark, scratch + "/missing")
    records = read_table(spark, tiny_dir, "shipment_records")
    empty = records.limit(0).drop("batch_id", "file_name")
    empty.coalesce(1).write.parquet(f"{scratch}/only_empty/b0")
    with pytest.raises(ValueError):
        check_landing_path(spark, f"{scratch}/only_empty")
    one = records.where(F.col("batch_id") == records.first().batch_id).drop("batch_id", "file_name")
    one.coalesce(1).write.parquet(f"{scratch}/mixed/b1")
    empty.coalesce(1).write.parquet(f"{scratch}/mixed/b2")
    got = {r.batch_id: (r.data_files, r.empty_files, r.row_count, r.has_data)
           for r in check_landing_path(spark, f"{scratch}/mixed").collect()}
    assert got == {"b1": (1, 0, one.count(), True), "b2": (1, 1, 0, False)}


def test_landing_folder_names_with_spaces_and_qualified_base(spark, scratch, tiny_dir):
    records = read_table(spark, tiny_dir, "shipment_records")
    one = records.where(F.col("batch_id") == records.first().batch_id).drop("batch_id", "file_name")
    one.coalesce(1).write.parquet(f"{scratch}/land area/folder one+1")
    area = ParquetLandingArea(spark, f"file://{scratch}/land area/")
    listing = area.files().collect()
    assert {r.batch_id for r in listing} == {"folder one+1"}
    assert all(r.file_path.startswith("landing/folder one+1/") for r in listing)
    rows = area.records(["folder one+1"]).collect()
    assert len(rows) == one.count() and {r.batch_id for r in rows} == {"folder one+1"}
    assert {r.file_name for r in rows} <= {r.file_name for r in listing}


def test_read_landing_folders_reads_every_folder_by_default(spark, scratch, tiny_dir):
    from sluice.sources.landing import read_landing_folders

    records = read_table(spark, tiny_dir, "shipment_records")
    ids = sorted(r.batch_id for r in records.select("batch_id").distinct().collect())[:3]
    for b in ids:
        records.where(F.col("batch_id") == b).drop("batch_id", "file_name").coalesce(1).write.parquet(f"{scratch}/l/{b}")
    rows = read_landing_folders(spark, f"{scratch}/l")
    assert sorted({r.batch_id for r in rows.collect()}) == ids
    assert rows.count() == records.where(F.col("batch_id").isin(ids)).count()
    only = read_landing_folders(spark, f"{scratch}/l", [ids[0], "missing"])
    assert {r.batch_id for r in only.collect()} == {ids[0]}
