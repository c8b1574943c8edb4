"""Stream jobs read a table the same way whether it is one file or a folder of files."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from sluice.plans import streams

JOBS = (
    streams.streaming_word_count,
    streams.stream_lines_capture,
    streams.event_time_assignment,
    streams.stream_count_per_producer,
    streams.stream_replay_dedupe,
    streams.streaming_snapshot_ingestion,
)


@pytest.fixture(scope="module")
def folder_tables(spark, tiny_dir):
    from sluice.sources.files import fresh_dir

    out = fresh_dir(spark, "folder_tables")
    for name in os.listdir(tiny_dir):
        if name.startswith(("stream_lines", "shipment", "processed", "landing")):
            spark.read.parquet(f"{tiny_dir}/{name}").repartition(3).write.parquet(f"{out}/{name}")
    # a neighbour whose name begins like the table's must not be read
    spark.read.parquet(f"{tiny_dir}/stream_lines.parquet").write.parquet(f"{out}/stream_lines_old.parquet")
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_folder_table_gives_the_rows_of_the_file(spark, tiny_dir, folder_tables, job):
    rows = spark_rows(job(spark, folder_tables))
    assert rows
    assert rows == spark_rows(job(spark, tiny_dir))
