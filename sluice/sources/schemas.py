"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips schema inference (a Spark job that
reads file footers) and pins column types, so a file that lacks a column
reads it as null instead of failing or changing the table's shape.
"""

from __future__ import annotations

ITEMS = "array<struct<sku:string,qty:bigint>>"

SCHEMAS: dict[str, str] = {
    "shipment_records": (
        "batch_id string, file_name string, shipment_id string, shipment_last_modified_datetime string, "
        f"seq bigint, status string, carrier string, origin string, destination string, weight double, "
        f"fragile boolean, items {ITEMS}, notes string"
    ),
    "shipment_snapshot": (
        "shipment_id string, shipment_last_modified_datetime timestamp, seq bigint, status string, "
        "carrier string, origin string, destination string, weight double, fragile boolean, "
        f"items {ITEMS}, notes string"
    ),
    "processed_batches": "batch_id string, processed_timestamp timestamp, status string, run_id bigint",
    "landing_files": "file_path string, batch_id string, file_name string, size_bytes bigint, modified_at timestamp",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "text_lines": "file_path string, line_no bigint, value string",
    "stream_lines": "seq bigint, event_time timestamp, producer string, value string",
}
