"""Validation and per-key reduction of landing records.

A landing record is valid when ``shipment_id`` is not null (empty or blank
text passes) and its version text parses under the landing format. Invalid
records are quarantined with a reason instead of being dropped silently.

The latest row per key is a top-1 window, which Spark limits on both sides
of the shuffle (``WindowGroupLimit``), so a hot shipment that holds a third
of all rows is reduced to one row per map task before it reaches its
reducer.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.versions import parse_version
from sluice.sources.schemas import SCHEMAS

KEY = "shipment_id"
VERSION = "shipment_last_modified_datetime"
REQUIRED_COLUMNS = (KEY, VERSION)

# Columns of the shipment snapshot, in order.
SNAPSHOT_COLUMNS = (
    "shipment_id",
    "shipment_last_modified_datetime",
    "seq",
    "status",
    "carrier",
    "origin",
    "destination",
    "weight",
    "fragile",
    "items",
    "notes",
)
PAYLOAD_COLUMNS = SNAPSHOT_COLUMNS[3:]

#: The parsed version of a checked record, beside the version as it landed.
PARSED = "parsed_version"


@dataclass(frozen=True)
class Feed:
    """What an ingestion needs to know of a feed: the names of its key and its
    version, the columns that decide between equal versions (the greatest value
    wins), and the columns that a snapshot has before its first run."""

    key: str = KEY
    version: str = VERSION
    ties: tuple[str, ...] = ("seq",)
    columns: str = SCHEMAS["shipment_snapshot"]

    @property
    def order(self) -> tuple[str, ...]:
        return (self.version, *self.ties)


SHIPMENTS = Feed()

# Reasons a landing record is quarantined, checked in this order.
NULL_KEY = "NULL_KEY"
NULL_VERSION = "NULL_VERSION"
BAD_VERSION = "BAD_VERSION"


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")


def version_of(df: DataFrame, feed: Feed = SHIPMENTS) -> Column:
    """The record version as a UTC instant; text is parsed, timestamps pass through."""
    dtype = dict(df.dtypes)[feed.version]
    if dtype.startswith("timestamp"):
        return F.col(feed.version).cast("timestamp")
    return parse_version(F.col(feed.version))


def violation_reason(df: DataFrame, feed: Feed = SHIPMENTS, parsed: Column | None = None) -> Column:
    """Why a record is invalid, null when it is valid. ``parsed`` is its version, if known."""
    text = F.col(feed.version)
    parsed = version_of(df, feed) if parsed is None else parsed
    return (
        F.when(F.col(feed.key).isNull(), F.lit(NULL_KEY))
        .when(text.isNull(), F.lit(NULL_VERSION))
        .when(parsed.isNull(), F.lit(BAD_VERSION))
    )


def with_validation(records: DataFrame, feed: Feed = SHIPMENTS) -> DataFrame:
    """Adds ``parsed_version`` (an instant) and ``reason`` (null when valid)."""
    require_columns(records, (feed.key, feed.version))
    reason = violation_reason(records, feed, F.col(PARSED))
    return records.withColumn(PARSED, version_of(records, feed)).withColumn("reason", reason)


def validate_fields(records: DataFrame, strict: bool = False) -> DataFrame:
    """One row per invalid record with its reason; exact repeats each give a row.

    Raises ``ValueError`` when a required column is absent, and in strict
    mode when any violation exists (checked with one bounded ``limit(1)``).
    """
    require_columns(records)
    violations = records.select(
        "batch_id",
        "file_name",
        "seq",
        KEY,
        F.col(VERSION).alias("version_text"),
        violation_reason(records).alias("reason"),
    ).where(F.col("reason").isNotNull())
    if strict and not violations.isEmpty():
        raise ValueError("landing records break the required-field rules")
    return violations


def valid_of(checked: DataFrame, feed: Feed = SHIPMENTS) -> DataFrame:
    """Valid checked records with the parsed version in place of its text."""
    return checked.where(F.col("reason").isNull()).drop("reason", feed.version).withColumnRenamed(PARSED, feed.version)


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records with the parsed version in place of its text."""
    return valid_of(with_validation(records))


def reduced_per_folder(checked: DataFrame, feed: Feed = SHIPMENTS) -> DataFrame:
    """Checked records without the valid ones that lose to another of the same
    key and folder; all invalid ones stay. A hot key is cut down to one row per
    map task and folder before it moves, in a single pass over the records."""
    # an invalid record has a number of its own, so it competes with no other
    apart = F.when(F.col("reason").isNotNull(), F.monotonically_increasing_id())
    keys, order = [feed.key, "batch_id", "_apart"], [PARSED, *feed.ties]
    return top_row_per(checked.withColumn("_apart", apart), keys, order).drop("_apart")


def hash_of(keys: Sequence[str]) -> Column:
    """A number to sort by before ``keys``: ids that begin alike are slow to compare."""
    return F.xxhash64(*keys)


def top_row_per(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the greatest by ``order`` (lexicographic,
    each part descending, nulls last).

    ``row_number() = 1`` over a window plans as a ``WindowGroupLimit`` on both
    sides of the shuffle: each map task keeps only its best row per key
    before anything moves, so a key holding a third of all rows reaches its
    reducer as one row per map task, never as its full row set.
    """
    w = Window.partitionBy(hash_of(keys), *keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    valid: DataFrame,
    order: Sequence[str] = (VERSION, "seq", "batch_id"),
    keep: Sequence[str] | None = None,
    key: str = KEY,
) -> DataFrame:
    """One whole row per ``key``: the greatest by ``order`` (each part
    descending). Rows still tied must be identical in ``keep``, which defaults
    to every column but the key and ``file_name``.
    """
    cols = list(keep) if keep is not None else [c for c in valid.columns if c not in (key, "file_name")]
    return top_row_per(valid, [key], order).select(key, *cols)
