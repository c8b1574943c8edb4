"""Change detection and upsert of the shipment snapshot.

The snapshot keeps one row per ``shipment_id`` and no history (type 1). An
incoming winner is an ``INSERT`` when its key is absent, an ``UPDATE`` when its
version is strictly later than the stored one, and a ``SKIP`` otherwise
(whatever the payload). The upsert itself does not compare versions: the
guard is change detection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.records import KEY, SHIPMENTS, SNAPSHOT_COLUMNS, Feed, hash_of

INSERT = "INSERT"
UPDATE = "UPDATE"
SKIP = "SKIP"
#: Written by a withdrawal only: the key has no row any more.
DELETE = "DELETE"

#: Columns of a change set that describe the change, not the row.
ABOUT_CHANGE = ("operation_type", "current_version", "file_name", "is_last")


def _current(snapshot: DataFrame, feed: Feed) -> DataFrame:
    # Only the columns that decide are read: the key, the version and, where the
    # snapshot tells which folder a row came from, the folder and the tie-breaks.
    from_folder = [F.lit(None).cast("string").alias("_folder"), F.lit(None).cast("int").alias("_ties")]
    if "batch_id" in snapshot.columns:
        from_folder = [F.col("batch_id").alias("_folder"), F.struct(*feed.ties).alias("_ties")]
    return snapshot.select(
        F.col(feed.key), F.col(feed.version).alias("current_version"), F.lit(True).alias("_present"), *from_folder
    )


def _completes(snapshot: DataFrame, feed: Feed) -> F.Column:
    """True for a row that beats the stored one of the same folder and version:
    the folder's files arrived in several parts."""
    if "batch_id" not in snapshot.columns:
        return F.lit(False)
    same = (F.col("batch_id") == F.col("_folder")) & (F.col(feed.version) == F.col("current_version"))
    return F.coalesce(same & (F.struct(*feed.ties) > F.col("_ties")), F.lit(False))


def classify(
    winners: DataFrame, snapshot: DataFrame, op_col: str = "operation_type", feed: Feed = SHIPMENTS
) -> DataFrame:
    """Winners with ``op_col`` (INSERT, UPDATE or SKIP) and ``current_version``."""
    joined = winners.join(_current(snapshot, feed), feed.key, "left")
    later = (F.col(feed.version) > F.col("current_version")) | _completes(snapshot, feed)
    operation = F.when(F.col("_present").isNull(), INSERT).when(later, UPDATE).otherwise(SKIP)
    return joined.withColumn(op_col, operation).drop("_present", "_folder", "_ties")


def detect_changes(winners: DataFrame, snapshot: DataFrame, feed: Feed = SHIPMENTS) -> DataFrame:
    """The INSERT and UPDATE winners only: the key, ``operation_type``, then
    the winner's version, tie-breaks, batch_id and payload."""
    rest = [c for c in winners.columns if c != feed.key]
    return (
        classify(winners, snapshot, feed=feed)
        .where(F.col("operation_type") != SKIP)
        .select(feed.key, "operation_type", *rest)
    )


def upsert(snapshot: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """Every change-set row plus every snapshot row whose key is not in it. A
    column that one of both lacks is null in its rows."""
    kept = snapshot.join(changes.select(key), key, "left_anti").select(*snapshot.columns)
    return kept.unionByName(changes.drop(*ABOUT_CHANGE), allowMissingColumns=True)


def sequential_classify(folder_winners: DataFrame, snapshot: DataFrame, feed: Feed = SHIPMENTS) -> DataFrame:
    """Classify per-folder winners as if folders were applied one at a time in
    ascending ``batch_id`` order.

    Applying folders one by one keeps, per key, the stored version equal to
    the running maximum; so folder f's winner is an INSERT when neither the
    snapshot nor an earlier folder had the key, an UPDATE when its version
    beats the maximum of the snapshot and all earlier folders, and ignored
    otherwise. A window per key over at most one row per folder computes
    that in one pass instead of one snapshot rewrite per folder. Of a key's
    changes, ``is_last`` marks the one that stays.
    """
    w = Window.partitionBy("_hash", feed.key).orderBy("batch_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    # The window comes first: the join then needs no second sort of whole rows.
    # Every change has a later version than those before it, so the latest one stays.
    latest = F.max(feed.version).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = folder_winners.withColumn("_hash", hash_of([feed.key])).withColumns(
        {"_prior": F.max(feed.version).over(earlier), "_nth": F.row_number().over(w), "is_last": F.col(feed.version) == latest}
    )
    stored_rows = _current(snapshot, feed).withColumn("_hash", hash_of([feed.key]))
    joined = ranked.join(stored_rows, ["_hash", feed.key], "left").drop("_hash")
    prior_max = F.col("_prior")
    stored = F.greatest(F.col("current_version"), prior_max)
    still_stored = F.coalesce(prior_max <= F.col("current_version"), F.lit(True))
    later = (F.col(feed.version) > stored) | (_completes(snapshot, feed) & still_stored)
    seen_before = F.col("_present").isNotNull() | (F.col("_nth") > 1)
    operation = F.when(~seen_before, INSERT).when(later, UPDATE).otherwise(SKIP)
    return joined.withColumn("operation_type", operation).drop("_present", "_folder", "_ties", "_prior", "_nth")


def with_replacing_run(rows: DataFrame, keys: Sequence[str], run: str = "_run") -> DataFrame:
    """Adds ``_until``: per ``keys``, the next higher value of ``run``, null for the
    rows that no later run replaced."""
    newer = Window.partitionBy(hash_of(keys), *keys).orderBy(F.desc(run)).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_until", F.min(run).over(newer))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose row differs between two snapshots: ``change`` is ADDED,
    REMOVED or CHANGED, and ``changed_columns`` names the columns that differ
    (nulls compare equal, lists element by element), in column order.

    A full outer join on the key: both snapshots are shuffled once, by key.
    """
    cols = [c for c in SNAPSHOT_COLUMNS if c != KEY]
    before = old.select(KEY, *[F.col(c).alias("o_" + c) for c in cols], F.lit(True).alias("_old"))
    after = new.select(KEY, *[F.col(c).alias("n_" + c) for c in cols], F.lit(True).alias("_new"))
    joined = before.join(after, KEY, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col("o_" + c).eqNullSafe(F.col("n_" + c)), F.lit(c)) for c in cols]),
        lambda name: name.isNotNull(),
    )
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = (
        F.when(F.col("_old").isNull(), F.lit("ADDED"))
        .when(F.col("_new").isNull(), F.lit("REMOVED"))
        .when(F.size(differing) > 0, F.lit("CHANGED"))
    )
    return joined.select(
        KEY,
        change.alias("change"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())
