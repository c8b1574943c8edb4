"""Reports over landing records, the landing listing and the snapshot.

Landing data is skewed: one shipment can hold a large share of all rows.
Every per-key report therefore aggregates before it shuffles (partial
aggregates, or a first aggregate per (key, folder) that bounds a key to one
row per folder), and no report gathers a key's rows into one task or list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.versions import DEFAULT_FORMATS, parse_version_multi
from sluice.operators import records as rec
from sluice.operators.ledger import SUCCESS
from sluice.operators.text import top_n
from sluice.sources.landing import is_data_file

KEY = rec.KEY
VERSION = rec.VERSION


def parse_versions(records: DataFrame) -> DataFrame:
    """``batch_id, seq, version_text, version`` for every record (repeats kept)."""
    return records.select(
        "batch_id", "seq", F.col(VERSION).alias("version_text"), rec.version_of(records).alias("version")
    )


def parse_versions_multi(records: DataFrame, formats=None) -> DataFrame:
    """Like :func:`parse_versions`, trying an ordered list of formats; adds ``matched``."""
    parsed = parse_version_multi(F.col(VERSION), formats or DEFAULT_FORMATS)
    return records.select(
        "batch_id", "seq", F.col(VERSION).alias("version_text"), parsed.alias("p")
    ).select("batch_id", "seq", "version_text", "p.matched", "p.version")


def quarantine_report(records: DataFrame) -> DataFrame:
    """Invalid records per folder and reason: rows and distinct non-null keys.

    The same rules as an ingestion run decide validity, so the report shows
    which folders (and producers) break the version format before a run
    quarantines their rows.
    """
    bad = rec.with_validation(records).where(F.col("reason").isNotNull())
    return bad.groupBy("batch_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
    )


def batch_profile(records: DataFrame) -> DataFrame:
    """Per folder: rows, distinct rows, distinct and null keys, invalid
    versions of keyed rows, and the valid version range.

    Rows with equal (batch_id, seq) are copies of one record (a landing
    guarantee), so distinct rows are counted on that pair instead of on
    every column, which keeps the shuffle to two columns.
    """
    checked = rec.with_validation(records)
    per_copy = checked.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = per_copy.groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    main = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_if(F.col(KEY).isNotNull() & F.col(rec.PARSED).isNull()).alias("bad_versions"),
        F.min(F.when(F.col("reason").isNull(), F.col(rec.PARSED))).alias("min_version"),
        F.max(F.when(F.col("reason").isNull(), F.col(rec.PARSED))).alias("max_version"),
    )
    return main.join(distinct_rows, "batch_id").select(
        "batch_id", "row_count", "distinct_rows", "distinct_keys", "null_keys",
        "bad_versions", "min_version", "max_version",
    )


def updates_per_shipment(records: DataFrame) -> DataFrame:
    """Per non-null key: rows, valid rows, distinct folders and valid version range.

    A first aggregate per (key, folder) bounds each key to one row per
    folder; the second aggregate per key then needs no distinct rewrite.
    """
    checked = rec.with_validation(records).where(F.col(KEY).isNotNull())
    valid_version = F.when(F.col("reason").isNull(), F.col(rec.PARSED))
    per_folder = checked.groupBy(KEY, "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        F.min(valid_version).alias("first_version"),
        F.max(valid_version).alias("last_version"),
    )
    return per_folder.groupBy(KEY).agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("valid_records").cast("bigint").alias("valid_records"),
        F.count(F.lit(1)).alias("batches"),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )


def busiest_shipments(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most records; ties by key in code-point order."""
    counts = records.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("records"))
    return top_n(counts, n, KEY, "records").select(KEY, "records", "rank")


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of two or more identical records: ``batch_id, seq, shipment_id, copies``.

    Rows with equal (batch_id, seq) are copies (a landing guarantee), so the
    groups are formed on that pair; a record delivered again in another
    folder differs in batch_id and is not a duplicate here.
    """
    return (
        records.groupBy("batch_id", "seq")
        .agg(F.first(KEY, ignorenulls=False).alias(KEY), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_id", "seq", KEY, "copies")
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Records (equal in every column but batch_id and file_name) found in two
    or more folders: ``seq, shipment_id, folders, first_batch_id, last_batch_id``.

    Copies inside a folder are collapsed first on (batch_id, seq); then the
    record content is the grouping key, with nulls equal and lists compared
    element by element.
    """
    content = [c for c in records.columns if c not in ("batch_id", "file_name")]
    one_per_folder = records.groupBy("batch_id", "seq").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in content if c != "seq"]
    )
    grouped = one_per_folder.groupBy(*content).agg(
        F.count(F.lit(1)).alias("folders"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return grouped.where(F.col("folders") >= 2).select("seq", KEY, "folders", "first_batch_id", "last_batch_id")


def late_records(records: DataFrame) -> DataFrame:
    """Valid records older than a valid version of the same key in an earlier folder.

    Per (key, folder) the latest valid version is aggregated first; a window
    per key over those few rows gives the newest version of all earlier
    folders, which is joined back to the records on (key, folder).
    """
    valid = rec.valid_records(records)
    per_folder = valid.groupBy(KEY, "batch_id").agg(F.max(VERSION).alias("folder_max"))
    w = Window.partitionBy(KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = per_folder.select(KEY, "batch_id", F.max("folder_max").over(w).alias("newest_before")).where(
        F.col("newest_before").isNotNull()
    )
    late = valid.join(before, [KEY, "batch_id"]).where(F.col(VERSION) < F.col("newest_before"))
    return late.select(
        "batch_id",
        "seq",
        KEY,
        F.col(VERSION).alias("version"),
        "newest_before",
        (F.unix_seconds("newest_before") - F.unix_seconds(VERSION)).alias("lag_seconds"),
    )


def snapshot_freshness(records: DataFrame, log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Keys whose latest valid version in processed folders is newer than the
    snapshot's, or missing from it: ``shipment_id, landed_version, snapshot_version``."""
    processed = log.where(F.col("status") == SUCCESS).select("batch_id").distinct()
    valid = rec.valid_records(records.join(processed, "batch_id", "left_semi"))
    landed = valid.groupBy(KEY).agg(F.max(VERSION).alias("landed_version"))
    snap = snapshot.select(KEY, F.col(VERSION).alias("snapshot_version"), F.lit(True).alias("_in"))
    joined = landed.join(snap, KEY, "left")
    return joined.where(
        F.col("_in").isNull() | (F.col("landed_version") > F.col("snapshot_version"))
    ).select(KEY, "landed_version", "snapshot_version")


def versions_per_day(records: DataFrame) -> DataFrame:
    """Valid records per UTC calendar day of the version and per raw status."""
    valid = rec.valid_records(records)
    # Whole days since the epoch: the UTC date whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(VERSION) / 86400).cast("int"))
    return valid.groupBy(day.alias("version_date"), "status").agg(F.count(F.lit(1)).alias("records"))


def shipment_items_flat(snapshot: DataFrame) -> DataFrame:
    """One row per line item (1-based position, nulls kept); shipments with no
    items give one row with null position, sku and qty."""
    return snapshot.select(KEY, F.posexplode_outer("items").alias("pos", "item")).select(
        KEY,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.sku").alias("sku"),
        F.col("item.qty").alias("qty"),
    )


def items_per_sku(snapshot: DataFrame) -> DataFrame:
    """Per sku (null its own row): distinct shipments, item lines and total qty.

    Aggregated per (sku, shipment) first, so the shipment count needs no
    distinct rewrite.
    """
    items = snapshot.select(KEY, F.explode("items").alias("item")).select(
        KEY, F.col("item.sku").alias("sku"), F.col("item.qty").alias("qty")
    )
    per_shipment = items.groupBy("sku", KEY).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")
    )
    return per_shipment.groupBy("sku").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("lines").cast("bigint").alias("item_lines"),
        F.sum("qty").cast("bigint").alias("total_qty"),
    )


def landing_input_check(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per folder: data files, data files without rows, rows, and whether it has data.

    Raises ``ValueError`` when the listing holds no data file or no folder
    has rows (one bounded aggregate reaches Spark's driver for the check).
    """
    data_files = files.where(is_data_file(F.col("file_name"))).select("batch_id", "file_name")
    rows_per_file = records.groupBy("batch_id", "file_name").agg(F.count(F.lit(1)).alias("rows"))
    per_file = data_files.join(rows_per_file, ["batch_id", "file_name"], "left")
    per_batch_files = per_file.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("data_files"),
        F.count_if(F.col("rows").isNull()).alias("empty_files"),
    )
    rows_per_batch = rows_per_file.groupBy("batch_id").agg(F.sum("rows").alias("row_count"))
    result = (
        files.select("batch_id").distinct()
        .join(per_batch_files, "batch_id", "left")
        .join(rows_per_batch, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("data_files", F.lit(0)).cast("bigint").alias("data_files"),
            F.coalesce("empty_files", F.lit(0)).cast("bigint").alias("empty_files"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
        .withColumn("has_data", F.col("row_count") > 0)
    )
    totals = result.agg(F.sum("data_files").alias("files"), F.max(F.col("has_data").cast("int")).alias("any")).first()
    if not totals.files:
        raise ValueError("the landing area lists no Parquet data file")
    if not totals.any:
        raise ValueError("no landing folder holds any row")
    return result


def landing_lag_quantiles(
    records: DataFrame, files: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per folder: quantiles of (file write time - record version) in seconds.

    ``percentile_approx`` keeps a bounded sketch per folder and task; each
    reported value is a real lag whose rank is within count/``accuracy`` of
    the exact rank.
    """
    valid = rec.valid_records(records)
    lag = (F.unix_seconds("modified_at") - F.unix_seconds(VERSION)).alias("lag")
    lags = valid.join(files.select("batch_id", "file_name", "modified_at"), ["batch_id", "file_name"]).select(
        "batch_id", lag
    )
    q = F.percentile_approx("lag", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}_seconds" for x in quantiles]
    return lags.groupBy("batch_id").agg(q.alias("q")).select(
        "batch_id", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_keys_per_batch(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per folder: HyperLogLog++ estimate of distinct non-null keys."""
    return records.groupBy("batch_id").agg(
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("est_keys")
    )
