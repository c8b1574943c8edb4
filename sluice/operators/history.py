"""What shipments were at any time, from the landing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.records import KEY, PAYLOAD_COLUMNS, VERSION, top_row_per, valid_records
from sluice.operators.sequence import next_in_group


def version_history(records: DataFrame) -> DataFrame:
    """One row per key and distinct valid version, with the period in which it was
    current: from the version itself to the key's next one, which is null for the
    latest. Of several rows with one version, the highest seq, then the greatest
    batch_id, counts."""
    versions = top_row_per(valid_records(records), [KEY, VERSION], ["seq", "batch_id"])
    versions = versions.select(KEY, F.col(VERSION).alias("valid_from"), "seq", *PAYLOAD_COLUMNS)
    periods = next_in_group(versions, KEY, "valid_from", "valid_to")
    return periods.select(KEY, "valid_from", "valid_to", "seq", *PAYLOAD_COLUMNS)


def _utc_day(instant: str) -> F.Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def status_at_day_ends(records: DataFrame) -> DataFrame:
    """How many shipments stood in each status at the end of every UTC day with a
    valid version.

    Each shipment adds one to its new status and takes one from its last on the
    days on which it has news. Those changes are summed per day and status, and
    running sums over the days give the counts; no table holds every shipment on
    every day."""
    valid = valid_records(records).select(KEY, VERSION, "seq", "batch_id", "status", _utc_day(VERSION).alias("day"))
    last = top_row_per(valid, [KEY, "day"], [VERSION, "seq", "batch_id"])
    earlier = Window.partitionBy(KEY).orderBy("day")  # one row per shipment and day
    news = last.select("day", "status", F.lag("status").over(earlier).alias("old"), F.row_number().over(earlier).alias("nth"))
    steps = F.array(
        F.struct(F.col("status"), F.lit(1).alias("step")),
        F.when(F.col("nth") > 1, F.struct(F.col("old").alias("status"), F.lit(-1).alias("step"))),
    )
    changes = (
        news.select("day", F.explode(F.array_compact(steps)).alias("change"))
        .groupBy("day", "change.status").agg(F.sum("change.step").alias("step"))
    )
    # From here on, rows are days and statuses, not shipments.
    days = changes.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("i"))
    by_status = Window.partitionBy("status").orderBy("i")
    totals = changes.join(days, "day").select(
        "status", "i", F.sum("step").over(by_status).alias("shipments"), F.lead("i").over(by_status).alias("next")
    )
    end = F.coalesce("next", F.lit(days.count() + 1)) - 1
    spread = totals.where("shipments > 0").select("status", "shipments", F.explode(F.sequence("i", end)).alias("i"))
    return spread.join(days, "i").select("day", "status", F.col("shipments").cast("bigint"))
