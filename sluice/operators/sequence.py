"""Global order statistics without a single-partition window.

``Window.orderBy(col)`` with no partition moves every row into one task.
These helpers compute the same results for a whole table in parallel:

1. range-partition by the ordering column, sort within partitions, and cut
   the lineage with ``checkpoint()`` (to ``spark.checkpoint.dir``), which
   fixes partition membership and order for the next steps;
2. reduce each partition to one small row (its row count, or its maximum)
   and bring those rows - one per partition, a proven bound - to Spark's
   driver to form per-partition offsets;
3. combine each row's position inside its partition with its partition's
   offset. The offsets are broadcast; they hold one row per partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered_partitions(df: DataFrame, order_col: str, partitions: int | None) -> DataFrame:
    """Range-partitioned by ``order_col``, sorted within partitions, lineage cut.
    Without an explicit count, adaptive execution sizes the ranges."""
    if partitions:
        ranged = df.repartitionByRange(partitions, F.col(order_col))
    else:
        ranged = df.repartitionByRange(F.col(order_col))
    return ranged.sortWithinPartitions(order_col).checkpoint(eager=True)


def _position_in_partition() -> F.Column:
    """0-based position of a row inside its partition (ids are consecutive from
    ``partition_id << 33`` within each task)."""
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)


def dense_rank_of(values: DataFrame, column: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``column, rank_col``: the 0-based rank of every distinct non-null value
    in ascending order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ordered = _ordered_partitions(distinct, column, partitions)
    tagged = ordered.select(column, F.spark_partition_id().alias("_pid"), _position_in_partition().alias("_pos"))
    sizes = sorted(
        (r._pid, r.n)
        for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in sizes)][:-1]
    spark = values.sparkSession
    offsets = spark.createDataFrame(
        [(pid, start) for (pid, _), start in zip(sizes, starts)], "_pid int, _offset bigint"
    )
    return tagged.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_pos")).alias(rank_col)
    )


def running_max_before(
    rows: DataFrame, order_col: str, value_col: str, out_col: str = "max_before", partitions: int | None = None
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows with a strictly
    smaller ``order_col`` (null when there is none). ``order_col`` must be
    unique in ``rows``."""
    ordered = _ordered_partitions(rows.select(order_col, value_col), order_col, partitions)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    maxima = sorted(
        (r._pid, r.m) for r in tagged.groupBy("_pid").agg(F.max(value_col).alias("m")).collect()
    )
    carry = []
    best = None
    for pid, m in maxima:
        carry.append((pid, best))
        if m is not None and (best is None or m > best):
            best = m
    spark = rows.sparkSession
    value_type = dict(rows.dtypes)[value_col]
    carries = spark.createDataFrame(carry, f"_pid int, _carry {value_type}")
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value_col).over(w))
    return local.join(F.broadcast(carries), "_pid").select(
        order_col,
        value_col,
        F.greatest("_local", "_carry").alias(out_col),
    )


def next_in_group(rows: DataFrame, group: str, order_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the next greater ``order_col`` of the same ``group``, null for
    its last row. Both together must be unique and not null. A group of any size is
    spread over range partitions; only their first rows, one per partition, are
    compared across them."""
    keys = [group, order_col]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    firsts = sorted(tagged.groupBy("_pid").agg(F.min(F.struct(*keys)).alias("first")).collect())
    types = dict(rows.dtypes)
    carries = rows.sparkSession.createDataFrame(
        [(before._pid, *after.first) for before, after in zip(firsts, firsts[1:])],
        f"_pid int, _group {types[group]}, _next {types[order_col]}",
    )
    w = Window.partitionBy("_pid").orderBy(*keys)
    following = F.when(F.lead(group).over(w) == F.col(group), F.lead(order_col).over(w))
    is_last = F.lead(group).over(w).isNull()
    local = tagged.withColumn(out_col, following).withColumn("_last", is_last)
    carried = F.when(F.col("_last") & (F.col("_group") == F.col(group)), F.col("_next"))
    joined = local.join(F.broadcast(carries), "_pid", "left")
    return joined.withColumn(out_col, F.coalesce(out_col, carried)).select(*rows.columns, out_col)
