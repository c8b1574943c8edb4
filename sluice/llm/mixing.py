"""Interleaving sources at target weights, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.scratch import saved
from sluice.sources.tables import table_path

#: Characters of text in a block, the unit in which sources take turns.
BLOCK_CHARS = 1 << 18
#: Blocks whose documents are numbered together.
CHUNK_BLOCKS = 64
#: Blocks in a full cycle, about: the sum of the default weights.
CYCLE = 100


def _weights(sizes: DataFrame, weights: dict[str, int] | None) -> DataFrame:
    """Sources with their whole-number weights; by default in proportion to the root of their size."""
    if weights is None:
        total = sizes.agg(F.sum(F.sqrt("size"))).first()[0] or 1.0
        return sizes.withColumn("weight", F.greatest(F.lit(1), F.round(F.sqrt("size") * CYCLE / total)).cast("bigint"))
    given = F.lit(1).cast("bigint")
    for source, weight in weights.items():
        given = F.when(F.col("source") == source, F.lit(weight).cast("bigint")).otherwise(given)
    return sizes.withColumn("weight", given)


def _blocks(sized: DataFrame, sizes: DataFrame) -> DataFrame:
    """Put every document in a block of its source: equal shares of the source's text, in hash order."""
    chunk_chars = BLOCK_CHARS * CHUNK_BLOCKS
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("total") / chunk_chars))
    totals = sizes.select("source", F.col("size").alias("total"))
    dealt = saved(sized.join(totals, sized.source.eqNullSafe(totals.source)).select(sized["*"], chunk.alias("chunk")), "chunks")
    per_chunk = dealt.groupBy("source", "chunk").agg(F.sum("size").alias("chunk_size"))
    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(per_chunk.withColumn("start", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0))), "chunk_starts")
    starts = starts.select(F.col("source").alias("s"), F.col("chunk").alias("c"), "start")
    before = Window.partitionBy("source", "chunk").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("rank", F.xxhash64("id", F.lit(1)))
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
    return placed.select("id", "source", "rank", F.floor((F.col("start") + F.col("before")) / BLOCK_CHARS).alias("block"))


def _earliest_deadline_first(jobs: Column) -> Column:
    """Give each slot of a cycle to the released block with the earliest deadline."""
    start = F.struct(jobs.alias("open"), F.slice(jobs, 1, 0).alias("done"))

    def step(state: Column, slot: Column) -> Column:
        ready = F.filter(state["open"], lambda job: job["release"] <= slot)
        chosen = F.slice(ready, 1, 1)  # jobs are sorted by deadline
        return F.struct(
            F.filter(state["open"], lambda job: job != F.element_at(chosen, 1)).alias("open"),
            F.concat(state["done"], chosen).alias("done"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(jobs) - 1), start, step, lambda state: state["done"])


def schedule(blocks: DataFrame) -> DataFrame:
    """Order the blocks of all sources: ``cycle`` and ``slot`` for every ``source`` and ``block``.

    ``blocks`` has one row per source and block, with the source's ``weight``.
    A cycle takes as many blocks of a source as its weight, or what is left of
    it. In a cycle of L blocks, the k-th of a source's q blocks is released at
    slot (k - 1) * L / q and due by slot k * L / q. These windows can always be
    kept, so a source is never a whole block ahead or behind.
    """
    own = Window.partitionBy("source").orderBy("block")
    numbered = blocks.withColumn("n", F.row_number().over(own) - 1)
    numbered = numbered.withColumn("cycle", F.floor(F.col("n") / F.col("weight")))
    share = F.count("*").over(Window.partitionBy("cycle", "source"))
    length = F.count("*").over(Window.partitionBy("cycle"))
    job = numbered.withColumns({"share": share, "length": length, "k": F.col("n") % F.col("weight")}).select(
        "cycle",
        F.struct(
            F.ceil((F.col("k") + 1) * F.col("length") / F.col("share")).alias("deadline"),
            F.floor(F.col("k") * F.col("length") / F.col("share")).alias("release"),
            "source",
            "block",
        ).alias("job"),
    )
    cycles = job.groupBy("cycle").agg(F.sort_array(F.collect_list("job")).alias("jobs"))
    order = cycles.select("cycle", F.posexplode(_earliest_deadline_first(F.col("jobs"))).alias("slot", "job"))
    return order.select("cycle", "slot", "job.source", "job.block")


def mix_sources(
    docs: DataFrame,
    weights: dict[str, int] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Give every document its place in a mixture of the sources.

    ``weights`` are blocks per cycle; a source that it does not name has 1.
    Returns ``<id>``, ``<source>``, ``block`` (of that source), ``cycle``,
    ``slot`` (in the cycle) and ``rank`` (within the block). Ordering by the
    last three gives the mixture. No document is left out or repeated: once a
    source is used up, the others go on at their weights.

    A null source is a source of its own; null texts count as empty; rows with
    a null id are placed like any other; other columns are ignored.
    """
    size = F.coalesce(F.length(text_column), F.lit(0)) + 1
    sized = saved(
        docs.select(
            F.col(id_column).cast("bigint").alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size")
        ),
        "sizes",
    )
    sizes = _weights(saved(sized.groupBy("source").agg(F.sum("size").alias("size")), "source_sizes"), weights)
    placed = saved(_blocks(sized, sizes), "blocks")
    weight = sizes.select(F.col("source").alias("s"), "weight")
    blocks = placed.select("source", "block").distinct()
    order = saved(schedule(blocks.join(weight, F.col("source").eqNullSafe(F.col("s"))).drop("s")), "schedule")
    order = order.select(F.col("source").alias("s"), F.col("block").alias("b"), "cycle", "slot")
    mixed = placed.join(order, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    return mixed.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "block", "cycle", "slot", "rank")


def in_mixed_order(docs: DataFrame, weights: dict[str, int] | None = None, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, sorted into the mixture."""
    places = mix_sources(docs, weights, id_column).groupBy(id_column)
    places = places.agg(F.min(F.struct("cycle", "slot", "rank")).alias("place"))
    joined = docs.join(places, docs[id_column].cast("bigint").eqNullSafe(places[id_column]), "left")
    return joined.orderBy(places["place"]).select(*(docs[c] for c in docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as a mixture in which large sources weigh less than their size."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
