"""From candidate buckets to components of similar sets, without all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.scratch import saved

#: Members that every bucket first compares all others with.
PIVOTS = 3
#: Members of a bucket, outside its largest component, that one task compares with the rest.
BLOCK = 500
#: Numbers of 64 bits in the outline of a set.
WORDS = 16


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows ``bucket``, ``node`` of buckets with more than one node.

    Of several buckets with the same nodes only one is kept, so close copies,
    which meet in many buckets, are compared once. ``buckets`` has no repeats.
    """
    members = buckets.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("print_a"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("print_b"),
    )
    different = members.where("size > 1").groupBy("size", "print_a", "print_b").agg(F.min("bucket").alias("bucket"))
    return buckets.join(different.select("bucket"), "bucket", "left_semi")


def _outlines(sets: DataFrame) -> DataFrame:
    """A short outline of every set, ``word0`` and so on, besides its ``n`` items.

    Every item flips one bit. So two sets differ in at least as many items as
    their outlines do in bits.
    """
    items = sets.select("node", F.explode("items").alias("item"))
    items = items.withColumn("word", F.pmod(F.shiftright("item", 6), F.lit(WORDS)))
    bits = F.bit_xor(F.expr("shiftleft(1L, cast(item & 63 as int))"))
    words = items.groupBy("node", "word").agg(F.count("*").alias("n"), bits.alias("bits"))
    columns = (F.coalesce(F.max(F.when(F.col("word") == k, F.col("bits"))), F.lit(0)).alias(f"word{k}") for k in range(WORDS))
    return words.groupBy("node").agg(F.sum("n").alias("n"), *columns)


def _perhaps_similar(percent: int) -> Column:
    """False only for ``p`` and ``q`` whose sizes or outlines rule out a Jaccard similarity of ``percent``."""
    different = " + ".join(f"bit_count(p.word{k} ^ q.word{k})" for k in range(WORDS))
    return F.expr(
        f"100 * least(p.n, q.n) >= {percent} * greatest(p.n, q.n)"
        f" and {100 + percent} * ({different}) <= {100 - percent} * (p.n + q.n)"
    )


def _similar(percent: int) -> Column:
    """Whether the Jaccard similarity of ``p.items`` and ``q.items`` is at least ``percent``."""
    # the common items, which take long to count, are counted only if the outlines allow the similarity
    common = F.expr(f"{100 + percent}L * size(array_intersect(p.items, q.items)) >= {percent} * (p.n + q.n)")
    return _perhaps_similar(percent) & common


def _placed(buckets: DataFrame) -> DataFrame:
    """The members of every bucket; ``place`` numbers its pivots from 1 and is 0 for all others.

    ``last`` marks a pivot that no other member comes after.
    """
    picks = (F.min(F.struct(F.xxhash64("node", "bucket", F.lit(k)).alias("rank"), "node")) for k in range(PIVOTS))
    pivots = buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.array(*picks).alias("picks"))
    pivots = pivots.select("bucket", "size", F.array_distinct("picks.node").alias("pivots"))
    place = F.array_position("pivots", F.col("node"))
    return buckets.join(pivots, "bucket").select("bucket", "node", place.alias("place"), (place == F.col("size")).alias("last"))


def _across_components(rest: DataFrame, outlines: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of components that a link between two members of a bucket joins.

    Of two members in different components, one at least is outside the largest
    component of the bucket. Only those are compared with all others, in blocks.
    """
    labels = rest.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = labels.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("size"))
    mixed = mixed.where("size > main.n").select(
        "bucket", F.col("main.label").alias("main"), F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("parts")
    )
    rest = saved(rest.join(mixed, "bucket"), "mixed_buckets")
    outside = rest.where("label <> main").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    everyone = rest.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    p = outside.join(outlines, "node").join(sets, "node").alias("p")
    q = everyone.join(outlines, "node").join(sets, "node").alias("q")
    once = F.expr("p.label <> q.label and (q.label = q.main or p.node < q.node)")
    same = F.expr("p.bucket = q.bucket and p.part = q.part")
    return p.join(q, same & once & _similar(percent)).select(F.col("p.label").alias("a"), F.col("q.label").alias("b"))


def linked_components(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components of similar sets, among those that share a bucket.

    ``buckets`` has bigint columns ``bucket`` and ``node``, ``sets`` has ``node``
    and ``items``, an array of distinct integers that is not empty; both are
    saved and have no repeats. Two sets are linked if their Jaccard similarity is at least
    ``similarity`` (in whole percent). Returns ``node`` and ``component`` for the
    nodes that have a link.

    Every bucket first compares its members with a few pivots, which joins large
    groups of copies at a cost linear in their size. Then the members that are
    still in different components are compared, so no link between two
    components is missed. Outlines rule out most unlike sets before their items
    are compared.
    """
    percent = round(similarity * 100)
    placed = saved(_placed(buckets), "pivots")
    outlines = saved(_outlines(sets), "outlines")
    # each pair is compared once, so an outline goes only where another one follows or precedes it
    p = placed.where("place > 0 and not last").join(outlines, "node").alias("p")
    q = placed.where("place <> 1").join(outlines, "node").alias("q")
    pairs = p.join(q, F.expr("p.bucket = q.bucket and (q.place = 0 or p.place < q.place)") & _perhaps_similar(percent))
    ends = F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")
    pairs = saved(pairs.select(*ends).distinct(), "pairs")
    first, second = sets.toDF("a", "first"), sets.toDF("b", "second")
    enough = F.expr(
        f"{100 + percent}L * size(array_intersect(first, second)) >= {percent}L * (size(first) + size(second))"
    )
    near = pairs.join(first, "a").join(second, "b").where(enough)
    components = saved(connected_components(near.select("a", "b")), "components")
    rest = (
        placed.where("place = 0")
        .join(components, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("label"))
    )
    further = _across_components(saved(rest, "labelled"), outlines, sets, percent)
    return saved(connected_components(components.toDF("a", "b").union(further)), "components")
