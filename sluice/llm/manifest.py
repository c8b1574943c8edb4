"""A Merkle tree over the rows of a dataset, with a proof for every row."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.scratch import saved

#: Levels of the tree below the root of a leaf partition: 4,096 leaves.
LEVELS = 12
#: Number of the tree whose leaves are the roots of all groups.
TOP = -1

_NODE = "tree bigint, n bigint, level int, at bigint, digest string"
_REQUEST = "tree bigint, part bigint, asked bigint, level int, at bigint"


def leaf_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value as ``-`` if null, else as its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _parent(left: str, right: str = "") -> str:
    return hashlib.sha256((left + right).encode()).hexdigest()


def missing_nodes(places: Iterable[int], n: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the given ones of ``n`` leaves, give all of their proofs."""
    known, level, missing = set(places), 0, []
    while n > 1:
        siblings = {place ^ 1 for place in known} - known
        missing += [(level, place) for place in sorted(siblings) if place < n]
        known, n, level = {place >> 1 for place in known}, (n + 1) >> 1, level + 1
    return missing


def _placed(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """Number all rows from 0 in the order of some columns, as ``place``; equal rows may spread over several tasks."""
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    keys = [*order, "copy"]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
    rows = saved(ranged.withColumn("row", F.monotonically_increasing_id()), label)
    task = F.shiftright("row", 33)
    tasks = rows.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = tasks.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("row") - F.shiftleft("task", 33)
    return rows.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("place", place).drop("task", "start", "row")


def _climb(levels: int, all_levels: bool) -> Callable[[pa.Table], pa.Table]:
    """A function for the nodes above consecutive ones: up to ``levels`` levels, or the last of them only."""
    return lambda nodes: _above(nodes, levels, all_levels)


def _above(nodes: pa.Table, levels: int, all_levels: bool) -> pa.Table:
    nodes = nodes.sort_by("at")
    tree, n, level, at = (nodes.column(name)[0].as_py() for name in ("tree", "n", "level", "at"))
    digests = nodes.column("digest").to_pylist()
    left, found = (n + (1 << level) - 1) >> level, []
    for _ in range(levels):
        if left == 1:
            break
        digests = [_parent(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        left, level, at = (left + 1) >> 1, level + 1, at >> 1
        found = [*(found if all_levels else []), *((tree, n, level, at + i, digest) for i, digest in enumerate(digests))]
    if not found and not all_levels:
        found = [(tree, n, level, at, digests[0])]
    columns = list(zip(*found)) or [[]] * 5
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "n", "level", "at", "digest"])


def _upper_nodes(leaves: DataFrame, most: int, levels: int, whole: bool) -> DataFrame:
    """Nodes of trees with at most ``most`` leaves: from the roots of leaf partitions up, or all if ``whole``."""
    part = ["tree", F.shiftright("at", levels)]
    tier = leaves.select("tree", "n", F.lit(0).alias("level"), "at", "digest")
    tiers = [tier] if whole else []
    level = 0
    while level == 0 or most > 1 << level:
        nodes = saved(tier.groupBy(*part).applyInArrow(_climb(levels, whole or level > 0), _NODE), "tree_nodes")
        tiers.append(nodes)
        level += levels
        tier = nodes.where(F.col("level") == level)
    return reduce(DataFrame.unionByName, tiers)


def _requests(batches: Iterable[pa.RecordBatch], levels: int) -> Iterable[pa.RecordBatch]:
    """What each leaf partition lacks for the proofs of all its leaves."""
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            first = part["part"] << levels
            own = missing_nodes(range(first, min(first + (1 << levels), part["n"])), part["n"])
            top = missing_nodes([part["tree"]], part["trees"])
            rows += [(part["tree"], part["part"], part["tree"], *node) for node in own]
            rows += [(part["tree"], part["part"], TOP, *node) for node in top]
        columns = list(zip(*rows)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        names = ["tree", "part", "asked", "level", "at"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _expand(leaves: pa.Table, fetched: pa.Table, carried: list[str]) -> pa.Table:
    """Derive the nodes that a partition's leaves share, then write out the path of each leaf."""
    given = {(row["asked"], row["level"], row["at"]): row["digest"] for row in fetched.to_pylist()}
    tree, n, trees = (leaves.column(name)[0].as_py() for name in ("tree", "n", "trees"))
    places, digests = leaves.column("at").to_pylist(), leaves.column("digest").to_pylist()
    before: list[list[str]] = [[] for _ in places]
    after: list[list[str]] = [[] for _ in places]
    nodes, subroot = dict(zip(places, digests)), ""
    for number, size in ((tree, n), (TOP, trees)):
        level = 0
        while size > 1:
            nodes |= {at: digest for (asked, height, at), digest in given.items() if (asked, height) == (number, level)}
            for i, place in enumerate(places):
                sibling = nodes.get(place ^ 1, "")
                before[i].append(sibling if place & 1 else "")
                after[i].append("" if place & 1 else sibling)
            parents = {place >> 1 for place in places}
            nodes = {p: _parent(nodes[2 * p], nodes.get(2 * p + 1, "")) for p in parents}
            places, size, level = [place >> 1 for place in places], (size + 1) >> 1, level + 1
        if number != TOP:
            subroot = nodes[0]
            nodes, places = {tree: subroot}, [tree] * len(places)
    steps = pa.StructArray.from_arrays([pa.array(sum(x, []), pa.string()) for x in (before, after)], names=["before", "after"])
    edges = pa.array(range(0, len(steps) + 1, len(before[0])) if before[0] else [0] * (len(places) + 1), pa.int32())
    columns = {name: leaves.column(name) for name in carried} | {"leaf": pa.array(digests)}
    roots = {"subroot": pa.array([subroot] * len(places)), "root": pa.array([nodes[0] if trees > 1 else subroot] * len(places))}
    return pa.table(columns | roots | {"path": pa.ListArray.from_arrays(edges, steps)})


def inclusion_proofs(
    rows: DataFrame, columns: list[str], id_column: str, group_column: str, carried: dict[str, Column] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Put every row in a Merkle tree and return its proof.

    A leaf is the digest of a row's ``columns`` (see ``leaf_digest``). In each
    group, leaves follow the order of their ids, and every two consecutive
    nodes have the digest of both as their parent, a last single one that of
    itself, until one node remains. The roots of the groups, in the order of
    ``group_column``, make up a tree in the same way.

    Returns ``<id>``, the columns ``carried`` along, ``leaf``, ``subroot``
    (root of the group), ``root`` and ``path``: for each level the digests
    ``before`` and ``after`` the node, of which one or both are empty.
    Null ids and groups come first. Rows that repeat an id are leaves of their
    own, in the order of their digests. Other columns are not part of the tree,
    and an empty table has no rows.

    Each partition of up to ``2 ** levels`` leaves works out which nodes it
    lacks, fetches them once and derives the others.
    """
    carried = carried or {}
    leaves = rows.select(
        F.col(id_column).alias("_id"), F.col(group_column).alias("group"), leaf_digest(*map(F.col, columns)).alias("digest"),
        *(value.alias(f"_{name}") for name, value in carried.items()),
    )
    leaves = _placed(leaves, ["group", "_id", "digest"], "leaves").withColumnRenamed("place", "global")
    groups = _placed(leaves.groupBy("group").agg(F.min("global").alias("first"), F.count("*").alias("n")), ["group"], "groups")
    groups = saved(groups.withColumnsRenamed({"group": "name", "place": "tree"}), "trees")
    trees, most = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).drop("group", "name")
    leaves = leaves.withColumn("at", F.col("global") - F.col("first")).drop("global", "first")
    leaves = leaves.withColumn("part", F.shiftright("at", levels)).withColumn("trees", F.lit(trees).cast("bigint"))

    nodes = _upper_nodes(leaves, most, levels, whole=False)
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    roots = nodes.where(F.col("level") == height).select(
        F.lit(TOP).cast("bigint").alias("tree"), F.lit(trees).cast("bigint").alias("n"), F.col("tree").alias("at"), "digest"
    )
    nodes = nodes.unionByName(_upper_nodes(saved(roots, "subroots"), trees, levels, whole=True))
    parts = groups.select("tree", "n", F.lit(trees).cast("bigint").alias("trees"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.shiftright(F.col("n") - 1, levels))).alias("part"))
    asked = parts.mapInArrow(lambda batches: _requests(batches, levels), _REQUEST)
    held = nodes.select(F.col("tree").alias("asked"), "level", "at", "digest")
    fetched = saved(asked.join(held, ["asked", "level", "at"]), "fetched_nodes")

    kept = ["_id", *(f"_{name}" for name in carried)]
    fields = [f"`{name}` {leaves.schema[name].dataType.simpleString()}" for name in kept]
    schema = ", ".join([*fields, "leaf string, subroot string, root string, path array<struct<before:string,after:string>>"])
    proofs = leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        lambda left, right: _expand(left, right, kept), schema
    )
    return proofs.withColumnsRenamed({"_id": id_column} | {f"_{name}": name for name in carried})
