"""Near-duplicate vectors through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.scratch import saved
from sluice.llm.vectors import lists, matrix, usable_vectors
from sluice.sources.tables import table_path

#: Vectors that a cell of the grid holds on average, and the most centres of a half.
PER_CELL, MOST_CENTRES = 200, 1024
#: Vectors that the codebooks are fitted on, chosen by a hash of their id.
SAMPLE = 20_000
#: Share of the links that one end alone finds; the other end finds most of the rest.
RECALL = 0.99
#: Members of a cell, and vectors that visit it, which one task compares at once.
MEMBERS, VISITORS = 2048, 8192


class Grid(NamedTuple):
    """Centres for the first and second half of the vectors, and the cells that each vector visits."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T, 0)


def _centres(vectors: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
    centres = vectors[random.permutation(len(vectors))[:n]]
    for _ in range(10):
        nearest = _distances(vectors, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=n)
        sums = np.stack([np.bincount(nearest, column, n) for column in vectors.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_grid(sample: np.ndarray, total: int, cosine: float) -> Grid:
    """Fit both codebooks, and find how many cells to visit.

    For that, unit vectors of the sample are turned by just the angle of the
    weakest link, in random directions; the number of cells is such that the
    turned vector's cell is among them in RECALL of the cases.
    """
    random = np.random.default_rng(5)
    n = int(np.clip(round((total / PER_CELL) ** 0.5), 1, min(MOST_CENTRES, len(sample))))
    middle = (sample.shape[1] + 1) // 2
    halves = tuple(_centres(half, n, random) for half in (sample[:, :middle], sample[:, middle:]))
    some = sample[random.permutation(len(sample))[:1000]]
    aside = random.normal(size=some.shape)
    aside -= (aside * some).sum(1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = cosine * some + (1 - cosine**2) ** 0.5 * aside
    ranks = []
    own = [_distances(x, c) for x, c in zip((some[:, :middle], some[:, middle:]), halves)]
    home = [_distances(x, c).argmin(1) for x, c in zip((turned[:, :middle], turned[:, middle:]), halves)]
    for first, second, a, b in zip(*own, *home):
        ranks.append(np.searchsorted(np.sort(second), first[a] + second[b] - first, "left").sum() + 1)
    return Grid(halves, int(np.quantile(ranks, RECALL, method="higher")))


def nearest_cells(vectors: np.ndarray, grid: Grid) -> np.ndarray:
    """The cells that each vector visits, nearest first; the first is its own."""
    n, middle = len(grid.halves[0]), (vectors.shape[1] + 1) // 2
    reach = min(n, grid.visits)
    near, far = [], []
    for half, centres in zip((vectors[:, :middle], vectors[:, middle:]), grid.halves):
        distances = _distances(half, centres)
        order = np.argsort(distances, axis=1, kind="stable")[:, :reach]
        near.append(order)
        far.append(np.take_along_axis(distances, order, axis=1))
    # the pair at places i and j comes after all pairs before both, so it is only in reach if i * j is
    first, second = np.nonzero(np.outer(np.arange(1, reach + 1), np.arange(1, reach + 1)) <= grid.visits)
    sums = far[0][:, first] + far[1][:, second]
    order = np.argsort(sums, axis=1, kind="stable")[:, : grid.visits]
    return np.take_along_axis(near[0][:, first] * n + near[1][:, second], order, axis=1)


def _with_cells(batches: Iterator[pa.RecordBatch], grid: Grid) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            cells = nearest_cells(matrix(part.column(2)), grid).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns, lists(cells)], names=["id", "copies", "vector", "cells"])


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the members and the visitors of one cell.

    A row gives a vector, how many others it is linked with here, and the
    smallest id it reaches here. A link that both ends find, each in the
    other's cell, is counted by each end for itself; one that only the visitor
    finds is counted for both.
    """
    visits = table.column("visitor").to_numpy()
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    vectors, cells = matrix(table.column("vector")), matrix(table.column("cells"))
    m, v = np.flatnonzero(~visits), np.flatnonzero(visits)
    if not len(m) or not len(v):
        return pa.table({"id": ids[:0], "n": copies[:0], "low": ids[:0]})
    linked = np.concatenate([vectors[v[k : k + 1024]] @ vectors[m].T >= cosine for k in range(0, len(v), 1024)])
    linked &= ids[v][:, None] != ids[m]
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, v, m = linked[np.ix_(rows, columns)], v[rows], m[columns]
    homes, home = np.unique(cells[v, 0], return_inverse=True)
    mutual = np.stack([(cells[m] == cell).any(axis=1) for cell in homes] or [np.empty(0, bool)])[home]
    low_v, low_m = ids[v].copy(), ids[m].copy()
    while len(v):
        top = np.iinfo(np.int64).max
        new_v = np.minimum(low_v, np.array([low_m[row].min() for row in linked]))
        new_m = np.minimum(low_m, np.array([new_v[column].min(initial=top) for column in linked.T]))
        if (new_v == low_v).all() and (new_m == low_m).all():
            break
        low_v, low_m = new_v, new_m
    return pa.table(
        {
            "id": np.concatenate([ids[v], ids[m]]),
            "n": np.concatenate([linked @ copies[m], (linked & ~mutual).T @ copies[v]]).astype(np.int64),
            "low": np.concatenate([low_v, low_m]),
        }
    )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: ``<id>``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (true for that one). Vectors that are null, zero, or hold null or
    non-finite components are linked with nothing. Rows that repeat an id count
    as one vector; a null id is kept and has no component. Other columns are
    ignored.

    Both halves of the vectors have a codebook of their own, whose products
    form the cells of a grid. A vector is compared with the members of the
    nearest cells. Equal vectors are compared once.
    """
    usable = usable_vectors(vectors, id_column, vector_column).dropDuplicates(["id"])
    # divided by the largest component first, as squares of extreme numbers are zero or infinite
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = usable.withColumn("largest", largest).select(
        "id", F.transform("vector", lambda x: x / F.col("largest")).alias("vector")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.withColumn("length", length).select("id", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))
    units = saved(units, "unit_vectors")
    equal = saved(units.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    total = equal.count()
    ids = vectors.select(F.col(id_column).cast("bigint").alias("id"))
    if not total:
        alone = F.col("id")
        return ids.select(
            alone.alias(id_column), F.lit(0).cast("bigint").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept")
        )
    sample = equal.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    grid = fit_grid(matrix(sample.column(0)), total, cosine)
    celled = equal.select("id", "copies", "vector").mapInArrow(
        lambda batches: _with_cells(batches, grid), "id bigint, copies bigint, vector array<double>, cells array<bigint>"
    )
    celled = saved(celled, "cells")
    sizes = celled.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    visits = celled.select(F.explode("cells").alias("cell")).groupBy("cell")
    sizes = saved(sizes.join(visits.agg(F.ceil(F.count("*") / VISITORS).alias("visitor_parts")), "cell"), "cell_sizes")
    row = ["id", "copies", "vector", "cells"]
    members = celled.withColumn("cell", F.col("cells")[0]).join(sizes, "cell").select(
        "cell",
        F.pmod(F.xxhash64("id"), "parts").alias("part"),
        F.explode(F.expr("sequence(0L, visitor_parts - 1)")).alias("visitor_part"),
        F.lit(False).alias("visitor"),
        *row,
    )
    visitors = celled.withColumn("cell", F.explode("cells")).join(sizes, "cell").select(
        "cell",
        F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
        F.pmod(F.xxhash64("id"), "visitor_parts").alias("visitor_part"),
        F.lit(True).alias("visitor"),
        *row,
    )
    found = (
        members.union(visitors)
        .groupBy("cell", "part", "visitor_part")
        .applyInArrow(lambda table: _compare(table, cosine), "id bigint, n bigint, low bigint")
    )
    found = saved(found, "vector_links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = (
        equal.join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = units.join(saved(groups, "vector_groups"), "vector").drop("vector")
    component = F.coalesce("component_id", "id")
    return ids.join(linked, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
