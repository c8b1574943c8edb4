"""Approximate nearest neighbours along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.scratch import saved
from sluice.llm.vectors import lists, matrix, usable_vectors
from sluice.sources.tables import table_path

#: Hilbert curves, the coordinates that each projects vectors to, and the bits of a coordinate.
CURVES, COORDINATES, BITS = 20, 8, 6
#: Ranges of equal size that each curve is cut into, and how many on either
#: side of a query's own are searched: windows are shares of the table, so
#: that recall does not depend on its size.
RANGES, REACH = 100, 3
#: Vectors of a range, and queries, that one task compares at once.
MEMBERS, QUERIES = 4096, 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (one row each) along the Hilbert curve.

    From the highest bit down, each coordinate's bit reflects or swaps the lower
    bits of the first coordinate, which turns the sub-cubes into the curve's
    directions; the Gray code of the result is then undone.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            axes[k] = axes[0] if k == 0 else axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> bit & 1)
    return keys


def _curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of unit-scaled vectors on every curve; each has its own projection and shift."""
    random = np.random.default_rng(11)
    keys = []
    for _ in range(CURVES):
        directions = np.linalg.qr(random.normal(size=(vectors.shape[1], min(COORDINATES, vectors.shape[1]))))[0]
        shift = random.uniform(0, 1, directions.shape[1])
        spread = np.tanh(vectors @ directions)  # any scale fits the grid
        cells = ((spread + 1) / 2 + shift) / 2 * (1 << BITS)
        keys.append(hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS))
    return np.stack(keys, axis=1)


def _with_keys(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = _curve_keys(matrix(batch.column(1)) * scale)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(keys)], names=["id", "vector", "keys"])


def _search(table: pa.Table, k: int) -> pa.Table:
    """The k nearest members of one range for each of its queries."""
    is_query = table.column("query").to_numpy()
    ids, vectors = table.column("id").to_numpy(), matrix(table.column("vector"))
    order = np.flatnonzero(~is_query)
    member_ids, members = ids[order], vectors[order]
    query_ids, queries = ids[is_query], vectors[is_query]
    found = []
    if len(members) and len(queries):
        squares = (members**2).sum(axis=1)
        for first in range(0, len(queries), 256):
            some = queries[first : first + 256]
            rough = squares - 2 * some @ members.T  # less the query's own square
            slack = 1e-9 * (squares.max() + (some**2).sum(axis=1))
            for row, query, own, room in zip(rough, some, query_ids[first : first + 256], slack):
                row[member_ids == own] = np.inf
                limit = np.partition(row, k - 1)[k - 1] + room if len(row) > k else np.inf
                near = np.flatnonzero((row <= limit) & np.isfinite(row))
                exact = np.sqrt(((members[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((member_ids[near], exact))[:k]
                found.append((np.full(len(best), own), member_ids[near][best], exact[best]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table({"query_id": columns[0], "id": columns[1], "score": columns[2]})


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    ``queries`` are rows with ids of ``vectors``; a query's own row is no
    candidate. Returns ``query_id``, ``rank`` (from 1), ``<id>`` and ``score``
    (the exact distance), ties by smaller id. Vectors that are null, zero, or
    hold null or non-finite components take no part; rows that repeat an id
    count once. Other columns are ignored.

    Every curve orders the vectors by nearness in a few projected coordinates
    and is cut into equal ranges; copies of one vector share a range, however many they are. A query searches the ranges around its own on
    all curves; the finds are merged and ranked.
    """
    usable = saved(usable_vectors(vectors, id_column, vector_column).dropDuplicates(["id"]), "vectors")
    length = usable.agg(F.avg(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    width = usable.select(F.size("vector")).first()
    scale = (width[0] if width else 1) ** 0.5 / length
    keyed = usable.mapInArrow(
        lambda batches: _with_keys(batches, scale), "id bigint, vector array<double>, keys array<bigint>"
    )
    keyed = saved(keyed, "curve_keys")
    shares = [i / RANGES for i in range(1, RANGES)]
    bounds = keyed.select(*(F.percentile_approx(F.col("keys")[c], shares, 10_000) for c in range(CURVES))).first()
    # a key that fills several ranges gives one cut, so that neighbours in number are neighbours on the curve
    cuts = F.array(*(F.array(*(F.lit(int(x)) for x in sorted(set(b or [])))).cast("array<bigint>") for b in bounds))
    place = F.posexplode(F.zip_with("keys", cuts, lambda key, cut: F.size(F.filter(cut, lambda x: x < key))))
    placed = keyed.select("id", "vector", place.alias("curve", "range"))
    wanted = queries.select(F.col(id_column).cast("bigint").alias("id")).distinct()
    asked = saved(keyed.join(wanted, "id", "left_semi"), "queries")
    around = F.sequence(F.greatest(F.col("range") - REACH, F.lit(0)), F.least(F.col("range") + REACH, F.lit(RANGES - 1)))
    asking = asked.select("id", "vector", place.alias("curve", "range")).select(
        "id", "vector", "curve", F.explode(around).alias("range")
    )
    parts = placed.groupBy("curve", "range").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    query_parts = asking.groupBy("curve", "range").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts"))
    split = F.broadcast(saved(parts.join(query_parts, ["curve", "range"]), "range_parts"))
    members = placed.join(split, ["curve", "range"]).select(
        *placed.columns,
        F.pmod(F.xxhash64("id"), "parts").alias("part"),
        F.explode(F.expr("sequence(0L, query_parts - 1)")).alias("query_part"),
        F.lit(False).alias("query"),
    )
    probes = asking.join(split, ["curve", "range"]).select(
        *placed.columns,
        F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"),
        F.pmod(F.xxhash64("id"), "query_parts").alias("query_part"),
        F.lit(True).alias("query"),
    )
    found = (
        members.union(probes)
        .groupBy("curve", "range", "part", "query_part")
        .applyInArrow(lambda table: _search(table, k), "query_id bigint, id bigint, score double")
    )
    ranked = Window.partitionBy("query_id").orderBy("score", "id")
    merged = found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
