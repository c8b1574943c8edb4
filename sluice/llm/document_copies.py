"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.linking import linked_components, shared_buckets
from sluice.llm.scratch import saved
from sluice.llm.words import BASE, mix, shingle_sets, slices, word_hashes
from sluice.sources.tables import table_path

#: Permutations; each gives two signature values, its minimum and its maximum.
PERMUTATIONS = 40
#: Signature values in a band. At a similarity of 0.8, one of the 20 bands
#: agrees with a probability of 0.99997.
BAND = 4

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "id bigint, size bigint, print_a bigint, print_b bigint, bands array<bigint>"


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys of the sets that begin at ``starts``, one row per set."""
    keys = np.empty((len(starts), 2 * PERMUTATIONS // BAND), np.uint64)
    for band in range(keys.shape[1]):
        key = np.full(len(starts), band + 1, np.uint64)
        for multiplier in _MULTIPLIERS[band * BAND // 2 : (band + 1) * BAND // 2]:
            permuted = hashes * multiplier
            key = key * np.uint64(BASE) + np.minimum.reduceat(permuted, starts)
            key = key * np.uint64(BASE) + np.maximum.reduceat(permuted, starts)
        keys[:, band] = mix(key)
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            sets = shingle_sets(word_hashes(part), words)
            sizes = np.diff(sets.offsets)
            full = np.flatnonzero(sizes)
            starts = sets.offsets[full]
            prints = np.zeros((2, len(sizes)), np.uint64)
            keys = np.empty(0, np.uint64)
            if len(full):
                prints[0, full] = np.add.reduceat(mix(sets.hashes), starts)
                prints[1, full] = np.add.reduceat(mix(sets.hashes ^ np.uint64(BASE)), starts)
                keys = _bands(sets.hashes, starts).ravel()
            ends = np.cumsum(np.where(sizes > 0, 2 * PERMUTATIONS // BAND, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(keys.view(np.int64))),
                ],
                names=["id", "size", "print_a", "print_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            sets = shingle_sets(word_hashes(part), words)
            lists = pa.ListArray.from_arrays(pa.array(sets.offsets, pa.int32()), pa.array(sets.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, len(lists)), lists], names=["node", "items"]
            )


def near_duplicate_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Words are runs of characters other than white space, A-Z taken as a-z. A
    document's set holds its distinct runs of ``words`` words; a shorter text
    has its whole sequence as one. Documents are linked if the Jaccard
    similarity of their sets is at least ``similarity`` (in whole percent).

    Returns ``<id>``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links) and ``kept`` (true for that one). Null and empty texts
    have no shingles and are linked with nothing. Rows that repeat an id count
    as one document. A row without an id is kept and has a null component.
    Other columns are ignored.

    Equal sets are collapsed first, so only one of them is compared.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signatures = saved(texts.mapInArrow(lambda batches: _signatures(batches, words), _SIGNATURE), "signatures")
    same = ["size", "print_a", "print_b"]
    groups = saved(
        signatures.where("size > 0 and id is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")),
        "equal_sets",
    )
    buckets = groups.select(F.posexplode("bands").alias("band", "key"), "first").select(
        F.xxhash64("band", "key").alias("bucket"), F.col("first").alias("node")
    )
    shared = saved(shared_buckets(buckets), "buckets")
    # saved, so that the planner knows their size before it moves any text
    candidates = saved(shared.select(F.col("node").alias("id")).distinct(), "similar_documents")
    sets = saved(
        texts.join(candidates, "id", "left_semi").mapInArrow(
            lambda batches: _sets(batches, words), "node bigint, items array<bigint>"
        ).dropDuplicates(["node"]),
        "sets",
    )
    components = linked_components(shared, sets, similarity)
    found = (
        signatures.drop("bands")
        .join(groups.drop("bands"), same, "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
    )
    component = F.coalesce("component", "first", "id")
    return found.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, by four-word shingles."""
    return near_duplicate_documents(spark.read.parquet(table_path(data_dir, "documents")), words=4)
