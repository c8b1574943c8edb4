"""Stupid-backoff scores of documents under the corpus they belong to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import saved
from sluice.llm.words import Words, ngram_hashes, slices, word_hashes
from sluice.sources.tables import table_path

#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4
#: Words of the documents that are scored together; they ask for each n-gram once.
GROUP_WORDS = 750_000
#: N-grams in one part of the count table.
PART_NGRAMS = 1_400_000

_GROUPS = "group_id bigint, ids array<bigint>, sizes array<int>, vocabulary binary, words binary"
_REQUESTS = "group_id bigint, part bigint, n_words int, n_pairs int, keys binary, times binary"
_COUNTS = "group_id bigint, part bigint, n_words int, n_pairs int, counts binary"


def _packed(values: np.ndarray) -> bytes:
    """Compress integers: first the lowest byte of each, then the next ones, as high bytes are mostly alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type, size: int) -> np.ndarray:
    if not size:
        return np.empty(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _group(ids: list, sizes: list, hashes: list) -> pa.RecordBatch:
    """One row for a group of documents; frequent words have low places in its vocabulary."""
    vocabulary, words, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    values = [
        [int(np.random.default_rng().integers(2**62))],
        [np.concatenate(ids)],
        [np.concatenate(sizes).astype(np.int32)],
        [vocabulary[order].tobytes()],
        [_packed(place[words])],
    ]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = ["group_id", "ids", "sizes", "vocabulary", "words"]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in groups of about GROUP_WORDS words, each word as its place in the group's vocabulary."""
    ids, sizes, hashes, total = [], [], [], 0
    for batch in batches:
        for part in slices(batch.column(1)):
            words = word_hashes(part)
            ids.append(batch.column(0).slice(part.first, len(part.offsets) - 1).to_numpy(zero_copy_only=False))
            sizes.append(np.diff(words.offsets))
            hashes.append(words.hashes)
            total += len(words.hashes)
            if total >= GROUP_WORDS:
                yield _group(ids, sizes, hashes)
                ids, sizes, hashes, total = [], [], [], 0
    if ids:
        yield _group(ids, sizes, hashes)


def _words(row: dict) -> Words:
    """The words of a group's documents."""
    offsets = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
    places = _unpacked(row["words"], np.int32, offsets[-1])
    return Words(np.frombuffer(row["vocabulary"], np.uint64)[places], offsets)


def _edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the parts of the count table, which are ranges of hashes, begin among ascending ``keys``."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _requests(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """What each group holds of every part of the count table: words, then pairs, each ascending by hash."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            words = _words(row)
            one, two = (np.unique(ngram_hashes(words, n).hashes, return_counts=True) for n in (1, 2))
            ones, twos = _edges(one[0], parts), _edges(two[0], parts)
            sizes = np.diff(ones), np.diff(twos)
            full = np.flatnonzero(sizes[0] + sizes[1])
            keys, times = [], []
            for p in full:
                mine = [np.concatenate([a[ones[p] : ones[p + 1]], b[twos[p] : twos[p + 1]]]) for a, b in zip(one, two)]
                # steps between neighbours are smaller than the hashes themselves
                keys.append(_packed(np.diff(mine[0], prepend=np.uint64(0))))
                times.append(_packed(mine[1].astype(np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(full), row["group_id"])),
                    pa.array(full),
                    *(pa.array(size[full].astype(np.int32)) for size in sizes),
                    pa.array(keys, pa.binary()),
                    pa.array(times, pa.binary()),
                ],
                names=["group_id", "part", "n_words", "n_pairs", "keys", "times"],
            )


def _count(table: pa.Table) -> pa.Table:
    """Build one part of the count table and look up the n-grams that the groups asked for."""
    sizes = table["n_words"].to_numpy() + table["n_pairs"].to_numpy()
    steps = [_unpacked(x.as_py(), np.uint64, size) for x, size in zip(table["keys"], sizes)]
    times = np.concatenate([_unpacked(x.as_py(), np.uint32, size) for x, size in zip(table["times"], sizes)])
    keys = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in steps])
    distinct, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, times, len(distinct)).astype(np.int64)[place]
    found = [_packed(x) for x in np.split(counts, np.cumsum(sizes)[:-1])]
    return table.select(["group_id", "part", "n_words", "n_pairs"]).append_column("counts", pa.array(found, pa.binary()))


def _answers(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The counts of a group's distinct words and of its distinct pairs, each ascending by hash."""
    words, pairs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row in found.sort_by("part").to_pylist():
        counts = _unpacked(row["counts"], np.int64, row["n_words"] + row["n_pairs"])
        words.append(counts[: row["n_words"]])
        pairs.append(counts[row["n_words"] :])
    return np.concatenate(words), np.concatenate(pairs)


def _elsewhere(words: Words, n: int, counts: np.ndarray) -> np.ndarray:
    """How often each run of ``n`` words occurs in other documents."""
    grams = ngram_hashes(words, n)
    place = np.unique(grams.hashes, return_inverse=True)[1]
    documents = np.repeat(np.arange(len(grams.offsets) - 1), np.diff(grams.offsets))
    _, own, times = np.unique(documents * len(counts) + place, return_inverse=True, return_counts=True)
    return counts[place] - times[own]


def _score(groups: pa.Table, found: pa.Table, total: int) -> pa.Table:
    """Sum the scores of the words of each document."""
    out = []
    for row in groups.to_pylist():
        words = _words(row)
        sizes = np.diff(words.offsets)
        documents = np.repeat(np.arange(len(sizes)), sizes)
        first = np.zeros(len(documents), bool)
        first[words.offsets[:-1][sizes > 0]] = True
        word_counts, pair_counts = _answers(found)
        elsewhere = _elsewhere(words, 1, word_counts)
        pairs = np.zeros(len(documents), np.int64)
        pairs[~first] = _elsewhere(words, 2, pair_counts)
        before = np.concatenate([[1], elsewhere])[:-1]
        backed = (pairs <= 0) & ~first
        rest = np.maximum(total - sizes, 1)[documents]
        alone = np.maximum(elsewhere, 0.5) / rest * np.where(first, 1, BACKOFF)
        logs = np.log(np.where(first | backed, alone, np.maximum(pairs, 1) / np.maximum(before, 1)))
        out.append(
            {
                "id": pa.array(row["ids"], pa.int64()),
                "n_words": pa.array(sizes),
                "n_backoff": pa.array(np.bincount(documents, backed, len(sizes)).astype(np.int64)),
                "log_score": pa.array(np.bincount(documents, logs, len(sizes))),
            }
        )
    return pa.concat_tables([pa.table(x) for x in out])


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by the word pairs of all other documents.

    The score of a word is the share of its predecessor's occurrences that it
    follows; if the pair occurs in no other document, it is BACKOFF times the
    word's own share of the corpus. A word found nowhere else counts as half an
    occurrence. Words end at white space, A-Z count as a-z.

    Returns one row per row of ``docs``: ``<id>``, ``n_words``, ``n_backoff``
    (words scored by their own share), ``log_score`` (the sum of the natural
    logarithms) and ``mean_log_score`` (null without words). Null and empty
    texts have no words; a null id stays null; repeated rows count as documents
    of their own. Other columns are ignored.

    The count table is split by the n-grams' hash. Groups of documents ask for
    each n-gram once, so a frequent one is no burden for its part.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    groups = saved(texts.mapInArrow(_groups, _GROUPS), "word_groups")
    total = groups.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    parts = max(1, -(-2 * total // PART_NGRAMS))
    counts = (
        groups.select("group_id", "sizes", "vocabulary", "words")
        .mapInArrow(lambda batches: _requests(batches, parts), _REQUESTS)
        .groupBy("part")
        .applyInArrow(_count, _COUNTS)
    )
    scores = (
        groups.groupBy("group_id")
        .cogroup(counts.groupBy("group_id"))
        .applyInArrow(
            lambda left, right: _score(left, right, total),
            "id bigint, n_words bigint, n_backoff bigint, log_score double",
        )
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scores.withColumnRenamed("id", id_column).withColumn("mean_log_score", mean)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all rows of the documents table."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")))
