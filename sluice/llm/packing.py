"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tokens import encoder
from sluice.llm.words import slices
from sluice.sources.tables import table_path

#: Tokens in a sequence.
WINDOW = 1024
#: The id that ends a document.
END = 0
#: Bytes of text that are packed together. Each such group has its own histogram.
GROUP_BYTES = 12 << 20
#: Steps of the least-squares solver.
STEPS = 40


class Pieces(NamedTuple):
    """Pieces of documents: their document, start there, length, sequence and offset in it."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


@cache
def fillings(window: int) -> np.ndarray:
    """All combinations of two or three lengths that fill the window, ascending; 0 stands for no third."""
    first, second = np.meshgrid(np.arange(window), np.arange(1, window), indexing="ij")
    third = window - first - second
    fits = (first <= second) & (second <= third)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to match the histogram.

    Accelerated projected gradient steps; ``histogram[0]`` must be 0.
    """
    n = len(histogram)
    use = lambda x: sum(np.bincount(c, x, n) for c in combinations.T) * (np.arange(n) > 0)
    back = lambda r: r[combinations].sum(axis=1)
    probe = np.ones(len(combinations))
    for _ in range(6):
        probe = back(use(probe))
        bound = np.linalg.norm(probe)
        probe /= bound
    x = ahead = np.zeros(len(combinations))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - back(use(ahead) - histogram) / (1.1 * bound), 0)
        faster = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def _fill(left: np.ndarray, combinations: np.ndarray, wanted: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Use each combination as often as wanted and the lengths left allow; takes them from ``left``."""
    used = []
    for combination, times in zip(combinations, wanted):
        lengths, each = np.unique(combination[combination > 0], return_counts=True)
        times = int(min(times, (left[lengths] // each).min()))
        if times:
            left[lengths] -= times * each
            used.append((combination[combination > 0], times))
    return used


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> Pieces:
    """Cut and place documents of the given lengths so that sequences are full.

    Whole windows are cut from the front of long documents. The rests are
    combined by the repeat counts that fit their histogram, rounded; what that
    leaves is combined greedily, and the last few are laid end to end and cut
    at the window. Only the end of that row is shorter than the window; it is
    cut into powers of two, which need no padding.
    """
    whole, rest = np.divmod(lengths, window)
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    found = [(document, start, np.full(len(document), window), np.arange(len(document)), np.zeros_like(document))]
    next_sequence = len(document)

    order = np.argsort(rest, kind="stable")
    left = np.bincount(rest, minlength=window)
    first = np.cumsum(left) - left  # of each length's documents in the order
    left[0] = 0
    combinations = fillings(window)
    combinations = combinations[((left[combinations] > 0) | (combinations == 0)).all(axis=1)]
    used = []
    if len(combinations):
        counts = np.cumsum(repeat_counts(left.astype(float), combinations))
        wanted = np.diff(np.floor(np.concatenate([[0], counts]) + 0.5)).astype(int)
        some = wanted > 0
        used = _fill(left, combinations[some], wanted[some])
        open_ones = combinations[((left[combinations] > 0) | (combinations == 0)).all(axis=1)]
        used += _fill(left, open_ones, np.full(len(open_ones), len(lengths)))
    for combination, times in used:
        sequence, offset = next_sequence + np.arange(times), 0
        for length in combination:
            document = order[first[length] : first[length] + times]
            found.append((document, whole[document] * window, np.full(times, length), sequence, np.full(times, offset)))
            first[length] += times
            offset += length
        next_sequence += times

    tail = np.concatenate([order[first[k] : first[k] + left[k]] for k in np.flatnonzero(left)] or [order[:0]])
    ends = np.cumsum(rest[tail])
    total = int(ends[-1]) if len(tail) else 0
    edges = list(range(0, total - window + 1, window)) + [total // window * window]
    edges += [edges[-1] + (total % window >> bit << bit) for bit in range(window.bit_length(), -1, -1)]
    edges = np.unique(edges)
    cuts = np.union1d(edges, np.concatenate([[0], ends]))[:-1]
    owner = np.searchsorted(ends, cuts, "right")
    row = np.searchsorted(edges, cuts, "right") - 1
    if total:
        begin = ends[owner] - rest[tail[owner]]
        document = tail[owner]
        size = np.diff(np.append(cuts, total))
        found.append((document, whole[document] * window + cuts - begin, size, next_sequence + row, cuts - edges[row]))
    return Pieces(*(np.concatenate(column).astype(np.int64) for column in zip(*found)))


def in_document_order(pieces: Pieces) -> Pieces:
    """Sort the pieces by document and start, and number the sequences by the place of their first piece."""
    order = np.lexsort((pieces.start, pieces.document))
    pieces = Pieces(*(column[order] for column in pieces))
    _, first, sequence = np.unique(pieces.sequence, return_index=True, return_inverse=True)
    return pieces._replace(sequence=np.argsort(np.argsort(first))[sequence])


_PIECES = "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _pack(batches: Iterator[pa.RecordBatch], ranks_file: str, window: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks_file)
    sequences = TaskContext.get().partitionId() << 36
    for batch in batches:
        for part in slices(batch.column(1), GROUP_BYTES):
            n = len(part.offsets) - 1
            texts = [text or "" for text in batch.column(1).slice(part.first, n).to_pylist()]
            tokens = encode(texts)
            ids = np.insert(tokens.ids, tokens.offsets[1:], END)
            begins = tokens.offsets + np.arange(n + 1)
            lengths = np.diff(begins)
            pieces = in_document_order(pack_lengths(lengths, window))  # which is also the order of the ids
            edges = np.append(begins[pieces.document] + pieces.start, len(ids)) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first, n).take(pa.array(pieces.document)),
                    pa.array(pieces.start),
                    pa.array(pieces.length),
                    pa.array(lengths[pieces.document]),
                    pa.array(pieces.sequence + sequences),
                    pa.array(pieces.offset),
                    pa.Array.from_buffers(
                        pa.binary(), len(pieces.start), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)]
                    ),
                ],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            sequences += int(pieces.sequence.max()) + 1


def pack_documents(
    docs: DataFrame, ranks_file: str, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``window`` ids (a power of two).

    Every document ends with the id 0. Returns one row per piece of a document:
    ``<id>``, ``start`` and ``length`` in its ids, ``doc_tokens`` (how many it
    has), ``sequence_id``, ``offset`` there, and ``ids`` as little-endian
    unsigned 32-bit integers. Null and empty texts have the end id alone;
    repeated rows are packed each, a null id stays null, and other columns are
    ignored.

    Each task packs the rows that it reads, so nothing is shuffled and
    documents stay near their neighbours. Sequences are numbered by the place of
    their first document; that of a sorted table is its place in the order.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    packed = texts.mapInArrow(lambda batches: _pack(batches, ranks_file, window), _PIECES)
    return packed.withColumnRenamed("id", id_column)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Sort the rows of Parquet files as they were written; scans put files together by size."""
    return docs.orderBy("_metadata.file_name", "_metadata.row_index")


def pack_with_default_vocabulary(docs: DataFrame) -> DataFrame:
    """Pack with the vocabulary in the folder that TOKENIZER_DIR names; ids are returned as their checksum."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the documents table, packed into sequences of 1024 ids."""
    return pack_with_default_vocabulary(spark.read.parquet(table_path(data_dir, "documents")))
