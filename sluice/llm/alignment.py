"""Tokens of two tokenizers matched by where they end in a text."""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tokens import encoder
from sluice.sources.tables import table_path

#: A space after another character than white space, and not at the end. No token
#: of either vocabulary begins before such a space and ends behind it.
CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Characters of different pieces that a Python process remembers at most.
REMEMBERED_CHARS = 1 << 23
#: Characters of text that are aligned at once.
SLICE_CHARS = 1 << 20

_PAIRS = "a int, b int, n bigint"
_RESULT = "id bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


class Vocabulary(NamedTuple):
    """A tokenizer that puts a space before each text: ids of texts, and the bytes of every token."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_level_vocabulary(ranks_file: str) -> Vocabulary:
    """A byte-level vocabulary from a file of merge ranks. Markers in a text are ordinary text."""
    encoding = encoder(ranks_file).encoding
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], tokens)


def piece_vocabulary(model_file: str) -> Vocabulary:
    """A model of pieces, with single bytes for other characters."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The places where tokens of both lists end, and how many tokens of each end by then."""
    tokens_a, tokens_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    ends = sorted(tokens_a.keys() & tokens_b.keys())
    return ends, [tokens_a[end] for end in ends], [tokens_b[end] for end in ends]


class Pieces(dict):
    """The pieces of text that were aligned so far, and their numbers."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.vocabularies = a, b
        self.names = [list(map(str, range(len(v.tokens)))) for v in (a, b)]
        self.sizes = [np.array(list(map(len, v.tokens)), np.int64) for v in (a, b)]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.chars = 0
        self.groups: list[str] = []
        #: Per piece: 1 if a tokenizer changes its bytes, numbers of tokens and of links; then the links of all.
        self.broken, self.n_a, self.n_b, self.n_links, self.links = (array("q") for _ in range(5))

    def _encoded(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """All ids of both vocabularies, and how many belong to each text."""
        ids = [v.encode(texts) for v in self.vocabularies]
        flat = [np.fromiter(chain.from_iterable(found), np.int64) for found in ids]
        return flat, [np.fromiter(map(len, found), np.int64, len(texts)) for found in ids]

    def learn(self, texts: list[str]) -> None:
        """Align new pieces. They are laid end to end, so that one pass finds the common ends of all."""
        wholes = [b" " + text.encode() for text in texts]
        flat, counts = self._encoded(texts)
        whole = b"".join(wholes)
        if any(b"".join(map(v.tokens.__getitem__, ids.tolist())) != whole for v, ids in zip(self.vocabularies, flat)):
            if len(texts) > 1:  # set the pieces apart whose bytes a tokenizer changes
                self.learn(texts[: len(texts) // 2])
                self.learn(texts[len(texts) // 2 :])
                return
            flat, counts, wholes = [ids[:0] for ids in flat], [n * 0 for n in counts], [b""]
        ends, cuts_a, cuts_b = common_ends(*(np.cumsum(sizes[ids]).tolist() for sizes, ids in zip(self.sizes, flat)))
        names_a, names_b = (list(map(names.__getitem__, ids.tolist())) for names, ids in zip(self.names, flat))
        groups = [
            f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
            for i, j, k, m in zip([0, *cuts_a], cuts_a, [0, *cuts_b], cuts_b)
        ]
        edges = np.searchsorted(ends, np.cumsum([0, *map(len, wholes)]), "right")
        self.update(zip(texts, count(len(self.groups))))
        self.groups.extend([";".join(groups[i:j]) for i, j in zip(edges.tolist(), edges[1:].tolist())])
        self.broken.extend([not whole for whole in wholes])
        links = (flat[0][np.array(cuts_a, int) - 1] << 32) | flat[1][np.array(cuts_b, int) - 1]
        for held, new in zip((self.n_a, self.n_b, self.n_links, self.links), (*counts, np.diff(edges), links)):
            held.frombytes(new.tobytes())
        self.chars += sum(map(len, texts))

    def of(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of each text's pieces; none if a tokenizer does not give back all of its bytes."""
        split = [CUT.split(text) if text else [] for text in texts]
        self.learn([piece for piece in set().union(*split) if piece not in self])
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in split]
        broken = np.array(self.broken, bool)
        return [found[:0] if broken[found].any() else found for found in numbers]


@cache
def _pieces(ranks_file: str, model_file: str) -> Pieces:
    """The pieces that this Python process keeps for two vocabularies."""
    return Pieces(byte_level_vocabulary(ranks_file), piece_vocabulary(model_file))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts, a few texts at a time; null reads as empty."""
    for batch in batches:
        first, chars, texts = 0, 0, []
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= SLICE_CHARS or i == len(batch) - 1:
                yield batch.column(0).slice(first, len(texts)), texts
                first, chars, texts = i + 1, 0, []


def _count_links(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(*files)
    counts: Counter[int] = Counter()
    times = np.empty(0, np.int64)

    def add_up() -> None:
        per_link = np.repeat(times, np.array(pieces.n_links, np.int64)[: len(times)])
        codes, places = np.unique(np.array(pieces.links, np.int64)[: len(per_link)], return_inverse=True)
        counts.update(dict(zip(codes.tolist(), np.bincount(places, per_link).astype(np.int64).tolist())))

    for _, texts in _slices(batches):
        seen = np.bincount(np.concatenate(pieces.of(texts)), minlength=len(pieces.groups))
        seen[: len(times)] += times
        times = seen
        if pieces.chars > REMEMBERED_CHARS:
            add_up()
            times = times[:0]
            pieces.forget()
    add_up()
    codes = np.array([code for code, n in counts.items() if n], np.int64)
    totals = pa.array([n for n in counts.values() if n], pa.int64())
    ids = [pa.array(x.astype(np.int32)) for x in (codes >> 32, codes & 0xFFFFFFFF)]
    yield pa.RecordBatch.from_arrays([*ids, totals], names=["a", "b", "n"])


def _link_sums(pieces: Pieces, first: int, table: tuple[np.ndarray, ...]) -> np.ndarray:
    """From piece ``first`` on: how many links are the best of their second token, and how often all occur."""
    codes, best, totals = table
    sizes = np.array(pieces.n_links, np.int64)
    links = np.array(pieces.links, np.int64)[sizes[:first].sum() :]
    at = np.minimum(np.searchsorted(codes, links), len(codes) - 1)  # the process may remember pieces of other texts
    ends = np.concatenate([[0], np.cumsum(sizes[first:])])
    return np.array([np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends]) for values in (best, totals)])


def _align_texts(batches: Iterator[pa.RecordBatch], files: tuple[str, str], table) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(*files)
    sums = np.empty((2, 0), np.int64)
    for ids, texts in _slices(batches):
        numbers = pieces.of(texts)
        sums = np.concatenate([sums, _link_sums(pieces, sums.shape[1], table.value)], axis=1)
        per_piece = [*(np.array(n, np.int64) for n in (pieces.n_a, pieces.n_b, pieces.n_links)), *sums]
        groups = [";".join(map(pieces.groups.__getitem__, found.tolist())) for found in numbers]
        per_text = [pa.array([int(values[found].sum()) for found in numbers], pa.int64()) for values in per_piece]
        yield pa.RecordBatch.from_arrays(
            [ids, *per_text, pa.array(groups, pa.string())],
            names=["id", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"],
        )
        if pieces.chars > REMEMBERED_CHARS:
            sums = sums[:, :0]
            pieces.forget()


def align_tokenizers(
    docs: DataFrame, ranks_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Match the tokens that two tokenizers give for every text.

    Both files must lie at the same path on all executors. A text is encoded
    with a space before it. Wherever a token of each ends at the same byte,
    both id lists are cut; the two tokens that end there are linked.

    Returns one row per row of ``docs``: ``<id>``; ``n_a`` and ``n_b`` tokens;
    ``n_links``, which is also the number of groups; ``n_best``, the links to
    the token that the second one is linked with most often in all texts (ties
    included); ``count_sum``, the number of times that each link's two ids are
    linked in all texts, summed; and ``groups``, such as ``5,6|9;7|8,3``.
    Null and empty texts, and texts of which a tokenizer loses or changes
    bytes, have no tokens: zeros and an empty string. Repeated rows count each;
    a null id stays null; other columns are ignored.

    Of two linked tokens, one is the end of the other. So there are fewer
    different links than bytes in both vocabularies, and the table of their
    counts, which every executor gets, has less than a million rows.
    """
    files = (ranks_file, model_file)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    counts = (
        texts.mapInArrow(lambda batches: _count_links(batches, files), _PAIRS)
        .groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    )
    a, b, n = (counts.column(name).to_numpy().astype(np.int64) for name in ("a", "b", "n"))
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    order = np.lexsort([b, a])
    table = [((a << 32) | b)[order], (n == highest[b]).astype(np.int64)[order], n[order]]
    if not len(order):
        table = [np.zeros(1, np.int64)] * 3
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table))
    aligned = texts.mapInArrow(lambda batches: _align_texts(batches, files, shared), _RESULT)
    return aligned.withColumnRenamed("id", id_column)


def aligned_documents(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Alignment of the documents table's tokens under the byte-level and the piece
    vocabulary in the folder ``vocabularies`` (default: TOKENIZER_DIR), with a
    digest in place of the groups."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
