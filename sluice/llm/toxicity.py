"""Toxicity scores from subword embeddings, averaged into a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.words import BASE, TextSlice, mix, slices
from sluice.sources.tables import table_path

#: Lengths of the character n-grams of a word, its edges included.
NGRAMS = (3, 4, 5)
#: Rows of the embedding table; n-grams share them by hash.
ROWS = 1 << 18
#: Length of a subword vector.
WIDTH = 8
#: Words that are averaged together. A text scores as its most toxic window,
#: so that a few words count as much in a long text as in a short one.
WINDOW = 6
#: Labelled documents of each class that the model is fitted on at most. Whole
#: texts are taken until they have this many characters together.
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 8_000_000
#: A fifth of the labels, by id, is never used for fitting.
FOLDS = 5


class Subwords(NamedTuple):
    """Rows of the embedding table for each word, and the words of each text."""

    rows: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray


class Model(NamedTuple):
    """What each subword adds to the logit of the toxic class, and the bias."""

    weights: np.ndarray
    bias: float


@cache
def _letters() -> np.ndarray:
    """Lower-case code of each letter or digit of the first Unicode plane; 0 for all else."""
    codes = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        if chr(code).isalnum():
            lower = chr(code).lower()
            codes[code] = ord(lower) if len(lower) == 1 else code
    return codes


def _letter_codes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with a 0 before each text and at the end, and where the texts begin."""
    codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    offsets = heads[part.offsets]
    codes = np.where(codes < (1 << 16), _letters()[np.minimum(codes, 0xFFFF)], codes)
    out = np.zeros(len(codes) + len(offsets), np.uint32)
    texts = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    out[np.arange(len(codes)) + texts] = codes
    return out, offsets + np.arange(len(offsets))


def _word_edges(codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edge before each word, the words' lengths, and the range of words of each text."""
    inside = codes != 0
    before = np.flatnonzero(~inside[:-1] & inside[1:])
    after = np.flatnonzero(inside[:-1] & ~inside[1:])
    return before, after - before, np.searchsorted(before, texts)


def _ngram_rows(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The table row of the n-gram that begins at each code, and whether it lies within one word and its edges."""
    total = len(codes) - n + 1
    if total <= 0:
        return np.empty(0, np.int64), np.empty(0, bool)
    hashes = np.full(total, n, np.uint64)
    inner = np.ones(total, bool)
    for k in range(n):
        hashes = hashes * np.uint64(BASE) + codes[k : k + total]
        if 0 < k < n - 1:
            inner &= codes[k : k + total] != 0
    return (mix(hashes) & np.uint64(ROWS - 1)).astype(np.int64), inner


def window_logits(part: TextSlice, model: Model) -> np.ndarray:
    """The logit of the most toxic window of each text; the bias for a text without words."""
    codes, texts = _letter_codes(part)
    before, lengths, words = _word_edges(codes, texts)
    out = np.zeros(len(texts) - 1)
    if len(before):
        values = np.zeros(len(codes))
        for n in NGRAMS:
            rows, inner = _ngram_rows(codes, n)
            values[: len(rows)] += model.weights[rows] * inner
        counts = sum(np.maximum(lengths + 3 - n, 0) for n in NGRAMS)
        scores = np.add.reduceat(values, before) / counts
        out = best_windows(scores, words)[1]
    return out + model.bias


def best_windows(scores: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the window with the highest mean begins in each text, and that mean."""
    sizes = np.diff(offsets)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    texts = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(scores))
    widths = np.minimum(sizes, WINDOW)[texts]
    means = (sums[np.minimum(at + widths, len(scores))] - sums[at]) / widths
    means[at + widths > offsets[1:][texts]] = -np.inf
    full = np.flatnonzero(sizes)
    begins, best = offsets[:-1].copy(), np.zeros(len(sizes))
    best[full] = np.maximum.reduceat(means, offsets[:-1][full])
    top = np.flatnonzero(means == best[texts])
    begins[texts[top[::-1]]] = top[::-1]
    return begins, best


def _vocabulary(texts: list[str]) -> Subwords:
    """Texts as distinct words, each with its subword rows: rows, their ranges by word, and the words of each text."""
    rows, word_sizes, sizes = [], [], []
    for part in slices(pa.array(texts, pa.large_string())):
        codes, edges = _letter_codes(part)
        before, lengths, words = _word_edges(codes, edges)
        at, found = [], []
        for n in NGRAMS:
            hashed, inner = _ngram_rows(codes, n)
            inside = np.flatnonzero(inner & (np.searchsorted(before, np.arange(len(hashed)), "right") > 0))
            at.append(inside)
            found.append(hashed[inside])
        at, found = np.concatenate(at), np.concatenate(found)
        order = np.argsort(at, kind="stable")
        rows.append(found[order].astype(np.int32))
        word_sizes.append(np.diff(np.r_[np.searchsorted(at[order], before), len(at)]))
        sizes.append(np.diff(words))
    begin = lambda parts: np.concatenate([[0], np.cumsum(np.concatenate(parts))])
    return Subwords(np.concatenate(rows), begin(word_sizes), begin(sizes))


def fit(texts: list[str], labels: np.ndarray, epochs: int = 20, rate: float = 0.1, seed: int = 1) -> Model:
    """Train the subword vectors and the softmax layer together.

    In each epoch a text stands for its most toxic window so far. The first
    coordinate of the vectors starts at the subword's log odds between the
    classes, which finds the first windows. Without both classes the model is
    the share of toxic labels.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(ROWS, np.float32), float(np.log(share / (1 - share))))
    bags = _vocabulary(texts)
    counts = np.zeros((2, ROWS))
    for text, label in enumerate(labels):
        words = bags.text_offsets[text : text + 2]
        first, last = bags.word_offsets[words]
        counts[int(label == 0), np.unique(bags.rows[first:last])] += 1
    odds = np.log((counts[0] + 0.5) / (labels.sum() + 1)) - np.log((counts[1] + 0.5) / (len(labels) - labels.sum() + 1))
    odds[counts[0] + counts[1] == 0] = 0
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (ROWS, WIDTH)) * (counts[0] + counts[1] > 0)[:, None]
    vectors[:, 0] += odds
    layer = np.zeros((WIDTH, 2))
    layer[0] = -0.5, 0.5
    bias = np.zeros(2)
    past = [np.full_like(x, 1e-8) for x in (vectors, layer, bias)]
    full = np.flatnonzero(np.diff(bags.text_offsets))
    target = np.stack([1 - labels[full], labels[full]], axis=1)
    balance = np.where(labels[full] == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))[:, None] / len(full)
    ngrams = np.diff(bags.word_offsets)
    for _ in range(epochs):
        weights = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        scores = np.add.reduceat(weights[bags.rows], bags.word_offsets[:-1]) / ngrams
        begins = best_windows(scores, bags.text_offsets)[0][full]
        widths = np.minimum(np.diff(bags.text_offsets)[full], WINDOW)
        words = np.repeat(begins - np.r_[0, np.cumsum(widths)[:-1]], widths) + np.arange(widths.sum())
        sizes = ngrams[words]
        chosen = np.repeat(bags.word_offsets[words] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        rows = bags.rows[chosen]
        text = np.repeat(np.repeat(np.arange(len(full)), widths), sizes)
        part = 1 / np.repeat(np.repeat(widths, widths) * sizes, sizes)
        average = np.stack([np.bincount(text, part * vectors[rows, k], len(full)) for k in range(WIDTH)], axis=1)
        logits = average @ layer + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * balance
        back = error @ layer.T
        slopes = (
            np.stack([np.bincount(rows, part * back[text, k], ROWS) for k in range(WIDTH)], axis=1),
            average.T @ error,
            error.sum(axis=0),
        )
        for value, slope, total in zip((vectors, layer, bias), slopes, past):
            total += slope**2
            value -= rate * slope / np.sqrt(total)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _scores(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            chance = 1 / (1 + np.exp(-np.clip(window_logits(part, model), -50, 50)))
            ids = batch.column(0).slice(part.first, len(chance))
            yield pa.RecordBatch.from_arrays([ids, pa.array(chance)], names=["id", "score"])


def _held_out(column) -> F.Column:
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Labelled texts for fitting: ``id``, ``text`` and ``label`` (1 for toxic).

    Of each class, whole texts in the order of a hash of their id, bounded by
    SAMPLE_PER_CLASS and SAMPLE_CHARS. Rows with a null id, label or text, and
    held-out ids, are left out; repeated labels count once.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.where(~_held_out(F.col("id"))).distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    known = known.join(texts.select("id").distinct(), "id", "left_semi")
    some = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for label in (0, 1)]
    chosen = texts.join(F.broadcast(some[0].union(some[1])), "id").dropDuplicates(["id", "label"])
    earlier = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    return chosen.withColumn("before", before).where(F.col("before") < SAMPLE_CHARS).select("id", "text", "label")


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row["id"], row["label"], row["text"]) for batch in batches for row in batch.to_pylist())
    labels = np.array([label for _, label, _ in rows], float)
    model = fit([text for _, _, text in rows], labels)
    values = [pa.array([x]) for x in (model.weights.tobytes(), model.bias, int((labels == 0).sum()), int(labels.sum()))]
    yield pa.RecordBatch.from_arrays(values, names=["weights", "bias", "harmless", "toxic"])


def fit_sample(sample: DataFrame) -> Model:
    """Fit a model on a bounded sample, in one task of an executor.

    Raises ``ValueError`` if the sample lacks toxic or harmless texts: such a
    model could not tell them apart.
    """
    schema = "weights binary, bias double, harmless bigint, toxic bigint"
    fitted = sample.repartition(1).mapInArrow(_fit_rows, schema).first()
    if fitted is None or not fitted.harmless or not fitted.toxic:
        raise ValueError("the labels must mark both toxic and harmless texts")
    return Model(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a fitted model.

    Returns ``<id>``, ``held_out`` (its label is never used for fitting),
    ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.5 on).
    Null and empty texts get the score of a text without words. Repeated rows
    are scored each; a null id stays null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = texts.mapInArrow(lambda batches: _scores(batches, shared.value), "id bigint, score double")
    return scored.select(
        F.col("id").alias(id_column),
        _held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all.

    An empty table has no scores. Raises ``ValueError`` if documents are there
    but the labels lack a class, rather than rejecting or keeping all of them.
    """
    if docs.isEmpty():
        return score_toxicity(docs, Model(np.zeros(ROWS, np.float32), 0.0))
    return score_toxicity(docs, fit_sample(labelled_sample(docs, labels)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table, learnt from the labels table."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return toxicity(docs, labels)
