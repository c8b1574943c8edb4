"""Word and n-gram hashes of whole texts, computed with numpy on Arrow buffers.

The functions run inside Spark tasks (``mapInArrow``). They take the texts of
one Arrow batch in slices of bounded size, so memory does not grow with the
batch; one very long text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once.
SLICE_BYTES = 1 << 21
#: Odd multiplier of the polynomial word hash.
BASE = 0x9E3779B97F4A7C15
#: White space that ends a word: space, and tab to carriage return.
SPACES = b"\t\n\v\f\r "

_BITS = np.random.default_rng(20240229)
_LETTERS = _BITS.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextSlice(NamedTuple):
    """Bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One hash per word, and the range of words of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Consecutive texts of about ``max_bytes`` together; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _letter_codes(separators: bytes, fold: bool) -> np.ndarray:
    codes = _LETTERS.copy()
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def _powers(n: int) -> np.ndarray:
    """BASE ** 0 ... BASE ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(BASE, -1, 2**64)
_CACHE: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse; the tables of usual slices are kept."""
    if n > 2 * SLICE_BYTES:
        inverse = np.full(n, _INVERSE, np.uint64)
        inverse[:1] = 1
        return _powers(n), np.multiply.accumulate(inverse)
    if not _CACHE:
        _CACHE["up"] = _powers(2 * SLICE_BYTES)
        inverse = np.full(2 * SLICE_BYTES, _INVERSE, np.uint64)
        inverse[:1] = 1
        _CACHE["down"] = np.multiply.accumulate(inverse)
    return _CACHE["up"][:n], _CACHE["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(part: TextSlice, separators: bytes = SPACES, fold: bool = True) -> Words:
    """A 64-bit hash of every word; ``fold`` takes A-Z as a-z."""
    n_texts = len(part.offsets) - 1
    if not len(part.data):
        return Words(np.empty(0, np.uint64), np.zeros(n_texts + 1, np.int64))
    codes = _letter_codes(separators, fold)[part.data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = part.offsets[:-1]
    edges = edges[edges < len(part.data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, part.offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), offsets)
    up, down = _power_tables(len(codes))
    sums = np.add.reduceat(codes * up, starts)
    return Words(mix(sums * down[starts]), offsets)


def ngram_hashes(words: Words, n: int) -> Words:
    """A hash of every run of ``n`` words that lies within one text."""
    total = len(words.hashes) - n + 1
    sizes = np.maximum(np.diff(words.offsets) - (n - 1), 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if total <= 0 or not offsets[-1]:
        return Words(np.empty(0, np.uint64), offsets)
    out = words.hashes[:total].copy()
    for k in range(1, n):
        out = out * np.uint64(BASE) + words.hashes[k : k + total]
    fits = np.ones(total, bool)
    for k in range(1, n):  # a run must not begin in the last n - 1 words of a text
        ends = words.offsets[1:] - k
        fits[ends[(ends >= words.offsets[:-1]) & (ends < total)]] = False
    return Words(mix(out[fits]), offsets)


def shingle_sets(words: Words, n: int) -> Words:
    """The distinct runs of ``n`` words of each text, sorted by hash.

    A text with fewer words has its whole sequence as its only member; a text
    without words has the empty set.
    """
    grams = ngram_hashes(words, n)
    sizes = np.diff(words.offsets)
    texts = np.repeat(np.arange(len(sizes)), np.diff(grams.offsets))
    hashes = grams.hashes
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        whole = np.full(len(short), 1, np.uint64)
        for k in range(n - 1):
            at = np.minimum(words.offsets[short] + k, len(words.hashes) - 1)
            whole = np.where(k < sizes[short], whole * np.uint64(BASE) + words.hashes[at], whole)
        texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, mix(whole)])
    order = np.argsort(hashes)
    order = order[np.argsort(texts[order], kind="stable")]
    texts, hashes = texts[order], hashes[order]
    if len(hashes):
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        texts, hashes = texts[new], hashes[new]
    return Words(hashes, np.searchsorted(texts, np.arange(len(sizes) + 1)))
