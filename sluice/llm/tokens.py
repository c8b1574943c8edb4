"""Token ids of texts under a byte-level BPE vocabulary, one distinct word at a time."""

from __future__ import annotations

import base64
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: The vocabulary's own split of a text, before its merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Any white space followed by a space.
_RUN = re.compile("[\t-\r \x85\xa0  -     　] ")
#: Words whose ids a Python process remembers, and their greatest length.
REMEMBERED, LONGEST = 500_000, 48


class Ids(NamedTuple):
    """Ids of consecutive texts; text i has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


class WordEncoder:
    """Encodes texts with the merge ranks in a file of base64 tokens.

    The split never joins a space with the character before it, unless that is
    white space too. So a text may be cut before each space, and every distinct
    piece is encoded once. A text with a run of white space is encoded whole.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.uint32).tobytes()

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self._bytes(" " + word)
            if len(self.known) < REMEMBERED and len(word) <= LONGEST:
                self.known[word] = found
        return found

    def __call__(self, texts: list[str]) -> Ids:
        if not texts:
            return Ids(np.empty(0, np.uint32), np.zeros(1, np.int64))
        whole = [_RUN.search(text) is not None for text in texts]
        split = pc.split_pattern(pa.array(["" if w else t for w, t in zip(whole, texts)], pa.large_string()), " ")
        edges = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        heads = [self._bytes(t if w else t.partition(" ")[0]) for w, t in zip(whole, texts)]
        table = [self._word(word) for word in words.dictionary.to_pylist()] + heads
        entries = words.indices.to_numpy().astype(np.int64)
        entries[edges[:-1]] = np.arange(len(table) - len(heads), len(table))
        sizes = np.array([len(x) for x in table], np.int64) // 4
        flat, begins = np.frombuffer(b"".join(table), np.uint32), np.cumsum(sizes) - sizes
        counts = sizes[entries]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(begins[entries] - ends[:-1], counts) + np.arange(ends[-1])
        return Ids(flat[at], ends[edges])


@cache
def encoder(ranks_file: str) -> WordEncoder:
    """The encoder that this Python process keeps for a file."""
    return WordEncoder(ranks_file)
