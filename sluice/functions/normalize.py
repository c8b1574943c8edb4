"""Unicode word normalization: NFKC case folding and edge-punctuation trimming.

Spark has no NFKC_Casefold function, so this is a vectorized pandas UDF. It is
meant to run over *distinct* words (after a JVM-side count), so the Python
work grows with the vocabulary, not with the number of tokens.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Default_Ignorable_Code_Point ranges of the Unicode Character Database
# (DerivedCoreProperties.txt), inclusive, in code-point order. NFKC_Casefold
# maps each of them to nothing.
DEFAULT_IGNORABLE_RANGES: tuple[tuple[int, int], ...] = (
    (0x00AD, 0x00AD), (0x034F, 0x034F), (0x061C, 0x061C), (0x115F, 0x1160),
    (0x17B4, 0x17B5), (0x180B, 0x180F), (0x200B, 0x200F), (0x202A, 0x202E),
    (0x2060, 0x206F), (0x3164, 0x3164), (0xFE00, 0xFE0F), (0xFEFF, 0xFEFF),
    (0xFFA0, 0xFFA0), (0xFFF0, 0xFFF8), (0x1BCA0, 0x1BCA3), (0x1D173, 0x1D17A),
    (0xE0000, 0xE0FFF),
)

_IGNORABLE_TABLE = {
    cp: None for lo, hi in DEFAULT_IGNORABLE_RANGES for cp in range(lo, hi + 1)
}


def nfkc_casefold(text: str) -> str:
    """NFKC_Casefold of ``text``: drop default-ignorable code points, then apply
    NFKC and full case folding until the string no longer changes."""
    s = text.translate(_IGNORABLE_TABLE)
    while True:
        folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", s).casefold())
        folded = folded.translate(_IGNORABLE_TABLE)
        if folded == s:
            return s
        s = folded


def strip_punctuation(text: str) -> str:
    """Remove characters of general category P (any punctuation) from both ends."""
    start, end = 0, len(text)
    while start < end and unicodedata.category(text[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(text[end - 1]).startswith("P"):
        end -= 1
    return text[start:end]


def normalize_word(text: str | None) -> str | None:
    """Case-folded, compatibility-normalized word without edge punctuation;
    None when nothing is left."""
    if text is None:
        return None
    out = strip_punctuation(nfkc_casefold(text))
    return out or None


@F.pandas_udf(StringType())
def _normalize_words(words: pd.Series) -> pd.Series:
    return words.map(normalize_word, na_action="ignore")


def normalized(word: Column | str) -> Column:
    """Column expression applying :func:`normalize_word` (Arrow-batched)."""
    return _normalize_words(F.col(word) if isinstance(word, str) else word)
