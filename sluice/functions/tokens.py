"""White-space tokenization as column expressions.

A token is a maximal run of characters that are not white space. White space
is exactly the set of code points for which Python's ``str.isspace()`` is
true, so the Spark result equals ``line.split()`` for every line. Java's
``\\s`` (6 characters) and ``(?U)\\s`` (25) both differ from that set, hence
the explicit class below. Everything else - including U+200B, U+00AD and
U+FEFF - is part of a token; case and punctuation are kept.

All helpers return JVM-side expressions, so tokenization stays inside
whole-stage code generation and never touches a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points of Python's str.split(), in code-point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODEPOINTS: tuple[int, ...] = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D,
    0x1C, 0x1D, 0x1E, 0x1F, 0x20,
    0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

# Character class of those code points, valid in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# One token: a maximal run of non-white-space characters.
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# A line with no token: empty or white space only.
BLANK_PATTERN = "^[" + WHITESPACE_CLASS + "]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line`` in order; empty for a blank line, null for null."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column | str) -> Column:
    """Number of tokens in ``line`` (0 for a blank line)."""
    return F.regexp_count(_col(line), F.lit(TOKEN_PATTERN))


def is_blank(line: Column | str) -> Column:
    """True when ``line`` holds no token."""
    return _col(line).rlike(BLANK_PATTERN)


def char_count(line: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(line)).cast("bigint")


def utf8_bytes(line: Column | str) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(line)).cast("bigint")


def adjacent_pairs(token_array: Column | str) -> Column:
    """Array of ``struct(first, second)`` for each pair of neighbouring tokens.

    A line with n tokens gives n - 1 pairs; pairs never span lines. Pass a
    column that already holds the token array, so the tokenizer runs once
    per line rather than once per use.
    """
    arr = _col(token_array)
    pairs = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.arrays_zip(F.slice(arr, 1, pairs), F.slice(arr, 2, pairs)).cast(
        "array<struct<first:string,second:string>>"
    )
