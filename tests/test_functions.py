"""Tokenizer and version-parser edge cases."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.normalize import normalize_word
from sluice.functions.tokens import WHITESPACE_CODEPOINTS, adjacent_pairs, token_count, tokens
from sluice.functions.versions import parse_version, parse_version_multi

ALL_WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)


def test_whitespace_set_is_python_split():
    assert [c for c in range(0x110000) if chr(c).isspace()] == list(WHITESPACE_CODEPOINTS)


def _tokenize(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    rows = df.select(tokens("v").alias("t"), token_count("v").alias("n")).collect()
    return [(r.t, r.n) for r in rows]


def test_edge_lines(spark):
    lines = [
        "",
        "   ",
        " a  b ",
        "a" + ALL_WHITESPACE + "b",
        "a​b",
        "a﻿b",
        "a᠎b",
        "a­b c",
        "Tavo, tavo tavo,",
    ]
    got = _tokenize(spark, lines)
    for line, (toks, n) in zip(lines, got):
        assert toks == line.split()
        assert n == len(line.split())


def test_null_line(spark):
    assert _tokenize(spark, [None]) == [(None, None)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.,") + [chr(c) for c in WHITESPACE_CODEPOINTS] + ["​", "﻿", "é"]), max_size=12), min_size=1, max_size=8))
def test_tokens_equal_str_split(spark, lines):
    got = _tokenize(spark, lines)
    assert [t for t, _ in got] == [line.split() for line in lines]


def test_adjacent_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],), (["x"],)], "t array<string>")
    rows = [[(p.first, p.second) for p in r.p] for r in df.select(adjacent_pairs("t").alias("p")).collect()]
    assert rows == [[("a", "b"), ("b", "c")], [], []]


VERSION_CASES = [
    ("2024-01-01T10:00:00+0000", datetime(2024, 1, 1, 10, 0, 0)),
    ("2024-01-01T10:00:00-0500", datetime(2024, 1, 1, 15, 0, 0)),
    ("2024-01-01T10:00:00+0530", datetime(2024, 1, 1, 4, 30, 0)),
    ("2024-01-01T10:00:00Z", None),
    ("2024-01-01T10:00:00+00:00", None),
    ("2024-01-01T10:00:00.123+0000", None),
    ("2024-01-01T10:00:00", None),
    ("2024-02-30T10:00:00+0000", None),
    ("2023-02-29T10:00:00+0000", None),
    ("2024-01-01T24:00:00+0000", None),
    ("05/03/2024 10:00", None),
    ("1709632800", None),
    ("junk", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_parse_version(spark):
    df = spark.createDataFrame([(t,) for t, _ in VERSION_CASES], "t string")
    got = [r.v for r in df.select(parse_version("t").alias("v")).collect()]
    assert got == [v for _, v in VERSION_CASES]


def test_parse_version_multi(spark):
    cases = [
        ("2024-01-01T10:00:00+0000", 1, datetime(2024, 1, 1, 10)),
        ("2024-01-01T10:00:00Z", 2, datetime(2024, 1, 1, 10)),
        ("2024-01-01T10:00:00+01:00", 3, datetime(2024, 1, 1, 9)),
        ("2024-01-01T10:00:00.123-0100", 4, datetime(2024, 1, 1, 11, 0, 0, 123000)),
        ("2024-01-01T10:00:00", None, None),
        ("1709632800", None, None),
        ("2024-02-30T10:00:00Z", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = [(r.p.matched, r.p.version) for r in df.select(parse_version_multi("t").alias("p")).collect()]
    assert got == [(m, v) for _, m, v in cases]


def test_normalize_word():
    # made-up spellings of one word: case, punctuation, full-width and ligature forms
    assert normalize_word("Tavo,") == "tavo"
    assert normalize_word("ＴＡＶＯ") == "tavo"
    assert normalize_word("ﬁre") == "fire"
    assert normalize_word("​tavo­") == "tavo"
    assert normalize_word("Café") == normalize_word("café")
    assert normalize_word("...") is None
    assert normalize_word("Straße") == "strasse"


def _python_version(text):
    """The landing rule in plain Python: exact shape, real local time, offset
    within +-18:00, result in UTC."""
    import re
    from datetime import timedelta

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-])(\d{2})(\d{2})", text or "", re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    oh, om = int(m.group(8)), int(m.group(9))
    if om > 59 or oh > 18 or (oh == 18 and om > 0):
        return None
    try:
        local = datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    offset = timedelta(hours=oh, minutes=om)
    return local - offset if m.group(7) == "+" else local + offset


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
version_texts = st.builds(
    lambda y, mo, d, h, mi, s, sign, oh, om: f"{y:04d}-{mo}-{d}T{h}:{mi}:{s}{sign}{oh}{om}",
    st.integers(1, 2100), st.integers(0, 13).map(lambda v: f"{v:02d}"), st.integers(0, 32).map(lambda v: f"{v:02d}"),
    st.integers(0, 25).map(lambda v: f"{v:02d}"), st.integers(0, 61).map(lambda v: f"{v:02d}"),
    st.integers(0, 61).map(lambda v: f"{v:02d}"), st.sampled_from(["+", "-"]),
    st.integers(0, 19).map(lambda v: f"{v:02d}"), st.integers(0, 61).map(lambda v: f"{v:02d}"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(version_texts, min_size=50, max_size=200))
def test_parse_version_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_version("t").alias("v")).collect()]
    assert got == [_python_version(t) for t in texts]


def test_versions_by_pattern_text(spark):
    texts = ["2024-03-02T21:16:47Z", "02/03/2024 21:16", "2024-03-02T21:16:47+01:00", "31/02/2024 00:00", None]
    patterns = ["yyyy-MM-dd'T'HH:mm:ss'Z'", "dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ssXXX"]
    parsed = parse_version_multi("text", patterns)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(parsed.alias("v"))
    got = [(r.v.matched, r.s) for r in rows.select("v", F.unix_seconds("v.version").alias("s")).collect()]
    assert got == [(1, 1709414207), (2, 1709414160), (3, 1709410607), (None, None), (None, None)]


def test_patterns_with_single_letters_and_month_names(spark):
    from sluice.functions.versions import parse_version_multi

    texts = {
        "12/3/2024 10:00:00": 1, "2/11/2024 10:00:00": 1, "12 Mar 2024 10:00:00": 2, "5 March 2024 1:00": 3,
        "31/2/2024 10:00:00": None, "123/3/2024 10:00:00": None, "12 Foo 2024 10:00:00": None,
    }
    formats = ["d/M/yyyy HH:mm:ss", "d MMM yyyy HH:mm:ss", "d MMMM yyyy H:mm"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    got = {r.text: r.matched for r in rows.select("text", parse_version_multi("text", formats)["matched"].alias("matched")).collect()}
    assert got == texts
