"""Text jobs: round trips through text files, laws of the counts, Python brute force."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from sluice.functions.normalize import normalize_word
from sluice.operators import text as ops
from sluice.sources.tables import read_table
from sluice.sources.text import read_text_folder, read_text_folder_with_source, write_text_folder

# Made-up lines with the awkward characters of real text.
ODD_LINES = [
    "﻿starts with a byte-order mark",
    "",
    "   ",
    "tab\tand no-break　ideographic",
    "vertical\x0btab and form\x0cfeed and \x1f unit separator",
    "line separator and \u0085 next line",
    "carriage\rreturn inside",
    "zero​width ­soft ﻿mid",
    "repeat me",
    "repeat me",
    "Tavo tavo tavo, TAVO",
]


def test_text_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "value string").repartition(3)
    write_text_folder(df, scratch)
    back = [r.value for r in read_text_folder(spark, scratch).collect()]
    assert Counter(back) == Counter(ODD_LINES)


def test_text_sink_round_trip_first_rows_with_bom(spark, scratch):
    # every partition starts with a value that begins with U+FEFF
    values = ["﻿a", "﻿", "﻿﻿b", "c"]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(4)
    write_text_folder(df, scratch)
    back = [r.value for r in read_text_folder(spark, scratch).collect()]
    assert Counter(back) == Counter(values)


def test_text_scan_reads_subfolders_and_keeps_line_breaks(spark, scratch):
    os.makedirs(f"{scratch}/a/b", exist_ok=True)
    with open(f"{scratch}/a/one.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿first\nsecond\x0bstill second too\n\n")
    with open(f"{scratch}/a/b/two.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("x y\n")
    rows = read_text_folder_with_source(spark, scratch).collect()
    assert Counter(r.value for r in rows) == Counter(["first", "second\x0bstill second too", "", "x y"])
    assert len({r.file_path for r in rows}) == 2


def test_text_scan_missing_path(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        read_text_folder(spark, scratch + "/missing")


def _brute(lines):
    return Counter(w for line in lines for w in line.split())


def test_word_count_equals_python(spark):
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "value string")
    got = {r.word: r["count"] for r in ops.count_words(df).collect()}
    assert got == dict(_brute(ODD_LINES))


def test_word_count_split_law(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "text_lines")
    whole = {r.word: r["count"] for r in ops.count_words(lines).collect()}
    a = lines.where(F.col("line_no") % 2 == 0)
    b = lines.where(F.col("line_no") % 2 == 1)
    parts = Counter()
    for part in (a, b):
        parts.update({r.word: r["count"] for r in ops.count_words(part).collect()})
    assert dict(parts) == whole
    total = lines.select(ops.token_count("value").alias("n")).agg(F.sum("n")).first()[0]
    assert sum(whole.values()) == total


def test_tokenize_join_law(spark, odd_dir):
    import re

    lines = read_table(spark, odd_dir, "text_lines")
    toks = ops.tokenize_lines(lines)
    joined = toks.groupBy("file_path", "line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("token_no", "token"))), lambda s: s["token"]), " ").alias("j")
    )
    got = {(r.file_path, r.line_no): r.j for r in joined.collect()}
    for r in lines.collect():
        expect = " ".join(r.value.split())
        assert got.get((r.file_path, r.line_no), "") == expect, re.escape(r.value)


def test_normalized_word_count_equals_python(spark, odd_dir):
    lines = read_table(spark, odd_dir, "text_lines")
    values = [r.value for r in lines.collect()]
    expect = Counter()
    for w, n in _brute(values).items():
        k = normalize_word(w)
        if k:
            expect[k] += n
    got = {r.word: r["count"] for r in ops.normalized_word_count(lines).collect()}
    assert got == dict(expect)


def test_vocabulary_estimate_within_two_percent(spark, small_dir):
    lines = read_table(spark, small_dir, "text_lines")
    values = [r.value for r in lines.collect()]
    exact = _brute(values)
    row = ops.vocabulary_estimate(lines).first()
    assert row.tokens == sum(exact.values())
    assert abs(row.est_distinct_words - len(exact)) <= 0.02 * len(exact)


def test_heavy_hitters_bounds(spark, small_dir):
    lines = read_table(spark, small_dir, "text_lines").repartition(5)
    values = [r.value for r in lines.collect()]
    exact = _brute(values)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in ops.heavy_hitters(lines).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0008 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0002 * n


def test_top_words_ties_in_code_point_order(spark):
    df = spark.createDataFrame([("b a B é",), ("a b",)], "value string")
    rows = [(r.word, r["count"], r["rank"]) for r in ops.top_words(df, 3).collect()]
    assert sorted(rows, key=lambda x: x[2]) == [("a", 2, 1), ("b", 2, 2), ("B", 1, 3)]


def test_normalized_ascii_path_matches_python(spark):
    # made-up words: ASCII symbols (kept) next to punctuation (trimmed), mixed scripts
    lines = ["$money$ !bang! (x) __init__ a+b <tag> ~tilde~ `tick` |pipe| ^hat^",
             "Ünïcode ÉCOLE école, ＦＵＬＬ ﬁne \x01ctrl\x01 'quoted' «guillemets» -- ...",
             "Straße STRASSE strasse. ǅ ǆ"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    expect = Counter()
    for w, n in _brute(lines).items():
        k = normalize_word(w)
        if k:
            expect[k] += n
    got = {r.word: r["count"] for r in ops.normalized_word_count(df).collect()}
    assert got == dict(expect)
