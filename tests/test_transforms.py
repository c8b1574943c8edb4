"""Map, flat map, composite steps and literal rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sluice.functions.tokens import tokens
from sluice.operators.text import count_words
from sluice.operators.transforms import compose, flat_map, map_elements
from sluice.sources.console import preview
from sluice.sources.literal import lines_from

# Nine made-up lines of prose, echoed unchanged.
NINE = [
    "The quick brown fox", "jumps over", "the lazy dog.", "Lorem ipsum", "dolor sit amet,",
    "consectetur", "adipiscing elit", "sed do", "eiusmod tempor",
]


def test_literal_rows_and_empty_list(spark):
    assert [r.value for r in lines_from(spark, NINE).collect()] == NINE
    empty = lines_from(spark, [])
    assert empty.columns == ["value"] and empty.count() == 0


def test_map_with_expression_and_callable(spark):
    df = lines_from(spark, NINE + [None])
    upper = [r.value for r in map_elements(df, "value", F.upper("value")).collect()]
    assert upper == [x.upper() for x in NINE] + [None]
    lengths = [r.value for r in map_elements(df, "value", len, "bigint").collect()]
    assert lengths == [len(x) for x in NINE] + [None]


def test_flat_map_with_expression_and_callable(spark):
    df = lines_from(spark, NINE + ["", None])
    jvm = Counter(r.value for r in flat_map(df, "value", tokens("value")).collect())
    py = Counter(r.value for r in flat_map(df, "value", str.split).collect())
    expect = Counter(w for x in NINE for w in x.split())
    assert jvm == expect == py


def test_composite_step_is_reusable(spark):
    step = compose(lambda d: d.select("value"), count_words)
    a = {r.word: r["count"] for r in lines_from(spark, NINE).transform(step).collect()}
    assert a == dict(Counter(w for x in NINE for w in x.split()))


def test_console_preview_prints_full_values(spark, capsys):
    long_value = "x" * 80
    df = lines_from(spark, ["b", long_value, "a"])
    rows = [r.value for r in preview(df, 2, order_by="value").collect()]
    assert rows == ["a", "b"]
    out = capsys.readouterr().out
    assert "a" in out
    preview(df, 3, order_by="value")
    assert long_value in capsys.readouterr().out
