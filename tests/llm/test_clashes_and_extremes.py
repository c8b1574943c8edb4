"""Documents with any extra columns, lines of many kinds, and vectors of extreme size."""

from __future__ import annotations

from hashlib import sha256

from sluice.llm import line_copies
from sluice.llm.line_copies import repeated_lines, without_repeated_lines
from sluice.llm.mixing import in_mixed_order
from sluice.llm.scratch import saved
from sluice.llm.vector_copies import near_duplicate_vectors

LONG = "a kettle of water boils on the stove while seven small birds sit along the fence and watch the road to town; " * 2


def test_extra_columns_keep_their_values(spark):
    rows = [(1, "web", "one line\nand another", "x", "y", 7), (2, "web", "one line\nmore", "u", "v", 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, _id string, _text string, positions int")
    assert sorted(without_repeated_lines(docs).collect()) == [rows[0], (2, "web", "more", "u", "v", 8)]
    mixed = docs.withColumnRenamed("_id", "_place").withColumnRenamed("_text", "place")
    assert sorted(in_mixed_order(mixed).collect()) == rows


def test_long_lines_with_one_changed_word_are_grouped_and_others_are_not(spark):
    other = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(220))  # one long word, made up for the test
    texts = [LONG, LONG.replace("stove", "range", 1), LONG.upper(), other, other[:30] + other[:150:-1] + other[30:90]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_lines(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_vectors_of_extreme_size_are_compared_by_direction(spark):
    rows = [(1, [1e-200, 0.0]), (2, [1e200, 0.0]), (3, [0.0, 1e200]), (4, [0.0, 5e-324])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert {r.vec_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 3}


def test_lines_without_similar_ones_are_not_stored(spark, monkeypatch):
    stored = {}

    def counted(df, label):
        table = saved(df, label)
        stored[label] = table.count()
        return table

    monkeypatch.setattr(line_copies, "saved", counted)
    texts = [LONG, LONG.replace("stove", "range", 1), *(sha256(b"%d" % i).hexdigest() for i in range(100))]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1}
    assert stored["line_buckets"] <= 2 * line_copies.BANDS
