"""Word counting and text statistics as ``DataFrame -> DataFrame`` functions.

Inputs are line tables with a ``value`` column and, where a job is per file
or per line, ``file_path`` and ``line_no``. Tokens follow
:mod:`sluice.functions.tokens`: maximal runs of non-white-space characters,
case and punctuation kept.

Counting plans as ``Generate -> HashAggregate(partial) -> Exchange ->
HashAggregate(final)``: the partial aggregate combines hot words before the
shuffle, so a word that makes up a third of the corpus costs one row per
map task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.normalize import normalized
from sluice.functions.tokens import (
    WHITESPACE_CLASS,
    adjacent_pairs,
    char_count,
    token_count,
    tokens,
    utf8_bytes,
)


def explode_tokens(lines: DataFrame, column: str = "value", alias: str = "word") -> DataFrame:
    """One row per token (the reusable tokenize step)."""
    return lines.select(F.explode(tokens(column)).alias(alias))


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count``: occurrences of every distinct token (the reusable count step)."""
    return explode_tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_per_element(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Exact count of each distinct value of ``column``, null as its own row."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def tokenize_lines(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``file_path, line_no, token_no, token``: one row per token with its
    1-based position in the line. With ``keep_empty`` a line without tokens
    gives one row with null ``token_no`` and ``token``."""
    gen = F.posexplode_outer if keep_empty else F.posexplode
    return lines.select(
        "file_path", "line_no", gen(tokens("value")).alias("pos", "token")
    ).select(
        "file_path",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("token_no"),
        "token",
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per line: code points, UTF-8 bytes, tokens and whether it is blank."""
    n = token_count("value").cast("bigint")
    return lines.select(
        "file_path",
        "line_no",
        char_count("value").alias("chars"),
        utf8_bytes("value").alias("utf8_bytes"),
        n.alias("tokens"),
        (n == 0).alias("blank"),
    )


def file_text_stats(lines: DataFrame) -> DataFrame:
    """Per file, like ``wc``: lines, blank lines, tokens, code points and bytes
    (UTF-8 length of every line plus its line feed)."""
    per_line = line_stats(lines)
    return per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("chars").cast("bigint").alias("chars"),
        (F.sum("utf8_bytes") + F.count(F.lit(1))).cast("bigint").alias("bytes"),
    )


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file_path, word, count`` for every token of every file."""
    return (
        lines.select("file_path", F.explode(tokens("value")).alias("word"))
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files, occurrences``: in how many files a token occurs, and how often.

    Aggregates per (file, word) first, which also de-duplicates the pair, so
    the second aggregate counts files without a distinct-aggregate rewrite.
    """
    return word_count_per_file(lines).groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )


def top_n(counts: DataFrame, n: int, value_col: str, count_col: str = "count") -> DataFrame:
    """The ``n`` rows with the highest counts, ties by ``value_col`` in code-point
    order, with a gap-free ``rank`` from 1.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top n and only those reach the final step, so no global
    sort or single-partition shuffle of the full input happens.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_words(lines: DataFrame, n: int = 100) -> DataFrame:
    return top_n(count_words(lines), n, "word").select("word", "count", "rank")


def bigram_count(lines: DataFrame) -> DataFrame:
    """``first, second, count`` for every pair of neighbouring tokens in a line."""
    return (
        lines.select(tokens("value").alias("t"))
        .select(F.explode(adjacent_pairs("t")).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines (compared exactly) that occur on two or more rows."""
    non_blank = lines.where(token_count("value") > 0)
    return (
        non_blank.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_path").alias("files"),
        )
        .where(F.col("occurrences") >= 2)
    )


def corpus_totals(lines: DataFrame) -> DataFrame:
    """One row: files, lines, blank lines, tokens and distinct tokens.

    One tokenization feeds one aggregate: ``posexplode_outer`` gives every
    line either its first token (position 0) or, for a blank line, one row
    without a token, so lines, blank lines and tokens are conditional counts
    next to the two distinct counts.
    """
    exploded = lines.select("file_path", F.posexplode_outer(tokens("value")).alias("pos", "word"))
    return exploded.agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.count_if(F.col("pos").isNull()).alias("blank_lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )


# ASCII-only text: NFKC and case folding reduce to lower-casing, and no
# ASCII character is default-ignorable.
_ASCII_ONLY = r"^[\x00-\x7F]*$"
# Characters of general category P (punctuation) at either end of a word.
_EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"


def tidy(line: str = "value") -> F.Column:
    """The line with one space for every run of white space, and none at its ends."""
    return F.trim(F.regexp_replace(line, f"[{WHITESPACE_CLASS}]+", " "))


def search_index(lines: DataFrame) -> DataFrame:
    """For every normalized word and file, the numbers of the lines that hold it.

    Words of ASCII characters are normalized by built-in functions, the distinct
    others once each in Python. The rows are ranged by word and file: a lookup
    reads the few files whose statistics cover the word, and a frequent word
    spreads over several."""
    words = lines.select("file_path", "line_no", F.explode(F.array_distinct(tokens("value"))).alias("raw"))
    plain = F.col("raw").rlike(_ASCII_ONLY)
    ascii_words = words.where(plain).withColumn("word", F.regexp_replace(F.lower("raw"), _EDGE_PUNCTUATION, ""))
    others = words.where(~plain)
    spelled = others.select("raw").distinct().withColumn("word", normalized("raw"))
    found = ascii_words.unionByName(others.join(spelled, "raw")).where("word != ''")
    per_file = found.groupBy("word", "file_path").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    return per_file.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path")


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """Counts after NFKC case folding and trimming edge punctuation.

    Raw tokens are counted on the JVM first. Pure-ASCII words, for which the
    normalization is lower-casing plus trimming punctuation, stay on the JVM;
    only the other distinct words go through the Python normalization. A
    final aggregate merges the variants that normalize to the same word.
    """
    raw = count_words(lines)
    ascii_only = F.col("word").rlike(_ASCII_ONLY)
    # The UDF gets null for ASCII words, which it passes over without work.
    word = F.when(
        ascii_only, F.regexp_replace(F.lower("word"), _EDGE_PUNCTUATION, "")
    ).otherwise(normalized(F.when(~ascii_only, F.col("word"))))
    return (
        raw.select(word.alias("word"), "count")
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .groupBy("word")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def vocabulary_estimate(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``est_distinct_words`` (HyperLogLog++, relative standard deviation
    ``rsd``) and the exact ``tokens`` count, in one pass.

    Each task keeps a fixed-size sketch (about 2^16 registers at the
    default), so the shuffle is one sketch per task whatever the vocabulary.
    """
    return explode_tokens(lines).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("est_distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


_SUMMARY_SCHEMA = "word string, cnt bigint"


def _local_frequent(error: float):
    """Per partition: exact local counts (Arrow's C++ ``value_counts``), keeping
    words above ``error`` times the partition's token count. A dropped word
    undercounts by at most that much."""
    import pyarrow as pa
    import pyarrow.compute as pc

    def summarize(batches):
        parts = []
        total = 0
        for batch in batches:
            total += batch.num_rows
            counts = pc.value_counts(batch.column(0))
            parts.append(pa.table({"word": counts.field("values"), "cnt": counts.field("counts")}))
        if not parts:
            return
        merged = pa.concat_tables(parts).group_by("word").aggregate([("cnt", "sum")])
        kept = merged.filter(pc.greater(merged["cnt_sum"], error * total))
        yield from pa.table(
            {"word": kept["word"], "cnt": pc.cast(kept["cnt_sum"], pa.int64())}
        ).to_batches()
        # The partition's token count travels as the row without a word.
        yield from pa.table(
            {"word": pa.array([None], pa.string()), "cnt": pa.array([total], pa.int64())}
        ).to_batches()

    return summarize


def heavy_hitters(lines: DataFrame, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """``word, est_count`` for the frequent tokens, with bounded error.

    Guarantee, with N the number of tokens: every token with count at least
    ``support * N`` appears, none below ``(support - error) * N`` appears, and
    each estimate is at most ``error * N`` below the true count (never above).

    Each partition summarizes itself (``mapInArrow``) and ships at most
    ``1 / error`` words, so the shuffle is bounded by partitions / error
    rather than by the vocabulary. Each summary also carries its partition's
    token count, so N needs no second pass over the text.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    summaries = explode_tokens(lines).mapInArrow(_local_frequent(error), _SUMMARY_SCHEMA)
    # At most partitions / error rows: cut the lineage so the text is read once.
    est = summaries.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("est_count")).checkpoint()
    total = est.where(F.col("word").isNull()).select("est_count").first()
    n = total[0] if total is not None else 0
    return est.where(F.col("word").isNotNull() & (F.col("est_count") >= F.lit((support - error) * n)))
