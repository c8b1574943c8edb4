"""Benchmark passages that occur in documents, found with built-in functions only."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import saved
from sluice.sources.tables import table_path

#: What stands between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a shingle, the unit that is looked up.
SHINGLE = 3
#: Rows that are broadcast at most; a larger benchmark is searched for in several parts.
BROADCAST_ROWS = 1_000_000
#: Tasks that share the documents with the same passage.
SALTS = 16


def words_of(text: Column) -> Column:
    """The words of a text, A-Z taken as a-z; null for null."""
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), SEPARATORS), "")


def _shingle(words: Column, first: Column, size: int) -> Column:
    """A hash of ``size`` words from the 0-based position ``first`` on."""
    return F.xxhash64(F.lit(size), *(F.get(words, first + i) for i in range(size)))


def _windows(benchmark: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Every different run of ``size`` words, or whole shorter item, with the items that hold it."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    placed = items.where(F.size("words") > 0).select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return placed.select("item", F.slice("words", F.col("at") + 1, size).alias("words")).distinct()


def _positions(docs: DataFrame, size: int) -> DataFrame:
    """A row for every word of every document, and one for a document without words."""
    # posexplode_outer: the plain form adds a filter that splits every text again
    return docs.select("*", F.posexplode_outer("words").alias("at", "word")).withColumn(
        "shingle", _shingle(F.col("words"), F.col("at"), size)
    )


def _parts(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts of about BROADCAST_ROWS rows, so that each can be broadcast."""
    n = -(-table.count() // BROADCAST_ROWS) or 1
    return [table.where(F.pmod(F.xxhash64(key), F.lit(n)) == part) for part in range(n)]


def _rarest(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """The shingle of each window that occurs least in the documents, and how many words come before it."""
    last = F.size("words") - size
    shingles = windows.select("window", "words", F.explode(F.sequence(F.lit(0), last)).alias("before")).select(
        "window", "before", _shingle(F.col("words"), F.col("before"), size).alias("shingle")
    )
    shingles = saved(shingles, "benchmark_shingles")
    known = saved(shingles.select("shingle").distinct(), "known_shingles")
    counts = [
        _positions(docs, size).join(F.broadcast(part), "shingle").groupBy("shingle").agg(F.count("*").alias("n"))
        for part in _parts(known, "shingle")
    ]
    rated = shingles.join(reduce(DataFrame.unionByName, counts), "shingle", "left")
    order = F.struct(F.coalesce("n", F.lit(0)), "shingle", "before")
    return rated.groupBy("window").agg(F.min_by(F.struct("shingle", "before"), order).alias("key")).select("window", "key.*")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Find the benchmark items that documents hold parts of.

    Words are runs of letters, digits and characters beyond ASCII, A-Z taken as
    a-z. A part is any ``window`` consecutive words of an item, or a whole
    shorter item. Of each part's shingles only the one that is rarest in the
    documents is looked up. Where it occurs with enough words before and after
    it, the whole part is compared. The benchmark is broadcast in parts of a
    bounded size, so no text is shuffled.

    Returns one row per document: ``<id>``, ``n_words``, ``n_hit`` (words
    inside any part that occurs) and ``items`` (ids of the items that the parts
    come from, as text, sorted). Null and empty texts have no words. Rows that
    repeat both id and text are returned once. A null id stays null; an item
    with a null id marks words but is not listed. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"), words_of(F.col(text_column)).alias("words"))
    held = saved(_windows(benchmark, item_id_column, item_text_column, window), "benchmark_windows")
    windows = saved(held.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "different_windows")
    lengths = [row[0] for row in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    found = []
    for size in lengths or [SHINGLE]:  # usually one; items of one or two words have shingles of their own
        same = windows.where(F.least(F.size("words"), F.lit(SHINGLE)) == size)
        keys = same.join(_rarest(texts, same, size), "window").withColumnRenamed("words", "part")
        for part in _parts(saved(keys, "rarest_shingles"), "shingle"):
            start = F.col("at") - F.col("before")
            fits = (start >= 0) & (start + F.size("part") <= F.size("words"))
            equal = F.when(fits, F.slice("words", start + 1, F.size("part")) == F.col("part"))
            positions = _positions(texts, size).withColumnRenamed("shingle", "looked_up")
            matched = positions.join(F.broadcast(part), (F.col("looked_up") == F.col("shingle")) & equal, "left")
            # the row of the first word stays in any case, for documents without a match
            found.append(
                matched.where("window is not null or coalesce(at, 0) = 0").select(
                    "id", "text", F.greatest(F.size("words"), F.lit(0)).alias("n_words"), "window",
                    start.alias("start"), F.size("part").alias("length"),
                )
            )
    hits = saved(reduce(DataFrame.unionByName, found), "benchmark_hits")
    covered = F.flatten(
        F.transform(F.collect_set(F.when(F.col("window").isNotNull(), F.struct("start", "length"))),
                    lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1))
    )
    per_text = hits.groupBy("id", "text").agg(
        F.max("n_words").cast("bigint").alias("n_words"), F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit")
    )
    # a passage may stand in a large share of the documents, so its items are copied for several tasks
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    holders = held.join(windows, "words").select("window", "item", salts)
    leaked = hits.where("window is not null").select("id", "text", "window").distinct()
    leaked = leaked.withColumn("salt", F.pmod(F.xxhash64("id", "text"), F.lit(SALTS)).cast("int"))
    items = leaked.join(holders, ["window", "salt"]).groupBy("id", "text").agg(F.array_sort(F.collect_set("item")).alias("items"))
    items = items.select(F.col("id").alias("leaked_id"), F.col("text").alias("leaked_text"), "items")
    same = F.col("id").eqNullSafe(F.col("leaked_id")) & F.col("text").eqNullSafe(F.col("leaked_text"))
    none = F.array().cast("array<string>")
    return per_text.join(items, same, "left").select(
        F.col("id").alias(id_column), "n_words", "n_hit", F.coalesce("items", none).alias("items")
    )


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of the benchmark table in the documents table, with a digest of the item ids."""
    found = find_leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
