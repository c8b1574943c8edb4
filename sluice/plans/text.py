"""Text jobs over a folder of named tables (``<data_dir>/<table>.parquet``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write (word counts to an output folder, text exports) write below a fresh
folder under ``spark.checkpoint.dir`` unless an output path is given, and
return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import text as ops
from sluice.operators.transforms import flat_map, map_column
from sluice.sources import files as fsutil
from sluice.sources.tables import read_table
from sluice.sources.text import read_text_folder, write_text_folder

WORD_COUNT_SCHEMA = "word string, count bigint"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words of every text file below ``input_path`` and write
    ``word, count`` as Parquet to ``output_path``; returns the written table."""
    counts = ops.count_words(read_text_folder(spark, input_path))
    counts.write.mode("overwrite").parquet(output_path)
    return spark.read.schema(WORD_COUNT_SCHEMA).parquet(output_path)


def batch_word_count(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Count every token of ``text_lines.value`` and write ``word, count`` to an
    output folder (Parquet); returns the folder read back."""
    out = output_path or fsutil.fresh_dir(spark, "word_count")
    ops.count_words(_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema(WORD_COUNT_SCHEMA).parquet(out)


def word_count_text_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the word counts as text, one ``word<TAB>count`` line per word, and
    read the folder back as ``value``."""
    out = output_path or fsutil.fresh_dir(spark, "word_count_text")
    counts = ops.count_words(_lines(spark, data_dir))
    lines = counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
    write_text_folder(lines, out)
    return read_text_folder(spark, out)


def text_sink(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write ``text_lines.value`` as a folder of UTF-8 text files and read it back."""
    out = output_path or fsutil.fresh_dir(spark, "text_sink")
    write_text_folder(_lines(spark, data_dir).select("value"), out)
    return read_text_folder(spark, out)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize_lines(_lines(spark, data_dir))


def tokens_keep_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize_lines(_lines(spark, data_dir), keep_empty=True)


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_stats(_lines(spark, data_dir))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count_per_file(_lines(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.document_frequency(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return ops.top_words(_lines(spark, data_dir), n)


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.corpus_totals(_lines(spark, data_dir))


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalized_word_count(_lines(spark, data_dir))


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_count(_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repeated_lines(_lines(spark, data_dir))


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.file_text_stats(_lines(spark, data_dir))


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count step applied to the text files and to the whole line
    stream table (replays included), tagged ``files`` and ``stream``."""
    step = ops.count_words
    files = _lines(spark, data_dir).select("value").transform(step)
    stream = read_table(spark, data_dir, "stream_lines").select("value").transform(step)
    return files.select(F.lit("files").alias("source"), "word", "count").unionByName(
        stream.select(F.lit("stream").alias("source"), "word", "count")
    )


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of ``text_lines.value`` produced by a Python callable (``str.split``)
    through the generic flat map: the slow path for logic that built-in
    functions cannot express. Its result equals the JVM tokenizer's."""
    return flat_map(_lines(spark, data_dir), "value", str.split, alias="word")


def map_lines(spark: SparkSession, data_dir: str, function: Callable[[str], str] | None = None) -> DataFrame:
    """Apply a function to every line, one output per line. The default tidies white
    space with built-in functions; a Python function runs on Arrow batches."""
    changed = map_column("value", function) if function else ops.tidy("value")
    return _lines(spark, data_dir).select("file_path", "line_no", changed.alias("value"))


def text_search_index(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write for every word the files and lines in which it occurs, laid out for lookup by word."""
    out = output_path or fsutil.fresh_dir(spark, "search_index")
    ops.search_index(_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema("word string, file_path string, line_nos array<bigint>").parquet(out)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vocabulary_estimate(_lines(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.heavy_hitters(_lines(spark, data_dir))
