"""Near-duplicate lines by MinHash of character shingles, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.linking import linked_components, shared_buckets
from sluice.llm.scratch import discard, saved
from sluice.sources.tables import table_path

#: Bytes in a shingle: 16 Latin letters, or five Chinese characters. One begins at every byte of a line.
SHINGLE = 16
#: Bytes of a line that are cut into shingles together.
PIECE = 4096
#: Bands, and minima in each. At a similarity of 0.8, one band agrees with a probability of 0.997.
BANDS, ROWS = 8, 3
#: Shingles that a signature is made of, about: those with the smallest hashes, as the minima are among them.
SAMPLED = 72
#: Bitmaps of 4 kB that keep most lines without a similar one out of the shuffle.
FILTER_ROWS = 1024


def _padded() -> Column:
    """The bytes of ``line``; letters count as lower case.

    Line breaks around the line let its first and last bytes be in as many
    shingles as the others, and give short lines shingles of their own.
    """
    ends = F.lit("\n" * (SHINGLE - 1))
    return F.concat(ends, F.lower("line"), ends).cast("binary")


def _shingles(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``shingle`` in the bytes of each line, with the given columns."""
    last = F.octet_length("bytes") - (SHINGLE - 1)
    pieces = lines.select("*", F.explode(F.sequence(F.lit(1), last, F.lit(PIECE))).alias("first"))
    end = F.least(F.col("first") + (PIECE - 1), last)
    begins = pieces.select("*", F.explode(F.sequence("first", end)).alias("begin"))
    return begins.select(*columns, F.substring("bytes", F.col("begin"), F.lit(SHINGLE)).alias("shingle"))


def _items() -> Column:
    """The distinct shingles of ``line``, as 32-bit hashes."""

    def hashes(line: Column) -> Column:
        begins = F.sequence(F.lit(1), F.octet_length(line) - (SHINGLE - 1))
        return F.transform(begins, lambda begin: F.hash(F.substring(line, begin, F.lit(SHINGLE))))

    # an array of one, so that the line is padded once and not for every shingle
    return F.array_distinct(F.flatten(F.transform(F.array(_padded()), hashes)))


def _signatures(lines: DataFrame) -> DataFrame:
    """The buckets of every different line, one row for each band.

    Each shingle is hashed once; the hash deals it to one of the minima. A band
    of which all minima are missing gives no bucket.
    """
    padded = lines.select("node", _padded().alias("bytes"))
    limit = F.least(F.lit(1.0), SAMPLED / F.octet_length("bytes")) * float(2**63 - 1024)
    shingles = _shingles(padded.withColumn("limit", limit.cast("bigint")), "node", "limit")
    hashes = shingles.select("node", "limit", F.shiftrightunsigned(F.xxhash64("shingle"), 1).alias("hash"))
    hashes = hashes.where("hash <= limit").select("node", "hash", F.pmod("hash", F.lit(BANDS * ROWS)).alias("bin"))
    minima = [F.min(F.when(F.col("bin") == k, F.col("hash"))).alias(f"min{k}") for k in range(BANDS * ROWS)]
    keys = []
    for band in range(BANDS):
        own = [F.col(f"min{band * ROWS + k}") for k in range(ROWS)]
        keys.append(F.when(F.coalesce(*own).isNotNull(), F.xxhash64(F.lit(band), *own)))
    return hashes.groupBy("node").agg(*minima).select("node", F.explode(F.array_compact(F.array(*keys))).alias("bucket"))


def _with_company(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that several lines share; most lines have none."""
    size = F.count("*").over(Window.partitionBy("bucket"))
    return buckets.withColumn("size", size).where("size > 1").drop("size")


def _bit(node: Column) -> Column:
    return F.pmod(node, F.lit(FILTER_ROWS << 15))


def _probably_in(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """The lines that may be among ``nodes``: all that are, and few others.

    The nodes set bits in a table of FILTER_ROWS bitmaps of 4 kB, small enough
    to go to every task.
    """
    bits = nodes.select((_bit(F.col("node")) + 1).alias("bit"))
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )
    place = _bit(F.col("node"))
    found = lines.join(F.broadcast(saved(maps, "line_filter")), F.shiftright(place, 15) + 1 == F.col("row"))
    at = place.bitwiseAND(32767)
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.where(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1).select(lines.columns)


def _lines(texts: DataFrame) -> DataFrame:
    """One row per line that is not blank: document, position and text."""
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64(F.lower("line")))


def repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8
) -> DataFrame:
    """Find lines that repeat, exactly or nearly, anywhere in the documents.

    Lines are linked if the Jaccard similarity of their character shingles is
    at least ``similarity`` (in whole percent). Returns one row per line that
    belongs to a group of several: ``<id>``, ``position`` (from 0), ``group``
    and ``kept``, true for the first line of the group by id and position.
    Shingles are compared by 32-bit hashes.

    Blank lines and null texts take no part; rows without an id neither. Rows
    that repeat an id count as one document. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    lines = _lines(texts.where("id is not null"))
    buckets = saved(_with_company(_signatures(lines)), "line_buckets")
    shared = saved(shared_buckets(buckets), "shared_buckets")
    discard(buckets)
    # saved, so that the planner knows their size before it moves any text
    candidates = saved(shared.select("node").distinct(), "similar_lines")
    # not a semi-join: the optimizer would move it, and the text of all lines, before the filter
    similar = _probably_in(lines.select("node", "line"), candidates).join(candidates, "node")
    sets = saved(similar.dropDuplicates(["node"]).select("node", _items().alias("items")), "line_sets")
    components = linked_components(shared, sets, similarity)
    discard(shared, candidates, sets)
    grouped = saved(
        lines.select("node", "id", "position")
        .join(components, "node", "left")
        .select(F.coalesce("component", "node").alias("group"), "id", "position"),
        "line_groups",
    )
    firsts = (
        grouped.groupBy("group")
        .agg(F.min(F.struct("id", "position")).alias("first"), F.max(F.struct("id", "position")).alias("last"))
        .where("first <> last")
    )
    found = grouped.join(saved(firsts.select("group", "first"), "first_lines"), "group")
    return found.select(
        F.col("id").alias(id_column), "position", "group", (F.struct("id", "position") == F.col("first")).alias("kept")
    ).distinct()


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines that repeat earlier ones, columns as before.

    A document of which no other line is left goes; all others stay, whether
    their text changed or not.
    """
    repeats = repeated_lines(docs, id_column, text_column).where("not kept")
    dropped = repeats.groupBy(id_column).agg(F.collect_set("position").alias("positions"))
    # columns are taken from their own table, as the documents may have any others
    positions, text = dropped["positions"], docs[text_column]
    kept_lines = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(positions, at))
    shorter = F.when(positions.isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
    joined = docs.join(dropped, docs[id_column].cast("bigint") == dropped[id_column], "left")
    some_left = joined.where(positions.isNull() | (F.trim(shorter) != ""))
    return some_left.select(*(shorter.alias(c) if c == text_column else docs[c] for c in docs.columns))


def line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of the documents table."""
    return repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
