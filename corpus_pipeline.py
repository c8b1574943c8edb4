"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.document_copies import near_duplicate_documents
from sluice.llm.line_copies import without_repeated_lines
from sluice.llm.mixing import in_mixed_order
from sluice.llm.packing import in_written_order, pack_with_default_vocabulary
from sluice.llm.scratch import saved
from sluice.llm.toxicity import toxicity
from sluice.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels table, accepts."""
    toxic = toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))).where("predicted = 1")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicate_documents(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sources interleaved at their target weights."""
    return in_mixed_order(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in full training sequences, which follow the order of the mixture."""
    return pack_with_default_vocabulary(in_written_order(docs))


#: Name and function of each stage; all but the last keep the columns of their input.
STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result for the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
