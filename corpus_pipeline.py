"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it wrote and returns those it
keeps, with their columns; the last returns where each piece of a document lies in
which sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.line_dedup import without_widespread_lines
from shelfprice.llm.packing import pack_documents
from shelfprice.llm.phrase_dedup import without_repeated_passages
from shelfprice.llm.quality import judged
from shelfprice.llm.shingle_join import near_duplicate_groups
from shelfprice.session import written_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with or without an id; repeated rows stay."""
    # Rows are told apart by what they are judged by, since an id may be missing or repeated.
    row = F.xxhash64("text", "lang", "source")
    judgements = judged(docs.select("doc_id", "text", "lang", "source", row.alias("row")))
    kept = judgements.where("kept").select("row", F.col("doc_id").alias("id"))
    return docs.join(kept, (row == F.col("row")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return _rewritten(docs, without_widespread_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Documents without an id stay, and so do all rows of an id that any of them keeps."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    copies = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copy"))
    return docs.join(copies.where("copy").select("doc_id"), "doc_id", "left_anti")


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return _rewritten(docs, without_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _rewritten(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, less documents that lost all their words."""
    words_left = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    kept = changed.where((F.col("n_removed") == 0) | words_left)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
