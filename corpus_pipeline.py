"""Prepare a corpus for training: every stage works on all documents that the one before kept.

Each stage takes the session, the documents so far and the folder of the tables. Its result is
written as Parquet and read again for the next stage.

Stages decide row by row: document ids may be NULL or repeated, and only order rows in a group.
NULL and empty texts have no language and go in the first stage; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, langid, packing, simhash
from tidemark.llm.queries import tokenizer_path
from tidemark.llm.scratch import Scratch, temporary_tables
from tidemark.sources.parquet import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``__row``, written once so that every read finds the same numbers."""
    return Scratch(spark, "rows").put(docs.withColumn("__row", F.monotonically_increasing_id()))[0]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the models reject: no letters, or like none of them."""
    models = langid.train(docs.where(~F.coalesce(langid.held_out(F.col("doc_id")), F.lit(False))))
    names = ("__language", "__score", "__entropy", "__accepted")
    return langid.identify(docs, models, names=names).where("__accepted").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    rows = numbered(spark, docs)
    groups = exact_dedup.duplicate_groups(rows, "__row").select(F.col("doc_id").alias("__row"), "keep_id")
    kept = (rows.select("__row", "doc_id").join(groups, "__row")
            .groupBy("keep_id").agg(F.max(F.struct("doc_id", "__row")).alias("kept")).select("kept.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    rows = numbered(spark, docs)
    groups = (simhash.near_duplicate_groups(rows, "__row", words_each=4, distance=4)
              .select(F.col("doc_id").alias("__row"), "component_id"))
    # A NULL id counts as larger than any other.
    kept = (rows.select("__row", "doc_id").join(groups, "__row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("kept")).select("kept.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    rows = numbered(spark, docs)
    leaks = decontamination.benchmark_leaks(rows, read_table(spark, folder, "benchmark"), "__row")
    return rows.join(leaks.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    scratch = Scratch(spark, "corpus")
    docs, before = read_table(spark, folder, "documents"), None
    for _, stage in STAGES:
        with temporary_tables():
            docs, path = scratch.put(stage(spark, docs, folder))
        if before:
            scratch.drop(before)
        before = path
    return docs
