"""Jobs over the corpus tables. Each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, fill_middle, fuzzy_lines, langid, licenses, packing, repeated_spans, simhash, token_files, warc
from tidemark.llm.scratch import Scratch
from tidemark.sources.parquet import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or in a close paraphrase."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that saw three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = langid.train(docs.where(~langid.held_out(F.col("doc_id"))))
    found = langid.identify(docs.select("doc_id", "text"), models, keep_text=False)
    return found.select("doc_id", langid.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; where each one's ids stand in them, read back."""
    out = Scratch(spark, "token-files").folder()
    token_files.write_token_files(read_table(spark, folder, "documents"), out, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, out, with_ids=False)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where the phrases that always count stand."""
    found = licenses.scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    always = F.filter("detections", lambda d: d["always"])
    labels = lambda d: F.array_join(F.array_sort(F.array_distinct(d["label"])), ",")
    return found.withColumn("always", always).select(
        "doc_id", "n_words", F.size("always").cast("long").alias("n_base"),
        F.array_min(F.col("always")["first"]).alias("first_word"), F.array_max(F.col("always")["first"]).alias("last_word"),
        labels(F.col("always")).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.col("detections")["priority"]) / 10, F.lit(0.0)).alias("score"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), words_each=4, distance=4)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and read every capture back."""
    out = Scratch(spark, "warc").folder()
    found = warc.captures(warc.read_records(warc.write_captures(read_table(spark, folder, "pages"), out), with_payload=False))
    earlier = F.regexp_extract("response.refers_to", r"^urn:capture:(-?\d+):", 1).cast("long")
    field = lambda name: F.col("metadata.fields")[name]
    return found.select(
        F.nullif(field("capture-id"), F.lit("")).cast("long").alias("page_id"), field("payload-bytes").cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"), earlier.alias("refers_to"))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document with the nearly equal line that stays for it."""
    return fuzzy_lines.line_classes(read_table(spark, folder, "documents"))


def middle_transformation(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of its output and of the text restored from it."""
    return fill_middle.digests(read_table(spark, folder, "documents"))


def without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words and more that an earlier document has."""
    return repeated_spans.drop_repeated_spans(read_table(spark, folder, "documents"), with_text=False)
