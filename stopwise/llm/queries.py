"""The corpus operators applied to the tables of a folder, with their production settings.

Every query takes a session and a folder of ``<table>.parquet`` files. It reads
its whole table and returns a digest of the operator's output per document or
page. ``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm import (arrow_sequences, contamination, exact_duplicates, language, licenses, line_frequency, line_runs,
                          near_duplicates, packing, phrases, token_counts, web_archive)
from stopwise.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have enough text of their own, after the frequent lines of their source are taken out."""
    return line_frequency.judge_documents(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda span: span["exact"])
    label = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))))
    place = lambda pick: pick(F.transform(exact, lambda span: span["first_word"])).cast("long")
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), place(F.array_min).alias("first_word"),
                        place(F.array_max).alias("last_word"), label(exact).alias("base_labels"), label(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda span: span["coverage"])), F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest", "longest_at")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as Arrow sequences, and read each document back."""
    to = new_folder(spark, "token-sequences")
    arrow_sequences.write_sequences(_table(spark, folder, "documents"), to, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return arrow_sequences.read_documents(spark, to).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the group of near duplicates that it belongs to."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a context of 1024."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and read each capture back."""
    to = new_folder(spark, "web-archive")
    web_archive.write_archives(_table(spark, folder, "pages"), to)
    return web_archive.read_archives(spark, to).drop("payload").distinct()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of repeated runs of lines."""
    return line_runs.delete_repeated_runs(_table(spark, folder, "documents"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    text = exact_duplicates.ascii_lower(F.coalesce("text", F.lit("")))
    found = exact_duplicates.find_duplicates(docs.withColumn("text_sha256", F.sha2(text, 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, folder, "documents"))
