"""The corpus operators applied to a folder of tables: documents, labels and benchmark.

Each function takes ``(spark, folder)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import bpe, decontaminate, exact_dedup, language, line_dedup, personal_data, sharding, simhash, suffix_dedup, toxicity
from jobscope.llm.common import read_table

SHARDS = 40


def _fold(n: int) -> Column:
    """A fixed split of documents into ``n`` folds, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds: doc_id, held_out, score, predicted."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in a 200-byte string found elsewhere too, and a digest of what is left."""
    return suffix_dedup.repeated_bytes(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier runs of lines: doc_id, n_lines, n_removed, runs as line ranges."""
    docs = read_table(spark, folder, "documents")
    runs = line_dedup.repeated_runs(docs).groupBy(F.col("doc_id").alias("in")).agg(F.array_sort(F.collect_set(F.struct("first", "past"))).alias("runs"))
    lines = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    removed = F.size(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["past"] - 1)))))
    return lines.join(runs, F.col("doc_id") == F.col("in"), "left").select("doc_id", "n_lines", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"), "runs")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_path())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups within 3 bits: doc_id, fingerprint, component_id."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document: counts of words, leaked words and items, and a digest of the item ids."""
    found = decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards with the mixture of sources of the whole table and row counts at most one apart."""
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32")
    )
    placed = sharding.interleaved_shards(docs, "doc_id", "source", SHARDS, keep=("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.learn_dictionaries(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed formats' spans, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["first"], s["past"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
