"""Clean a document table and turn it into training tokens, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before kept.  All but the last return the columns of the table.  ``run``
applies them in order, writing each result as Parquet to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import bpe, decontaminate, language, line_dedup, simhash
from jobscope.llm.common import read_table, store
from jobscope.llm.queries import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    return language.keep_identified(docs, language.learn_dictionaries(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that an earlier document or passage has already."""
    return _recounted(line_dedup.drop_repeated_runs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages of ten words or more; drop documents that are mostly that."""
    return _recounted(decontaminate.remove_leaks(docs, read_table(spark, folder, "benchmark"), window=10))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, and the text that they decode to."""
    return bpe.encode(docs, tokenizer_path(), with_text=True, slice_chars=250_000, known_chars=2_000_000)


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``: (doc_id, n_tokens, ids, decoded) of those that stay."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"corpus-{name}")
    return docs
