"""Identify languages by compression.

Each language has a raw-content zstandard dictionary: plain text of that
language.  A text is compressed with every dictionary, and the language whose
dictionary gives the fewest bytes wins.  Code lengths are log-likelihoods, so
the score is the share of 2 ** -bits that the winner holds.  Equal or nearly
equal lengths give a low score, which callers can reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts, slices

#: Different labelled texts per language that its dictionary is drawn from, if they fill it, and the dictionary's size.
SAMPLE_TEXTS = 400
DICTIONARY_BYTES = 1 << 17
#: Pieces that one text gives to a dictionary, at most.
PIECES = 16
#: Long texts are compressed in pieces, so that each piece leans on the dictionary and not on the text before it.
PIECE_BYTES = 8_192
UNDETERMINED = "und"
#: Scores below this mean that two languages are within a byte of each other.
MIN_SCORE = 0.9

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def letters_of(text: str) -> bytes:
    """The words of a text in lower case, without digits and marks that all languages share."""
    return " ".join(_WORD.findall(text.lower())).encode("utf-8")


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> dict[str, bytes]:
    """A dictionary per language from different texts, chosen by a seeded hash.

    There are ``SAMPLE_TEXTS`` of them, or more if those are too short to fill a
    dictionary.  All give an equal part, in pieces spread over the text; what
    short ones lack, longer ones add.  Rows without text or language are left
    out, and copies count once.  The sample is bounded by the number of
    languages, however many rows one of them has.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text <> ''")
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "text"))
    unit = lambda hashed: F.shiftrightunsigned(hashed, 11) / float(1 << 53)  # from 0 to 1
    wanted = 2 * DICTIONARY_BYTES  # characters; digits and marks are dropped later
    different = rows.groupBy(F.col("lang").alias("of"), F.col("order").alias("at")).agg(F.max(F.length("text")).cast("long").alias("size"))
    share = F.greatest(4.0 * SAMPLE_TEXTS / F.count("*"), 4.0 * wanted / F.sum("size"))
    share = different.groupBy(F.col("of").alias("in")).agg(share.alias("share"))
    near = different.join(F.broadcast(share), F.col("of") == F.col("in")).where(unit(F.col("at")) <= F.col("share"))
    by = lambda *order: Window.partitionBy("of").orderBy(*order)
    near = near.select("of", "at", "size", F.row_number().over(by("at")).alias("place"), (F.sum("size").over(by("at")) - F.col("size")).alias("before"))
    chosen = near.where((F.col("place") <= SAMPLE_TEXTS) | (F.col("before") < wanted))
    # What is left for a text and all longer ones, in equal parts, is largest where texts begin to exceed their part.
    left = wanted - F.sum("size").over(by("size", "at")) + F.col("size")
    chosen = chosen.withColumn("part", F.floor(left / F.row_number().over(by(F.desc("size"), F.desc("at")))))
    chosen = chosen.withColumn("part", F.least("size", F.max("part").over(Window.partitionBy("of"))))
    chosen = chosen.withColumn("n", F.least(F.lit(PIECES), F.ceil(F.col("part") * SAMPLE_TEXTS / wanted)))
    pieces = chosen.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))).withColumn("length", F.ceil(F.col("part") / F.col("n")))
    skipped = F.floor((F.col("piece") + unit(F.xxhash64("at"))) / F.col("n") * (F.col("size") - F.col("part")))
    pieces = pieces.select("of", "at", "piece", F.col("length").cast("int").alias("length"), (1 + F.col("piece") * F.col("length") + skipped).cast("int").alias("first"))
    found = rows.join(F.broadcast(pieces), (F.col("lang") == F.col("of")) & (F.col("order") == F.col("at")))
    sample = found.groupBy("lang", "at", "piece").agg(F.min(F.substring("text", F.col("first"), F.col("length"))).alias("text"))
    sample = sample.orderBy("lang", F.xxhash64("at", "piece"), "at", "piece")
    texts: dict[str, list[bytes]] = {}
    for row in sample.collect():
        texts.setdefault(row["lang"], []).append(letters_of(row["text"]))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in texts.items()}


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes], level: int = 5):
        self.names = sorted(k for k, v in dictionaries.items() if len(v) >= 8)
        self.coders = []
        for name in self.names:
            words = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.coders.append(zstandard.ZstdCompressor(dict_data=words, level=level, write_content_size=False, write_checksum=False, write_dict_id=False))

    def classify(self, text: str) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 for texts without a letter or without any dictionary."""
        data = letters_of(text)
        if not data or not self.names:
            return UNDETERMINED, 0.0
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        bits = np.array([8.0 * sum(len(c.compress(p)) for p in pieces) for c in self.coders])
        best = int(bits.argmin())
        return self.names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every whole text; null and texts without a letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    made: list[CompressionClassifier] = []

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        if not made:
            made.append(CompressionClassifier(shared.value))
        out = [made[0].classify(t) for t in texts]
        return {"id": ids, "lang_pred": [o[0] for o in out], "score": [o[1] for o in out]}

    return map_texts(docs, id_col, text_col, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double", run).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float = MIN_SCORE, text_col: str = "text") -> DataFrame:
    """``docs`` without texts that have no letter or no clear language; columns are unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(shared.value)
        for batch in batches:
            for part in slices(batch, text_col):
                found = [classifier.classify(t or "") for t in part.column(text_col).to_pylist()]
                yield part.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
