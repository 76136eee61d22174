"""Group spelling variants: words that one inserted, deleted or replaced character tells apart.

A word's letters are a multiset, written as a binary vector with one place for
each occurrence of each letter.  One edit changes at most two places.  PartEnum
signatures find such pairs exactly: the places are dealt into ``PARTS`` parts,
and of any two vectors that differ in two places at most, all parts but two are
equal.  Every choice of parts that may stay equal gives one signature, and words
that share a signature are joined.  Letters alone say nothing about their order,
so each signature also holds the half of the word that the edit leaves alone.
The edit distance of all joined pairs is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import store

#: Places by which the letters of two words may differ after one edit.
DISTANCE = 2
#: Parts that the places are dealt into.  More parts make signatures stricter and more numerous.
PARTS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (), min_chars: int = 7) -> DataFrame:
    """(kept columns, word): every run of letters of ``min_chars`` characters or more, A to Z in lower case.

    Letters are A to Z and the characters U+00C0 to U+00FF.  Null texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}+"), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def count_words(rows: DataFrame, word_col: str = "word", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the words with at least ``min_chars`` characters and ``min_count`` occurrences; nulls do not count."""
    words = rows.select(F.col(word_col).alias("word")).where(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_sums(words: list[str]) -> np.ndarray:
    """Per word and part, the sum of the hashes of its places there: equal letters give equal sums in any order."""
    sums = np.zeros((len(words), PARTS), np.uint64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(letters):
        return sums
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, word))
    letters, at = letters[order], np.arange(len(letters))
    first = np.r_[True, (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])]
    place = letters << np.uint64(32) | (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the constants of SplitMix64
        place = (place ^ (place >> np.uint64(shift))) * np.uint64(factor)
    place ^= place >> np.uint64(31)
    np.add.at(sums, (word, ((place >> np.uint64(40)) % np.uint64(PARTS)).astype(np.int64)), place)
    return sums


def _signed_words(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with ``sums``: one number for each choice of parts that two near words may share."""
    chosen = list(combinations(range(PARTS), PARTS - DISTANCE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = letter_sums(batch.column(0).to_pylist())
            sums = np.stack([parts[:, c].sum(axis=1, dtype=np.uint64) for c in map(list, chosen)], axis=1).astype(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, len(chosen), dtype=np.int32), sums.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["word", "n", "sums"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, sums array<long>")


def _signatures(size: Column, longer: bool) -> Column:
    """Signatures for partners when ``size`` is the length of the shorter word of the pair."""
    half = F.floor(size / 2).cast("int")
    first, last = F.substr("word", F.lit(1), half), F.substr("word", F.length("word") - (size - half) + 1, size - half)

    def signed(side: str, kept: Column) -> Column:
        return F.transform("sums", lambda x, i: F.struct(F.xxhash64(i, x, size, F.lit(side), kept).alias("key"), F.lit(longer).alias("longer")))

    return F.concat(signed("first", first), signed("last", last))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all ordered pairs of ``words`` (word, n), each there once, that are one edit apart."""
    length = F.length("word")
    # A pair of unequal lengths meets under the shorter length, so each word also signs as the longer one.
    keys = F.concat(_signatures(length, longer=False), _signatures(length - 1, longer=True))
    index = _signed_words(words).select("word", "n", F.explode(keys).alias("k")).select("k.key", "k.longer", "word", "n")
    a, b = index.alias("a"), index.alias("b")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & ~(F.col("a.longer") & F.col("b.longer")) & one_edit)
    pairs = pairs.select(F.col("a.word").alias("x"), F.col("a.n").alias("xn"), F.col("b.word").alias("y"), F.col("b.n").alias("yn")).distinct()
    both = F.array(F.struct(F.col("x").alias("word"), F.col("xn").alias("n"), F.col("y").alias("near"), F.col("yn").alias("near_n")),
                   F.struct(F.col("y").alias("word"), F.col("yn").alias("n"), F.col("x").alias("near"), F.col("xn").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(of, root): follow (word, form) links to their ends.  Every pass doubles the steps taken."""
    links = store(forms.select(F.col("word").alias("of"), F.col("form").alias("root")), "word-forms")
    while True:
        ahead = links.select(F.col("of").alias("from"), F.col("root").alias("further"))
        moved = links.join(ahead, F.col("root") == F.col("from"), "left")
        links = store(moved.select("of", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-forms")
        if links.where("moved").limit(1).count() == 0:
            return links.select("of", "root")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Find the usual spelling of every word of ``words`` (word, n), each word there once.

    Returns (word, form, root, n, n_near, form_n).  ``form`` is the word one edit
    away that occurs most often, the first in code-point order among equals, if
    it occurs at least ``ratio`` times as often as the word; else null.  ``root``
    follows forms to the last one and is the word itself without any.
    ``n_near`` counts the words one edit away.  An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    words = store(words.select("word", "n").where("word is not null"), "word-counts")
    best = near_words(words).groupBy(F.col("word").alias("at")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = words.join(best, F.col("word") == F.col("at"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    found = store(found, "word-forms")
    ends = found.join(_roots(found.where("form is not null")), F.col("word") == F.col("of"), "left")
    return ends.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
