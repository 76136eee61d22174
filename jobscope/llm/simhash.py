"""Group near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A text's 64-bit fingerprint is the majority vote of its shingles' hashes.  To
find all pairs that differ in at most t bits, fingerprints are cut into a ring
of eight segments.  By the pigeonring principle, two such fingerprints have a
segment from which every chain of l segments differs in at most l * t / 8 bits.
The first segments of that chain are equal and of the next ones all but one
are; these equal parts make the join keys.  The longer chains prune candidates
before the whole distance is checked.  No pair within the distance is missed.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import connected_components, map_texts, store

SEGMENTS = 8
BITS = 64
#: Hashes voted on at once, so that long texts need little memory.
_VOTES = 1 << 16


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned fingerprint of a text; 0 without words.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case.  A text of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8").lower().split()  # on bytes, both know only ASCII
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)]
    joined = map(b" ".join, zip(*parts)) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in joined), "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _VOTES):
        votes += np.unpackbits(hashes[i : i + _VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(id, fp): the fingerprint of every whole text as a signed long."""

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        marks = np.array([fingerprint(t, shingle, seed) for t in texts], np.uint64).astype(np.int64)
        return {"id": ids, "fp": marks}

    return map_texts(docs, id_col, text_col, f"id {dict(docs.dtypes)[id_col]}, fp long", run)


def _low(bits: Column, n: int) -> Column:
    return bits if n >= BITS else bits.bitwiseAND(F.lit((1 << n) - 1))


def close_pairs(marks: DataFrame, distance: int) -> DataFrame:
    """(a, b) with a < b for all fingerprints in column ``fp`` of ``marks``, each there once, that differ in 1 to ``distance`` bits."""
    if not 1 <= distance < SEGMENTS:
        raise ValueError(f"distance must be 1 to {SEGMENTS - 1}")
    width = BITS // SEGMENTS
    budget = [n * distance // SEGMENTS for n in range(SEGMENTS + 1)]
    equal = max(n for n in range(SEGMENTS + 1) if budget[n] == 0)
    one_off = max((n for n in range(SEGMENTS + 1) if budget[n] == 1), default=equal)
    keys = []
    for start in range(SEGMENTS):
        turn = start * width
        ring = F.shiftrightunsigned("fp", turn).bitwiseOR(F.shiftleft("fp", BITS - turn)) if turn else F.col("fp")
        for left_out in range(equal, one_off) if one_off > equal else [None]:
            mask = sum(((1 << width) - 1) << (s * width) for s in range(max(one_off, equal)) if s != left_out)
            mask -= (1 << BITS) if mask >> (BITS - 1) else 0
            keys.append(F.struct(F.lit(start * SEGMENTS + (left_out or 0)).alias("part"), ring.bitwiseAND(F.lit(mask)).alias("key"), ring.alias("ring")))
    index = marks.select(F.explode(F.array(*keys)).alias("i")).select("i.part", "i.key", "i.ring")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    chain = F.lit(True)
    for n in range(one_off, SEGMENTS + 1):
        chain = chain & (F.bit_count(_low(differ, n * width)) <= budget[n])
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.ring") < F.col("b.ring")) & chain)
    back = F.expr(f"(a.part div {SEGMENTS}) * {width}")
    whole = lambda side: F.expr(f"shiftleft({side}.ring, turn) | IF(turn = 0, 0L, shiftrightunsigned({side}.ring, {BITS} - turn))")
    pairs = pairs.withColumn("turn", back.cast("int")).select(whole("a").alias("x"), whole("b").alias("y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) for every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Equal fingerprints are searched once, however many rows share them.
    """
    rows = store(fingerprints(docs, id_col, text_col, shingle, seed), "fingerprints")
    marks = rows.groupBy("fp").agg(F.min("id").alias("first"))
    linked = connected_components(close_pairs(marks.select("fp"), distance))
    classes = marks.join(linked, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    lowest = classes.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id"))
    classes = classes.join(lowest, F.col("root") == F.col("of")).select(F.col("fp").alias("mark"), "component_id")
    return rows.join(classes, F.col("fp") == F.col("mark")).select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller id; columns are unchanged.  Rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("dropped"), "left_anti")
