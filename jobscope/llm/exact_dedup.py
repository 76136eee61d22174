"""Find documents with equal text by two-pass Bloom filtering.

The first pass records every text's hash in a Bloom filter that knows, for each
slot, whether it was hit once or more.  The second pass tests each hash: unless
all its slots were hit repeatedly, no other row has the text, and the row passes
straight through.  Only the other rows shuffle, and exact digests decide them.

The filter is built in blocks by parallel tasks.  It has ``SLOTS_PER_ROW`` slots
a row and at most ``MAX_SLOTS`` in all, the proven bound of what is broadcast.
Beyond that bound it lets more single rows through to the shuffle; results stay
the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import store

SLOTS_PER_ROW = 16
BLOCK_SLOTS = 1 << 20
MAX_SLOTS = 1 << 29
#: The characters that do not count when texts are compared: space and U+0009 to U+000D.
IGNORED = " \t\n\x0b\f\r"


def _slots(h: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and its two slots there."""
    h = h.astype(np.uint64)
    block = ((h >> np.uint64(42)) % np.uint64(blocks)).astype(np.int64)
    size = np.uint64(BLOCK_SLOTS)
    return block, np.stack([h % size, (h >> np.uint64(20)) % size], axis=1).astype(np.int64)


def repeat_filter(hashes: DataFrame, column: str, rows: int) -> np.ndarray:
    """One bit per slot, set where at least two of ``hashes`` fell: shape (blocks, bytes)."""
    blocks = max(1, min(MAX_SLOTS, rows * SLOTS_PER_ROW) // BLOCK_SLOTS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, slots = _slots(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            # Two slots of one hash may fall together; that counts once.
            slots[slots[:, 0] == slots[:, 1], 1] = -1
            flat = (block[:, None] * BLOCK_SLOTS + slots)[slots >= 0]
            hit, n = np.unique(flat, return_counts=True)
            cut = np.searchsorted(hit, np.arange(blocks + 1) * BLOCK_SLOTS)
            used = np.flatnonzero(np.diff(cut))
            parts = [(hit[cut[b] : cut[b + 1]] - b * BLOCK_SLOTS, n[cut[b] : cut[b + 1]] > 1) for b in used]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(used, pa.int32()),
                "slots": pa.array([s.astype("<u4").tobytes() for s, _ in parts], pa.binary()),
                "again": pa.array([np.packbits(a).tobytes() for _, a in parts], pa.binary()),
            })

    def merge(key: tuple[Any, ...], frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(BLOCK_SLOTS, bool), np.zeros(BLOCK_SLOTS, bool)
        for frame in frames:
            for s, a in zip(frame["slots"], frame["again"]):
                at = np.frombuffer(s, "<u4")
                again[at] |= once[at] | np.unpackbits(np.frombuffer(a, np.uint8), count=len(at)).astype(bool)
                once[at] = True
        yield pd.DataFrame({"block": [key[0]], "bits": [np.packbits(again).tobytes()]})

    parts = hashes.select(column).mapInArrow(partial, "block int, slots binary, again binary")
    merged = parts.groupBy("block").applyInPandas(merge, "block int, bits binary")
    out = np.zeros((blocks, BLOCK_SLOTS // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out


def maybe_repeated(rows: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """``rows`` with a last column ``maybe``: false where no other row has the hash in ``column``."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)
    schema = rows.withColumn("maybe", F.lit(True)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            block, slots = _slots(batch.column(column).to_numpy(zero_copy_only=False), len(bits))
            hit = (bits[block[:, None], slots >> 3] >> (7 - (slots & 7))) & 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit.all(axis=1))], names=[*batch.schema.names, "maybe"])

    return rows.mapInArrow(run, schema)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and choose the row that stays.

    Texts are equal when they are identical without ``IGNORED`` characters; null
    counts as empty, and empty texts are equal too.  Of a group, the text with
    the most characters stays, then the smallest id.  Returns one row per input
    row: (id, keep_id, group_size, kept, text_sha256 of the compared form).  Rows
    that repeat both text and id are one group and all marked as kept; drop them
    by id first if ids should be unique.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sha = F.sha2(F.translate(text, IGNORED, ""), 256)
    rows = store(docs.select(F.col(id_col).alias("id"), F.unhex(sha).alias("sha"), F.length(text).alias("chars")).withColumn("h", F.xxhash64("sha")), "text-digests")
    rows = maybe_repeated(rows, "h", repeat_filter(rows, "h", rows.count()))

    alone = rows.where(~F.col("maybe")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    some = rows.where("maybe")
    # The longest text of a group first, then the smallest id of that length: both combine before the shuffle.
    groups = some.groupBy(F.col("sha").alias("of")).agg(F.count("*").alias("group_size"), F.max("chars").alias("most"))
    longest = some.groupBy(F.col("sha").alias("by"), "chars").agg(F.min("id").alias("keep_id"))
    groups = groups.join(longest, (F.col("of") == F.col("by")) & (F.col("most") == F.col("chars"))).select("of", "group_size", "keep_id")
    grouped = some.join(groups, F.col("sha") == F.col("of")).select("id", "keep_id", "group_size", "sha")
    return alone.union(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")
    )
