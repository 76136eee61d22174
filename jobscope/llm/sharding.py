"""Cut a table into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked there.  A
row's fractional rank, (rank - 1/2) / rows of its source, spreads every source
evenly over (0, 1); sorting by it interleaves the sources, and cutting the order
into equal runs gives shards whose sizes differ by one row at most and whose
mixtures match that of the whole table.

Both rankings split each source, however large, into many buckets of the
shuffled order; a row's rank is its place in its bucket plus the sizes of the
buckets before.  No window sees more than one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import store

#: Rows a ranking bucket holds on average.
BUCKET_ROWS = 4_000


def _unsigned_fraction(h):
    """A hash as a number in [0, 1)."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def interleaved_shards(rows: DataFrame, id_col: str, source_col: str, shards: int, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, kept columns, shard int, slot long) for every row of ``rows``.

    ``slot`` is the place within the shard, from 0 without gaps.  A null source
    is a source of its own.  Rows that repeat an id are placed each; equal rows
    are interchangeable.  An empty table gives no rows, and with fewer rows than
    shards some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    n = rows.count()
    buckets = 1 << max(0, math.ceil(math.log2(max(1, n) / BUCKET_ROWS)))
    h = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    base = rows.select(
        F.col(id_col).alias("id"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
        F.concat(F.lit("s"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))).alias("source"),
        h.alias("h"), F.floor(_unsigned_fraction(h) * buckets).alias("bucket"),
    )
    sizes = base.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    by_source = Window.partitionBy("source")
    before = sizes.select(
        F.col("source").alias("of"), F.col("bucket").alias("part"),
        (F.sum("n").over(by_source.orderBy("bucket")) - F.col("n")).alias("before"), F.sum("n").over(by_source).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("source", "bucket").orderBy(_unsigned_fraction(F.col("h")), "h", "id"))
    ranked = base.withColumn("place", place).join(before, (F.col("source") == F.col("of")) & (F.col("bucket") == F.col("part")))
    ranked = ranked.withColumn("at", (F.col("before") + F.col("place") - 0.5) / F.col("total"))
    ranked = store(ranked.select("id", *[f"k{i}" for i in range(len(keep))], "source", "h", "at", F.floor(F.col("at") * buckets).alias("bucket")), "sharding")

    # One small row per bucket: the running sum over all buckets needs a single task, over about n / BUCKET_ROWS rows.
    sizes = ranked.groupBy("bucket").agg(F.count("*").alias("n"))
    before = sizes.select(F.col("bucket").alias("part"), (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    tie = F.xxhash64(F.lit(seed), "source")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("at", tie, "source", "h", "id"))
    placed = ranked.withColumn("place", place).join(before, F.col("bucket") == F.col("part")).withColumn("pos", F.col("before") + F.col("place") - 1)
    shard = F.expr(f"({shards}L * (pos + 1) - 1) div {max(1, n)}L")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_col), *[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)],
        F.col("shard").cast("int").alias("shard"), F.expr(f"pos - (shard * {n}L) div {shards}L").alias("slot"),
    )
