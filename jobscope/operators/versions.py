"""Keep the highest version of each artifact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.versions import NUMERIC, version_key


def latest_version(
    candidates: DataFrame,
    keys: Sequence[str],
    version: str = "version",
    path: str = "path",
    order: str = NUMERIC,
) -> DataFrame:
    """One row per ``keys``: the candidate with the highest version, ties to the smallest path.

    Returns ``keys``, ``version``, ``path`` and ``versions`` (the number of
    candidate rows of the key).  Two aggregations replace a window over the
    key: both combine map-side, and the join between them is on the key and
    the version, so one artifact with very many versions never lands in a
    single task.
    """
    keys = list(keys)
    cand = candidates.select(*keys, version, path).withColumn("_vk", version_key(F.col(version), order))
    best = cand.groupBy(*keys).agg(F.max("_vk").alias("_vk"), F.count(F.lit(1)).alias("versions"))
    b = best.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_vk").alias("_b_vk"), "versions")
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys] + [F.col("_vk") == F.col("_b_vk")]
    top = cand.join(b, on=cond, how="inner")
    return top.groupBy(*keys).agg(
        F.min(F.struct(F.col(path).alias("p"), F.col(version).alias("v"))).alias("_pick"),
        F.first("versions").alias("versions"),
    ).select(*keys, F.col("_pick.v").alias(version), F.col("_pick.p").alias(path), F.col("versions").cast("bigint"))
