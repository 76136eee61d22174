"""Score texts for toxicity with FTRL-proximal logistic regression.

Features are hashed words, word pairs, and pairs that skip a word; each counts
once per text.  FTRL-proximal gives every coordinate its own learning rate and
keeps weights at exactly zero until the evidence outweighs the L1 penalty, so
the model is a short list of weights that is cheap to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts
from jobscope.llm.decontaminate import words_of

HASH_BITS = 22
#: Labelled texts learned from, at most, of each class.
SAMPLE_PER_CLASS = 8_000


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word, pair and skip pair of the texts, repeats included."""
    split = [words_of(t) for t in texts]
    codes = {w: zlib.crc32(w) for s in split for w in s}
    owner = np.repeat(np.arange(len(split)), [len(s) for s in split])
    h = np.fromiter((codes[w] for s in split for w in s), np.uint64, len(owner))
    mixed, owners = [h * np.uint64(0x9E3779B97F4A7C15)], [owner]
    for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        same = owner[:-gap] == owner[gap:]
        pair = (h[:-gap] * np.uint64(factor) + h[gap:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed.append((pair ^ (pair >> np.uint64(29)))[same] * np.uint64(0xBF58476D1CE4E5B9))
        owners.append(owner[gap:][same])
    return np.concatenate(owners), (np.concatenate(mixed) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit(texts: list[str], labels: np.ndarray, alpha: float = 0.8, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1, passes: int = 4) -> dict[int, float]:
    """Non-zero weights by feature; -1 holds the intercept."""
    rows = []
    for i in range(0, len(texts), 500):
        owner, feature = features(texts[i : i + 500])
        keys = np.unique((owner << HASH_BITS) | feature)
        cut = np.searchsorted(keys, np.arange(len(texts[i : i + 500]) + 1) << HASH_BITS)
        rows += [(keys[a:b] & ((1 << HASH_BITS) - 1)).astype(np.int32) for a, b in zip(cut, cut[1:])]
    size = 1 << HASH_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at = np.append(rows[i], size)
            zi, ni = z[at], n[at]
            w = weight(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    w = weight(z, n)
    return {int(i) if i < size else -1: float(w[i]) for i in np.flatnonzero(w)}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 0) -> dict[int, float]:
    """Learn weights from labelled documents.

    Of each class, the ``SAMPLE_PER_CLASS`` documents that come first in a
    seeded hash order are used, which bounds the one task that learns.  Rows
    without a label are ignored; an id labelled both ways counts as positive.
    Without labels the model is empty and scores everything 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("of")).agg((F.max(label_col) > 0).cast("int").alias("label"))
    order = F.xxhash64(F.lit(seed), "of")
    sample = known.where("label = 1").orderBy(order, "of").limit(SAMPLE_PER_CLASS).union(known.where("label = 0").orderBy(order, "of").limit(SAMPLE_PER_CLASS))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("of")).select("of", "label", "text")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([*frames, pd.DataFrame({"of": [], "label": [], "text": []})]).sort_values(["of", "text"])
        model = fit(frame["text"].tolist(), frame["label"].to_numpy(float)) if len(frame) else {}
        yield pd.DataFrame({"feature": list(model), "weight": list(model.values())})

    return {r["feature"]: r["weight"] for r in rows.repartition(1).mapInPandas(learn, "feature long, weight double").collect()}


def score(docs: DataFrame, model: dict[int, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score from 0 to 1) for every whole text; null counts as empty."""
    keys = np.array(sorted(k for k in model if k >= 0), np.int64)
    weights = np.array([model[k] for k in keys.tolist()])
    shared = docs.sparkSession.sparkContext.broadcast((keys, weights, model.get(-1, 0.0)))

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        keys, weights, base = shared.value
        total = np.full(len(texts), base)
        if len(keys):
            owner, feature = features(texts)
            at = np.minimum(np.searchsorted(keys, feature), len(keys) - 1)
            hit = keys[at] == feature
            once = np.unique(owner[hit] * len(keys) + at[hit])
            total += np.bincount(once // len(keys), weights[once % len(keys)], minlength=len(texts))
        return {"id": ids, "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}

    return map_texts(docs, id_col, text_col, f"id {dict(docs.dtypes)[id_col]}, score double", run).withColumnRenamed("id", id_col)
