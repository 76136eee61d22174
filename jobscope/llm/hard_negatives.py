"""Mine hard negatives for contrastive training with a multiway hyperplane tree.

A hard negative of an anchor and one of its positives is a row of another label
that scores a little below the positive.  Scores are inner products.  One more
coordinate per row gives all rows the same length, and then a window of scores is
a ring of distances around the anchor.

The tree is of the kind called GNAT.  Every node has a few split points and every
row goes to the child of the nearest one.  Each split point knows, for each child,
the range of distances of the rows there.  A search compares these ranges with its
ring and leaves out children that cannot meet it; the leaves that remain are
searched exactly, so no result is missed.

Split points come from a sample of ``SAMPLE_ROWS`` rows, while all rows are placed
and searched.  Rows stay in their partitions, where they are sorted by leaf.
Anchors are the stated query set: they are taken in blocks of ``BLOCK_ANCHORS``,
each of which passes over the leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import store

SAMPLE_ROWS = 4096
BLOCK_ANCHORS = 8192
FANOUT = 8
LEAF_SAMPLES = 64
#: Scores held at once in a task.
_SCORES = 1 << 21


class HyperplaneTree:
    """Split points, children and distance ranges of every node; a child below zero is leaf ``-1 - child``."""

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.leaves = 0
        self.root = self._grow(sample)

    def _grow(self, sample: np.ndarray) -> int:
        """A leaf for few or equal rows, else a node whose split points lie far from each other."""
        chosen = [0]
        if len(sample) > LEAF_SAMPLES:
            away = distances(sample, sample[:1])[:, 0]
            while len(chosen) < FANOUT and away.max() > 1e-6 * (1 + np.abs(sample).max()):
                chosen.append(int(away.argmax()))
                away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(sample[chosen])
        self.children.append([])
        nearest = distances(sample, sample[chosen]).argmin(axis=1)
        self.children[node] = [self._grow(sample[nearest == i]) for i in range(len(chosen))]
        return node

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """The leaf of each row, and per node the least and greatest distance from each split point (first axis) to each child's rows."""
        leaf = np.zeros(len(rows), np.int32)
        met: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                leaf[at] = -1 - node
            elif len(at):
                away = distances(rows[at], self.points[node])
                nearest = away.argmin(axis=1)
                low, high = np.full((2, away.shape[1], away.shape[1]), np.inf)
                for i, child in enumerate(self.children[node]):
                    here = nearest == i
                    if here.any():
                        low[:, i], high[:, i] = away[here].min(axis=0), -away[here].max(axis=0)
                        todo.append((child, at[here]))
                met[node] = low, -high
        return leaf, met

    def reach(self, queries: np.ndarray, near: np.ndarray, far: np.ndarray) -> dict[int, np.ndarray]:
        """Per leaf, the queries whose ring from ``near`` to ``far`` may hold some of its rows."""
        found: dict[int, np.ndarray] = {}
        slack = 1e-6 * (1 + np.abs(queries).max(initial=0))
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                found[-1 - node] = at
            elif node in self.ranges and len(at):
                low, high = self.ranges[node]
                away = distances(queries[at], self.points[node])[:, :, None]
                least, most = np.maximum(away - high, low - away).max(axis=1), (away + high).min(axis=1)
                meets = (least <= far[at, None] + slack) & (most >= near[at, None] - slack)
                todo += [(child, at[meets[:, i]]) for i, child in enumerate(self.children[node])]
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _lengthened(rows: np.ndarray, square: float) -> np.ndarray:
    """``rows`` with a coordinate that gives each the squared length ``square``."""
    return np.column_stack([rows, np.sqrt(np.maximum(square - (rows * rows).sum(axis=1), 0))])


def _place_rows(rows: DataFrame, tree: HyperplaneTree, square: float, most: int) -> DataFrame:
    """(leaf, id, label, vector), sorted by leaf within partitions.

    Of equal vectors with one label, a batch passes on the ``most`` smallest ids:
    all of them score alike, so no other can be among the first ``most``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            matrix = _matrix(batch.column(2))
            keyed = np.column_stack([matrix + 0.0, batch.column(1).to_numpy().view(np.float64)])  # + 0.0 turns -0.0 into 0.0
            same = np.unique(keyed.view(f"V{keyed.shape[1] * 8}").ravel(), return_inverse=True)[1]
            order = np.argsort(same, kind="stable")
            start = np.r_[True, np.diff(same[order]) != 0]
            place = np.arange(len(order)) - np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
            kept = np.sort(order[place < most])
            leaf = shared.value.place(_lengthened(matrix[kept], square))[0]
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.take(pa.array(kept)).columns], names=["leaf", "id", "label", "vector"])

    placed = rows.mapInArrow(run, "leaf int, id long, label long, vector array<double>")
    return store(placed.sortWithinPartitions("leaf"), "tree-rows")


def _learn_ranges(placed: DataFrame, tree: HyperplaneTree, square: float) -> None:
    """Fill in the distance ranges of all nodes from all rows."""
    shared = placed.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in filter(len, batches):
            for node, (low, high) in shared.value.place(_lengthened(_matrix(batch.column(0)), square))[1].items():
                a, b = whole.get(node, (low, high))
                whole[node] = np.minimum(a, low), np.maximum(b, high)
        for node, (low, high) in whole.items():
            i, j = np.indices(low.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"node": np.full(low.size, node), "i": i, "j": j, "low": low.ravel(), "high": high.ravel()})

    met = placed.select("vector").mapInArrow(run, "node long, i long, j long, low double, high double")
    for r in met.groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        size = len(tree.children[r["node"]])
        low, high = tree.ranges.setdefault(r["node"], (np.full((size, size), np.inf), np.full((size, size), -np.inf)))
        low[r["i"], r["j"]], high[r["i"], r["j"]] = r["low"], r["high"]


class Search:
    """The best rows so far for a block of anchors, each with one or more windows of scores.

    Row i of ``low`` and ``high`` bounds 100 times the scores that anchor i looks
    for, one column per window; a window without rows is empty by its bounds.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.same_label, self.most = same_label, most
        self.least = np.full(low.shape, -np.inf)  # scores below cannot be among the first ``most``
        self.clear()

    def clear(self) -> None:
        self.best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)  # window, score, row id

    def look(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Compare the anchors ``at`` with all ``rows``."""
        step = max(1, _SCORES // max(1, len(at)))
        for i in range(0, len(ids) if len(at) else 0, step):
            part = slice(i, i + step)
            scores = self.vectors[at] @ rows[part].T
            fits = (self.labels[at, None] == labels[part]) == self.same_label
            fits &= self.ids[at, None] != ids[part]
            found = [self.best]
            for w in range(self.low.shape[1]):
                hit = fits & (scores >= self.least[at, w, None]) & (100 * scores >= self.low[at, w, None]) & (100 * scores <= self.high[at, w, None])
                a, r = np.nonzero(hit)
                found.append((at[a] * self.low.shape[1] + w, scores[a, r], ids[part][r]))
            if sum(len(f[0]) for f in found[1:]):
                self._keep(*map(np.concatenate, zip(*found)))

    def _keep(self, window: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        order = np.lexsort((row, -score, window))
        window, score, row = window[order], score[order], row[order]
        at = np.arange(len(window))
        place = at - np.maximum.accumulate(np.where(np.r_[True, np.diff(window) != 0], at, 0))
        last = place == self.most - 1
        self.least.ravel()[window[last]] = score[last]
        self.best = tuple(x[place < self.most] for x in (window, score, row))

    def rings(self, square: float) -> tuple[np.ndarray, np.ndarray]:
        """The nearest and farthest distance at which an anchor may still find rows."""
        own = (self.vectors**2).sum(axis=1) + square  # no score is further from 0 than half of this
        away = lambda score: np.sqrt(own - 2 * np.clip(score, -own / 2, own / 2))
        return away(self.high.max(axis=1) / 100), away(np.maximum(self.low / 100, self.least).min(axis=1))


def _run_search(placed: DataFrame, tree, search: Search, square: float) -> DataFrame:
    """(window, score, id): the first rows of every window over all of ``placed``."""
    shared = placed.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        s.clear()
        anchors = np.column_stack([s.vectors, np.zeros(len(s.ids))])
        open_to = tree.value.reach(anchors, *s.rings(square))
        for batch in filter(len, batches):
            leaf, ids, labels = (batch.column(i).to_numpy() for i in range(3))
            rows = _matrix(batch.column(3))
            cuts = [0, *(np.flatnonzero(np.diff(leaf)) + 1), len(leaf)]
            for a, b in zip(cuts, cuts[1:]):
                s.look(open_to.get(int(leaf[a]), np.zeros(0, np.int64)), ids[a:b], labels[a:b], rows[a:b])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in s.best], names=["window", "score", "id"])

    found = placed.mapInArrow(run, "window long, score double, id long")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= search.most)


def _blocks(rows: Iterable, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for block in batched(rows, size):
        yield np.array([r["id"] for r in block]), np.array([r["label"] for r in block]), np.array([r["vector"] for r in block], np.float64)


def mine(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Hard negatives of every anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the first other rows of its label, and its negatives
    for one of them the first rows of other labels whose scores are ``window``
    percent of the positive's score.  Higher scores come first, equal ones by
    smaller id.  Rows with a null id, label or vector, or with a null or infinite
    component, take no part.  Ids are whole numbers and unique, labels whole
    numbers, and vectors equally long.  An anchor without positives, or a pair
    without negatives, gives no row.
    """
    sc = rows.sparkSession.sparkContext
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    source = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    source = store(source.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable), "vectors")
    square = source.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    sample = source.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("id", "label", "vector").collect()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    parts = []
    if sample:
        known = next(_blocks(sample, SAMPLE_ROWS))
        tree = HyperplaneTree(_lengthened(known[2], square))
        placed = _place_rows(source.select("id", "label", "vector"), tree, square, max(positives, negatives) + 1)
        _learn_ranges(placed, tree, square)
        shared = sc.broadcast(tree)
        for ids, labels, vectors in _blocks(source.where("anchor").select("id", "label", "vector").toLocalIterator(), BLOCK_ANCHORS):
            every = np.arange(len(ids))
            first = Search(ids, labels, vectors, np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf), True, positives)
            first.look(every, *known)  # the sample's best rows bound what can follow
            near = _run_search(placed, shared, first, square).collect()  # ``positives`` rows an anchor at most
            own = np.full((len(ids), positives, 2), np.nan)
            for r in near:
                own[r["window"], r["rank"] - 1] = r["score"], r["id"]
            low, high = (np.where(np.isnan(own[:, :, 0]), edge, own[:, :, 0] * share) for share, edge in zip(window, (np.inf, -np.inf)))
            second = Search(ids, labels, vectors, low, high, False, negatives)
            second.look(every, *known)
            pairs = [(int(r["window"]) * positives + r["rank"] - 1, int(ids[r["window"]]), r["id"], r["score"]) for r in near]
            pairs = rows.sparkSession.createDataFrame(pairs, "of long, anchor_id long, positive_id long, positive_score double")
            found = _run_search(placed, shared, second, square).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            parts.append(store(found.join(pairs, F.col("window") == F.col("of")).select(*[c.split()[0] for c in result.split(", ")]), "hard-negatives"))
    out = rows.sparkSession.createDataFrame([], result)
    for part in parts:
        out = out.union(part)
    return out
