"""Finds hard negatives: vectors of another label that come close to an anchor's own positives.

The search uses an inverted multi-index. Each vector is cut into two halves, each half has a
codebook, and the two nearest codewords name the vector's cell. For an anchor, a codeword and
its radius bound what that half can add to a score. Cells are visited by the sum of both
bounds, highest first, with a heap over the two sorted codebooks. The search ends once no later
cell can change any of the anchor's windows, so its results are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value
from tavola.llm.joins import dealt_anew
from tavola.session import materialize

ship_by_value(__name__)

INDEX_ROWS = 1 << 16
CELL_ROWS = 256
SAMPLE = 4096
ANCHORS_AT_ONCE = 20_000
EXACT = 1 << 53  # products of doubles below this are exact, and much faster than those of integers


def _padded(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width), np.int64)
    for row, value in zip(out, values):
        row[:len(value)] = value
    return out


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(1) - 2 * half.astype(float) @ centres.T).argmin(1)


def codebook(half: np.ndarray, words: int, turns: int = 8) -> np.ndarray:
    """Centres of the rows of ``half`` by k-means, started from evenly spaced rows."""
    centres = half[np.linspace(0, len(half) - 1, min(words, len(half))).astype(int)].astype(float)
    for _ in range(turns):
        near = _nearest(half, centres)
        sums, count = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, half)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


class CellIndex:
    """Some vectors by cell, with the radius of each codeword around them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.middle = codebooks, vectors.shape[1] // 2
        codes, self.radii = [], []
        for half, centres in zip((vectors[:, :self.middle], vectors[:, self.middle:]), codebooks):
            code, radius = _nearest(half, centres), np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.sqrt(np.square(half - centres[code]).sum(1)))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors, self.doubles = ids[order], labels[order], vectors[order], vectors[order].astype(float)
        places, starts = np.unique(cell[order], return_index=True)
        self.cells = {int(c): slice(a, b) for c, a, b in zip(places, starts, [*starts[1:], len(ids)])}
        self.reach = float(np.abs(self.doubles).max(initial=0)) * vectors.shape[1]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice, np.ndarray]]:
        """The cells that hold vectors, by the highest score possible in them: that bound, the rows and their scores."""
        orders, bounds = [], []
        for half, centres, radii in zip((anchor[:self.middle].astype(float), anchor[self.middle:].astype(float)), self.codebooks, self.radii):
            rounding = 1e-9 * (np.abs(centres) @ np.abs(half)) + 1e-6
            upper = centres @ half + rounding + np.sqrt(np.square(half).sum()) * np.maximum(radii, 0) * (1 + 1e-9)
            order = [w for w in np.argsort(-upper).tolist() if radii[w] >= 0]
            orders.append(order)
            bounds.append(upper[order].tolist())
        fast = self.reach * float(np.abs(anchor).max(initial=0)) < EXACT
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(orders[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(orders[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            rows = self.cells.get(orders[0][i] * len(self.codebooks[1]) + orders[1][j])
            if rows is not None:
                yield -bound, rows, (self.doubles[rows] @ anchor).astype(np.int64) if fast else self.vectors[rows] @ anchor


@dataclass(frozen=True)
class Anchor:
    """A vector to search for, with the lowest and highest score of each window."""

    id: int
    label: object
    vector: np.ndarray
    windows: list[tuple[float, float]]


class Best:
    """The ``count`` best rows whose scores lie from ``low`` to ``high``; ties go to the smaller id."""

    def __init__(self, low: float, high: float, count: int):
        self.low, self.high, self.count = low, high, count
        self.rows: list[tuple[int, int]] = []

    @property
    def floor(self) -> float:
        """Scores below this change nothing any more."""
        return -self.rows[-1][0] if len(self.rows) == self.count else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.floor) & (scores <= self.high))
        if len(fits) > 4 * self.count:
            least = np.partition(scores[fits], -self.count)[-self.count]
            fits = fits[scores[fits] >= least]
        if len(fits):
            found = zip((-scores[fits]).tolist(), ids[fits].tolist())
            self.rows = heapq.nsmallest(self.count, [*self.rows, *found])


def _searched(codebooks: list[np.ndarray], width: int, anchors: Broadcast, same_label: bool, count: int,
              batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best rows of a task's vectors for each window of each anchor."""
    windows = [[Best(low, high, count) for low, high in a.windows] for a in anchors.value]

    def look(parts: list[pd.DataFrame]) -> None:
        rows = pd.concat(parts)
        index = CellIndex(rows.id.to_numpy(), rows.label.to_numpy(), _padded(rows.vector, width), codebooks)
        for anchor, own in zip(anchors.value, windows):
            for bound, at, scores in index.visit(anchor.vector):
                if bound < min(w.floor for w in own):
                    break
                ids = index.ids[at]
                fits = (index.labels[at] == anchor.label) & (ids != anchor.id) if same_label else index.labels[at] != anchor.label
                for window in own:
                    window.add(scores[fits], ids[fits])

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= INDEX_ROWS:
            look(held)
            held = []
    if held:
        look(held)
    found = [(a.id, 0 if same_label else w.high, i, -s) for a, own in zip(anchors.value, windows) for w in own for s, i in w.rows]
    yield pd.DataFrame(found, columns=["anchor_id", "high", "id", "score"])


def _best_of_all(vectors: DataFrame, codebooks: list[np.ndarray], width: int, anchors: list[Anchor], same_label: bool, count: int) -> DataFrame:
    """``anchor_id, high, id, score, rank`` of the best rows for every window of the anchors."""
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)
    found = vectors.mapInPandas(lambda batches: _searched(codebooks, width, sent, same_label, count, batches),
                                "anchor_id long, high long, id long, score long")
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Components are multiplied by ``scale`` and rounded down, so that scores, the inner products with the anchor,
    are exact. An anchor's positives are the ``positives`` best other rows of its label. Its
    negatives for one of them are the ``negatives`` best rows of other labels that score at
    most as high as the positive and at least ``least_percent`` of that. Ties go to the smaller
    key. Rows without a key, a label or a vector, or with a component that is null or not finite,
    take no part; a shorter vector counts as if it went on with zeros. Repeated rows count each.

    Codebooks are fitted to a sample of ``SAMPLE`` vectors; every vector is indexed. Anchors are searched for in
    groups of about ``ANCHORS_AT_ONCE``, which is what Spark's driver and each task hold of them.
    """
    sound = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(sound).select(F.col(key).alias("id"), F.col(label).alias("label"), is_anchor.alias("anchor"),
                                        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    rows = materialize(dealt_anew(rows))
    total, width, wanted = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not wanted:
        return vectors.sparkSession.createDataFrame([], result)
    width = max(width, 2)
    sample = _padded(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas().vector, width)
    in_a_task = min(total / rows.rdd.getNumPartitions(), INDEX_ROWS)
    codebooks = [codebook(half, max(round(math.sqrt(in_a_task / CELL_ROWS)), 1)) for half in (sample[:, :width // 2], sample[:, width // 2:])]
    groups, mined = math.ceil(wanted / ANCHORS_AT_ONCE), []
    for group in range(groups):
        chosen = (rows.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group)
                  .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*").toPandas())
        anchors = [Anchor(i, lab, v, [(-math.inf, math.inf)]) for i, lab, v in zip(chosen.id, chosen.label, _padded(chosen.vector, width))]
        near = _best_of_all(rows.drop("anchor"), codebooks, width, anchors, True, positives)
        scores = near.groupBy("anchor_id").agg(F.collect_set("score").alias("scores")).toPandas().set_index("anchor_id").scores
        anchors = [replace(a, windows=[(-(-int(s) * least_percent // 100), int(s)) for s in scores[a.id] if s >= 0]) for a in anchors if a.id in scores.index]
        far = _best_of_all(rows.drop("anchor"), codebooks, width, [a for a in anchors if a.windows], False, negatives)
        mined.append(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
                     .join(far.select("anchor_id", F.col("high").alias("positive_score"), F.col("id").alias("negative_id"),
                                      F.col("score").alias("negative_score"), "rank"), ["anchor_id", "positive_score"]))
    return reduce(DataFrame.unionByName, mined).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
