"""Gradient-boosted trees that Spark fits to a whole table and numpy applies within tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32


def bin_edges(x: np.ndarray) -> list[np.ndarray]:
    """Up to ``BINS`` - 1 cut points per feature, at quantiles."""
    return [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Each value's bin: how many cut points lie below it."""
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)


def bin_of(value: Column, edges: np.ndarray) -> Column:
    """The same for a column."""
    return F.size(F.filter(F.array(*map(F.lit, edges.tolist())), lambda cut: cut < value))


def probability(margin: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


QUESTION = re.compile(r"If \(feature (\d+) <= (.+)\)")


class BoostedTrees:
    """Trees fitted one after another to the last ones' errors, on every row of a table.

    ``rows`` has ``x``, a list of numbers, and ``y``, true or false. Only cut points and
    finished trees reach the driver.
    """

    def __init__(self, rows: DataFrame, rounds: int = 60, depth: int = 3, rate: float = 0.2):
        width, count = rows.agg(F.max(F.size("x")), F.count(F.lit(1))).first()
        steps = np.linspace(0, 1, BINS + 1)[1:-1].tolist()
        cuts = rows.select(*[F.percentile_approx(F.col("x")[i], steps).alias(f"c{i}") for i in range(width)]).first()
        self.edges = [np.unique(c) for c in cuts]
        bins = [bin_of(F.col("x")[i], e) for i, e in enumerate(self.edges)]
        # Spark looks for cuts in maxBins squared rows, so this takes in all; no feature has more than BINS values.
        most = max(BINS, math.isqrt(count) + 1)
        model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=rate, maxBins=most, seed=1).fit(rows.select(
            array_to_vector(F.array(*bins)).alias("features"), F.col("y").cast("double").alias("label")))
        inner = (1 << depth) - 1
        self.depth = depth
        self.feature = np.zeros((rounds, inner), int)
        self.cut = np.full((rounds, inner), np.inf)
        self.value = np.zeros((rounds, inner + 1))
        for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
            lines = (line.strip() for line in tree.toDebugString.splitlines())
            self._read(i, 0, (line for line in lines if line.startswith(("If", "Predict"))), weight)

    def _read(self, tree: int, place: int, lines: Iterator[str], weight: float) -> None:
        """Takes over the part of a tree below a place, from Spark's description of it."""
        line = next(lines)
        if question := QUESTION.match(line):
            self.feature[tree, place], self.cut[tree, place] = int(question[1]), float(question[2])
            self._read(tree, 2 * place + 1, lines, weight)
            self._read(tree, 2 * place + 2, lines, weight)
            return
        while place < self.cut.shape[1]:  # an early leaf stands at the far left of its place
            place = 2 * place + 1
        self.value[tree, place - self.cut.shape[1]] = weight * float(line.split(":")[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of each row."""
        bins = to_bins(x, self.edges)
        tree, place = np.arange(len(self.cut)), np.zeros((len(x), len(self.cut)), int)
        for _ in range(self.depth):
            right = np.take_along_axis(bins, self.feature[tree, place], 1) > self.cut[tree, place]
            place = 2 * place + 1 + right
        return probability(2 * self.value[tree, place - self.cut.shape[1]].sum(axis=1))
