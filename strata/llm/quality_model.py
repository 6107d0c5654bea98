"""Text quality by a generalised additive model with pairwise interactions.

The model adds one number per feature, looked up by the feature's bin, and one
per chosen pair of features. Boosting visits the features in turn, each time with
a shallow tree on that feature alone, and adds the tree to the feature's table;
the pairs that explain most of what is left follow. A score is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.boosting import BINS, bin_edges, probability, to_bins
from strata.llm.staging import hash_share, utf8
from strata.workspace import staged

UPPER = bytes(range(65, 91))
LETTERS = UPPER + UPPER.lower()
WIDE = bytes(range(128, 256))


def text_features(text: bytes) -> list[float]:
    """Form of a text: lengths, shares of letter sorts and signs, and repetition."""
    words, size = text.split(), max(len(text), 1)
    n = max(len(words), 1)

    def share(letters: bytes) -> float:
        return 1 - len(text.translate(None, letters)) / size if text else 0.0

    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log1p(len(words)), size / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / max(len(lines), 1), len(lines) / n, share(UPPER), share(b"0123456789"),
            share(b"#*$%&<>"), share(b"|"), share(b"!?"), share(b".,;:"), share(WIDE), share(LETTERS + WIDE),
            np.log1p(max(map(len, words), default=0))]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x`` (array) for every row; a null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [text_features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id bigint, x array<double>")


def _shallow_tree(slope: np.ndarray, bend: np.ndarray, depth: int = 2, penalty: float = 2.0) -> np.ndarray:
    """The value of each bin in a tree that splits the row of bins ``depth`` times."""
    g, h = slope.cumsum(), bend.cumsum()
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + penalty) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + penalty)
        cut = int(gain.argmax()) + 1
        return np.r_[_shallow_tree(slope[:cut], bend[:cut], depth - 1, penalty),
                     _shallow_tree(slope[cut:], bend[cut:], depth - 1, penalty)]
    return np.full(len(g), g[-1] / (h[-1] + penalty))


class AdditiveModel:
    """One table per feature and per chosen pair, fitted by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 100, pairs: int = 5, rate: float = 0.1):
        self.edges = bin_edges(x)
        bins = to_bins(x, self.edges)
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.tables = np.zeros((x.shape[1], BINS))
        margin = np.full(len(y), self.start)
        for _ in range(rounds):
            for feature, table in enumerate(self.tables):
                cell = bins[:, feature]
                step = rate * _shallow_tree(*self._sums(margin, y, cell, BINS))
                table += step
                margin += step[cell]
        self.pairs = {}
        for pair in combinations(range(x.shape[1]), 2):
            slope, bend = self._sums(margin, y, self._cells(bins, pair), 64)
            self.pairs[pair] = float((slope ** 2 / (bend + 2)).sum())
        best = sorted(self.pairs, key=self.pairs.get, reverse=True)[:pairs]
        self.pairs = {pair: np.zeros(64) for pair in best}
        for _ in range(rounds):
            for pair, table in self.pairs.items():
                cell = self._cells(bins, pair)
                slope, bend = (s.reshape(8, 8) for s in self._sums(margin, y, cell, 64))
                rows = _shallow_tree(slope.sum(axis=1), bend.sum(axis=1), 1)
                step = np.zeros((8, 8))
                for value in np.unique(rows):
                    side = rows == value
                    step[side] = _shallow_tree(slope[side].sum(axis=0), bend[side].sum(axis=0), 1)
                table += rate * step.ravel()
                margin += rate * step.ravel()[cell]

    @staticmethod
    def _sums(margin, y, cell, size) -> tuple[np.ndarray, np.ndarray]:
        p = probability(margin)
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    @staticmethod
    def _cells(bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        return bins[:, pair[0]] // 4 * 8 + bins[:, pair[1]] // 4

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        bins = to_bins(x, self.edges)
        margin = self.start + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for pair, table in self.pairs.items():
            margin += table[self._cells(bins, pair)]
        return probability(margin)


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null and other labels
    are ignored, and so is a document with several. The model is fitted on the
    driver to about ``max_labelled`` labelled documents at most, drawn by hash.
    Only texts enter a score. Without labels every score is 0.5.
    """
    features = staged(with_features(docs), "text-features")
    single = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("y"), F.count(F.lit(1)).alias("n")).where("n = 1"))
    labelled = features.join(single, "doc_id")
    sample = (labelled.where(hash_share("doc_id", labelled.count(), max_labelled))
              .orderBy(F.xxhash64("doc_id"), "doc_id").select("x", "y").toPandas())
    if not len(sample):
        return features.select("doc_id", F.lit(0.5).alias("score"))
    model = AdditiveModel(np.array(sample.x.tolist()), sample.y.to_numpy(float))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return features.mapInArrow(run, "doc_id bigint, score double")
