"""Exact searches over integer inner products against a full comparison."""

import numpy as np
import pytest

from strata.llm import bit_slices, hard_negatives, tiles
from strata.llm.bit_slices import top_inner_products

KIND = "vec_id bigint, embedding array<float>, label int, rank int, score string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with ties, a third of them equal, and ids in no order."""
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((900, 20)) / 4).astype(np.float32)
    data[100:400] = data[100]
    data[500:510] = 0
    ids = rng.permutation(3000)[:900]
    labels = rng.integers(0, 3, 900)
    labels[:5] = 7
    return ids, data, labels


ODD = [(5000, None, 1), (5050, [None] * 20, 1), (5100, [float("nan")] * 20, 1), (5150, [float("inf")] * 20, 1),
       (5200, [1.0], 1), (None, [1.0] * 20, 1), (5250, [], 1), (5300, [1e30] * 20, 1)]


def table(spark, rows, repeats=5):
    ids, data, labels = rows
    plain = [(int(i), v.tolist(), int(label)) for i, v, label in zip(ids, data, labels)]
    return spark.createDataFrame([(*r, 1, "x") for r in plain + ODD + plain[:repeats]], KIND)


def test_highest_products(spark, rows, monkeypatch):
    monkeypatch.setattr(bit_slices, "TILE_ROWS", 150)
    monkeypatch.setattr(bit_slices, "BLOCK_QUERIES", 7)
    ids, data, _ = rows
    whole = np.floor(data.astype(float) * 256).astype(int)
    vectors = table(spark, rows)
    got = top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    want = []
    for query in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -score)) if i != query][:5]
        want += [(ids[query], rank + 1, ids[i], score[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_vectors(spark):
    three = spark.createDataFrame([(i, [1.0, float(-i)], 0, 0, "") for i in range(3)], KIND)
    found = top_inner_products(three, three.where("vec_id = 1"), k=5)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 3 * 65536), (1, 2, 0, 65536)]
    assert top_inner_products(three.limit(0), three).collect() == []
    assert top_inner_products(three, three.limit(0)).collect() == []
    assert hard_negatives.hard_negatives(three.limit(0), three).collect() == []
    assert hard_negatives.hard_negatives(three, three).collect() == []


def test_repeated_blocks_are_not_broadcast(spark):
    blocks = spark.createDataFrame([(0, b"a"), (1, b"b")], "block int, queries binary")
    pairs = tiles.every_pair(blocks, spark.createDataFrame([(i, b"x") for i in range(3)], "tile int, ids binary"), 3)
    assert sorted((r.block, r.tile) for r in pairs.collect()) == [(b, t) for b in range(2) for t in range(3)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_halved_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, inner, columns in [(1, 1, 1), (33, 65, 71), (100, 7, 300), (130, 67, 129)]:
        a = rng.integers(-2**24, 2**24, (rows, inner))
        b = rng.integers(-2**24, 2**24, (inner, columns))
        assert (hard_negatives.product(a, b) == a @ b).all()


def test_hard_negatives(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    ids, data, labels = rows
    whole = np.floor(data.astype(float) * 256).astype(int)
    unlabelled = spark.createDataFrame([(9000, [1.0] * 20, None, 1, "x")], KIND)
    vectors = table(spark, rows).union(unlabelled)
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 30 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    got = found.collect()
    want = []
    for anchor in np.flatnonzero(ids % 30 == 0):
        score = whole @ whole[anchor]
        order = np.lexsort((ids, -score))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor]
                    and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]][:10]
            want += [(ids[anchor], ids[positive], rank + 1, ids[i], score[positive], score[i])
                     for rank, i in enumerate(fits)]
    assert len(want) > 500
    assert sorted(map(tuple, got)) == sorted(want)
