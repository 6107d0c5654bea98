"""Neighbours found against a full comparison."""

import numpy as np
import pytest

from strata.llm import nearest as search
from strata.llm.nearest import nearest


@pytest.mark.parametrize("together", [25, 5000])
def test_recall_scores_and_odd_vectors(spark, monkeypatch, together):
    monkeypatch.setattr(search, "QUERY_ROWS", together)
    rng = np.random.default_rng(2)
    data = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1)) + rng.standard_normal(24)
    data[100:600] = data[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] * 24, 1),
           (5004, [1.0], 1), (None, [1.0] * 24, 1), (5005, [], 1), (5006, [float("inf")] * 24, 1)]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id bigint, embedding array<double>, rank int")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 50))
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        score = data @ data[query]
        assert near["rank"].tolist() == list(range(1, 11)) and query not in set(near.vec_id)
        assert np.allclose(near.score, score[near.vec_id], rtol=1e-12)
        assert sorted(zip(-near.score, near.vec_id)) == list(zip(-near.score, near.vec_id))
        score[query] = -np.inf
        hits += len(set(near.vec_id) & set(np.lexsort((np.arange(3000), -score))[:10]))
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("groups", [1, 40])
def test_scan_compares_all_queries_at_once(groups):
    rng = np.random.default_rng(3)
    centres = 20 * rng.standard_normal((groups, 64))
    points = (centres[np.arange(4000) % groups] + rng.standard_normal((4000, 64))).astype(np.float32)
    queries = (centres[np.arange(30) % groups] + rng.standard_normal((30, 64))).astype(np.float32)
    query, near = search.scan(queries, points, 5)
    assert len(query) == len(near) < 30 * 4000 / 4
    for i in range(30):
        nearest_five = np.argsort(((points - queries[i]) ** 2).sum(axis=1))[:5]
        assert set(nearest_five) <= set(near[query == i])


def test_few_vectors(spark):
    kind = "vec_id bigint, embedding array<double>"
    three = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], kind)
    assert [tuple(r)[:3] for r in nearest(three, three.where("vec_id = 0")).collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(three.limit(0), three).collect() == []
