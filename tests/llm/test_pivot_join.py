"""Similar vectors against all pairs compared by brute force."""

import numpy as np

from marketlens.llm.pivot_join import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, row string"


def _near(vector, cosine, pick):
    away = pick.normal(size=vector.shape)
    away -= (away @ vector) * vector / (vector @ vector)
    return cosine * vector / np.linalg.norm(vector) + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away)


def _brute_force(vectors):
    units = np.array(vectors, dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(units))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(units)).min(axis=1))
        if (lower == group).all():
            return linked, group
        group = lower


def _run(spark, rows):
    return [tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]


def test_clear_groups_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    base = pick.normal(size=(60, 24))
    vectors = [*base, *base[:20], *(base[:5] * 3), *[_near(base[i % 7], 0.97, pick) for i in range(150)]]
    linked, group = _brute_force(vectors)
    got = {i: (n, component) for i, n, component in _run(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)])}
    found = sum(n for n, _ in got.values())
    assert found >= 0.98 * linked.sum() and all(got[i][0] <= linked[i].sum() for i in got)
    assert {i: component for i, (_, component) in got.items()} == dict(enumerate(group.tolist()))


def test_recall_close_to_the_limit(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(700, 64))
    vectors = [*base, *[_near(v, cosine, pick) for v, cosine in zip(base, np.linspace(0.901, 0.99, 700))]]
    linked, _ = _brute_force(vectors)
    found = sum(n for _, n, _ in _run(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)]))
    assert 0.95 * linked.sum() <= found <= linked.sum()


def test_odd_vectors(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    good = [(10, [1.0, 2.0], "x"), (10, [1.0, 2.0], "x"), (None, [2.0, 4.0], "x"), (11, [1.0, 2.0, 0.0], "x"), (12, [-1.0, -2.0], "x")]
    got = _run(spark, [(i, v, "x") for i, v in enumerate(bad)] + good)
    expected = [(i, 0, i) for i in range(len(bad))] + [(10, 3, 10), (10, 3, 10), (None, 3, 10), (11, 3, 10), (12, 0, 12)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert _run(spark, [(1, None, "x")]) == [(1, 0, 1)]
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
