"""Laws of the clustering reports on the sf0.01 point table, checked with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from folio.plans import vector_jobs as V


def _points(spark, sf001):
    rows = V.valid_points(spark, sf001).orderBy("point_id").collect()
    return np.array([r.features for r in rows])


def test_comparison_has_k_rows_per_method_and_consistent_costs(spark, sf001):
    rows = V.compare_clusterings(spark, sf001).collect()
    by_method = {}
    for r in rows:
        by_method.setdefault(r.method, []).append(r)
    assert set(by_method) == {"single", "best_of_10", "minibatch"}
    x = _points(spark, sf001)
    for method, rs in by_method.items():
        assert sorted(r.cluster for r in rs) == [0, 1, 2, 3]
        assert len({r.cost for r in rs}) == 1
        centres = np.array([r.center for r in sorted(rs, key=lambda r: r.cluster)])
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert abs(d2 - rs[0].cost) <= 1e-6 * d2
    assert by_method["best_of_10"][0].cost <= by_method["single"][0].cost * (1 + 1e-12)


def test_report_centres_are_the_means_of_their_points(spark, sf001):
    rows = sorted(V.kmeans_report(spark, sf001).collect(), key=lambda r: r.cluster)
    x = _points(spark, sf001)
    centres = np.array([r.center for r in rows])
    assign = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert sum(r.size for r in rows) == len(x)
    for j, r in enumerate(rows):
        members = x[assign == j]
        assert r.size == len(members)
        if len(members):
            assert np.allclose(members.mean(axis=0), centres[j], rtol=1e-6, atol=1e-9)


def _numpy_lloyd(x: np.ndarray, centres: np.ndarray, max_rounds: int = 100):
    previous = None
    for _ in range(max_rounds):
        assign = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.array([x[assign == j].mean(axis=0) if (assign == j).any() else centres[j]
                          for j in range(len(centres))])
        if previous is not None and (assign == previous).all():
            return moved, np.bincount(assign, minlength=len(centres))
        previous, centres = assign, moved
    return centres, np.bincount(previous, minlength=len(centres))


def test_fit_assign_cost_and_minibatch_equal_numpy(spark, sf001):
    x = _points(spark, sf001)
    want_centres, want_sizes = _numpy_lloyd(x, x[:4].copy())
    fit = sorted(V.kmeans_fit(spark, sf001).collect(), key=lambda r: r.cluster)
    assert np.allclose([r.center for r in fit], want_centres, rtol=1e-9, atol=1e-9)
    assert [r.size for r in fit] == list(want_sizes)
    d2 = ((x[:, None, :] - want_centres[None, :, :]) ** 2).sum(axis=2)
    cost = V.kmeans_cost(spark, sf001).collect()[0]
    assert cost.n_points == len(x) and abs(cost.cost - d2.min(axis=1).sum()) <= 1e-6 * cost.cost
    ids = [r.point_id for r in V.valid_points(spark, sf001).orderBy("point_id").collect()]
    got = {r.point_id: r.cluster for r in V.assign_clusters(spark, sf001).collect()}
    assert [got[i] for i in ids] == list(d2.argmin(axis=1))
    weights = want_sizes.astype(float)
    assign = d2.argmin(axis=1)
    step = np.array([(weights[j] * want_centres[j] + x[assign == j].sum(axis=0)) / (weights[j] + (assign == j).sum())
                     for j in range(4)])
    mb = sorted(V.minibatch_kmeans_update(spark, sf001).collect(), key=lambda r: r.cluster)
    assert np.allclose([r.center for r in mb], step, rtol=1e-9, atol=1e-9)
    assert [r.weight for r in mb] == list((want_sizes * 2).astype(int))


def test_many_clusters_cost_no_more_than_plain_k_means(spark, data_root):
    """Against k-means++ and Lloyd's rounds in NumPy, on the same points with the same k."""
    path = f"{data_root}/sf0.1"
    rows = V.kmeans_many(spark, path).collect()
    points = np.array([r.features for r in V.load_points(spark, path).collect()])
    squares = (points * points).sum(1)[:, None]
    distances = lambda centers: np.maximum(squares - 2 * points @ centers.T + (centers * centers).sum(1), 0)
    pick = np.random.default_rng(0)
    centers = points[[pick.integers(len(points))]]
    nearest = distances(centers)[:, 0]
    for _ in range(499):
        centers = np.vstack([centers, points[pick.choice(len(points), p=nearest / nearest.sum())]])
        nearest = np.minimum(nearest, distances(centers[-1:])[:, 0])
    for _ in range(100):
        own = distances(centers).argmin(1)
        moved = np.array([points[own == j].mean(0) if (own == j).any() else centers[j] for j in range(500)])
        if np.array_equal(moved, centers):
            break
        centers = moved
    found = np.array([r.center for r in rows])
    own = distances(found)
    assert len(rows) <= 500 and sum(r.size for r in rows) == len(points) and {r.cost for r in rows} == {rows[0].cost}
    assert rows[0].cost == pytest.approx(own.min(1).sum(), rel=1e-6) and rows[0].cost <= 1.1 * distances(centers).min(1).sum()
    means = np.array([points[own.argmin(1) == j].mean(0) for j in range(len(found))])
    assert distances(means).min(1).sum() >= 0.999 * rows[0].cost


def test_few_points_are_their_own_centres(spark, data_root):
    rows = V.kmeans_many(spark, f"{data_root}/sf0.001", k=100_000).collect()
    points = V.load_points(spark, f"{data_root}/sf0.001")
    assert sum(r.size for r in rows) == points.count() and len(rows) == points.select("features").distinct().count()
    assert {r.cost for r in rows} == {0.0}
