"""Jobs whose results follow from other results or from a direct computation on the same rows."""

import math

import numpy as np
import pytest

from folio.plans import ratings_jobs as R
from folio.plans import vector_jobs as V
from folio.sources import files


def test_users_are_spread_evenly_and_keep_their_rows(spark, sf001):
    rows = R.chunk_users(spark, sf001, 10).collect()
    counted = {r.user_id: r["count"] for r in R._ratings(spark, sf001).groupBy("user_id").count().collect()}
    assert {r.user_id: r.n_ratings for r in rows} == counted and len(rows) == len(counted)
    sizes = np.bincount([r.chunk for r in rows], minlength=10)
    assert len(sizes) == 10 and max(abs(sizes - len(rows) / 10)) <= 4 * math.sqrt(len(rows) * 0.09) + 1
    assert {r.user_id for r in R.chunk_users(spark, sf001, 10, seed=1).where("chunk = 0").collect()} != {r.user_id for r in rows if r.chunk == 0}


def test_histories_of_chosen_users_are_those_of_all_users(spark, sf001):
    everyone = {r.user_id: (r.n_ratings, r.history) for r in R.user_histories(spark, sf001).collect()}
    chosen = sorted(everyone)[::50]
    users = spark.createDataFrame([(u,) for u in [*chosen, chosen[0], "nobody", chosen[0].lower()]], "user_id string")
    found = R.histories_for_users(spark, sf001, users).collect()
    assert {r.user_id: (r.n_pairs, r.history) for r in found} == {u: everyone[u] for u in chosen} and len(found) == len(chosen)


def test_centres_sizes_and_costs_belong_together(spark, sf001):
    points = np.array([r.features for r in V.load_points(spark, sf001).collect()])
    distances = lambda centers: ((points[:, None] - np.array(centers)[None]) ** 2).sum(2)
    best = V.kmeans_best_of(spark, sf001, restarts=3).orderBy("cluster").collect()
    found = distances([r.center for r in best])
    assert [r.size for r in best] == np.bincount(found.argmin(1), minlength=4).tolist()
    assert {r.cost for r in best} == {best[0].cost} and best[0].cost == pytest.approx(found.min(1).sum())
    fitted = V.kmeans_fit(spark, sf001).collect()
    assert {(r.cluster, r.dim): r.value for r in V.cluster_centers(spark, sf001).collect()} == {(r.cluster, i): x for r in fitted for i, x in enumerate(r.center)}
    trace = V.minibatch_cost_trace(spark, sf001, n_chunks=4).orderBy("chunk").collect()
    assert [r.chunk for r in trace] == [0, 1, 2, 3] and trace[-1].points_absorbed == len(points)
    assert [r.running_cost for r in trace] == pytest.approx(np.cumsum([r.chunk_cost for r in trace]))
    assert trace[-1].running_cost >= 0.5 * best[0].cost


def test_gaussian_predictions_equal_a_direct_computation(spark, sf001):
    rows = V.load_labeled_points(spark, sf001).collect()
    x, labels = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    floor, scores = 1e-9 * x.var(0).max(), []
    for label in range(10):
        own = x[labels == label]
        variance = own.var(0) + floor
        scores.append(math.log(len(own) / len(x)) - 0.5 * (np.log(2 * np.pi * variance) + (x - own.mean(0)) ** 2 / variance).sum(1))
    expected = dict(zip((r.point_id for r in rows), np.argmax(scores, 0)))
    found = V.gaussian_nb_predict(spark, sf001).collect()
    assert {r.point_id: r.prediction for r in found} == expected and len(found) == len(rows)


def test_perceptron_learns_more_than_the_commonest_label(spark, data_root):
    path = f"{data_root}/sf0.1"  # fewer points are too few to learn from
    report = V.mlp_holdout(spark, path).first()
    assert report.n_train + report.n_test == V.load_labeled_points(spark, path).count()
    assert report.accuracy == report.n_correct / report.n_test > report.majority_share


def test_perceptron_fit_reports_its_training(spark, sf001):
    fit, parts = V.mlp_fit(spark, sf001).first(), V.split_weighted(spark, sf001)
    assert (fit.layers, fit.n_weights, fit.n_train) == ("50-50-50-50-10", 8160, parts.where("part = 0").count())
    assert 0 < fit.iterations <= 1000 and 0 <= fit.final_loss < np.log(10)


def test_accuracy_is_the_share_of_right_predictions(spark, sf001):
    rows, share = V.mlp_predict(spark, sf001).collect(), V.accuracy(spark, sf001).first()
    right = sum(r.prediction == r.label for r in rows)
    assert (share.n, share.n_correct, share.accuracy) == (len(rows), right, right / len(rows))
