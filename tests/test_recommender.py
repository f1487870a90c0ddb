"""Recommendations against brute force over the saved model, and the held-out error of estimates."""

import collections
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.operators import recommend
from folio.plans import recommender_jobs as jobs
from tests.oracle import table_folder


def cells_of(spark, data_dir):
    best = {}
    for r in spark.read.parquet(f"{data_dir}/ratings.parquet").where("rating IS NOT NULL").collect():
        best[r.user_id, r.item_id] = max(r.rating, best.get((r.user_id, r.item_id), r.rating))
    return best


@pytest.mark.parametrize("folder, blocks", [("sf0.001", (50, 100)), ("odd", (32_768, 8_192))])
def test_every_user_gets_the_best_unread_items(spark, data_root, tmp_path, monkeypatch, folder, blocks):
    monkeypatch.setattr(recommend, "USER_BLOCK", blocks[0])
    monkeypatch.setattr(recommend, "ITEM_BLOCK", blocks[1])
    data_dir = table_folder(data_root, folder)
    rows = jobs.recommend_items(spark, data_dir, f"{tmp_path}/out").collect()
    cells = cells_of(spark, data_dir)
    users = {r.user_id: np.array(r.factors) for r in spark.read.parquet(f"{tmp_path}/out/user_factors").collect()}
    items = sorted((r.item_id, r.factors) for r in spark.read.parquet(f"{tmp_path}/out/item_factors").collect())
    names, factors = [x for x, _ in items], np.array([x for _, x in items])
    fit = spark.read.parquet(f"{tmp_path}/out/fit").first()
    assert set(users) == {u for u, _ in cells} and set(names) == {i for _, i in cells}

    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        found[r.user_id].append(r)
    read = collections.defaultdict(set)
    for user, item in cells:
        read[user].add(item)
    for user, vector in users.items():
        scores = dict(zip(names, factors @ vector + fit["mean"]))
        unread = sorted((-round(score, 9), name) for name, score in scores.items() if name not in read[user])[:10]
        mine = found[user]
        assert [r.rank for r in mine] == list(range(1, len(unread) + 1))
        assert not read[user] & {r.item_id for r in mine} and len({r.item_id for r in mine}) == len(mine)
        assert [r.score for r in mine] == pytest.approx([-score for score, _ in unread])
        assert all(r.score == pytest.approx(scores[r.item_id]) for r in mine)
    assert {r.rmse for r in rows} == {fit.rmse} and fit.rmse < statistics.pstdev(cells.values())


def test_equal_estimates_go_to_the_smaller_item(spark):
    users = spark.createDataFrame([("u", 0, [1.0]), ("v", 1, [0.0])], "user_id string, user_idx int, factors array<double>")
    items = spark.createDataFrame([("d", 3, [2.0]), ("c", 2, [1.0]), ("b", 1, [2.0]), ("a", 0, [0.0])], "item_id string, item_idx int, factors array<double>")
    cells = spark.createDataFrame([("u", "b", 1.0), ("v", "a", 1.0)], "user_id string, item_id string, rating double")
    found = recommend.best_unread(recommend.RatingModel(users, items, 3.0), cells, 2).orderBy("user_id", "rank").collect()
    assert [tuple(r) for r in found] == [("u", 1, "d", 5.0), ("u", 2, "c", 4.0), ("v", 1, "b", 3.0), ("v", 2, "c", 3.0)]


def test_users_only_meet_items_that_can_be_better(spark):
    users = spark.createDataFrame([(0, 1.0), (1, 1.0), (2, 1.0)], "user_idx int, length double")
    found = spark.createDataFrame([(0, 0, 5.0), (0, 1, 4.5), (1, 0, 4.5), (1, 1, 3.5), (2, 0, 5.0)], "user_idx int, item_idx int, score double")
    met = recommend.further_blocks(users, found, [2.0, 1.0, 0.25], 3.0, 2).select("user_idx", "item_block", "least").collect()
    assert {tuple(r) for r in met} == {(1, 1, 3.5), (2, 1, float("-inf")), (2, 2, float("-inf"))}


@pytest.mark.parametrize("sizes", [(2, 3, 5), (7, 4, 1)])
def test_blocks_do_not_change_what_is_found(spark, monkeypatch, sizes):
    random = np.random.default_rng(3)
    make = lambda name, n: [(f"{name}{i:02}", i, [float(x) for x in random.integers(-4, 5, 3)]) for i in range(n)]
    users, items = make("u", 11), make("i", 30)
    cells = [(u, i, 1.0) for u, a, _ in users for i, b, _ in items if (a * b) % 3 == 1 or a == 5 and b > 3]
    for name, size in zip(("USER_BLOCK", "ITEM_BLOCK", "FIRST_ITEMS"), sizes):
        monkeypatch.setattr(recommend, name, size)
    model = recommend.RatingModel(spark.createDataFrame(users, "user_id string, user_idx int, factors array<double>"),
                                  spark.createDataFrame(items, "item_id string, item_idx int, factors array<double>"), 3.0)
    rows = recommend.best_unread(model, spark.createDataFrame(cells, "user_id string, item_id string, rating double"), 6).collect()
    read = {(u, i) for u, i, _ in cells}
    expected = {(u, rank, i, -less) for u, _, x in users for rank, (less, i) in enumerate(
        sorted((-3.0 - float(np.dot(x, y)), i) for i, _, y in items if (u, i) not in read)[:6], 1)}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_held_out_ratings_are_estimated_without_seeing_them(spark, sf001, tmp_path):
    rows = jobs.recommender_holdout(spark, sf001, f"{tmp_path}/out").collect()
    cells = jobs.latest_cells(jobs.load_ratings(spark, sf001).usable).collect()
    by_user = collections.defaultdict(list)
    for r in cells:
        by_user[r.user_id].append((r.ts, r.item_id, r.rating))
    held = {(u, max(x)[1], max(x)[2]) for u, x in by_user.items() if len(x) > 1}
    assert {(r.user_id, r.item_id, r.rating) for r in rows} == held and len(rows) == len(held)
    learned = [r.rating for r in cells if (r.user_id, r.item_id, r.rating) not in held]
    assert {round(r.baseline, 9) for r in rows} == {round(statistics.fmean(learned), 9)}
    errors = spark.read.parquet(f"{tmp_path}/out/errors").first()
    assert errors.estimate <= 1.05 * errors.baseline and all(r.estimate is not None for r in rows)


def test_no_ratings_give_no_recommendations(spark):
    cells = spark.createDataFrame([], "user_id string, item_id string, rating double")
    assert recommend.best_unread(recommend.learn_factors(cells), cells).where(F.lit(True)).count() == 0
