"""Tables made for learning and for suggestions, against SQL, worked cases and NumPy."""

import numpy as np
import pytest

from folio.operators.cluster_count import _nearest, _sums, centers_for
from folio.operators.timeline import totals_before
from folio.operators.together import count_together
from folio.plans import recommender_jobs as C
from folio.plans import vector_jobs as V
from tests.oracle import canon, duck, rows_of_spark, rows_of_sql, same_rows, table_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(C.books_liked_together, C.BOOKS_LIKED_TOGETHER_SQL), (C.rating_features, C.RATING_FEATURES_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = table_folder(data_root, folder)
    found = rows_of_spark(job(spark, path))
    ok, message = same_rows(found, rows_of_sql(duck(path), sql))
    assert ok and (found or folder == "odd"), message


def test_common_owners_are_counted_in_any_buffer(spark):
    owned = {(u, t) for u in range(40) for t in range(30) if (u * 7 + t * t) % 5 < 2 or u == 0}
    table = spark.createDataFrame(sorted(owned), "owner long, thing long").repartition(3)
    owners = {t: {u for u, x in owned if x == t} for t in range(30)}
    expected = {(a, b, len(owners[a] & owners[b]), len(owners[a]), len(owners[b])) for a in owners for b in owners if a < b and len(owners[a] & owners[b]) >= 9}
    for buffer in (10, 1_000_000):
        assert {tuple(r) for r in count_together(table, "owner", "thing", 9, buffer).collect()} == expected
    assert count_together(table.limit(0), "owner", "thing", 2).count() == 0


def test_totals_before_each_moment_whatever_the_periods(spark):
    rows = [("a", t, float(t % 4)) for t in (-9, -1, 0, 3, 3, 3, 10, 11, 25, 40)] + [("b", 3, 1.0)]
    facts = spark.createDataFrame(rows, "who string, ts long, value double")

    def expected(who, t):
        earlier = [(ts, x) for w, ts, x in rows if w == who and ts < t]
        return (who, t, len(earlier), sum(x for _, x in earlier), max(ts for ts, _ in earlier)) if earlier else (who, t, 0, None, None)

    for period in (1, 10, 1000):
        assert {tuple(r) for r in totals_before(facts, ["who"], "ts", "value", period).collect()} == {expected(w, t) for w, t, _ in rows}


def test_rows_keep_their_columns_beside_the_totals_before_them(spark):
    rows = [("a", t, float(t % 4), i) for i, t in enumerate((-9, -1, 0, 3, 3, 3, 10, 11, 25, 40))] + [("b", 3, 1.0, 10), ("b", 3, 1.0, 10), (None, 1, 1.0, 11), (None, 2, 1.0, 12)]
    facts = spark.createDataFrame(rows, "who string, ts long, value double, mark int")

    def expected(who, t, mark, same_key):
        earlier = [(ts, x) for w, ts, x, _ in rows if same_key(w, who) and ts < t]
        return (t, mark, len(earlier), *((sum(x for _, x in earlier), max(ts for ts, _ in earlier)) if earlier else (None, None)))

    own = sorted(((w, *expected(w, t, m, lambda a, b: a == b)) for w, t, _, m in rows if w), key=repr)
    for many in (0, 5, 100):  # all keys, one key or none have many rows
        assert sorted((tuple(r) for r in totals_before(facts, ["who"], "ts", "value", 10, ["mark"], many).collect()), key=repr) == own
    everyone = sorted((expected(w, t, m, lambda a, b: True) for w, t, _, m in rows), key=repr)
    assert sorted((tuple(r) for r in totals_before(facts, [], "ts", "value", 10, ["mark"]).collect()), key=repr) == everyone


def test_rows_of_small_keys_move_once_for_their_totals(spark):
    facts = spark.range(1000).selectExpr("id % 50 AS who", "id AS ts", "id * 0.5D AS value", "id AS mark")
    found = totals_before(facts, ["who"], "ts", "value", keep=["mark"])
    assert len(found.collect()) == 1000
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_ratings_without_reader_or_book_only_count_for_the_other(spark, tmp_path):
    rows = [("u", "x", 5.0, 10), ("u", "x", 5.0, 10), ("u", "x", 3.0, 10), (None, "x", 2.0, 11), ("u", None, 1.0, 12), ("u", "x", 4.0, 13), ("v", "x", 4.0, 13), ("v", "y", None, 14), ("v", "y", 4.0, None)]
    spark.createDataFrame([(*r, 1) for r in rows], "user_id string, item_id string, rating double, ts long, batch int").write.parquet(f"{tmp_path}/ratings.parquet")
    assert sorted(rows_of_spark(C.rating_features(spark, str(tmp_path), str(tmp_path / "out")))) == [
        ("u", "x", 10, 5.0, 0, None, None, 0, None, None), ("u", "x", 13, 4.0, 2, 3.0, 12, 2, 3.5, canon(8 / 3)), ("v", "x", 13, 4.0, 0, None, None, 2, 3.5, canon(8 / 3))]


def test_number_of_groups_that_sets_points_apart_best(spark, data_root, tmp_path):
    path = table_folder(data_root, "sf0.01")
    rows = V.choose_cluster_count(spark, path, str(tmp_path), counts=(2, 4, 8)).collect()
    points = np.array([r.features for r in V.load_points(spark, path).collect()])
    separation = {}
    for k in (2, 4, 8):
        own = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        distances = np.sqrt(((points[:, None] - np.array([r.center for r in own])) ** 2).sum(2))
        near = np.sort(distances, 1)
        separation[k] = (1 - near[:, 0] / near[:, 1]).mean()
        assert [r.size for r in own] == np.bincount(distances.argmin(1), minlength=k).tolist()
        assert {r.cost for r in own} == {own[0].cost} and own[0].cost == pytest.approx((near[:, 0] ** 2).sum())
        assert own[0].separation == pytest.approx(separation[k])
    best = max(separation, key=separation.get)
    assert {r.k for r in rows if r.best} == {best} and spark.read.parquet(f"{tmp_path}/centers").count() == best


def test_centres_cost_no_more_than_usual_and_few_distinct_points_are_centres(spark):
    random = np.random.default_rng(3)
    middles = random.uniform(-50, 50, (12, 3))
    rows = np.repeat(middles, 40, 0) + random.normal(size=(480, 3))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "point_id long, features array<double>")
    centers = np.array(centers_for(table, [12])[12])
    squares = lambda c: ((rows[:, None] - c[None]) ** 2).sum(2).min(1).sum()
    assert squares(centers) <= 1.01 * squares(middles)
    few = table.where("point_id < 3").union(table.where("point_id < 3"))
    assert sorted(centers_for(few, [4])[4]) == sorted(x.tolist() for x in rows[:3]) and centers_for(table.limit(0), [4]) == {4: []}


def test_sums_of_each_centre_count_a_point_once_also_between_centres():
    random = np.random.default_rng(4)
    rows, weights = random.integers(-3, 4, (4500, 2)).astype(float), random.integers(1, 5, 4500).astype(float)
    centers = np.array([[-1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 2.0]])  # many points lie as near to two
    own, far = _nearest(rows, centers)
    n, sums, cost = _sums(rows, centers, weights)
    for j in range(4):
        mine = own == j
        assert n[j] == weights[mine].sum() and cost[j] == pytest.approx((far * weights)[mine].sum())
        assert sums[j].tolist() == (rows * weights[:, None])[mine].sum(0).tolist()
