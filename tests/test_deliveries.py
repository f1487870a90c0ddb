"""Late, repeated and current ratings: worked cases, SQL on regular and odd rows, and restarts of the stream."""

import pytest

from folio.operators.timeline import first_after
from folio.plans import delivery_jobs as D
from folio.sources import schemas
from tests.oracle import duck, rows_of_spark, rows_of_sql, same_rows, table_folder

CASES = [(D.late_ratings, D.LATE_RATINGS_SQL), (D.rerated_pairs, D.RERATED_PAIRS_SQL), (D.top_items, D.TOP_ITEMS_SQL),
         (D.delivery_report, D.DELIVERY_REPORT_SQL), (D.reviews_against_ratings, D.REVIEWS_AGAINST_RATINGS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = table_folder(data_root, folder)
    found = rows_of_spark(job(spark, path))
    ok, message = same_rows(found, rows_of_sql(duck(path), sql))
    assert ok and (found or folder == "odd"), message


def test_many_reviews_and_ratings_of_one_book_never_meet_one_by_one(spark, tmp_path):
    ratings = [("u", "b", 1.0 + i % 5, 10 * (i // 2), 1) for i in range(600)] + [(None, "b", 1.0, 7, 1), ("v", "b", 2.0, 7, 1)]
    reviews = [(i, "u", "b", 3.0, 7 * i - 500) for i in range(900)] + [(900, "v", "c", 3.0, 7), (901, None, "b", 1.0, 7)]
    spark.createDataFrame(ratings, schemas.RATINGS).write.parquet(f"{tmp_path}/ratings.parquet")
    (spark.createDataFrame(reviews, "review_id long, reviewer_id string, asin string, overall double, unix_review_time long")
     .write.parquet(f"{tmp_path}/reviews.parquet"))
    found = D.reviews_against_ratings(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join LeftOuter" not in plan and "Join Inner" not in plan
    rows = {r.review_id: (r.n_ratings, r.rating, r.ts, r.status) for r in found.collect()}
    own = [(ts, rating) for user, _, rating, ts, _ in ratings if user == "u"]
    for number, user, _, overall, at in reviews:
        _, ts, less = min((abs(ts - at), ts, -rating) for ts, rating in own)
        assert rows[number] == ((600, -less, ts, "same" if -less == overall else "different") if user == "u" else (0, None, None, "missing"))
    assert len(rows) == len(reviews)


def test_first_event_after_each_time_equals_brute_force(spark):
    events = [(3, 100), (1, 100), (2, 250), (9, 260), (4, 5000), (None, 7), (5, None)]
    times = [None, -50, 0, 99, 100, 101, 249, 250, 259, 260, 4999, 5000, 9000] * 2
    calendar = spark.createDataFrame(events, "batch long, delivered_at long")
    facts = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, ts long")
    due = lambda t: min((b for b, at in events if None not in (b, at, t) and at > t), default=None)
    assert {tuple(r) for r in first_after(facts, calendar, "ts", "delivered_at", "batch", "due").collect()} == {(i, t, due(t)) for i, t in enumerate(times)}
    empty = first_after(facts, calendar.limit(0), "ts", "delivered_at", "batch", "due").collect()
    assert len(empty) == len(times) and {r.due for r in empty} == {None}
