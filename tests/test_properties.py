"""Invariants: reproducible splits, exact counts, incremental equals batch, and plan shape."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from folio.operators import ratings as R
from folio.operators import sampling as S
from folio.plans import ratings_jobs, review_jobs, vector_jobs
from folio.sources import generators


def _ids(spark, n, parts):
    return spark.range(0, n, numPartitions=parts).withColumnRenamed("id", "review_id")


def test_splits_are_disjoint_complete_and_partition_free(spark):
    a = {r.review_id: r.part for r in S.split_weighted(_ids(spark, 5000, 1), [0.6, 0.4], 3, "review_id").collect()}
    b = {r.review_id: r.part for r in S.split_weighted(_ids(spark, 5000, 7), [0.6, 0.4], 3, "review_id").collect()}
    assert a == b and len(a) == 5000
    n0 = sum(1 for v in a.values() if v == 0)
    assert abs(n0 - 3000) <= 4 * math.sqrt(5000 * 0.6 * 0.4) + 1


def test_weights_9999_to_1_are_normalised(spark):
    parts = S.split_weighted(_ids(spark, 20000, 4), [9999, 1], 0, "review_id").groupBy("part").count().collect()
    counts = {r.part: r["count"] for r in parts}
    assert counts.get(0, 0) + counts.get(1, 0) == 20000 and counts.get(1, 0) <= 4 * math.sqrt(2) + 3


def test_exact_split_has_exact_test_count(spark):
    for n, parts in ((1001, 1), (1001, 9), (7, 3)):
        out = S.split_exact(_ids(spark, n, parts), 0.3, 11)
        assert out.filter("is_test").count() == math.ceil(0.3 * n)
    a = {r.review_id for r in S.split_exact(_ids(spark, 500, 1), 0.3, 2).filter("is_test").collect()}
    b = {r.review_id for r in S.split_exact(_ids(spark, 500, 6), 0.3, 2).filter("is_test").collect()}
    assert a == b


def test_sample_fraction_bounds(spark):
    df = _ids(spark, 20000, 4)
    assert S.sample_rows(df, 1.0).count() == 20000 and S.sample_rows(df, 0.0).count() == 0
    k = S.sample_rows(df, 0.1, 5).count()
    assert abs(k - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9) + 1


def test_chunks_balanced(spark):
    counts = [r["count"] for r in S.chunk_rows(_ids(spark, 9000, 3), 9, 1).groupBy("chunk").count().collect()]
    assert len(counts) == 9 and all(abs(c - 1000) <= 4 * math.sqrt(9000 / 9 * 8 / 9) + 1 for c in counts)


def test_chunked_histories_union_equals_all(spark, sf001):
    chunked = ratings_jobs.chunked_user_histories(spark, sf001)
    whole = ratings_jobs.user_histories(spark, sf001)
    a = sorted((r.user_id, r.n_pairs, tuple(map(tuple, r.history))) for r in chunked.collect())
    b = sorted((r.user_id, r.n_ratings, tuple(map(tuple, r.history))) for r in whole.collect())
    assert a == b


def test_incremental_counts_equal_batch_counts(spark, sf001):
    inc = {(r.class_label, r.term): (r.term_count, r.class_docs)
           for r in review_jobs.multinomial_nb_update(spark, sf001, n_chunks=4).collect()}
    once = {(r.class_label, r.term): (r.term_count, r.class_docs)
            for r in review_jobs.multinomial_nb_update(spark, sf001, n_chunks=1).collect()}
    assert inc == once


def test_gaussian_update_equals_batch(spark, sf001):
    inc = {(r.label, r.feature): (r.n, r.mean, r.m2) for r in vector_jobs.gaussian_nb_update(spark, sf001).collect()}
    fit = {(r.label, r.feature): (r.n_c, r.mean) for r in vector_jobs.gaussian_nb_fit(spark, sf001).collect()}
    for key, (n, mean, _) in inc.items():
        assert fit[key][0] == n and fit[key][1] == pytest.approx(mean, rel=1e-9, abs=1e-12)


def test_blobs_recover_their_spread(spark):
    blobs = generators.generate_blobs(spark, 40000, dim=3, k=2, seed=4)
    stats = blobs.select("blob", F.posexplode("features").alias("j", "x")).groupBy("blob", "j").agg(
        F.stddev("x").alias("sd"), F.count(F.lit(1)).alias("n")).collect()
    assert all(abs(r.sd - 1.0) < 0.05 for r in stats)


def test_classification_labels_and_noise(spark):
    data = generators.generate_classification(spark, 20000, seed=5)
    shares = [r["count"] / 20000 for r in data.groupBy("label").count().collect()]
    assert len(shares) == 10 and all(abs(s - 0.1) < 0.02 for s in shares)
    noise = data.select(F.col("features")[20].alias("x")).agg(F.avg("x").alias("m"), F.stddev("x").alias("s")).collect()[0]
    assert abs(noise.m) < 0.05 and abs(noise.s - 1.0) < 0.05


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_plans_stay_in_the_jvm(spark, sf001):
    for df in (ratings_jobs.user_histories(spark, sf001), review_jobs.stem_tokens(spark, sf001),
               review_jobs.tfidf_l2(spark, sf001), ratings_jobs.encode_items(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ratings_jobs.distinct_users(spark, sf001))
    assert "ReadSchema: struct<user_id:string>" in plan
    pushed = _plan(R.lookup_user(spark.read.parquet(f"{sf001}/ratings.parquet"), "A"))
    pushed_part = pushed[pushed.index("PushedFilters:"):]
    assert "EqualTo(user_id,A)" in pushed_part.split("]")[0] and "IsNotNull(rating)" in pushed_part.split("]")[0]


def test_dimension_joins_are_broadcast_and_after_aggregation(spark, sf001):
    stemmed = _plan(review_jobs.text_label_pairs(spark, sf001))
    assert re.search(r"BroadcastHashJoin \[token#\d+\]", stemmed), "tokens join the stem table by broadcast"
    encoded = _plan(ratings_jobs.encode_items(spark, sf001))
    assert "BroadcastHashJoin" in encoded
    popularity = _plan(ratings_jobs.item_popularity(spark, sf001))
    join_at = popularity.index("HashJoin")
    assert "HashAggregate" in popularity[join_at:], "ratings are aggregated per item before the catalogue join"
