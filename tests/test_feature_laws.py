"""Laws of the feature and learning jobs on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.plans import review_jobs as T


def _unit_rows(df, key="review_id", value="weight"):
    sums = df.groupBy(key).agg(F.sum(F.col(value) * F.col(value)).alias("s")).collect()
    return all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_tfidf_rows_have_unit_length(spark, sf001):
    assert _unit_rows(T.tfidf_l2(spark, sf001))
    assert _unit_rows(T.tfidf_per_chunk(spark, sf001))
    assert _unit_rows(T.hashing_vectorize(spark, sf001), value="value")


def test_hashing_counts_sum_to_stem_counts(spark, sf001):
    counts = {r.review_id: r.n for r in T.hashing_tf(spark, sf001).groupBy("review_id")
              .agg(F.sum("count").alias("n")).collect()}
    stems = {r.review_id: len(r.stems) for r in T.stemmed_corpus(spark, sf001).collect() if r.stems}
    assert counts == stems


def test_hashed_split_covers_the_corpus(spark, sf001):
    row = T.sentiment_hashed_nb(spark, sf001).collect()[0]
    assert row.n_train + row.n_test == T.corpus(spark, sf001).count()
    assert 0.0 <= row.accuracy <= 1.0 and 0.5 <= row.majority_share <= 1.0


def test_compare_counts_match_correct_predictions(spark, sf001):
    rows = {r.model: r for r in T.sentiment_compare_nb(spark, sf001).collect()}
    assert rows["multinomial"].n_correct == T.correct_predictions(spark, sf001).count()
    n = T.corpus(spark, sf001).count()
    assert rows["gaussian"].n_test == -(-3 * n // 10) and rows["gaussian"].n_train + rows["gaussian"].n_test == n


def test_reviews_are_cleaned_once_for_all_steps_of_stemming(spark, sf001):
    plan = T.hashing_vectorize(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "review_text" not in plan and "overall" not in plan  # the plan starts from the written corpus
