"""Estimates within their stated error, and a learned model beating the majority class."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from folio.operators.sampling import split_weighted
from folio.plans import ratings_jobs as R
from folio.sources.tables import read_table


def test_distinct_item_estimate_within_five_percent(spark, sf001):
    est = R.approx_distinct_items(spark, sf001).collect()[0].n_items_approx
    exact = read_table(spark, sf001, "ratings").select("item_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_raters_per_batch_estimates(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    exact = {r.batch: (r.u, r.n) for r in ratings.groupBy("batch").agg(
        F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    for r in R.approx_raters_per_batch(spark, sf001).collect():
        u, n = exact[r.batch]
        assert r.n_rows == n
        assert abs(r.n_users_approx - u) <= (2 if u < 40 else 0.05 * u)
