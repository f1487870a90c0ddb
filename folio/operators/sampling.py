"""Reproducible sampling, splitting and chunking keyed on row ids.

Each decision is a function of (seed, stage salt, id) through
:func:`folio.functions.random.hashed_uniform`, so results do not depend on
partitioning, retries or row order, and every operator is a single projection
or filter (no shuffle) except the exact split, which needs a global order.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.random import hashed_uniform
from folio.operators.ranking import dense_index


def sample_rows(df: DataFrame, fraction: float, seed: int = 5, id_col: str = "review_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if fraction >= 1.0:
        return df
    if fraction <= 0.0:
        return df.limit(0)
    return df.filter(hashed_uniform(seed, "sample", id_col) < F.lit(float(fraction)))


def split_weighted(df: DataFrame, weights: list[float], seed: int = 0, id_col: str = "point_id",
                   part_col: str = "part") -> DataFrame:
    """Add ``part``: 0-based index of the weight whose cumulative interval holds the row's uniform."""
    total = float(sum(weights))
    bounds = list(accumulate(w / total for w in weights))[:-1]
    u = hashed_uniform(seed, "split", id_col)
    part = F.lit(0)
    for b in bounds:
        part = part + F.when(u >= F.lit(b), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(part_col, part.cast("int"))


def chunk_rows(df: DataFrame, n_chunks: int, seed: int = 0, id_col: str = "review_id",
               chunk_col: str = "chunk") -> DataFrame:
    """Add ``chunk`` in 0..n-1, equal weights."""
    u = hashed_uniform(seed, "chunk", id_col)
    return df.withColumn(chunk_col, F.least(F.floor(u * n_chunks), F.lit(n_chunks - 1)).cast("int"))


def chunk_users(ratings: DataFrame, n_chunks: int = 100, seed: int = 0) -> DataFrame:
    """``user_id, chunk, n_ratings`` for every distinct user; the chunk depends on the user id only."""
    users = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return chunk_rows(users, n_chunks, seed, id_col="user_id").select("user_id", "chunk", "n_ratings")


def split_exact(df: DataFrame, test_share: float, seed: int = 0, id_col: str = "review_id") -> DataFrame:
    """``id, is_test`` with exactly ceil(test_share * n) test rows.

    Rows are ordered by (hashed uniform, id) with a distributed global numbering,
    and the first ceil(t*n) are the test set.
    """
    ids = df.select(id_col).withColumn("_u", hashed_uniform(seed, "exact", id_col))
    n = ids.count()
    k = math.ceil(test_share * n - 1e-12)
    ranked = dense_index(ids, ["_u", id_col], "_rank", index_type="long")
    return ranked.select(id_col, (F.col("_rank") < F.lit(k)).alias("is_test"))
