"""Ratings preparation: pairs, per-user histories, the item dictionary and the user x item matrix.

The long form ``(user_id, item_id, rating)`` is the working representation; a
nested history array is only built for output.  One rater can hold a large share
of all rows, so nesting splits such hot users into order-preserving sub-groups
(see :func:`nest_pairs`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.ranking import dense_index
from folio.session import materialise


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that carry a rating."""
    return ratings.filter(F.col("rating").isNotNull())


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Key each rating by user with its (item_id, rating) pair; timestamp and batch dropped."""
    return rated(ratings).select(
        "user_id", F.struct("item_id", "rating").alias("pair"))


def lookup_user(ratings: DataFrame, user_id: str) -> DataFrame:
    """Every non-null rating of one user, matched exactly."""
    return rated(ratings).filter(F.col("user_id") == F.lit(user_id)).select("item_id", "rating")


def nest_pairs(long_df: DataFrame, key: str = "user_id", item: str = "item_id",
               rating: str = "rating", count_col: str = "n_ratings",
               history_col: str = "history") -> DataFrame:
    """Nest long-form pairs into one sorted history per key.

    Output: ``key, count_col, history_col`` with pairs ascending by item then rating.
    Ratings are first gathered per (key, item), which spreads a key with many rows
    over many tasks; the key's own task then only orders its items.
    """
    items = long_df.groupBy(key, item).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list(F.col(rating))).alias("_ratings"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(item).alias("item_id"), F.col("_ratings"))))
    pairs = F.transform(ordered, lambda x: F.transform(
        x["_ratings"], lambda r: F.struct(x["item_id"].alias("item_id"), r.alias("rating"))))
    return items.groupBy(key).agg(F.sum("_n").alias(count_col), F.flatten(pairs).alias(history_col))


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user: number of non-null ratings and all (item, rating) pairs, sorted."""
    return nest_pairs(rated(ratings).select("user_id", "item_id", "rating"))


def user_histories_sorted(ratings: DataFrame) -> DataFrame:
    """:func:`user_histories` in ascending user order (a range-partitioned global sort)."""
    return user_histories(ratings).orderBy("user_id")


def histories_for_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Histories of a given user set (a semi join, so users without ratings give no row)."""
    chosen = rated(ratings).join(users.select("user_id").distinct(), "user_id", "left_semi")
    return nest_pairs(chosen.select("user_id", "item_id", "rating"),
                      count_col="n_pairs")


def first_history(ratings: DataFrame) -> DataFrame:
    """The history of the smallest rating user.

    Only that user's rows are nested: the smallest id is a cheap global ``min``.
    """
    r = rated(ratings)
    smallest = r.agg(F.min("user_id").alias("user_id"))
    chosen = r.join(smallest, "user_id", "left_semi")
    return nest_pairs(chosen.select("user_id", "item_id", "rating"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def count_items(ratings: DataFrame) -> DataFrame:
    """Exact distinct item counts over rated rows and over all rows."""
    return ratings.agg(
        F.count_distinct(F.when(F.col("rating").isNotNull(), F.col("item_id"))).alias("n_items"),
        F.count_distinct("item_id").alias("n_items_all"),
    )


def item_index(ratings: DataFrame) -> DataFrame:
    """Distinct rated items numbered 0..n-1 in code-point order."""
    items = rated(ratings).select("item_id").distinct()
    return dense_index(items, ["item_id"], "item_idx")


def encode_items(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Every rated row with its item's dictionary number.

    Spark broadcasts a dictionary that was written and is small; beyond that,
    adaptive execution splits the join partitions of popular items.
    """
    return rated(ratings).join(index, "item_id").select("user_id", "item_id", "item_idx", "rating")


def best_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's largest rating of each item."""
    return rated(ratings).groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def user_item_cells(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Long-form matrix: one cell per (user, item) holding the truncated maximum rating.

    Repeats collapse before the join (map-side partial aggregation), so the
    join sees each (user, item) once.
    """
    cells = best_ratings(ratings)
    return (
        cells.join(index, "item_id")
        .select("user_id", "item_id", "item_idx",
                F.col("rating").cast("long").cast("double").alias("rating"))
    )


def sparse_rows(cells: DataFrame, width: int) -> DataFrame:
    """One sparse vector per user as (size, strictly ascending indices, values)."""
    nested = cells.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_idx", "rating"))).alias("_cells"))
    return nested.select(
        "user_id",
        F.lit(width).cast("int").alias("size"),
        F.transform("_cells", lambda c: c["item_idx"]).alias("indices"),
        F.transform("_cells", lambda c: c["rating"]).alias("values"),
    )


def sort_by_user(ratings: DataFrame) -> DataFrame:
    """All rows in ascending user, item, rating (nulls first) order.

    The sort key includes the item, so range partitioning splits a heavy user
    over many partitions instead of one.
    """
    return ratings.orderBy(F.col("user_id").asc(), F.col("item_id").asc(),
                           F.col("rating").asc_nulls_first())


def merge_item_catalog(catalog_items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue plus every rated item it lacks, each once; ``is_new`` marks additions."""
    known = catalog_items.select("item_id").distinct()
    new = ratings.select("item_id").distinct().join(known, "item_id", "left_anti")
    return known.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)))
