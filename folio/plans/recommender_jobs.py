"""Jobs that learn from all ratings what a user would think of a book, and prepare the tables for it.

Each function takes ``(spark, data_dir)`` plus an optional output folder and parameters, like the
jobs of :mod:`folio.plans.ratings_jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import recommend as RC
from folio.operators.ratings import best_ratings
from folio.operators.timeline import totals_before
from folio.operators.together import count_together
from folio.session import new_work_dir, written
from folio.sources.tables import load_ratings, read_table


def _root_mean_square(difference: Column) -> Column:
    return F.sqrt(F.avg(difference * difference))


def recommend_items(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10, seed: int = 0) -> DataFrame:
    """The ``n`` unread books that every user is expected to rate highest, with the model's error.

    The model is saved as the tables ``user_factors``, ``item_factors`` and ``fit`` (mean and rmse).
    """
    root = out_dir or new_work_dir(spark, "recommendations")
    cells = written(best_ratings(read_table(spark, data_dir, "ratings")), "rating-cells")
    model = RC.learn_factors(cells, seed=seed)
    rmse = RC.estimate(model, cells).agg(_root_mean_square(F.col("rating") - F.col("estimate"))).first()[0]
    model.users.select("user_id", "factors").write.mode("overwrite").parquet(f"{root}/user_factors")
    model.items.select("item_id", "factors").write.mode("overwrite").parquet(f"{root}/item_factors")
    spark.createDataFrame([(model.mean, rmse)], "mean double, rmse double").write.mode("overwrite").parquet(f"{root}/fit")
    return RC.best_unread(model, cells, n).withColumn("rmse", F.lit(rmse).cast("double"))


def latest_cells(ratings: DataFrame) -> DataFrame:
    """One cell per user and item with the latest ts and the rating given then, the largest if several."""
    last = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating")).alias("last"))
    return last.select("user_id", "item_id", "last.ts", "last.rating")


def recommender_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Every user's latest rating, as estimated by a model that didn't see it, beside the average of the others.

    Users with one rated book are only learned from.  ``errors`` holds the root mean squared error of both guesses.
    """
    root = out_dir or new_work_dir(spark, "recommender-holdout")
    cells = written(latest_cells(load_ratings(spark, data_dir).usable), "latest-cells")
    # One small row per user, so that a busy user's cells are never sorted in one task.
    held = cells.groupBy("user_id").agg(F.count("*").alias("cells"), F.max(F.struct("ts", "item_id")).alias("held")).where("cells > 1")
    marked = written(cells.join(held.select("user_id", F.col("held.item_id").alias("held")), "user_id", "left")
                     .withColumn("is_held", F.coalesce(F.col("item_id") == F.col("held"), F.lit(False))), "marked-cells")
    # The latest ratings are few for most books, so estimates stay closer to the mean than in a model of all cells.
    model = RC.learn_factors(marked.where("NOT is_held").select("user_id", "item_id", "rating"), penalty=0.5, seed=seed)
    guessed = written(RC.estimate(model, marked.where("is_held").select("user_id", "item_id", "rating"))
                      .select("user_id", "item_id", "rating", F.lit(model.mean).alias("baseline"), "estimate"), "guesses")
    guessed.agg(_root_mean_square(F.col("rating") - F.col("estimate")).alias("estimate"),
                _root_mean_square(F.col("rating") - F.col("baseline")).alias("baseline")).write.mode("overwrite").parquet(f"{root}/errors")
    return guessed


def books_liked_together(spark: SparkSession, data_dir: str, out_dir: str | None = None, share: int = 1000) -> DataFrame:
    """Books that the same readers like (a rating from 4 to 5), and how much more often than by chance.

    A pair needs two common readers, and at least one in ``share`` of all who like any book.
    """
    liked = written(read_table(spark, data_dir, "ratings").where("rating BETWEEN 4.0 AND 5.0").select("user_id", "item_id").distinct(), "liked")
    n_users = liked.select("user_id").distinct().count()
    pairs = written(count_together(liked, "user_id", "item_id", max(2, -(-n_users // share))), "liked-together")
    path = f"{out_dir or new_work_dir(spark, 'liked-together')}/pairs"
    both_ways = pairs.union(pairs.select("b", "a", "n_both", "n_b", "n_a"))
    confidence = F.col("n_both") / F.col("n_a")
    both_ways.select(F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "n_both", F.lit(n_users).cast("long").alias("n_users"),
                     confidence.alias("confidence"), (confidence / (F.col("n_b") / n_users)).alias("lift")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BOOKS_LIKED_TOGETHER_SQL = """
WITH liked AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating BETWEEN 4 AND 5),
likers AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id), everyone AS (SELECT count(DISTINCT user_id) AS n_users FROM liked),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both FROM liked a JOIN liked b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL)
SELECT p.item_id, other_item_id, n_both, n_users, n_both / i.n AS confidence, n_both / i.n / (o.n / n_users) AS lift
FROM pairs p JOIN likers i ON i.item_id = p.item_id JOIN likers o ON o.item_id = other_item_id, everyone
WHERE n_both >= 2 AND 1000 * n_both >= n_users
"""


def _mean_before() -> Column:
    return F.when(F.col("n") > 0, F.col("total") / F.col("n"))


def rating_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rating with what was known before it of its reader, its book and all ratings; saved for later learning.

    Ratings of the same moment don't see each other.  Copies count once; of several ratings of a book by
    one reader at one moment, the largest counts.
    """
    path = f"{out_dir or new_work_dir(spark, 'rating-features')}/features"
    cells = written(load_ratings(spark, data_dir).usable.groupBy("user_id", "item_id", "ts").agg(F.max("rating").alias("rating")), "rated-moments")
    of_reader = totals_before(cells, ["user_id"], "ts", "rating", keep=["item_id", "rating"]).select(
        "user_id", "item_id", "ts", "rating", F.col("n").alias("user_n"), _mean_before().alias("user_mean"), F.col("last").alias("user_last_ts"))
    # Ratings without a reader get no row, but count for their book.
    rated = written(of_reader.unionByName(cells.where("user_id IS NULL"), allowMissingColumns=True), "reader-features")
    of_reader_and_book = totals_before(rated, ["item_id"], "ts", "rating", keep=["user_id", "rating", "user_n", "user_mean", "user_last_ts"]).where(
        "user_id IS NOT NULL").withColumns({"item_n": F.col("n"), "item_mean": _mean_before()}).drop("n", "total", "last")
    # Written, it has a known size: with few moments, Spark joins it without moving the ratings again.
    of_all = written(totals_before(cells, [], "ts", "rating").select("ts", _mean_before().alias("all_mean")), "means-before")
    (of_reader_and_book.join(of_all, "ts")
     .select("user_id", "item_id", "ts", "rating", "user_n", "user_mean", "user_last_ts", "item_n", "item_mean", "all_mean")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


RATING_FEATURES_SQL = """
WITH cells AS (SELECT user_id, item_id, ts, max(rating) AS rating FROM ratings WHERE ts IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT *, count(*) OVER reader AS user_n, avg(rating) OVER reader AS user_mean, max(ts) OVER reader AS user_last_ts,
       count(*) OVER book AS item_n, avg(rating) OVER book AS item_mean, avg(rating) OVER everything AS all_mean
FROM cells
WINDOW reader AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       book AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       everything AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
