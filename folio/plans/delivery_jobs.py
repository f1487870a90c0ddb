"""Questions about the rating deliveries: what came late, again, or most often.

Each function takes ``(spark, data_dir)`` plus parameters.  Beside each stands a DuckDB statement
over the same tables (registered as views under their names) that says what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.timeline import first_after
from folio.sources.tables import clean_ratings, read_table


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that came in a later delivery than the first one after they were given."""
    due = first_after(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "deliveries"), "ts", "delivered_at", "batch", "due_batch")
    return due.where("batch > due_batch").withColumn("batches_late", F.col("batch") - F.col("due_batch"))


LATE_RATINGS_SQL = """
SELECT r.*, due_batch, r.batch - due_batch AS batches_late
FROM ratings r JOIN (
    SELECT t.ts, min(d.batch) AS due_batch FROM (SELECT DISTINCT ts FROM ratings) t JOIN deliveries d ON d.delivered_at > t.ts GROUP BY t.ts
) USING (ts)
WHERE r.batch > due_batch
"""


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who rated the same book more than once, with the first and the last rating.

    A rating delivered again counts once.  The copies go first, so that a pair is one small aggregate.
    """
    given = read_table(spark, data_dir, "ratings").where("rating IS NOT NULL AND ts IS NOT NULL").select("user_id", "item_id", "ts", "rating").distinct()
    moment = F.struct("ts", "rating")
    pairs = given.groupBy("user_id", "item_id").agg(F.count("*").alias("n_ratings"), F.min(moment).alias("first"), F.max(moment).alias("last"))
    return pairs.where("n_ratings > 1").select(
        "user_id", "item_id", "n_ratings", F.col("first.rating").alias("first_rating"), F.col("first.ts").alias("first_ts"),
        F.col("last.rating").alias("last_rating"), F.col("last.ts").alias("last_ts"))


RERATED_PAIRS_SQL = """
SELECT DISTINCT user_id, item_id, count(*) OVER pair AS n_ratings, first_value(rating) OVER pair AS first_rating, first_value(ts) OVER pair AS first_ts,
       last_value(rating) OVER pair AS last_rating, last_value(ts) OVER pair AS last_ts
FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)
WINDOW pair AS (PARTITION BY user_id, item_id ORDER BY ts, rating ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY n_ratings > 1
"""


def top_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` books rated by the most users, with their titles; equal ones by item_id."""
    raters = read_table(spark, data_dir, "ratings").where("rating IS NOT NULL").select("item_id", "user_id").distinct()
    most = raters.groupBy("item_id").agg(F.count("*").alias("n_raters")).orderBy(F.desc("n_raters"), "item_id").limit(k)
    ranked = most.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_raters"), "item_id")))  # k rows
    titles = read_table(spark, data_dir, "item_catalog").select("item_id", "title")
    return ranked.join(titles, "item_id", "left").select("rank", "item_id", "title", "n_raters")


TOP_ITEMS_SQL = """
SELECT row_number() OVER (ORDER BY n_raters DESC, item_id) AS rank, item_id, title, n_raters
FROM (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM ratings WHERE rating IS NOT NULL GROUP BY item_id) LEFT JOIN item_catalog USING (item_id)
QUALIFY rank <= 100
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery brought: rows, and those unusable, repeated, late, or new to the library.

    Every row is judged by the smallest batch that holds its rating, user or item, so one aggregate per
    kind, with a row per distinct value, replaces comparing deliveries with each other.
    """
    ratings, deliveries = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "deliveries")
    due = first_after(ratings, deliveries, "ts", "delivered_at", "batch", "due_batch").withColumn("batch", F.col("batch").cast("long"))
    usable = F.col("ts").isNotNull() & F.coalesce(F.col("rating").between(1.0, 5.0), F.lit(False))
    rows = due.groupBy("batch").agg(F.count("*").alias("n_rows"), F.count_if(~usable).alias("n_unusable"), F.count_if(F.col("batch") > F.col("due_batch")).alias("n_late"))

    def first_seen(name: str, *columns: str) -> DataFrame:
        return ratings.groupBy(*columns).agg(F.min("batch").cast("long").alias("batch")).groupBy("batch").agg(F.count("*").alias(name))

    known = read_table(spark, data_dir, "item_catalog").select("item_id")
    unknown = ratings.select(F.col("batch").cast("long").alias("batch"), "item_id").distinct().join(known, "item_id", "left_anti").groupBy("batch").agg(F.count("*").alias("n_unknown_items"))
    report = deliveries.select("batch").union(rows.select("batch")).distinct()
    for part in (rows, first_seen("n_first", "user_id", "item_id", "rating", "ts"), first_seen("n_new_users", "user_id"), first_seen("n_new_items", "item_id"), unknown):
        report = report.join(part, "batch", "left")
    report = report.fillna(0).withColumn("n_repeated", F.col("n_rows") - F.col("n_first"))
    return report.select("batch", "n_rows", "n_unusable", "n_repeated", "n_late", "n_new_users", "n_new_items", "n_unknown_items")


DELIVERY_REPORT_SQL = """
WITH due AS (SELECT t.ts, min(d.batch) AS due_batch FROM (SELECT DISTINCT ts FROM ratings) t JOIN deliveries d ON d.delivered_at > t.ts GROUP BY t.ts),
marked AS (
    SELECT r.*, due_batch, row_number() OVER (PARTITION BY user_id, item_id, rating, r.ts ORDER BY batch) AS nth,
           row_number() OVER (PARTITION BY user_id ORDER BY batch) AS nth_of_user, row_number() OVER (PARTITION BY item_id ORDER BY batch) AS nth_of_item
    FROM ratings r LEFT JOIN due ON due.ts = r.ts
)
SELECT batch, count(user_id) AS n_rows, count(user_id) FILTER (ts IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_unusable,
       count(user_id) FILTER (nth > 1) AS n_repeated, count(user_id) FILTER (batch > due_batch) AS n_late,
       count(user_id) FILTER (nth_of_user = 1) AS n_new_users, count(user_id) FILTER (nth_of_item = 1) AS n_new_items,
       count(DISTINCT item_id) FILTER (item_id NOT IN (SELECT item_id FROM item_catalog)) AS n_unknown_items
FROM (SELECT DISTINCT batch FROM deliveries) FULL JOIN marked USING (batch) GROUP BY batch
"""


def reviews_against_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review beside its author's rating of the same book that was given nearest to it.

    An author's reviews and ratings of a book are put in one order of time, where the nearest ratings are the last
    before a review and the first after it.  So many reviews and many ratings of a book never meet one by one.
    """
    reviews = (read_table(spark, data_dir, "reviews").where("overall IS NOT NULL")
               .select("review_id", "reviewer_id", "asin", "overall", "unix_review_time").distinct())
    given = clean_ratings(read_table(spark, data_dir, "ratings")).usable.select(F.col("user_id").alias("reviewer_id"), F.col("item_id").alias("asin"), "rating", "ts").distinct()
    pair = ["reviewer_id", "asin"]
    moments = (given.groupBy(*pair, "ts").agg(F.count("*").alias("n"), F.max("rating").alias("rating"))
               .join(reviews.select(*pair).distinct(), pair, "left_semi").withColumn("given", F.struct("ts", "rating")))
    events = reviews.withColumnRenamed("unix_review_time", "at").unionByName(
        moments.select(*pair, F.col("ts").alias("at"), "n", "given"), allowMissingColumns=True)
    together, is_review = Window.partitionBy(*pair), F.col("given").isNull()
    last = lambda order: F.last("given", ignorenulls=True).over(together.orderBy(order, is_review).rowsBetween(Window.unboundedPreceding, 0))
    # The smallest distance first, then the earlier time.
    near = lambda name: F.when(F.col(name).isNotNull(), F.struct(F.abs(F.col(f"{name}.ts") - F.col("at")).alias("away"), f"{name}.ts", f"{name}.rating"))
    found = (events.select("*", F.coalesce(F.sum("n").over(together), F.lit(0)).alias("n_ratings"), last(F.asc("at")).alias("before"), last(F.desc("at")).alias("after"))
             .where(is_review).withColumn("near", F.least(near("before"), near("after"))))
    rating = F.col("near.rating")
    status = F.when(F.col("n_ratings") == 0, "missing").when(rating == F.col("overall"), "same").otherwise("different")
    return found.select("review_id", "reviewer_id", "asin", "overall", "n_ratings", rating.alias("rating"), F.col("near.ts").alias("ts"), status.alias("status"))


REVIEWS_AGAINST_RATINGS_SQL = """
WITH own AS (SELECT DISTINCT review_id, reviewer_id, asin, overall, unix_review_time FROM reviews WHERE overall IS NOT NULL),
given AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE ts IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT review_id, reviewer_id, asin, overall, count(ts) OVER (PARTITION BY review_id) AS n_ratings, rating, ts,
       CASE WHEN ts IS NULL THEN 'missing' WHEN rating = overall THEN 'same' ELSE 'different' END AS status
FROM own LEFT JOIN given ON user_id = reviewer_id AND item_id = asin
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY abs(ts - unix_review_time), ts, rating DESC) = 1
"""

CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, last_value(rating) OVER pair AS rating, last_value(ts) OVER pair AS ts, first_value(ts) OVER pair AS first_ts
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, item_id ORDER BY ts, rating ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, rating) = 1
"""
