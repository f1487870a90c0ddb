"""Ratings-preparation jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)`` plus optional output folders and
parameters, reads the tables it needs with declared schemas, and returns a
DataFrame.  Jobs that produce files write them under ``out_dir`` (by default a
fresh folder under the session's shared work root) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import ratings as R
from folio.operators.history_store import CatalogStore, HistoryStore
from folio.operators.sampling import chunk_rows
from folio.operators.sampling import chunk_users as assign_user_chunks
from folio.session import materialise, new_work_dir, written
from folio.sources import layouts
from folio.sources.history_lines import flatten_records, histories_from_lines, parse_lines
from folio.sources.tables import load_ratings as _load_ratings
from folio.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


# ------------------------------------------------------------------ reading


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rating rows (rating in 1..5, timestamp present), all columns, repeats kept."""
    return _load_ratings(spark, data_dir).usable


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows set aside by :func:`load_ratings`, with the reason."""
    return _load_ratings(spark, data_dir).quarantined


def parse_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history export decoded into one history per user (text ratings, sorted)."""
    return histories_from_lines(parse_lines(read_table(spark, data_dir, "history_lines")).records)


def history_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the stored export that are not history records, with their line numbers."""
    return parse_lines(read_table(spark, data_dir, "history_lines")).rejected


def flatten_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored export as flat ``line_no, user_id, item_id, rating`` rows (ratings as numbers)."""
    return flatten_records(parse_lines(read_table(spark, data_dir, "history_lines")).records)


# ------------------------------------------------------------------ simple operators


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated row keyed by user with its (item_id, rating) pair; timestamp and batch dropped."""
    return R.rating_pairs(_ratings(spark, data_dir))


def lookup_user(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Ratings of one user; by default the user with the most rows (the hardest case)."""
    ratings = _ratings(spark, data_dir)
    if user_id is None:
        top = ratings.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(1).collect()
        user_id = top[0]["user_id"] if top else ""
    return R.lookup_user(ratings, user_id)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has each user rated: ``user_id, n_ratings, history`` with pairs sorted by item then rating."""
    return R.user_histories(_ratings(spark, data_dir))


def user_histories_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The histories of :func:`user_histories`, returned and written in ascending user order."""
    root = _out(spark, out_dir, "sorted-histories")
    hist = materialise(R.user_histories_sorted(_ratings(spark, data_dir)))
    hist.write.mode("overwrite").parquet(f"{root}/histories")
    return hist


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id that occurs in the ratings, whatever the rating."""
    return R.distinct_users(_ratings(spark, data_dir))


def count_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct items over rated rows (the matrix width) and over all rows."""
    return R.count_items(_ratings(spark, data_dir))


def item_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item dictionary, saved as a Parquet table and returned from it."""
    path = _out(spark, out_dir, "item-index")
    R.item_index(_ratings(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row with the dictionary number of its item."""
    ratings = _ratings(spark, data_dir)
    return R.encode_items(ratings, written(R.item_index(ratings), "items"))


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form user x item matrix: one cell per (user, item), the truncated highest rating."""
    ratings = _ratings(spark, data_dir)
    return R.user_item_cells(ratings, written(R.item_index(ratings), "items"))


def sort_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows in ascending (user, item, rating) order, null ratings first."""
    return R.sort_by_user(_ratings(spark, data_dir))


def first_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the smallest user id that has a rating."""
    return R.first_history(_ratings(spark, data_dir))


def chunk_users(spark: SparkSession, data_dir: str, n_chunks: int = 100, seed: int = 0) -> DataFrame:
    """Every user with its chunk (a hash of seed and user id) and its row count."""
    return assign_user_chunks(_ratings(spark, data_dir), n_chunks, seed)


def histories_for_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                        seed: int = 0) -> DataFrame:
    """Histories of a user set; by default the users of chunk 0 of :func:`chunk_users`."""
    ratings = _ratings(spark, data_dir)
    if users is None:
        users = assign_user_chunks(ratings, 100, seed).filter(F.col("chunk") == 0).select("user_id")
    return R.histories_for_users(ratings, users)


def approx_distinct_items(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items (relative standard deviation ``rsd``)."""
    return _ratings(spark, data_dir).agg(
        F.approx_count_distinct("item_id", rsd).cast("long").alias("n_items_approx"))


def approx_raters_per_batch(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per delivery batch: HyperLogLog++ distinct users and the exact row count."""
    return _ratings(spark, data_dir).groupBy("batch").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_approx"),
        F.count(F.lit(1)).alias("n_rows"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rated rows, distinct items, mean / lowest / highest rating and the rating time span.

    One grouped aggregate with map-side partial aggregation; the distinct-item
    count is planned as a (user, item) pre-aggregation, so a heavy user is spread
    over many tasks before its single result row is formed.
    """
    return R.rated(_ratings(spark, data_dir)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated item: rated rows, distinct raters and mean rating, with the catalogue's title
    and shelf and whether the catalogue holds the item.

    Ratings are aggregated before the catalogue join, so the join sees one row
    per item however popular the item is.
    """
    stats = R.rated(_ratings(spark, data_dir)).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )
    catalog = read_table(spark, data_dir, "item_catalog").select(
        "item_id", "title", "category", F.lit(True).alias("in_catalog"))
    return stats.join(catalog, "item_id", "left").select(
        "item_id", "n_ratings", "n_users", "mean_rating", "title", "category",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows, distinct items and mean rating per catalogue shelf; items without a shelf
    (missing from the catalogue or with no category) are reported under a null shelf."""
    items = item_popularity(spark, data_dir)
    return items.groupBy("category").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_items"),
        (F.sum(F.col("mean_rating") * F.col("n_ratings")) / F.sum("n_ratings")).alias("mean_rating"),
    )


# ------------------------------------------------------------------ end-to-end jobs


def ratings_to_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings -> item dictionary (saved) -> one sparse rating vector per user (saved)."""
    root = _out(spark, out_dir, "ratings-matrix")
    ratings = _ratings(spark, data_dir)
    R.item_index(ratings).write.mode("overwrite").parquet(f"{root}/item_index")
    index = spark.read.parquet(f"{root}/item_index")
    width = index.count()
    R.sparse_rows(R.user_item_cells(ratings, index), width).write.mode("overwrite").parquet(f"{root}/matrix")
    return spark.read.parquet(f"{root}/matrix")


def ratings_to_histories_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histories written as positional JSON lines, one per user; returns what was written."""
    path = _out(spark, out_dir, "histories-positional")
    hist = R.user_histories(_ratings(spark, data_dir))
    text = hist.select("user_id", F.col("n_ratings").alias("n_pairs"),
                       layouts.text_history(F.col("history")).alias("history"))
    layouts.write_history_layout(text, path, "positional")
    return layouts.read_history_layout(spark, path, "positional")


def sorted_ratings_and_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 single_file: bool = True) -> DataFrame:
    """Ratings sorted by user as JSON lines (one file on request), and histories in user order.

    The rows are sorted in parallel, by ranges of users; with ``single_file`` one
    task then only copies the sorted ranges, one after another, into one file.
    """
    root = _out(spark, out_dir, "sorted-ratings")
    ratings = R.rated(_ratings(spark, data_dir))
    lines = R.sort_by_user(ratings).select(
        F.col("user_id").alias("user"),
        F.array("item_id", layouts.rating_text(F.col("rating"))).alias("pair"))
    # Saved partitions are joined in their order, which those of a shuffle need not be.
    (materialise(lines).coalesce(1) if single_file else lines).write.mode("overwrite").json(f"{root}/sorted_ratings")
    hist = materialise(R.user_histories_sorted(ratings))
    hist.select(F.col("user_id").alias("user"),
                F.transform("history", lambda p: F.array(p["item_id"], layouts.rating_text(p["rating"]))).alias("pair")
                ).write.mode("overwrite").json(f"{root}/histories")
    return hist.select("user_id", F.col("n_ratings").alias("n_pairs"), "history")


def chunked_user_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           n_chunks: int = 100, seed: int = 0) -> DataFrame:
    """Users split into chunks; each chunk's histories written as its own {user, pair} folder."""
    root = _out(spark, out_dir, "chunked-histories")
    ratings = _ratings(spark, data_dir)
    hist = chunk_rows(R.user_histories(ratings), n_chunks, seed, id_col="user_id")
    out = materialise(hist.select("user_id", "chunk", F.col("n_ratings").alias("n_pairs"), "history"))
    out.select(F.col("user_id").alias("user"), "chunk",
               F.transform("history", lambda p: F.array(p["item_id"], layouts.rating_text(p["rating"]))).alias("pair")
               ).write.mode("overwrite").partitionBy("chunk").json(root)
    return out


def write_history_layouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write histories in the three layouts and read each folder back."""
    root = _out(spark, out_dir, "history-layouts")
    hist = R.user_histories(_ratings(spark, data_dir))
    text = materialise(hist.select("user_id", layouts.text_history(F.col("history")).alias("history")))
    result = None
    for layout in layouts.LAYOUTS:
        layouts.write_history_layout(text, f"{root}/{layout}", layout)
        back = layouts.read_history_layout(spark, f"{root}/{layout}", layout).select(
            F.lit(layout).alias("layout"), "user_id", "n_pairs", "history")
        result = back if result is None else result.unionByName(back)
    return result


def _next_version(spark: SparkSession, root: str) -> int:
    """One more than the highest ``version=N`` folder below ``root``; 1 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return 1 + max([0, *(int(x.getPath().getName().partition("=")[2]) for x in found or ())])


def merge_item_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue plus newly rated items, written as a new catalogue version."""
    root = _out(spark, out_dir, "item-catalog")
    merged = R.merge_item_catalog(read_table(spark, data_dir, "item_catalog"), _ratings(spark, data_dir))
    path = f"{root}/version={_next_version(spark, root)}"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def _stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_records(parse_lines(read_table(spark, data_dir, "history_lines")).records)


def _delivered(ratings: DataFrame) -> list[int]:
    """The numbers of all delivery files, a handful of values."""
    return [r[0] for r in ratings.where("batch IS NOT NULL").select("batch").distinct().orderBy("batch").collect()]


def merge_user_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batches: list[int] | None = None) -> DataFrame:
    """Stored histories upserted with the given rating batches (default all), applied together,
    and written as a new version of the histories."""
    store = HistoryStore(spark, _out(spark, out_dir, "history-store"))
    store.initialise(_stored_pairs(spark, data_dir))
    ratings = _ratings(spark, data_dir)
    store.apply(ratings, _delivered(ratings) if batches is None else batches)
    return store.write_version()


def ratings_store_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         batches: list[int] | None = None) -> DataFrame:
    """Apply rating batches to the history store and the item catalogue, then export.

    All batches not yet recorded are applied in one partitioned write per table
    (each batch is its own partition, so the result is the same as applying them
    one by one).  Re-running resumes after the recorded batches; replaying a batch
    changes nothing.  The export is one ``{user, itemrating}`` JSON line per user.
    """
    root = _out(spark, out_dir, "ratings-store")
    ratings = _ratings(spark, data_dir)
    store = HistoryStore(spark, f"{root}/histories")
    store.initialise(_stored_pairs(spark, data_dir))
    catalog = CatalogStore(spark, f"{root}/catalog", read_table(spark, data_dir, "item_catalog"))
    parse_lines(read_table(spark, data_dir, "history_lines")).rejected \
        .write.mode("overwrite").parquet(f"{root}/rejected_lines")
    wanted = _delivered(ratings) if batches is None else batches
    pending = sorted(set(wanted) - store.applied_batches())
    catalog.add_batches(ratings, pending)
    store.apply(ratings, pending)
    hist = store.histories()
    layouts.write_history_layout(
        hist.select("user_id", layouts.text_history(F.col("history")).alias("history")),
        f"{root}/export", "itemrating")
    return hist


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the input tables (registered as views under their own
# names) that state what the queries above return.  Tests compare each query
# with its statement.

USABLE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts, batch FROM ratings
WHERE rating BETWEEN 1.0 AND 5.0 AND ts IS NOT NULL
"""

RATING_PAIRS_SQL = """
SELECT user_id, {'item_id': item_id, 'rating': rating} AS pair FROM ratings WHERE rating IS NOT NULL
"""

HEAVIEST_USER_RATINGS_SQL = """
WITH top AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT item_id, rating FROM ratings WHERE user_id = (SELECT user_id FROM top) AND rating IS NOT NULL
"""

USER_HISTORIES_SQL = """
SELECT user_id, count(*) AS n_ratings,
       list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating) AS history
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM ratings"

ITEM_COUNTS_SQL = """
SELECT count(DISTINCT item_id) FILTER (WHERE rating IS NOT NULL) AS n_items,
       count(DISTINCT item_id) AS n_items_all
FROM ratings
"""

ITEM_INDEX_SQL = """
SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx
FROM (SELECT DISTINCT item_id FROM ratings WHERE rating IS NOT NULL)
"""

ENCODED_RATINGS_SQL = f"""
WITH idx AS ({ITEM_INDEX_SQL})
SELECT r.user_id, r.item_id, idx.item_idx, r.rating
FROM ratings r JOIN idx ON r.item_id = idx.item_id WHERE r.rating IS NOT NULL
"""

MATRIX_CELLS_SQL = f"""
WITH idx AS ({ITEM_INDEX_SQL}),
cells AS (SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id)
SELECT c.user_id, c.item_id, idx.item_idx, CAST(trunc(c.rating) AS DOUBLE) AS rating
FROM cells c JOIN idx ON c.item_id = idx.item_id
"""

SPARSE_MATRIX_SQL = f"""
WITH cells AS ({MATRIX_CELLS_SQL}),
width AS (SELECT count(DISTINCT item_id) AS n FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, CAST((SELECT n FROM width) AS INTEGER) AS size,
       list(item_idx ORDER BY item_idx) AS indices, list(rating ORDER BY item_idx) AS "values"
FROM cells GROUP BY user_id
"""

SORTED_RATINGS_SQL = "SELECT * FROM ratings ORDER BY user_id, item_id, rating NULLS FIRST"

FIRST_HISTORY_SQL = f"SELECT * FROM ({USER_HISTORIES_SQL}) ORDER BY user_id LIMIT 1"

TEXT_HISTORIES_SQL = """
SELECT user_id, count(*) AS n_pairs,
       list({'item_id': item_id, 'rating': printf('%.1f', rating)} ORDER BY item_id, rating) AS history
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

HISTORIES_IN_USER_ORDER_SQL = """
SELECT user_id, count(*) AS n_pairs,
       list({'item_id': item_id, 'rating': rating} ORDER BY item_id, rating) AS history
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id ORDER BY user_id
"""

HISTORY_LAYOUTS_SQL = f"""
SELECT l.layout, h.user_id, h.n_pairs, h.history
FROM (VALUES ('positional'), ('pair'), ('itemrating')) AS l(layout), ({TEXT_HISTORIES_SQL}) AS h
"""

MERGED_CATALOG_SQL = """
SELECT DISTINCT item_id, false AS is_new FROM item_catalog
UNION ALL
SELECT DISTINCT item_id, true AS is_new FROM ratings WHERE item_id NOT IN (SELECT item_id FROM item_catalog)
"""

CATALOG_FIRST_BATCH_SQL = """
SELECT DISTINCT item_id, CAST(NULL AS INTEGER) AS added_batch FROM item_catalog
UNION ALL
SELECT item_id, min(batch) AS added_batch FROM ratings
WHERE item_id NOT IN (SELECT item_id FROM item_catalog) GROUP BY item_id
"""

# Valid record lines of the stored export: ``line_no, user_id, pairs`` (pairs of text).
HISTORY_RECORDS_SQL = """
SELECT line_no, json_extract_string(value, '$[0]') AS user_id,
       TRY_CAST(json_extract(value, '$[1]') AS VARCHAR[][]) AS pairs
FROM history_lines
WHERE NOT regexp_full_match(value, '\\s*') AND json_valid(value)
  AND json_type(value) = 'ARRAY' AND json_array_length(value) = 2
  AND json_extract_string(value, '$[0]') IS NOT NULL
  AND json_type(value, '$[0]') = 'VARCHAR'
  AND TRY_CAST(json_extract(value, '$[1]') AS VARCHAR[][]) IS NOT NULL
  AND list_bool_and(list_transform(TRY_CAST(json_extract(value, '$[1]') AS VARCHAR[][]),
        lambda p: len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL)) IS NOT false
"""

PARSED_HISTORIES_SQL = f"""
SELECT user_id, len(h) AS n_pairs, h AS history FROM (
  SELECT user_id, list_sort(list_transform(flatten(list(pairs)),
         lambda p: {{'item_id': p[1], 'rating': p[2]}})) AS h
  FROM ({HISTORY_RECORDS_SQL}) GROUP BY user_id)
"""

FLAT_HISTORY_PAIRS_SQL = f"""
SELECT line_no, user_id, p[1] AS item_id, TRY_CAST(p[2] AS DOUBLE) AS rating
FROM (SELECT line_no, user_id, unnest(pairs) AS p FROM ({HISTORY_RECORDS_SQL}))
"""

UPSERTED_HISTORIES_SQL = f"""
WITH all_pairs AS (
  SELECT user_id, item_id, rating FROM ({FLAT_HISTORY_PAIRS_SQL})
  UNION ALL
  SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL
)
SELECT user_id, count(*) AS n_pairs,
       list({{'item_id': item_id, 'rating': rating}} ORDER BY item_id, rating NULLS FIRST) AS history
FROM all_pairs GROUP BY user_id
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

ITEM_POPULARITY_SQL = """
WITH s AS (SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY item_id)
SELECT s.item_id, s.n_ratings, s.n_users, s.mean_rating, c.title, c.category, c.item_id IS NOT NULL AS in_catalog
FROM s LEFT JOIN item_catalog c ON s.item_id = c.item_id
"""

CATEGORY_RATINGS_SQL = """
SELECT c.category, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_items, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN item_catalog c ON r.item_id = c.item_id
WHERE r.rating IS NOT NULL GROUP BY c.category
"""
