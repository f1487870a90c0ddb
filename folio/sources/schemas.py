"""Declared schemas of the input tables and interchange formats."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("batch", T.IntegerType()),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("review_text", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unix_review_time", T.LongType()),
    T.StructField("review_time", T.StringType()),
])

HISTORY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

LABELED_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

DELIVERIES = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("delivered_at", T.LongType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

# A rating pair with a numeric rating, and one with the rating kept as text.
PAIR = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])
TEXT_PAIR = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.StringType()),
])

# The prepared review corpus as written to JSON lines.
TOKENIZED_REVIEW = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewText", T.ArrayType(T.StringType())),
    T.StructField("rating", T.IntegerType()),
    T.StructField("classLabel", T.IntegerType()),
])

STEMMED_REVIEW = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("stems", T.ArrayType(T.StringType())),
    T.StructField("class_label", T.IntegerType()),
])

TABLES = {
    "ratings": RATINGS,
    "item_catalog": ITEM_CATALOG,
    "reviews": REVIEWS,
    "history_lines": HISTORY_LINES,
    "points": POINTS,
    "labeled_points": LABELED_POINTS,
    "stop_words": STOP_WORDS,
    "deliveries": DELIVERIES,
}
