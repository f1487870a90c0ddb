"""Readers for the text exports: line files, headerless rating CSV and JSON-lines exports.

The ``read_*`` functions pass a declared schema and parse in ``FAILFAST`` mode, so a
malformed line stops the job with the offending record instead of turning into
nulls.  Required fields are then checked explicitly, because a JSON line that
simply lacks a key reads as null.  The ``split_*`` functions instead go on and set
unusable lines aside, each with its text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.sources import schemas
from folio.sources.tables import Loaded

RATINGS_CSV = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

RAW_REVIEW = T.StructType([
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
])

VECTOR_LINE = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
LABELED_VECTOR_LINE = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


class MissingFieldError(ValueError):
    """A required field is absent or null in some input line."""


def require(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail when any row lacks one of ``columns``; otherwise return ``df`` unchanged."""
    missing = df.filter(F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1
                        else F.col(columns[0]).isNull()).limit(1).collect()
    if missing:
        raise MissingFieldError(f"a line lacks one of {columns}: {missing[0]}")
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob: ``value``."""
    return spark.read.text(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user,item,rating,timestamp`` lines; commas only, no quoting."""
    df = (spark.read.schema(RATINGS_CSV).option("header", "false").option("quote", "")
          .option("mode", "FAILFAST").csv(path))
    return require(df, ["user_id", "item_id"])


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Review export lines keeping only ``reviewText`` and ``overall``, numbered by position."""
    df = spark.read.schema(RAW_REVIEW).option("mode", "FAILFAST").json(path)
    return require(df, ["reviewText", "overall"]).withColumn("review_id", F.monotonically_increasing_id())


def read_tokenized_reviews(spark: SparkSession, path: str) -> DataFrame:
    """A prepared corpus folder (``part-*`` JSON lines of tokens, rating and label)."""
    df = spark.read.schema(schemas.TOKENIZED_REVIEW).option("mode", "FAILFAST").json(path)
    return require(df, ["reviewText", "classLabel"])


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``{"features": [...]}`` lines."""
    return require(spark.read.schema(VECTOR_LINE).option("mode", "FAILFAST").json(path), ["features"])


def read_labeled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``{"label": n, "features": [...]}`` lines."""
    df = spark.read.schema(LABELED_VECTOR_LINE).option("mode", "FAILFAST").json(path)
    return require(df, ["label", "features"])


def _split_lines(lines: DataFrame, reason: Column, *columns: str) -> Loaded:
    marked = lines.withColumn("reason", reason)
    return Loaded(marked.where("reason IS NULL").select(*columns), marked.where("reason IS NOT NULL").select("value", "reason"))


def split_rating_lines(spark: SparkSession, path: str) -> Loaded:
    """``user_id, item_id, rating, ts`` of ``user,item,rating,timestamp`` lines, and the lines that aren't usable.

    Commas only, no quoting, ids exactly as written.  A usable line has four fields and a number as
    rating; its timestamp may be missing.
    """
    fields = F.col("fields")
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("fields", F.split("value", ",", -1))
    lines = lines.select("value", "fields", F.get(fields, 0).alias("user_id"), F.get(fields, 1).alias("item_id"),
                         F.get(fields, 2).try_cast("double").alias("rating"), F.get(fields, 3).try_cast("long").alias("ts"))
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    reason = F.when(F.size("fields") != 4, "not_four_fields").when(~F.get(fields, 2).rlike(number), "rating_not_a_number")
    return _split_lines(lines, reason, "user_id", "item_id", "rating", "ts")


def split_review_lines(spark: SparkSession, path: str) -> Loaded:
    """``review_id, review_text, overall`` of JSON lines, and the lines that aren't usable.

    A usable line is a JSON object with review_id, reviewText and overall; other fields are ignored.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # A line of another form, an array for one, would be read as an object without fields.
    review = F.from_json("value", "review_id LONG, reviewText STRING, overall DOUBLE, _broken STRING", {"columnNameOfCorruptRecord": "_broken"})
    lines = lines.withColumn("review", review).select("value", "review._broken", "review.review_id", F.col("review.reviewText").alias("review_text"), "review.overall")
    is_object = F.col("value").rlike(r"^\s*\{") & F.try_parse_json("value").isNotNull()
    reason = F.when(~is_object, "not_an_object")
    for column in ("review_id", "review_text", "overall"):
        reason = reason.when(F.col(column).isNull(), f"no_{column}")
    return _split_lines(lines, reason, "review_id", "review_text", "overall")
