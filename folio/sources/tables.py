"""Typed readers for the input tables, each separating usable rows from quarantined ones.

Every reader passes a declared schema, so a file whose columns do not have the
declared types fails at read time instead of being silently coerced.  Row-level
problems (nulls, wrong vector widths, non-finite values) are not errors: such rows
are returned separately with a ``reason`` column so a job can keep or report them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import table_path
from folio.sources import schemas


@dataclass
class Loaded:
    """Usable rows and quarantined rows (the input columns plus ``reason``)."""

    usable: DataFrame
    quarantined: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known Parquet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def _split(df: DataFrame, reason: Column) -> Loaded:
    """Split rows on a reason expression that is null for usable rows."""
    tagged = df.withColumn("reason", reason)
    usable = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return Loaded(usable, quarantined)


def all_finite(arr: Column) -> Column:
    """True when every element of a double array is present and finite."""
    return F.forall(arr, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))


def vector_reason(features: Column, dim: int) -> Column:
    """Why a coordinate list is unusable, or null when it is fine."""
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != dim, F.lit("wrong_dimension"))
        .when(~all_finite(features), F.lit("non_finite"))
    )


def clean_ratings(ratings: DataFrame) -> Loaded:
    """Usable ratings: rating present and within 1..5, timestamp present.  Repeats stay."""
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when((F.col("rating") < 1.0) | (F.col("rating") > 5.0), F.lit("rating_out_of_range"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
    )
    return _split(ratings, reason)


def load_ratings(spark: SparkSession, data_dir: str) -> Loaded:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def clean_reviews(reviews: DataFrame) -> Loaded:
    """One row per usable review_id with the fields the learners use.

    Rows sharing a review_id are copies of one review, so duplicates are removed
    with ``distinct`` on the projected columns: a hash aggregate with map-side
    partial aggregation, which never sorts the review text.
    """
    reason = (
        F.when(F.col("review_text").isNull(), F.lit("null_review_text"))
        .when(F.col("overall").isNull(), F.lit("null_overall"))
    )
    split = _split(reviews, reason)
    usable = (
        split.usable.select("review_id", "review_text", "overall").distinct()
    )
    return Loaded(usable, split.quarantined)


def load_reviews(spark: SparkSession, data_dir: str) -> Loaded:
    return clean_reviews(read_table(spark, data_dir, "reviews"))


def clean_points(points: DataFrame, dim: int = 8) -> Loaded:
    """One row per point_id whose features hold exactly ``dim`` finite values.

    Rows sharing a point_id are copies, so ``distinct`` removes the repeats.
    """
    split = _split(points, vector_reason(F.col("features"), dim))
    return Loaded(split.usable.distinct(), split.quarantined)


def load_points(spark: SparkSession, data_dir: str, dim: int = 8) -> Loaded:
    return clean_points(read_table(spark, data_dir, "points"), dim)


def clean_labeled_points(points: DataFrame, dim: int = 50) -> Loaded:
    """One row per labelled point_id with exactly ``dim`` finite values.

    Unlabelled rows are quarantined with their own reason, apart from malformed ones.
    """
    reason = F.when(F.col("label").isNull(), F.lit("unlabelled")).otherwise(
        vector_reason(F.col("features"), dim))
    split = _split(points, reason)
    return Loaded(split.usable.distinct(), split.quarantined)


def load_labeled_points(spark: SparkSession, data_dir: str, dim: int = 50) -> Loaded:
    return clean_labeled_points(read_table(spark, data_dir, "labeled_points"), dim)


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list.  It is a fixed, small lookup table (tens of words),
    so it travels to the executors as a literal array."""
    rows = read_table(spark, data_dir, "stop_words").select("word").distinct().collect()
    words = sorted(r.word for r in rows if r.word is not None)
    return words
