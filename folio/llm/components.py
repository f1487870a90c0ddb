"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.stored import stored


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger id ``a`` hangs on one smaller id ``b`` that hangs on no other."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("id"), F.lit(0).alias("hangs")))).alias("end"))
    roles = ends.select("end.*").groupBy("id").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("least"))
    return roles.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id and component, for links (a, b) of longs.

    Alternates two steps that hang the neighbours of an id on the smallest of them, first the larger
    neighbours and then the smaller ones, until every id hangs on the smallest id of its component.
    Each step is an aggregation and a join, and the number of links never grows.  Links of an id to
    itself are ignored, so ids without other links are absent.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
