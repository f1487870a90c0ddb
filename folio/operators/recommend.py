"""Ratings predicted from learned factors, and the best unread items of every user.

Cells are ``user_id, item_id, rating``, one per pair.  A model is two tables, ``user_id, factors`` and
``item_id, item_idx, factors``, and the mean rating; it estimates a cell as the mean plus the inner
product of the two factor lists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.ranking import dense_index
from folio.session import written

#: Users and items of one group of work, the items that every user meets, and the users whose scores are held at once.
USER_BLOCK, ITEM_BLOCK, FIRST_ITEMS, SLICE = 65_536, 131_072, 8_192, 64


@dataclass
class RatingModel:
    users: DataFrame
    items: DataFrame
    mean: float


def learn_factors(cells: DataFrame, rank: int = 10, rounds: int = 10, penalty: float = 0.1, seed: int = 0) -> RatingModel:
    """Factorise the cells by alternating least squares.

    The factors describe how a rating differs from the mean, so a user or item with few ratings stays near it.
    """
    mean = cells.agg(F.avg("rating")).first()[0] or 0.0
    users = written(dense_index(cells.select("user_id").distinct(), ["user_id"], "user_idx"), "users")
    items = written(dense_index(cells.select("item_id").distinct(), ["item_id"], "item_idx"), "items")
    numbered = cells.join(users, "user_id").join(items, "item_id").select("user_idx", "item_idx", (F.col("rating") - mean).cast("float").alias("difference"))
    numbered = written(numbered, "cells")
    if numbered.isEmpty():
        return RatingModel(users.withColumn("factors", F.array(F.lit(0.0))), items.withColumn("factors", F.array(F.lit(0.0))), mean)
    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=seed, userCol="user_idx", itemCol="item_idx", ratingCol="difference").fit(numbered)
    factors = lambda found, name: found.select(F.col("id").alias(name), F.col("features").cast("array<double>").alias("factors"))
    return RatingModel(written(users.join(factors(model.userFactors, "user_idx"), "user_idx"), "user-factors"),
                       written(items.join(factors(model.itemFactors, "item_idx"), "item_idx"), "item-factors"), mean)


def estimate(model: RatingModel, cells: DataFrame) -> DataFrame:
    """The cells with the model's ``estimate``; the mean for users or items it doesn't know."""
    users = model.users.select("user_id", F.col("factors").alias("_u"))
    items = model.items.select("item_id", F.col("factors").alias("_i"))
    product = F.aggregate(F.zip_with("_u", "_i", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return (cells.join(users, "user_id", "left").join(items, "item_id", "left")
            .withColumn("estimate", F.lit(model.mean) + F.coalesce(product, F.lit(0.0))).drop("_u", "_i"))


def _best_of_block(model_mean: float, n: int):
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"user_idx": [], "item_idx": [], "score": []})]
        items = items.sort_values("item_idx")
        numbers = items["item_idx"].to_numpy()
        if len(items) and len(users):
            known = np.stack(items["factors"]).astype(float)
            lengths = np.sqrt((known ** 2).sum(1))
            longest = np.argsort(-lengths, kind="stable")
            column_of = np.argsort(longest)
            known, lengths = known[longest].T, lengths[longest]
            # How long an item must be to matter to a user; users with like needs are scored together.
            own = np.sqrt((np.stack(users["factors"]).astype(float) ** 2).sum(1))
            needs = np.divide(users["least"].to_numpy(float) - model_mean - 1e-9, own * (1 + 1e-9), out=np.full(len(users), -np.inf), where=own > 0)
            by_need = np.argsort(needs, kind="stable")
            users, needs = users.iloc[by_need], needs[by_need]
        for start in range(0, len(users) if len(items) else 0, SLICE):
            part = users.iloc[start:start + SLICE]
            width = np.searchsorted(-lengths, -needs[start], side="right")
            scores = np.stack(part["factors"]).astype(float) @ known[:, :width] + model_mean
            for row, read in zip(scores, part["read"]):
                if read is not None:
                    column = column_of[np.searchsorted(numbers, read)]
                    row[column[column < width]] = -np.inf
            least = part["least"].to_numpy(float, copy=True)
            many = np.flatnonzero((scores >= least[:, None]).sum(1) > n)
            if len(many):
                least[many] = np.partition(scores[many], -n, axis=1)[:, -n]
            row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort([longest[column], -scores[row, column], row])  # by user, then falling score, then item
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < n], column[place < n]
            found.append(pd.DataFrame({"user_idx": part["user_idx"].to_numpy()[row], "item_idx": numbers[longest[column]], "score": scores[row, column]}))
        return pd.concat(found, ignore_index=True).astype({"user_idx": "int32", "item_idx": "int32", "score": "float64"})
    return best


def further_blocks(users: DataFrame, found: DataFrame, reach: list[float], mean: float, n: int) -> DataFrame:
    """Users with every ``item_block`` after the first that can hold an item as good as the ``n`` found, and the ``least`` score of those.

    ``reach`` has the longest item of each block.
    """
    least = found.groupBy("user_idx").agg(F.when(F.count("*") >= n, F.min("score")).alias("least"))
    later = F.array(*[F.struct(F.lit(j).alias("item_block"), F.lit(x).alias("longest")) for j, x in enumerate(reach) if j])
    # A little more than the bound, as sums of floating point numbers depend on their order.
    within = F.filter(later, lambda b: F.col("length") * b["longest"] * (1 + 1e-9) + 1e-9 + mean >= F.col("least"))
    return (users.join(least, "user_idx", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
            .withColumn("item_block", F.explode(F.transform(within, lambda b: b["item_block"]))))


def best_unread(model: RatingModel, cells: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest estimates that each user has no cell for: ``user_id, rank, item_id, score``.

    Equal estimates go to the smaller item_id.  An inner product is at most the product of both lengths, so
    items are put into blocks by falling length.  All users meet the first block; the ``n`` they find there
    tell which further blocks can hold anything better, and only those are met.  Of each meeting at most
    ``n`` items a user leave their task.  A busy user's read items are spread over the item blocks.
    """
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    # Factors are learned as floats, so nothing is lost by moving them as such.
    short = F.col("factors").cast("array<float>").alias("factors")
    placed = dense_index(model.items.select("item_idx", "item_id", short, length.alias("length")), [F.desc("length"), "item_idx"], "place")
    block = F.when(F.col("place") < FIRST_ITEMS, 0).otherwise(1 + F.floor((F.col("place") - FIRST_ITEMS) / ITEM_BLOCK)).cast("int")
    items = written(placed.withColumn("item_block", block).drop("place"), "item-blocks")
    reach = [r.longest for r in items.groupBy("item_block").agg(F.max("length").alias("longest")).orderBy("item_block").collect()]
    read = written(cells.select("user_id", "item_id").join(items.select("item_id", "item_idx", "item_block"), "item_id")
                   .join(model.users.select("user_id", "user_idx"), "user_id")
                   .groupBy("user_idx", "item_block").agg(F.collect_list("item_idx").alias("read")), "read-items")
    users = model.users.select("user_idx", short, length.alias("length"), F.floor(F.col("user_idx") / USER_BLOCK).cast("int").alias("user_block"))

    def meet(askers: DataFrame, name: str) -> DataFrame:
        asked = askers.join(read, ["user_idx", "item_block"], "left").select("user_idx", "factors", "least", "read", "user_block", "item_block")
        offered = items.select("item_idx", "factors", "item_block").join(written(askers.select("user_block", "item_block").distinct(), "meetings"), "item_block")
        return written(asked.groupBy("user_block", "item_block").cogroup(offered.groupBy("user_block", "item_block"))
                       .applyInPandas(_best_of_block(model.mean, n), "user_idx int, item_idx int, score double"), name)

    found = meet(users.withColumn("least", F.lit(float("-inf"))).withColumn("item_block", F.lit(0)), "first-best")
    if len(reach) > 1:
        found = found.union(meet(further_blocks(users, found, reach, model.mean, n), "further-best"))
    rank = F.row_number().over(Window.partitionBy("user_idx").orderBy(F.desc("score"), "item_idx"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= n).join(model.items.select("item_idx", "item_id"), "item_idx")
            .join(model.users.select("user_idx", "user_id"), "user_idx").select("user_id", "rank", "item_id", "score"))
