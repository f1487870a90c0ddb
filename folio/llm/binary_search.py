"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments.  If all rows whose segments differ from the query's by at most r bits
in one segment have been seen, then every row not seen differs by more than r bits in each, so by
at least ``segments * (r + 1)`` bits in all.  The radius grows from 0 until that bound passes the
distance of the k-th row found, query by query.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.stored import stored

#: Bits of a word.
BITS = 64
#: This many codes give each query a first upper bound for the distance of its k-th neighbour.
FIRST_CODES = 1024


def sign_code(vector: Column, means: list[float]) -> Column:
    """A code of as many 64-bit words as ``means`` needs: bit i is set where the i-th number is over the i-th mean.

    Missing numbers, NaN included, count as not over; a null vector has a null code.
    """
    def bit(i: int, mean: float) -> Column:
        # The highest bit of a word is the sign, so its value is the negative one.
        weight = -(1 << 63) if i % BITS == BITS - 1 else 1 << i % BITS
        number = F.get(vector, F.lit(i)).cast("double")
        return F.when((number > mean) & ~F.isnan(number), F.lit(weight).cast("long")).otherwise(F.lit(0).cast("long"))

    bits = [bit(i, mean) for i, mean in enumerate(means)] or [F.lit(0).cast("long")]
    return F.when(vector.isNotNull(), F.array(*[reduce(Column.bitwiseOR, bits[i:i + BITS]) for i in range(0, len(bits), BITS)]))


def dimension_means(vectors: DataFrame, column: str = "embedding") -> list[float]:
    """The mean of each dimension of the widest vector over all rows that have it; 0 where none has a finite number."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    number = lambda i: F.get(F.col(column), F.lit(i)).cast("double")
    if width <= 0:
        return []
    row = vectors.agg(*[F.avg(F.when(~F.isnan(number(i)) & (F.abs(number(i)) < 1e30), number(i))) for i in range(width)]).first()
    return [x or 0.0 for x in row]


def _words(code: Column, words: int) -> list[Column]:
    return [F.get(code, F.lit(i)) for i in range(words)]


def _differences(a: Column, b: Column, words: int) -> list[Column]:
    return [x.bitwiseXOR(y) for x, y in zip(_words(a, words), _words(b, words))]


def _segments(words: list[Column], per_word: int) -> Column:
    bits = BITS // per_word
    return F.array(*[F.shiftrightunsigned(word, i * bits).bitwiseAND(F.lit((1 << bits) - 1).cast("long")) for word in words for i in range(per_word)])


def _distance(differences: list[Column]) -> Column:
    return reduce(Column.__add__, map(F.bit_count, differences))


def _masks(bits: int, radius: int) -> list[int]:
    return [sum(1 << bit for bit in chosen) for chosen in combinations(range(bits), radius)]


def search(queries: DataFrame, codes: DataFrame, k: int = 10, per_word: int = 4) -> DataFrame:
    """The ``k`` nearest ``codes`` of each query by Hamming distance: query_id, rank, neighbor_id, distance.

    Both tables have id and code, an array of 64-bit words that is equally long in all rows; each word is cut
    into ``per_word`` segments.  Ties go to the smaller id, and a query's own
    id is not its neighbour.  Rows with a null id or code are left out; repeated rows count once.
    With fewer than ``k`` other rows, all of them are returned.  Equal codes are searched once: each
    keeps its ``k + 1`` smallest ids, which is all that a result can name.
    """
    bits = BITS // per_word
    ids = codes.where("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    # Numbered within a spread of groups first, so that no task gets all ids of a very common code.
    for keys in (["code", F.pmod(F.xxhash64("id"), F.lit(64))], ["code"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    index = stored(ids.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    first = [row.code for row in index.select("code").orderBy(F.xxhash64("code")).limit(max(FIRST_CODES, k + 1)).collect()]
    words = len(first[0]) if first else 1
    segments = words * per_word

    known = [F.lit(np.array(column, np.int64)) for column in zip(*first)]
    distances = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(max(len(first) - 1, 0))), lambda at: _distance(
        [F.get(column, at).bitwiseXOR(word) for column, word in zip(known, _words(F.col("query"), words))]))) if first else None
    waiting = (queries.where("id IS NOT NULL AND code IS NOT NULL").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct()
               .withColumn("limit", F.element_at(distances, min(k + 1, len(first))) if first else F.lit(-1)))
    parts = index.select("code", "ids", F.posexplode(_segments(_words(F.col("code"), words), per_word)).alias("at", "part"))

    nearest = None
    for radius in range(bits + 1):
        # A row whose first segment of least difference comes at this place differs by more in all.
        probes = (waiting.select("*", F.posexplode(_segments(_words(F.col("query"), words), per_word)).alias("at", "own"))
                  .where(segments * radius + F.col("at") <= F.col("limit"))
                  .select("*", F.explode(F.lit(np.array(_masks(bits, radius), np.int64))).alias("mask"))
                  .withColumn("part", F.col("own").bitwiseXOR(F.col("mask"))).drop("own", "mask"))
        differences = _differences(F.col("query"), F.col("code"), words)
        gaps, distance = F.transform(_segments(differences, per_word), F.bit_count), _distance(differences)
        # Spark's size estimate of the probes leaves out the masks, so it would broadcast far more than it means to.
        found = (probes.hint("merge").join(parts, ["at", "part"])
                 .where((distance <= F.col("limit")) & (F.array_min(gaps) == radius) & (F.array_position(gaps, F.lit(radius)) == F.col("at") + 1))
                 .select("query_id", distance.alias("distance"), F.explode("ids").alias("neighbor_id")).where("neighbor_id <> query_id"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
        found = found if nearest is None else found.unionByName(nearest.drop("rank"))
        nearest = stored(found.withColumn("rank", place).where(F.col("rank") <= k))
        last = nearest.where(F.col("rank") == k).select("query_id", F.col("distance").alias("kth"))
        waiting = stored(waiting.join(last, "query_id", "left").withColumn("limit", F.least("limit", "kth")).drop("kth")
                         .where(F.col("limit") >= segments * (radius + 1)))
        if waiting.isEmpty():
            break
    return nearest.select("query_id", "rank", "neighbor_id", "distance")
