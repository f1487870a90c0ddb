"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are inner products of vectors of whole numbers, found by Fagin's threshold algorithm.  Each
dimension has a list of the rows sorted by their value in it.  For an anchor all lists are read from
the end that its sign asks for, every row met is scored as a whole, and the values where the lists
stand bound the score of all rows not met yet.  Reading stops once that bound is strictly below the
last score that each window still needs, so equal scores are never missed.

Rows and anchors are dealt into blocks of bounded size.  Each pair of blocks is one group of work, and
only the few best rows of a window leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.stored import stored

BLOCK_ROWS = 8192
#: Entries that the first round reads from each list; every round reads as many as all before it.
FIRST_DEPTH = 16
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor_id long, place int, other_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """The rows that take part: vec_id, label and vector, with floor(scale * x) for each number x.

    Rows without an id, label or vector, or with a null or non-finite number in it, are left out.
    Repeated rows count once; of different rows with one id the smallest by label and vector counts.
    """
    number = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")), F.lit(False)))
    rows = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
            .select("vec_id", F.struct("label", F.transform("embedding", lambda x: F.floor(number(x) * scale)).alias("vector")).alias("row")))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    found = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


class SortedLists:
    """The rows of a block, with a list per dimension sorted by the values in it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (lowest and highest score) places of its ``k`` first allowed rows, with their scores.

        Higher scores come first, equal ones by id.
        """
        up, down, rows = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0), len(self.ids)
        waiting, depth, step = allowed.copy(), 0, FIRST_DEPTH
        found = [np.empty((0, 2), np.int64) for _ in windows]
        while True:
            until = min(rows, depth + step)
            met = np.zeros(rows, bool)
            met[self.order[up, rows - until:rows - depth]] = True
            met[self.order[down, depth:until]] = True
            if until == rows:  # also where the anchor is zero and no list is read
                met[:] = True
            new = np.flatnonzero(met & waiting)
            waiting[new] = False
            scores = self.vectors[new] @ anchor
            for i, (low, high) in enumerate(windows):
                inside = (scores >= (found[i][-1, 1] if len(found[i]) == k else low)) & (scores <= high)
                if inside.any():
                    both = np.concatenate([found[i], np.column_stack([new[inside], scores[inside]])])
                    found[i] = both[np.lexsort([self.ids[both[:, 0]], -both[:, 1]])[:k]]
            if until == rows or not waiting.any():
                return found
            bound = anchor[up] @ self.values[up, rows - until] + anchor[down] @ self.values[down, until - 1]
            if all(bound < (rest[-1, 1] if len(rest) == k else low) for rest, (low, _) in zip(found, windows)):
                return found
            depth, step = until, until


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, least_percent: int) -> DataFrame:
    """The first ``k`` rows of each window of each anchor: anchor_id, place (of the window), other_id, score.

    ``anchors`` has vec_id, label, vector and limits.  A window takes scores from ``least_percent``
    percent of its limit up to the limit; a null limit takes all.
    """
    row_blocks, anchor_blocks = (max(1, -(-table.count() // BLOCK_ROWS)) for table in (rows, anchors))

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            width = max(block["vector"].map(len).max(), asking["vector"].map(len).max())
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            lists = SortedLists(ids, _matrix(block["vector"], width))
            for anchor_id, label, limits, vector in zip(asking["vec_id"], asking["label"], asking["limits"], _matrix(asking["vector"], width)):
                windows = [(_LEAST, _MOST) if limit is None or limit != limit else (-(-least_percent * int(limit) // 100), int(limit)) for limit in limits]
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                for place, best in enumerate(lists.best(vector, allowed, windows, k)):
                    found += [(anchor_id, place, ids[row], score) for row, score in best]
        return pd.DataFrame(found, columns=["anchor_id", "place", "other_id", "score"])

    spread = lambda table, own, blocks, other, others: (
        table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))
    left = spread(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    right = spread(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    found = left.groupBy("row_block", "anchor_block").cogroup(right.groupBy("row_block", "anchor_block")).applyInPandas(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label, and ``is_anchor`` says which of its rows are anchors.
    An anchor's positives are the other rows of its label with the highest scores.  Negatives have
    another label and a score from ``least_percent`` percent of the positive's up to the positive's.
    Equal scores are ordered by id.  Without rows that fit, an anchor or positive gives no row.
    See ``whole_vectors`` for the rows that take part; scores must fit into 64 bits.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    near = stored(_search(rows, anchors.withColumn("limits", F.array(F.lit(None).cast("long"))), True, positives, 0), "positives")
    # A window's place is the rank of its positive less one.
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("limits"))
    found = _search(rows, stored(anchors.join(limits, "vec_id"), "anchors"), False, negatives, least_percent)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(near, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
