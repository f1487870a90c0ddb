"""Compare clusterings of the same points into different numbers of groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.random import hashed_uniform


def _nearest(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each row, and the squared distance to it."""
    squares = (rows ** 2).sum(1)[:, None] - 2 * rows @ centers.T + (centers ** 2).sum(1)
    own = squares.argmin(1)
    return own, np.maximum(squares[np.arange(len(rows)), own], 0)


def _draw(points: DataFrame, passes: int, drawn: int, seed: int) -> np.ndarray:
    """At most ``passes * drawn`` distinct points, far ones likelier: each pass draws by the distance to those before it."""
    chosen = None
    for i in range(passes):
        far = F.lit(1.0)
        if chosen is not None:
            known = chosen

            @F.pandas_udf("double")
            def far_off(features: pd.Series) -> pd.Series:
                return pd.Series(_nearest(np.stack(features.to_numpy()), known)[1] if len(features) else [], dtype=float)

            far = far_off("features")
        key = -F.log(hashed_uniform(seed, f"draw{i}", "point_id")) / F.col("far")
        rows = points.select("point_id", "features", far.alias("far")).where("far > 0").orderBy(key, "point_id").limit(drawn).collect()
        new = np.array([r.features for r in rows], float).reshape(len(rows), -1)
        if len(new):
            chosen = np.unique(new if chosen is None else np.vstack([chosen, new]), axis=0)
    return chosen


def _start(drawn: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator, rounds: int = 20) -> tuple[float, np.ndarray]:
    """Cost and centres of a clustering of the drawn points, each standing for ``weights`` points; begun by k-means++."""
    centers = drawn[random.choice(len(drawn), p=weights / weights.sum())][None]
    far = _nearest(drawn, centers)[1]
    while len(centers) < k:
        chance = far * weights
        chance = chance if chance.sum() > 0 else weights
        centers = np.vstack([centers, drawn[random.choice(len(drawn), p=chance / chance.sum())]])
        far = np.minimum(far, _nearest(drawn, centers[-1:])[1])
    for _ in range(rounds):
        centers = _moved(centers, *_sums(drawn, centers, weights)[:2])
    return float((_nearest(drawn, centers)[1] * weights).sum()), centers


def _sums(rows: np.ndarray, centers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight, weighted sum of the rows, and cost of each centre."""
    terms, total = np.column_stack([-2 * centers, np.ones(len(centers)), (centers ** 2).sum(1)]), 0
    for i in range(0, len(rows), 2000):  # stays in the processor's cache
        some, one = rows[i:i + 2000], np.ones(len(rows[i:i + 2000]))
        squares = terms @ np.column_stack([some, (some ** 2).sum(1), one]).T
        far = squares.min(0)
        own = squares == far
        if np.count_nonzero(own) != len(some):  # several centres are as near: the first counts
            own = np.arange(len(centers))[:, None] == squares.argmin(0)
        total = total + own.astype(float) @ (np.column_stack([one, some, np.maximum(far, 0)]) * weights[i:i + 2000, None])
    return total[:, 0], total[:, 1:-1], total[:, -1]


def _moved(centers: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centers)


def _round(points: DataFrame, runs: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """:func:`_sums` over all points for each run's centres, in one pass."""
    width = len(next(iter(runs.values()))[0]) + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("features").flatten().to_numpy().reshape(-1, width - 2)
                for run, centers in runs.items():
                    found = np.column_stack(_sums(rows, centers, np.ones(len(rows))))
                    total[run] = total[run] + found if run in total else found
        for run, found in total.items():
            yield pa.RecordBatch.from_pydict({"run": [run] * len(found), "cluster": list(range(len(found))), "sums": found.tolist()})

    parts = points.select("features").mapInArrow(add, "run long, cluster long, sums array<double>")
    found = {run: np.zeros((len(centers), width)) for run, centers in runs.items()}
    for r in parts.groupBy("run", "cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect():
        found[r.run][r.cluster] = r[2:]
    return {run: (x[:, 0], x[:, 1:-1], x[:, -1]) for run, x in found.items()}


def centers_for(points: DataFrame, counts: list[int], rounds: int = 100, starts: int = 3, seed: int = 1) -> dict[int, list[list[float]]]:
    """k-means centres of ``features`` for each number of groups, the cheapest of several starts.

    A few passes draw up to 1,000 points that stand for all others.  The best of many quick clusterings
    of those are the starts; all starts of all numbers then share each pass over the points, until no
    centre moves.  Where there are no more distinct points than groups, each distinct point is a centre.
    """
    distinct = [r.features for r in points.select("features").distinct().limit(max(counts) + 1).collect()]
    found = {k: distinct for k in counts if len(distinct) <= k}
    if len(found) == len(counts):
        return found
    drawn = _draw(points, 4, 250, seed)
    weights = _round(points, {0: drawn})[0][0]
    random = np.random.default_rng(seed)
    tried = [(k, c) for k in counts if k not in found
             for _, c in sorted((_start(drawn, weights, k, random) for _ in range(5 * starts)), key=lambda x: x[0])[:starts]]
    runs, costs = {i: c for i, (_, c) in enumerate(tried)}, {}
    active = set(runs)
    for _ in range(rounds):
        for i, (n, sums, cost) in _round(points, {i: runs[i] for i in active}).items():
            moved = _moved(runs[i], n, sums)
            costs[i] = cost.sum()
            if np.allclose(moved, runs[i], rtol=1e-6, atol=1e-9):
                active.discard(i)
            runs[i] = moved
        if not active:
            break
    for k in counts:
        if k not in found:
            found[k] = runs[min((i for i in runs if tried[i][0] == k), key=costs.get)].tolist()
    return found


def measure(points: DataFrame, centers: dict[int, list[list[float]]]) -> DataFrame:
    """k, cluster, size, cost and separation of each clustering's groups that have points, from one pass over the points.

    A point belongs to its nearest centre, the first of several.  ``cost`` and ``separation`` are sums over the
    group: of squared distances, and of 1 - a / b with a and b the distances to the two nearest centres.
    """
    arrays = {k: np.array(c, float) for k, c in centers.items() if c}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = np.stack(batch["features"].to_numpy())
            for k, middle in arrays.items():
                squares = sum((rows[:, i, None] - middle[None, :, i]) ** 2 for i in range(rows.shape[1]))
                own = squares.argmin(1)
                two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if len(middle) > 1 else np.zeros((len(rows), 2))
                apart = 1 - np.divide(two[:, 0], two[:, 1], out=np.ones(len(rows)), where=two[:, 1] > 0)
                add = lambda weights: np.bincount(own, weights, len(middle))
                yield pd.DataFrame({"k": k, "cluster": range(len(middle)), "size": np.bincount(own, minlength=len(middle)),
                                    "cost": add(squares.min(1)), "separation": add(apart)})

    parts = points.select("features").mapInPandas(sums, "k int, cluster int, size long, cost double, separation double")
    return parts.groupBy("k", "cluster").agg(*[F.sum(x).alias(x) for x in ("size", "cost", "separation")]).where("size > 0")
