"""Jobs over numeric vectors: loading, clustering, Gaussian naive Bayes and the perceptron.

Point sets are read with declared schemas and cleaned (wrong widths, nulls and
non-finite values set aside, copies removed) before any model sees them.
Iterative jobs materialise their input once (a reliable checkpoint in the
shared work folder) and collect only model-sized values between passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.literals import literal_table
from folio.operators import cluster_count
from folio.operators import clustering as KM
from folio.operators import naive_bayes as NB
from folio.operators.incremental import FoldedState, moment_merge
from folio.operators.neural import mlp_train, mlp_train_with_losses, mlp_transform
from folio.operators.sampling import chunk_rows, split_weighted as weighted_split
from folio.session import materialise, new_work_dir, written
from folio.sources.tables import clean_labeled_points, clean_points, read_table

POINT_DIM = 8
LABELED_DIM = 50
MLP_LAYERS = [50, 50, 50, 50, 10]

_CENTERS = [("cluster", "int"), ("center", "array<double>"), ("size", "bigint")]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def valid_points(spark: SparkSession, data_dir: str, dim: int = POINT_DIM) -> DataFrame:
    """Point vectors with exactly ``dim`` finite values, one row per point id."""
    return clean_points(read_table(spark, data_dir, "points"), dim).usable


def valid_labeled(spark: SparkSession, data_dir: str, dim: int = LABELED_DIM) -> DataFrame:
    """Labelled vectors with a label and exactly ``dim`` finite values, one row per point id."""
    return clean_labeled_points(read_table(spark, data_dir, "labeled_points"), dim).usable


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return KM.coordinate_frame(valid_points(spark, data_dir), POINT_DIM)


def _centers_df(spark: SparkSession, centers: list[list[float]], sizes: list[int] | None = None,
                cost: float | None = None, method: str | None = None) -> DataFrame:
    """Model-sized result table built from the collected centres."""
    rows = [(j, [float(x) for x in c], int(sizes[j]) if sizes is not None else None)
            for j, c in enumerate(centers)]
    df = literal_table(spark, rows, _CENTERS)
    if cost is not None:
        df = df.withColumn("cost", F.lit(float(cost)))
    if method is not None:
        df = df.select(F.lit(method).alias("method"), *df.columns)
    return df


# ------------------------------------------------------------------ loading


def load_points(spark: SparkSession, data_dir: str, dim: int = POINT_DIM) -> DataFrame:
    """Valid, distinct point vectors."""
    return valid_points(spark, data_dir, dim)


def points_quarantine(spark: SparkSession, data_dir: str, dim: int = POINT_DIM) -> DataFrame:
    """Point rows set aside by :func:`load_points`, with the reason."""
    return clean_points(read_table(spark, data_dir, "points"), dim).quarantined


def load_labeled_points(spark: SparkSession, data_dir: str, dim: int = LABELED_DIM) -> DataFrame:
    """Valid, distinct labelled vectors."""
    return valid_labeled(spark, data_dir, dim)


def labeled_points_quarantine(spark: SparkSession, data_dir: str, dim: int = LABELED_DIM) -> DataFrame:
    """Labelled rows set aside by :func:`load_labeled_points` (unlabelled apart from malformed)."""
    return clean_labeled_points(read_table(spark, data_dir, "labeled_points"), dim).quarantined


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points as MLlib dense vectors, returned as lists (a lossless round trip)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vec = valid_labeled(spark, data_dir).select("point_id", "label", array_to_vector("features").alias("v"))
    return vec.select("point_id", "label", vector_to_array("v").alias("features"))


def split_weighted(spark: SparkSession, data_dir: str, weights: list[float] | None = None,
                   seed: int = 0) -> DataFrame:
    """Each valid labelled point with its part (0 for 60%, 1 for 40% by default)."""
    return weighted_split(valid_labeled(spark, data_dir), weights or [0.6, 0.4], seed).select("point_id", "part")


def export_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Write cleaned points and labelled points as JSON lines and read both folders back."""
    root = _out(spark, out_dir, "vectors")
    valid_points(spark, data_dir).write.mode(mode).json(f"{root}/points")
    valid_labeled(spark, data_dir).write.mode(mode).json(f"{root}/labeled")
    pts = spark.read.schema("point_id bigint, features array<double>").json(f"{root}/points")
    lab = spark.read.schema("point_id bigint, label int, features array<double>").json(f"{root}/labeled")
    return (pts.select(F.lit("points").alias("kind"), "point_id", F.lit(None).cast("int").alias("label"), "features")
            .unionByName(lab.select(F.lit("labeled").alias("kind"), "point_id", "label", "features")))


# ------------------------------------------------------------------ k-means


def fitted_centers(spark: SparkSession, data_dir: str, k: int = 4,
                   frame: DataFrame | None = None) -> KM.KMeansResult:
    """k-means from the k points with the smallest ids, until no assignment changes (at most 100 rounds)."""
    frame = frame if frame is not None else _frame(spark, data_dir)
    return KM.kmeans_lloyd(frame, KM.smallest_points(frame, k, POINT_DIM), POINT_DIM, 100)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Centres and sizes of k-means started from the k points with the smallest ids."""
    res = fitted_centers(spark, data_dir, k)
    return _centers_df(spark, res.centers, res.sizes)


def kmeans_plus_plus(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """k starting centres drawn by k-means++ seeding."""
    draws = KM.kmeans_plus_plus(_frame(spark, data_dir), k, [seed], POINT_DIM)[0]
    schema = [("draw", "int"), ("point_id", "bigint"), ("features", "array<double>")]
    return literal_table(spark, [(i, pid, x) for i, (pid, x) in enumerate(draws)], schema)


def seeded_runs(frame: DataFrame, k: int, seeds: list[int], tol: float = 1e-4, max_rounds: int = 100,
                inits: list[list[list[float]]] | None = None) -> list[KM.KMeansResult]:
    """One k-means run per seed (k-means++ start unless ``inits`` are given), all runs sharing each pass."""
    if inits is None:
        inits = [[x for _, x in draws] for draws in KM.kmeans_plus_plus(frame, k, seeds, POINT_DIM)]
    return KM.kmeans_multi(frame, inits, POINT_DIM, max_rounds, tol)


def best_of(frame: DataFrame, k: int, restarts: int = 10, tol: float = 1e-4,
            max_rounds: int = 100, first_seed: int = 0) -> KM.KMeansResult:
    """Lowest-cost run of ``restarts`` k-means++ seeded runs."""
    runs = seeded_runs(frame, k, list(range(first_seed, first_seed + restarts)), tol, max_rounds)
    return min(runs, key=lambda r: r.cost)


def kmeans_best_of(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 10) -> DataFrame:
    """The lowest-cost of ten k-means++ seeded runs: centres, sizes and cost."""
    best = best_of(_frame(spark, data_dir), k, restarts)
    return _centers_df(spark, best.centers, best.sizes, best.cost)


def assign_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Each valid point's nearest centre of :func:`kmeans_fit` and its squared distance."""
    frame = _frame(spark, data_dir)
    return KM.assign(frame, fitted_centers(spark, data_dir, k, frame).centers)


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Number of valid points and their total squared distance to the nearest fitted centre."""
    frame = _frame(spark, data_dir)
    centers = fitted_centers(spark, data_dir, k, frame).centers
    return KM.runs_frame(frame, [centers]).agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("d2"), F.lit(0.0)).alias("cost"))


def cluster_centers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Fitted centres in long form, one row per (cluster, dimension)."""
    res = fitted_centers(spark, data_dir, k)
    return _centers_df(spark, res.centers).select(
        "cluster", F.posexplode("center").alias("dim", "value")).select(
        "cluster", F.col("dim").cast("int"), "value")


def minibatch_kmeans_update(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """One mini-batch step from the fitted centres (weighted by their sizes) over all points."""
    frame = _frame(spark, data_dir)
    res = fitted_centers(spark, data_dir, k, frame)
    centers, weights, _ = KM.minibatch_step(frame, res.centers, list(res.sizes), POINT_DIM)
    return _centers_df(spark, centers, weights).withColumnRenamed("size", "weight")


def minibatch_trace(frame: DataFrame, k: int, n_chunks: int = 10, seed: int = 1,
                    init: list[list[float]] | None = None
                    ) -> tuple[list[list[float]], list[int], list[tuple[int, int, float]]]:
    """Mini-batch k-means over ``n_chunks`` random chunks, from k-means++ centres of weight 0
    (``init`` when given: the seed's k-means++ centres drawn elsewhere).

    Returns final centres, weights and per chunk (chunk, points, cost right after the step).
    """
    if init is None:
        init = [x for _, x in KM.kmeans_plus_plus(frame, k, [seed], POINT_DIM)[0]]
    chunked = chunk_rows(frame, n_chunks, seed, id_col="point_id")
    centers, weights = init, [0] * k
    trace = []
    for c in range(n_chunks):
        part = chunked.filter(F.col("chunk") == c)
        centers, weights, after = KM.minibatch_step(part, centers, weights, POINT_DIM)
        trace.append((c, sum(weights), after))
    return centers, weights, trace


def minibatch_cost_trace(spark: SparkSession, data_dir: str, k: int = 4, n_chunks: int = 10,
                         seed: int = 1) -> DataFrame:
    """Per chunk: points absorbed so far, the chunk's cost right after its step, and the running total."""
    _, _, trace = minibatch_trace(_frame(spark, data_dir), k, n_chunks, seed)
    rows, running = [], 0.0
    for c, absorbed, cost in trace:
        running += cost
        rows.append((c, absorbed, cost, running))
    return literal_table(spark, rows, [("chunk", "int"), ("points_absorbed", "bigint"),
                                       ("chunk_cost", "double"), ("running_cost", "double")])


def compare_clusterings(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4) -> DataFrame:
    """Single-run, best-of-ten and mini-batch k-means on the same points, side by side."""
    frame = _frame(spark, data_dir)
    seeds = list(range(10))
    inits = [[x for _, x in draws] for draws in KM.kmeans_plus_plus(frame, k, seeds, POINT_DIM)]
    runs = seeded_runs(frame, k, seeds, inits=inits)
    single = runs[seeds.index(1)]
    best = min(runs, key=lambda r: r.cost)
    mb_centers, _, _ = minibatch_trace(frame, k, seed=1, init=inits[seeds.index(1)])
    _, mb_cost = KM.cost(frame, mb_centers)
    out = (
        _centers_df(spark, single.centers, cost=single.cost, method="single")
        .unionByName(_centers_df(spark, best.centers, cost=best.cost, method="best_of_10"))
        .unionByName(_centers_df(spark, mb_centers, cost=mb_cost, method="minibatch"))
        .select("method", "cluster", "center", "cost")
    )
    out.write.mode("overwrite").parquet(_out(spark, out_dir, "compare-clusterings"))
    return out


def kmeans_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4,
                  seed: int = 1) -> DataFrame:
    """k-means (k-means|| start, seed 1, at most 100 rounds): centres, sizes and total cost, for any k."""
    root = _out(spark, out_dir, "kmeans-report")
    points = clean_points(read_table(spark, data_dir, "points"), POINT_DIM)
    points.quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    out = _centers_df(spark, *KM.mllib_kmeans(points.usable, k, 100, seed))
    out.write.mode("overwrite").parquet(f"{root}/report")
    return out


def kmeans_many(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 500, rounds: int = 100, seed: int = 1) -> DataFrame:
    """The points in many small groups: centre and size of each that has points, and the total cost.

    Starting centres are drawn many at a time (k-means||).  With no more than ``k`` distinct points, each is a centre.
    """
    root = _out(spark, out_dir, "kmeans-many")
    points = clean_points(read_table(spark, data_dir, "points"), POINT_DIM)
    points.quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    valid = written(points.usable, "points")
    few = valid.groupBy("features").agg(F.count("*").alias("n")).limit(k + 1).collect()
    if len(few) <= k:
        centers, sizes, cost = [r.features for r in few], [r.n for r in few], 0.0
    else:
        centers, sizes, cost = KM.mllib_kmeans(valid, k, rounds, seed)
    _centers_df(spark, centers, sizes, cost).where("size > 0").write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def choose_cluster_count(spark: SparkSession, data_dir: str, out_dir: str | None = None, counts: tuple[int, ...] = tuple(range(4, 41, 4)),
                         rounds: int = 100, seed: int = 1) -> DataFrame:
    """The points in different numbers of groups, and which number sets them apart best.

    One row per number ``k`` and group that has points.  ``cost`` (squared distances to the nearest centre)
    and ``separation`` (how much nearer that is than the second, from 0 to 1 on average) are those of the
    whole clustering.  Saves malformed points with the reason, and the centres of the best ``k``.
    """
    root = _out(spark, out_dir, "cluster-count")
    points = clean_points(read_table(spark, data_dir, "points"), POINT_DIM)
    points.quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    valid = written(points.usable, "points")
    centers = cluster_count.centers_for(valid, list(counts), rounds, seed=seed)
    groups = cluster_count.measure(valid, centers).collect()  # a row per centre
    total = {k: [sum(g[x] for g in groups if g.k == k) for x in ("size", "cost", "separation")] for k in {g.k for g in groups}}
    separation = {k: apart / n for k, (n, _, apart) in total.items()}
    best = min(separation, key=lambda k: (-separation[k], k), default=None)
    rows = [(g.k, g.cluster, centers[g.k][g.cluster], g["size"], total[g.k][1], separation[g.k], g.k == best) for g in groups]
    report = spark.createDataFrame(rows, "k int, cluster int, center array<double>, size long, cost double, separation double, best boolean")
    report.where("best").select("cluster", "center").write.mode("overwrite").parquet(f"{root}/centers")
    return report


# ------------------------------------------------------------------ Gaussian naive Bayes


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the labelled vectors: prior, mean and floored variance per class and feature."""
    table, _ = NB.gaussian_fit_dense(valid_labeled(spark, data_dir))
    return table


def gaussian_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes fitted on the labelled vectors, predicting each of them."""
    points = valid_labeled(spark, data_dir)
    table, info = NB.gaussian_fit_dense(points)
    return NB.gaussian_predict_dense(table, info, points)


def gaussian_nb_update(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       n_chunks: int = 10, seed: int = 0) -> DataFrame:
    """Fold labelled points chunk by chunk into stored (label, feature) count, mean and m2."""
    root = _out(spark, out_dir, "gaussian-state")
    points = chunk_rows(valid_labeled(spark, data_dir), n_chunks, seed, id_col="point_id")
    # One scan measures all chunks; only the small tables of their moments are folded one by one.
    moments = written(NB.dense_moments(points, by=("chunk",)), "chunk-moments")
    state = FoldedState(spark, root, moment_merge(["label", "feature"]))
    for c in range(n_chunks):
        state.fold(str(c), moments.filter(F.col("chunk") == c).drop("chunk"))
    return state.state().select(F.col("label").cast("int"), F.col("feature").cast("int"),
                                F.col("n").cast("long"), "mean", "m2")


# ------------------------------------------------------------------ perceptron


def _mlp_split(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    parts = weighted_split(valid_labeled(spark, data_dir), [0.6, 0.4], seed)
    return parts.filter("part = 0").drop("part"), parts.filter("part = 1").drop("part")


def mlp_fit(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train the 50-50-50-50-10 perceptron on the 60% part; one row describing the fit."""
    train, _ = _mlp_split(spark, data_dir, seed)
    model, n_train, losses = mlp_train_with_losses(train, MLP_LAYERS)
    layers = "-".join(map(str, MLP_LAYERS))
    return spark.range(1).select(
        F.lit(layers).alias("layers"), F.lit(n_train).cast("long").alias("n_train"),
        F.lit(len(model.weights)).cast("int").alias("n_weights"),
        F.lit(len(losses) - 1).cast("int").alias("iterations"),
        F.lit(float(losses[-1])).cast("double").alias("final_loss"))


def mlp_predict(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Perceptron trained on the 60% part, classifying the 40% part with per-label probabilities."""
    train, test = _mlp_split(spark, data_dir, seed)
    model, _ = mlp_train(train, MLP_LAYERS)
    return mlp_transform(model, test)


def accuracy(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Accuracy of the perceptron's hold-out predictions."""
    pred = mlp_predict(spark, data_dir, seed)
    return pred.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")) \
        .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double")))


def mlp_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Perceptron accuracy on a 40% hold-out, next to the majority-class share."""
    train, test = _mlp_split(spark, data_dir, seed)
    model, n_train = mlp_train(train, MLP_LAYERS)
    pred = mlp_transform(model, test)
    if out_dir:
        pred.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/predictions")
    # One pass over the hold-out gives both the right answers and the commonest label.
    labels = pred.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("right"))
    found = labels.agg(*[F.coalesce(x, F.lit(0)).cast("long").alias(name) for name, x in (
        ("n_test", F.sum("n")), ("n_correct", F.sum("right")), ("n_most", F.max("n")))])
    share = lambda part: F.try_divide(F.col(part).cast("double"), F.col("n_test").cast("double"))
    return found.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct",
                        share("n_correct").alias("accuracy"), share("n_most").alias("majority_share"))


# ------------------------------------------------------------------ result SQL
# DuckDB statements over the input tables (registered as views under their own
# names) that state what the queries above return.  Tests compare each query
# with its statement.

VALID_POINTS_SQL = """
SELECT DISTINCT point_id, CAST(features AS DOUBLE[]) AS features FROM points
WHERE features IS NOT NULL AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

VALID_LABELED_POINTS_SQL = """
SELECT DISTINCT point_id, label, CAST(features AS DOUBLE[]) AS features FROM labeled_points
WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 50
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

EXPORTED_VECTORS_SQL = f"""
SELECT 'points' AS kind, point_id, CAST(NULL AS INTEGER) AS label, features FROM ({VALID_POINTS_SQL})
UNION ALL
SELECT 'labeled' AS kind, point_id, label, features FROM ({VALID_LABELED_POINTS_SQL})
"""

LABELED_CELLS_SQL = f"""
SELECT point_id, label, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS value
FROM ({VALID_LABELED_POINTS_SQL})
"""

GAUSSIAN_MODEL_SQL = f"""
WITH cells AS ({LABELED_CELLS_SQL}),
n AS (SELECT count(*) AS n FROM ({VALID_LABELED_POINTS_SQL})),
fl AS (SELECT 1e-9 * max(v) AS floor FROM (SELECT var_pop(value) AS v FROM cells GROUP BY feature)),
cls AS (SELECT label, count(*) AS n_c FROM ({VALID_LABELED_POINTS_SQL}) GROUP BY label)
SELECT c.label, CAST(c.feature AS INTEGER) AS feature, cls.n_c, ln(cls.n_c / (SELECT n FROM n)) AS log_prior,
       avg(c.value) AS mean, var_pop(c.value) + (SELECT floor FROM fl) AS variance
FROM cells c JOIN cls ON c.label = cls.label
GROUP BY c.label, c.feature, cls.n_c
"""

GAUSSIAN_MOMENTS_SQL = f"""
SELECT label, CAST(feature AS INTEGER) AS feature, count(*) AS n, avg(value) AS mean,
       var_pop(value) * count(*) AS m2
FROM ({LABELED_CELLS_SQL}) GROUP BY label, feature
"""
