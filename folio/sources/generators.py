"""Distributed generators of stand-in data sets with known structure.

Rows come from ``spark.range(n)``; every random number is a hashed uniform of
(seed, stream name, point_id), turned into normals with the Box-Muller
transform, so the output is the same for a seed and ``n`` however the work is
partitioned.  Blob centres are hashes of (seed, blob); the classification
set's few cluster constants (hypercube vertices, mixing matrices) are drawn on
the driver from a seeded NumPy generator.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.random import hashed_uniform


def normal(seed: int, stream: str, *ids: Column | str) -> Column:
    """Standard normal per row (and per extra id, e.g. a coordinate index) via Box-Muller."""
    ids = ids or ("point_id",)
    u1 = hashed_uniform(seed, stream + ":a", *ids)
    u2 = hashed_uniform(seed, stream + ":b", *ids)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def blob_center(seed: int, blob: Column, j: Column, box: tuple[float, float]) -> Column:
    """Coordinate j of a blob's centre: uniform in the box, a hash of (seed, blob, j) only."""
    u = hashed_uniform(seed, "center", blob, j)
    return F.lit(box[0]) + F.lit(box[1] - box[0]) * u


def generate_blobs(spark: SparkSession, n: int, dim: int = 8, k: int = 4, std: float = 1.0,
                   box: tuple[float, float] = (-10.0, 10.0), seed: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """``point_id, blob, features``: blob = point_id mod k; centre plus N(0, std^2) noise.

    Centres are uniform in ``box`` per coordinate and derived from (seed, blob),
    so any number of centres and dimensions costs nothing on the driver.  The
    coordinates are one lambda over the coordinate index, so the expression
    stays the same size for any dimension.
    """
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    df = base.select(F.col("id").alias("point_id"), (F.col("id") % k).cast("int").alias("blob"))
    coords = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda j: blob_center(seed, F.col("blob"), j, box) + F.lit(std) * normal(seed, "blob", F.col("point_id"), j))
    return df.select("point_id", "blob", coords.alias("features"))


def generate_classification(spark: SparkSession, n: int, n_features: int = 50, n_classes: int = 10,
                            clusters_per_class: int = 3, n_informative: int = 5,
                            class_sep: float = 1.0, flip_y: float = 0.01, seed: int = 5,
                            partitions: int | None = None) -> DataFrame:
    """``point_id, label, features`` with clustered informative features and noise features.

    Cluster c = point_id mod (classes x clusters) belongs to class c mod classes.
    Clusters sit on distinct vertices of the hypercube [-sep, sep]^informative,
    each with its own random linear mixing of standard normals (its covariance).
    The remaining features are independent standard normals.  A share ``flip_y``
    of labels is replaced by a uniformly drawn class.
    """
    n_clusters = n_classes * clusters_per_class
    if n_clusters > 2 ** n_informative:
        raise ValueError("not enough hypercube vertices for the clusters")
    rng = np.random.default_rng(seed)
    vertex_ids = rng.choice(2 ** n_informative, size=n_clusters, replace=False)
    vertices = np.array([[(class_sep if (v >> b) & 1 else -class_sep) for b in range(n_informative)]
                         for v in vertex_ids])
    mixing = rng.uniform(-1.0, 1.0, size=(n_clusters, n_informative, n_informative))
    v_flat = F.array(*[F.lit(float(x)) for x in vertices.reshape(-1)])
    a_flat = F.array(*[F.lit(float(x)) for x in mixing.reshape(-1)])
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    df = base.select(F.col("id").alias("point_id"),
                     (F.col("id") % n_clusters).cast("int").alias("_cl"))
    df = df.withColumns({f"_z{i}": normal(seed, f"z{i}", "point_id") for i in range(n_informative)})
    informative = []
    for j in range(n_informative):
        value = F.element_at(v_flat, F.col("_cl") * n_informative + (j + 1))
        for i in range(n_informative):
            a_ij = F.element_at(a_flat, F.col("_cl") * (n_informative * n_informative) + (i * n_informative + j + 1))
            value = value + F.col(f"_z{i}") * a_ij
        informative.append(value)
    noise = F.transform(F.sequence(F.lit(0), F.lit(n_features - n_informative - 1)),
                        lambda j: normal(seed, "noise", F.col("point_id"), j))
    true_label = (F.col("_cl") % n_classes).cast("int")
    flipped = F.floor(hashed_uniform(seed, "flip_label", "point_id") * n_classes).cast("int")
    label = F.when(hashed_uniform(seed, "flip", "point_id") < F.lit(flip_y), flipped).otherwise(true_label)
    return df.select("point_id", label.alias("label"), F.concat(F.array(*informative), noise).alias("features"))
