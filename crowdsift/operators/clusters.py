"""Groups of users with similar behaviour, and what sets each group apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardised_logs(vectors: DataFrame) -> DataFrame:
    """Add ``z``: ln(1 + x) of each feature, less its mean, over its population deviation (1 if that is 0)."""
    size = len((vectors.select("features").first() or [[]])[0])
    logs = vectors.withColumn("_log", F.transform("features", F.log1p))
    of_each = [f(F.col("_log")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]
    stats = list(logs.agg(F.count("*"), *of_each).first())[1:]
    z = [(F.col("_log")[i] - stats[2 * i]) / (stats[2 * i + 1] or 1.0) for i in range(size)]
    return logs.withColumn("z", F.array(*z).cast("array<double>")).drop("_log")


def assign_clusters(vectors: DataFrame, k: int = 8, tries: int = 5, seed: int = 42) -> DataFrame:
    """Add ``z`` and the user's ``cluster`` (0 to k - 1) to a stored table of ``userId`` and ``features``.

    K-means starts from points chosen by their distance to those before, ``tries`` times; the closest fit
    without empty clusters counts. There are fewer clusters only if there are fewer distinct vectors.
    Each fit caches its points as vectors, which it doesn't do for a cached table, whose rows every iteration decodes.
    """
    points = standardised_logs(vectors).withColumn("_point", array_to_vector("z"))
    if points.isEmpty():
        return points.drop("_point").withColumn("cluster", F.lit(0))
    fits = []
    for i in range(tries):
        model = KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-6, featuresCol="_point", predictionCol="cluster").fit(points)
        fits.append((model.summary.clusterSizes.count(0), model.summary.trainingCost, i, model))
    return min(fits)[-1].transform(points).drop("_point")


def describe_clusters(assigned: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per cluster and feature: the cluster's users, and its mean beside that of all users."""
    feature = F.array(*[F.lit(n) for n in names])
    values = assigned.select("cluster", F.posexplode(F.arrays_zip(F.col("features").alias("x"), "z")).alias("at", "value"))
    of_cluster = values.groupBy("cluster", "at").agg(
        F.count("*").alias("user_count"), F.avg("value.x").alias("cluster_mean"), F.avg("value.z").alias("cluster_z")
    )
    overall = values.groupBy("at").agg(F.avg("value.x").alias("overall_mean"))
    return of_cluster.join(overall, "at").select(
        "cluster", feature[F.col("at")].alias("feature"), "user_count", "cluster_mean", "overall_mean", "cluster_z"
    )
