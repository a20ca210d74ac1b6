"""Anomaly models that are saved and used on later loads.

A model is fitted on a saved feature matrix and holds all that scoring needs: which columns count, what
replaces their missing values, the trees, and the score below which a user is anomalous. New rows change
none of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.operators import anomaly as an
from crowdsift.operators import matrix as mx
from crowdsift.operators.preprocess import fill_values
from crowdsift.session import materialize
from crowdsift.sources.matrices import read_matrix

#: What the features and the choice of users read of a comment.
COMMENT_COLUMNS = ("commenterId", "userId", "videoId", "threadId", "publishDate", "commentText", "versionName")
MODEL_COLUMNS = "psi INT, offset DOUBLE, columns ARRAY<STRING>, fills ARRAY<DOUBLE>"


@dataclass
class AnomalyModel:
    """An isolation forest with the feature columns it reads and the values that replace NULLs in them."""

    forest: an.IsolationForestModel
    columns: list[str]
    fills: list[float]

    @classmethod
    def fit(cls, matrix: DataFrame, contamination: float = 0.1, n_trees: int = 100, max_samples: int = 256,
            seed: int = 42) -> AnomalyModel:
        """Fit on the users of a stored matrix; constant columns are left out and medians fill the gaps."""
        varied = {r["feature"] for r in mx.drop_constant_report(matrix).where("NOT constant").collect()}
        columns = [c for c in mx.numeric_columns(matrix) if c in varied]
        fills = fill_values(matrix, columns, "median")
        model = cls(None, columns, [float(fills[c]) for c in columns])
        vectors = materialize(model.vectors(matrix))
        nodes = an.isolation_forest_fit(vectors, n_trees, max_samples, seed)
        model.forest = an.IsolationForestModel.from_nodes(nodes, min(max_samples, vectors.count()))
        model.forest.fit_offset(vectors, contamination)
        return model

    def vectors(self, matrix: DataFrame) -> DataFrame:
        values = [F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c, fill in zip(self.columns, self.fills)]
        return matrix.select("userId", F.array(*values).cast("array<double>").alias("features"))

    def score(self, matrix: DataFrame) -> DataFrame:
        """``userId``, ``anomaly_score`` (below 0 is anomalous) and ``is_anomaly`` of any matrix's users."""
        return self.forest.score(self.vectors(matrix))

    def save(self, spark: SparkSession, path: str) -> None:
        settings = [(self.forest.psi, self.forest.offset, self.columns, self.fills)]
        spark.createDataFrame(self.forest.nodes, an.NODE_SCHEMA).write.parquet(f"{path}/nodes")
        spark.createDataFrame(settings, MODEL_COLUMNS).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        settings = spark.read.parquet(f"{path}/settings").first()
        forest = an.IsolationForestModel.from_nodes(spark.read.parquet(f"{path}/nodes"), settings["psi"])
        forest.offset = settings["offset"]
        return cls(forest, list(settings["columns"]), list(settings["fills"]))


def latest_version(load_versions: DataFrame) -> str | None:
    """Name of the newest load."""
    row = load_versions.orderBy(F.desc("createdAt"), F.desc("versionName")).first()
    return row and row["versionName"]


def score_new_load(tables: dict[str, DataFrame], version: str | None, out_dir: str) -> DataFrame:
    """Score the accounts that a load brought comments of, with a model fitted on all other loads.

    ``tables`` holds current ``comments`` (one row each), ``accounts`` and ``videos``. The training matrix, the
    model and the scores are saved under ``out_dir``, and each step uses what was saved. ``is_new`` marks
    accounts without an earlier comment.

    Every feature reads the comments, so those of all users and those of the load's users are stored once each.
    """
    comments = materialize(tables["comments"].select(*COMMENT_COLUMNS))
    spark = comments.sparkSession
    of_load = F.col("versionName").eqNullSafe(F.lit(version))
    mx.feature_join(tables | {"comments": comments.where(~of_load)}).write.parquet(f"{out_dir}/training.parquet")
    AnomalyModel.fit(read_matrix(spark, f"{out_dir}/training.parquet")).save(spark, f"{out_dir}/model")

    users = comments.groupBy("userId").agg(F.max(of_load).alias("loaded"), F.min(of_load).alias("is_new")).where("loaded")
    # All comments of the load's users, and so all that their features depend on.
    theirs = materialize(comments.join(users, "userId", "left_semi"))
    scores = AnomalyModel.load(spark, f"{out_dir}/model").score(mx.feature_join(tables | {"comments": theirs}))
    scores.join(users, "userId").select("userId", "is_new", "anomaly_score", "is_anomaly").write.parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")
