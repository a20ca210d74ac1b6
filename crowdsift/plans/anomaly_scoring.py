"""Anomaly scoring job: isolation forest over the user feature matrix.

Fit the forest on the matrix users, score every user, rank, summarise and
write the results. The forest's size is fixed by its parameters, not by the
number of users, which is what lets it be broadcast to the scoring tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdsift.operators import anomaly as an


@dataclass
class ScoringResult:
    scores: DataFrame
    ranking: DataFrame
    summary: DataFrame
    top: DataFrame


def score_users(
    vectors: DataFrame,
    n_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """``userId``, ``anomaly_score`` (below 0 = anomalous) and ``is_anomaly``."""
    vectors = vectors.persist()
    n = vectors.count()
    psi = min(max_samples, n)
    nodes = an.isolation_forest_fit(vectors, n_trees, max_samples, seed)
    model = an.IsolationForestModel.from_nodes(nodes, psi)
    model.fit_offset(vectors, contamination)
    return model.score(vectors)


def run(
    vectors: DataFrame,
    out_dir: str | None = None,
    n_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
    top_n: int = 10,
) -> ScoringResult:
    """Score, rank and summarise; with ``out_dir`` also write scores, ranking
    and summary as Parquet under it."""
    scores = score_users(vectors, n_trees, max_samples, contamination, seed).persist()
    ranking = an.anomaly_ranking(scores)
    summary = an.anomaly_summary(scores)
    top = an.top_anomalies(ranking, top_n)
    if out_dir:
        ranking.write.mode("overwrite").parquet(f"{out_dir}/anomaly_ranking")
        summary.write.mode("overwrite").parquet(f"{out_dir}/anomaly_summary")
    return ScoringResult(scores, ranking, summary, top)
