"""Per-user features of the comment graphs: community, rank and co-commenters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.operators import community, graph


def communities(comments: DataFrame, sample_size: int | None = None, resolution: float = 1.0, seed: int = 42) -> DataFrame:
    """Each commenter's community on the shared-video graph: ``userId``, ``communityId`` and ``communitySize``."""
    edges = graph.user_video_graph(comments, sample_size=sample_size, seed=seed)
    return community.number_communities(community.shared_video_communities(edges, resolution, seed))


def pagerank(comments: DataFrame, sample_size: int | None = None, alpha: float = 0.85, seed: int = 42) -> DataFrame:
    """Each commenter's weighted PageRank on the shared-video graph."""
    return graph.pagerank(graph.user_video_graph(comments, sample_size=sample_size, seed=seed), alpha)


def co_commenters(comments: DataFrame, window_minutes: float = 60, min_videos: int = 3) -> DataFrame:
    """``coCommenterCount``: how many others a user repeatedly comments close in time with, for users with any."""
    pairs = graph.temporal_co_commenting(comments, window_minutes, min_videos)
    ends = pairs.select(F.explode(F.array("userId1", "userId2")).alias("userId"))
    return ends.groupBy("userId").agg(F.count("*").alias("coCommenterCount"))
