"""Graphs of who commented where, and coordination between accounts.

* The bipartite user-video graph holds one edge per distinct (user, video).
* Its projection links two users with weight = number of videos both
  commented on. A video with ``d`` commenters yields d(d-1)/2 pairs, so pairs
  are counted where two blocks of users meet, and never move between tasks.
* PageRank on the projection is computed on the bipartite graph directly:
  sum over shared videos of r(u)/W(u) equals a per-video sum minus the user's
  own share, so one round costs O(user-video edges) rather than O(pairs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.functions.ranking import hash_order_key, row_positions
from crowdsift.operators import pairs
from crowdsift.session import materialize

#: Rows that make one block of users; more rows make more and larger blocks.
DEFAULT_BLOCK_SIZE = 50_000


class EmptyGraphError(ValueError):
    pass


def user_video_graph(comments: DataFrame, sample_size: int | None = None, seed: int = 42,
                     check_empty: bool = True) -> DataFrame:
    """Distinct (userId, videoId) edges, or exactly ``min(sample_size, edges)``
    of them drawn uniformly with a seed. Empty input is an error."""
    edges = comments.select("userId", "videoId").distinct()
    if check_empty and edges.isEmpty():
        raise EmptyGraphError("no comments: the user-video graph is empty")
    if sample_size is None:
        return edges
    keyed = edges.withColumn(
        "_k", hash_order_key(seed, F.concat_ws("\u0000", F.col("userId"), F.col("videoId")))
    ).withColumn("_tie", F.concat_ws("\u0000", F.col("userId"), F.col("videoId")))
    ranked = row_positions(keyed, "_k", "_tie", "_pos")
    return ranked.where(F.col("_pos") <= int(sample_size)).select("userId", "videoId")


def dense_user_ids(users: DataFrame) -> DataFrame:
    """``userId`` -> ``uid``, a dense integer id (1..n) in a seeded hash order.

    Iterative jobs move these instead of strings, which are far larger to shuffle and slower to hash.
    """
    keyed = users.select("userId", hash_order_key(0, F.col("userId")).alias("_k"))
    return row_positions(keyed, "_k", "userId", "uid").select("userId", F.col("uid").cast("long"))


def user_projection(edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """User-user edges (userId1 < userId2) weighted by shared videos."""
    edges = materialize(edges.where("userId IS NOT NULL AND videoId IS NOT NULL"))
    return pairs.shared_videos(edges, edges.count(), block_size)


def temporal_co_commenting(
    comments: DataFrame,
    window_minutes: float = 60,
    min_videos: int = 3,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Pairs of users who commented on the same video within ``window_minutes``
    of each other (inclusive) on at least ``min_videos`` distinct videos.

    Users with fewer videos than a pair needs are left out first.
    """
    timed = comments.select("userId", "videoId", F.unix_micros("publishDate").alias("_t"))
    timed = materialize(timed.where("userId IS NOT NULL AND videoId IS NOT NULL AND _t IS NOT NULL"))
    return pairs.close_comments(timed, timed.count(), int(round(window_minutes * 60_000_000)), int(min_videos), block_size)


# ---------------------------------------------------------------------------
# PageRank


def pagerank(
    edges: DataFrame,
    alpha: float = 0.85,
    tol: float = 1e-7,
    max_iter: int = 500,
    slice_size: int = 1_000_000,
) -> DataFrame:
    """Weighted PageRank of every user of the bipartite ``edges`` on the
    shared-video projection (both directions, weight = shared videos).

    r'(v) = (1 - alpha)/N + alpha * (sum_u r(u) w(u,v)/W(u) + D/N), with D the
    rank held by users without neighbours. These all have the same value, known
    from the start, so rounds need no global sum. Rounds end when no rank can be
    further than ``tol``, relative to it, from the fixed point. A video's
    audience is summed in slices of about ``slice_size`` users, so no task
    handles a popular video alone.
    """
    edges = materialize(edges)
    ids = materialize(dense_user_ids(edges.select("userId").distinct()))
    audience = edges.groupBy("videoId").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > 1)
    videos = row_positions(audience.withColumn("_k", hash_order_key(0, F.col("videoId"))), "_k", "videoId", "vid").drop("_k")
    shared = materialize(edges.join(videos, "videoId").join(ids, "userId").select(
        "uid", F.col("vid").cast("long"), "_d", F.ceil(F.col("_d") / slice_size).cast("int").alias("_nb")
    ))
    n = ids.count()
    if n == 0:
        return ids.select("userId", F.lit(None).cast("double").alias("pagerank"))
    degree = materialize(shared.groupBy("uid").agg(
        F.sum(F.col("_d") - 1).cast("double").alias("_W"), F.count(F.lit(1)).cast("double").alias("_nv")
    ))
    # What every user gets, and all that users without neighbours have, already counts the rank that those pass on.
    base = (1 - alpha) / (n - alpha * (n - degree.count()))
    ranks = degree.withColumn("r", F.lit(base / (1 - alpha)))
    # Edges lie ready by user and by slice of a video's audience; a round only moves sums.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user = shared.select("uid", "vid", "_nb").repartition(parts, "uid").persist()
    slices = F.pmod(F.xxhash64("uid"), F.col("_nb")).cast("int")
    by_video = shared.select("uid", "vid", slices.alias("_i")).repartition(parts, "vid", "_i").persist()
    for _ in range(max_iter):
        sums = by_user.join(ranks, "uid").groupBy("vid", "_nb").agg(F.sum(F.col("r") / F.col("_W")).alias("_s"))
        sent = sums.select("vid", "_s", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_i"))
        heard = by_video.join(sent, ["vid", "_i"]).groupBy("uid").agg(F.sum("_s").alias("_s"))
        # A user's own share is in the sum of each of their videos.
        r = F.lit(base) + alpha * (F.col("_s") - F.col("_nv") * F.col("r") / F.col("_W"))
        change = F.abs(r - F.col("r")) / F.col("_W")
        ranks = materialize(ranks.join(heard, "uid").select("uid", "_W", "_nv", r.alias("r"), change.alias("_change")))
        # Later rounds keep a change in proportion to W within alpha times that proportion.
        change, ratio = ranks.agg(F.max("_change"), F.max(F.col("_W") / F.col("r"))).first()
        if change is None or change * ratio * alpha / (1 - alpha) <= tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds; allow more or a larger tol")
    by_user.unpersist()
    by_video.unpersist()
    return ids.join(ranks, "uid", "left").select("userId", F.coalesce("r", F.lit(base)).alias("pagerank"))
