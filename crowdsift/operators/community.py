"""Communities of users by modularity optimisation (Blondel et al., 2008).

Modularity with resolution gamma is Q = sum_c [L_c / m - gamma (d_c / 2m)^2],
where L_c is the weight inside community c, d_c its total degree and m the
total edge weight.

Vertices are dealt into blocks, and a block moves its vertices one after another, each to the community it gains
most by. At first every block forms communities of its own vertices only, so blocks cannot spoil each other's moves.
Then communities are contracted into the vertices of a smaller graph, which is treated the same way. At last, single
vertices move between all communities. There, blocks know of each other's moves only after a round: if a round does
not raise Q, it is undone, and those that would move do so one after another. This ends when no vertex has an improving move, neither a user
nor a whole community.

The shared-video graph has far more edges than there are comments: a video
with ``d`` commenters links d(d-1)/2 pairs. Its communities are therefore found
from the audiences themselves. A user's weight towards a community is the
number of its members in the audiences of the user's videos, so one count per
video and community replaces the pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.functions.ranking import hash_order_key, row_positions, sorted_positions
from crowdsift.operators import moves
from crowdsift.operators.graph import DEFAULT_BLOCK_SIZE, dense_user_ids
from crowdsift.session import materialize

MIN_GAIN = 1e-12


@dataclass(frozen=True)
class _Graph:
    """Vertices (node, k, at, w): a degree, and the places that a vertex listens to with their weights.

    Places are videos, which hold their ``audiences``, or else neighbours. ``m`` is the weight of all edges.
    """

    vertices: DataFrame
    audiences: bool
    m: float
    gamma: float
    seed: int
    links_count: int
    blocks: int

    @classmethod
    def of(cls, links: DataFrame, degrees: DataFrame, audiences: bool, m: float, gamma: float, seed: int, block_size: int) -> _Graph:
        """From links (node, at, w) and degrees (node, k). Both the number of blocks and their size grow with the root of the links."""
        lists = links.groupBy("node").agg(F.collect_list(F.struct("at", "w")).alias("_l"))
        vertices = materialize(lists.join(degrees, "node").select("node", "k", F.col("_l.at").alias("at"), F.col("_l.w").alias("w")))
        rows = vertices.agg(F.sum(F.size("at"))).first()[0] or 0
        return cls(vertices, audiences, m, gamma, seed, rows, max(1, math.ceil(math.sqrt(rows / block_size))))

    def links(self) -> DataFrame:
        return self.vertices.select("node", F.inline(F.arrays_zip("at", "w")))

    def held(self, state: DataFrame) -> DataFrame:
        """The amount ``n`` of each community at each place: (at, c, n, total)."""
        if self.audiences:
            members = self.links().join(state.select("node", "c", "total"), "node").groupBy("at", "c")
            return members.agg(F.sum("w").alias("n"), F.any_value("total").alias("total"))
        return state.select(F.col("node").alias("at"), "c", F.lit(1.0).alias("n"), "total")

    def moved(self, state: DataFrame | None, only: DataFrame | None = None) -> DataFrame:
        """Where vertices move from ``state`` (node, k, c, total); without it, each block groups its own.

        If ``only`` some may move, they make one block.
        """
        block = F.pmod(F.xxhash64(F.lit(self.seed), "node"), F.lit(self.blocks)) if only is None else F.lit(0)
        dealt = (self.vertices if only is None else self.vertices.join(only, "node", "left_semi")).withColumn("_b", block.cast("int"))
        if state is None:
            placed = dealt.withColumns({"c": F.lit(None).cast("long"), "total": F.lit(None).cast("double")})
            places = self.vertices.sparkSession.createDataFrame([], "_b int, at long, c long, n double, total double")
        else:
            placed = dealt.join(state.select("node", "c", "total"), "node")
            places = dealt.select("_b", F.explode("at").alias("at")).distinct().join(self.held(state), "at")
        places = places.select(F.col("_b").alias("_pb"), *[F.col(x).alias(f"p_{x}") for x in ("at", "c", "n", "total")])
        pull, least, audiences = self.gamma / (2.0 * self.m), MIN_GAIN * self.m, self.audiences
        return placed.groupBy("_b").cogroup(places.groupBy("_pb")).applyInArrow(
            lambda vertices, near: moves.move_block(vertices, near, pull, least, audiences), moves.MOVED
        )

    def between(self, state: DataFrame, block_size: int) -> _Graph:
        """Communities as vertices, linked by the weight between them."""
        if self.audiences:
            counts = materialize(self.held(state))
            src, dst = (counts.select("at", F.col("c").alias(x), F.col("n").alias(f"_{x}")) for x in ("node", "to"))
            pairs = src.join(dst, "at").select("node", "to", (F.col("_node") * F.col("_to")).alias("w"))
        else:
            src, dst = (state.select(F.col("node").alias(x), F.col("c").alias(f"_{x}")) for x in ("node", "at"))
            pairs = self.links().join(src, "node").join(dst, "at").select(F.col("_node").alias("node"), F.col("_at").alias("to"), "w")
        links = pairs.where("node != to").groupBy("node", F.col("to").alias("at")).agg(F.sum("w").alias("w"))
        degrees = state.groupBy(F.col("c").alias("node")).agg(F.sum("k").alias("k"))
        return _Graph.of(links, degrees, False, self.m, self.gamma, self.seed, block_size)


def _placed(moved: DataFrame) -> DataFrame:
    """Vertices after their moves, with communities named by their smallest vertex: (node, k, c, total)."""
    named = moved.groupBy("new_c").agg(F.min("node").alias("c"), F.sum("k").alias("total"))
    return materialize(moved.select("node", "k", "new_c").join(named, "new_c").drop("new_c"))


def _settle(graph: _Graph, state: DataFrame) -> tuple[DataFrame, bool]:
    """Move vertices until none has an improving move; also tells whether any moved."""
    any_moved, kept, best = False, None, -math.inf
    while True:
        found = materialize(graph.moved(state))
        wish = F.col("c") != F.col("new_c")
        q, links = found.agg(F.sum("q"), F.sum(F.when(wish, F.col("links")))).first()
        spoilt = q <= best
        if spoilt:
            state, found, links = kept
        elif not links:
            return state, any_moved
        groups = math.ceil(links * graph.blocks / graph.links_count)
        if graph.blocks == 1 or (groups > 1 and not spoilt):
            kept, best = (state, found, links), q
            state = _placed(found)
        else:  # those that would move do so in one block, or in one after another
            movers = found.where(wish).select("node", F.pmod(F.xxhash64("node"), F.lit(groups)).alias("_g"))
            for group in range(groups):
                made = materialize(graph.moved(state, movers.where(F.col("_g") == group)))
                others = state.join(made, "node", "left_anti").select("node", "k", F.col("c").alias("new_c"))
                state = _placed(others.unionByName(made.select("node", "k", "new_c")))
            best = -math.inf
        any_moved = True
        if graph.blocks == 1:
            return state, True


def _partition(graph: _Graph, block_size: int) -> DataFrame:
    """Vertices in communities that no move of a vertex or a community improves: (node, k, c, total)."""
    state = _placed(materialize(graph.moved(None)))
    settled = graph.blocks == 1
    while True:
        vertices, communities = state.agg(F.count("*"), F.count_distinct("c")).first()
        merged = False
        if communities < vertices:
            later = _partition(graph.between(state, block_size), block_size).where("node != c")
            merged = not later.isEmpty()
        if merged:
            to = later.select(F.col("node").alias("c"), F.col("c").alias("_to"))
            state = _placed(state.join(to, "c", "left").select("node", "k", F.coalesce("_to", "c").alias("new_c")))
        elif settled:
            return state
        state, moved = _settle(graph, state)
        if not moved:
            return state
        settled = True


def _named(ids: DataFrame, assign: DataFrame) -> DataFrame:
    """``userId`` -> ``community``; users without a link are alone."""
    of_user = assign.select(F.col("node").alias("uid"), "c")
    return ids.join(of_user, "uid", "left").select("userId", F.coalesce("c", "uid").alias("community"))


def louvain(edges: DataFrame, users: DataFrame, resolution: float = 1.0, seed: int = 42,
            block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``userId`` -> community label (a number) on the weighted user graph.

    ``edges`` has userId1 < userId2 and ``weight``; ``users`` lists every vertex,
    including users without edges, who stay alone.
    """
    ids = materialize(dense_user_ids(users))
    a, b = (ids.select(F.col("userId").alias(f"userId{i}"), F.col("uid").alias(x)) for i, x in ((1, "node"), (2, "at")))
    one_way = edges.join(a, "userId1").join(b, "userId2").select("node", "at", F.col("weight").cast("double").alias("w"))
    links = materialize(one_way.unionByName(one_way.select(F.col("at").alias("node"), F.col("node").alias("at"), "w")))
    return _communities(ids, links, links.groupBy("node").agg(F.sum("w").alias("k")), False, resolution, seed, block_size)


def shared_video_communities(edges: DataFrame, resolution: float = 1.0, seed: int = 42,
                             block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``userId`` -> community label (a number) on the shared-video graph of user-video ``edges``.

    Same graph as ``louvain`` on the user projection, without its pairs.
    """
    edges = materialize(edges)
    ids = materialize(dense_user_ids(edges.select("userId").distinct()))
    audience = edges.groupBy("videoId").agg(F.count("*").alias("_size"), hash_order_key(0, F.col("videoId")).alias("_k")).where("_size > 1")
    videos = row_positions(audience, "_k", "videoId", "at").drop("_k")
    sized = materialize(edges.join(videos, "videoId").join(ids, "userId").select(F.col("uid").alias("node"), F.col("at").cast("long"), "_size"))
    links = sized.select("node", "at", F.lit(1.0).alias("w"))
    degrees = sized.groupBy("node").agg(F.sum(F.col("_size") - 1).cast("double").alias("k"))
    return _communities(ids, links, degrees, True, resolution, seed, block_size)


def _communities(ids: DataFrame, links: DataFrame, degrees: DataFrame, audiences: bool, gamma: float, seed: int, block_size: int) -> DataFrame:
    m = (degrees.agg(F.sum("k")).first()[0] or 0.0) / 2.0
    if not m:
        return ids.select("userId", F.col("uid").alias("community"))
    return _named(ids, _partition(_Graph.of(links, degrees, audiences, m, gamma, seed, block_size), block_size))


def number_communities(labels: DataFrame) -> DataFrame:
    """``userId``, ``communityId`` (0, 1, ... by smallest member) and ``communitySize``."""
    per = labels.groupBy("community").agg(
        F.min("userId").alias("_first"), F.count(F.lit(1)).alias("communitySize")
    )
    numbered = sorted_positions(per, "_first", "communityId")
    return labels.join(numbered.select("community", "communityId", "communitySize"), "community").select(
        "userId", F.col("communityId").cast("int"), "communitySize"
    )


def community_sizes(assignments: DataFrame) -> DataFrame:
    """Members per community."""
    return assignments.groupBy("communityId").agg(F.count(F.lit(1)).alias("communitySize"))


def community_comments(
    comments: DataFrame, accounts: DataFrame, videos: DataFrame, assignments: DataFrame, community_id: int
) -> DataFrame:
    """Text, author name, video title and time of every comment by one community's members."""
    members = assignments.where(F.col("communityId") == int(community_id)).select("userId")
    return (
        comments.join(members, "userId", "left_semi")
        .join(accounts.select("userId", "username"), "userId", "left")
        .join(videos.select("videoId", "title"), "videoId", "left")
        .select("commentId", "userId", "username", "videoId", "title", "commentText", "publishDate")
    )


def largest_community(assignments: DataFrame) -> int | None:
    """Id of the largest community (ties to the smaller id)."""
    row = (
        community_sizes(assignments)
        .orderBy(F.col("communitySize").desc(), F.col("communityId").asc())
        .limit(1)
        .first()
    )
    return None if row is None else int(row[0])


def communities_of_pairs(pairs: DataFrame, weight_col: str = "coCommentCount", resolution: float = 1.0,
                         seed: int = 42) -> DataFrame:
    """Communities of a weighted pair list (``userId1``, ``userId2``, ``weight_col``).

    Only users that appear in a pair are vertices: for coordination pairs this
    groups accounts that act together, rather than accounts that merely share
    an audience. Returns ``userId``, ``communityId`` and ``communitySize``.
    """
    edges = pairs.select("userId1", "userId2", F.col(weight_col).cast("double").alias("weight"))
    users = edges.select(F.col("userId1").alias("userId")).union(edges.select("userId2")).distinct()
    return number_communities(louvain(edges, users, resolution=resolution, seed=seed))


def community_anomaly_overlap(assignments: DataFrame, scores: DataFrame) -> DataFrame:
    """Per community: members, members with a model score, those labelled
    anomalous, and the anomalous share of the scored members.

    A community whose members are mostly flagged by the per-account model is a
    coordinated group of unusual accounts; one with a low share is an ordinary
    audience.
    """
    labelled = assignments.select("userId", "communityId").join(
        scores.select("userId", "is_anomaly"), "userId", "left"
    )
    return labelled.groupBy("communityId").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("is_anomaly").alias("scored"),
        F.count_if(F.col("is_anomaly")).alias("anomalous"),
        F.try_divide(F.count_if(F.col("is_anomaly")).cast("double"), F.count("is_anomaly")).alias("anomalousShare"),
    )
