"""Named jobs: each reads the stored tables under ``base_dir`` and returns one result.

These are the entry points a scheduler or notebook calls, one per report or
feature, with the library's default parameters. Each takes
``(spark, base_dir)`` where ``base_dir`` is the folder holding the tables as
``<name>.parquet``; each returns a lazy DataFrame and pins the session to UTC.
Jobs that store tables write them under ``out_dir``, or under a new folder in
the session's checkpoint folder if none is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.operators import anomaly as an
from crowdsift.operators import clusters as cl
from crowdsift.operators import community as cm
from crowdsift.operators import coordination as co
from crowdsift.operators import embedding as em
from crowdsift.operators import explore as ex
from crowdsift.operators import features as fe
from crowdsift.operators import graph as gr
from crowdsift.operators import graph_features as gf
from crowdsift.operators import history
from crowdsift.operators import ingest as ig
from crowdsift.operators import matrix as mx
from crowdsift.operators import preprocess as pp
from crowdsift.plans import anomaly_scoring, crawl, keyed_store, load_scoring, matrix_build
from crowdsift.plans.feature_store import FeatureStore, default_data_version
from crowdsift.session import checkpoint_dir, materialize, save, use_utc
from crowdsift.sources.pages import unparsed_counts
from crowdsift.streaming import crawl_stream
from crowdsift.sources.tables import SCHEMAS, current_comments, files_version, peek, read_table, table_path
from crowdsift.sources.tables import sql_query as run_sql


def _comments(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return current_comments(spark, base_dir)


def _videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "videos")


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accounts")


def _work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's stored outputs inside the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def _new_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables that one run stores."""
    return f"{_work_dir(spark, name)}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------------------
# Per-user features


def comment_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments per commenter (every commenter)."""
    return fe.comment_count(_comments(spark, base_dir))


def comment_count_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five busiest commenters."""
    return fe.comment_count_top_n(_comments(spark, base_dir), n=5)


def reply_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies, top-level comments and replies per top-level comment."""
    return fe.reply_ratio(_comments(spark, base_dir))


def creation_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation time of every account that commented."""
    use_utc(spark)
    return fe.creation_dates(read_table(spark, base_dir, "comments"), _accounts(spark, base_dir))


def comment_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of delay after publication, with valid and early counts."""
    return fe.comment_latency(_comments(spark, base_dir), _videos(spark, base_dir))


def comment_latency_variance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score for many comments at a near-constant delay after publication."""
    return fe.comment_latency_variance_score(_comments(spark, base_dir), _videos(spark, base_dir))


def channel_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct channels each user commented on."""
    return fe.channel_diversity(_comments(spark, base_dir), _videos(spark, base_dir))


def text_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of comment length."""
    return fe.text_length_stats(_comments(spark, base_dir))


def text_repetition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each user repeats the very same text."""
    return fe.text_repetition_stats(_comments(spark, base_dir))


def comment_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circular mean hour of day and deviance from it."""
    return fe.comment_hour_stats(_comments(spark, base_dir))


def steady_delay_suspects(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the highest latency variance score: many comments,
    each posted at nearly the same delay after the video went up."""
    scores = comment_latency_variance_score(spark, base_dir)
    return scores.orderBy(F.col("latency_variance_score").desc(), F.col("userId")).limit(n)


# ---------------------------------------------------------------------------
# Table access


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One arbitrary stored comment row, a quick look at the table's contents."""
    use_utc(spark)
    return peek(spark, base_dir, "comments")


# Comments (each counted once, however often it was loaded) and commenters
# per channel, for channels with at least :min_comments comments.
CHANNEL_ACTIVITY_SQL = """
SELECT v.channelId,
       COUNT(DISTINCT c.commentId)   AS comments,
       COUNT(DISTINCT c.commenterId) AS commenters,
       COUNT(DISTINCT c.videoId)     AS videos
FROM comments c
JOIN videos v ON v.videoId = c.videoId
GROUP BY v.channelId
HAVING COUNT(DISTINCT c.commentId) >= :min_comments
"""


def sql_query(spark: SparkSession, base_dir: str, min_comments: int = 1) -> DataFrame:
    """Ad-hoc parameterised SQL over the keyed tables: activity per channel."""
    use_utc(spark)
    return run_sql(spark, base_dir, CHANNEL_ACTIVITY_SQL, {"min_comments": int(min_comments)})


# ---------------------------------------------------------------------------
# Exploration reports


def top_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten busiest known accounts with more than three comments."""
    return ex.top_commenters(_comments(spark, base_dir), _accounts(spark, base_dir))


def user_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily comment counts of the 50 busiest users."""
    return ex.user_timeline(_comments(spark, base_dir))


def hour_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour-of-day histograms of three cohorts of 200 users by activity."""
    return ex.hour_histogram(_comments(spark, base_dir))


def population_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circular hour statistics of all comments."""
    return ex.population_hour_stats(_comments(spark, base_dir))


def user_hour_deviance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five users whose typical hour is farthest from the population's."""
    return ex.user_hour_deviance(_comments(spark, base_dir))


def cyclic_hour_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per comment, hour of day on the 24-hour circle."""
    return ex.cyclic_hour_encoding(_comments(spark, base_dir))


def fastest_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty users with the smallest positive mean delay in minutes."""
    return ex.fastest_commenters(_comments(spark, base_dir), _videos(spark, base_dir))


def steadiest_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty users with the steadiest delay in seconds."""
    return ex.steadiest_commenters(_comments(spark, base_dir), _videos(spark, base_dir))


def newest_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty newest commenting accounts."""
    return ex.newest_accounts(_comments(spark, base_dir), _accounts(spark, base_dir))


def lowest_reply_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten lowest reply ratios."""
    return ex.lowest_reply_ratio(_comments(spark, base_dir))


def duplicate_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts each user posted more than once."""
    return ex.duplicate_comments(_comments(spark, base_dir))


def duplicate_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct repeated texts per user."""
    return ex.duplicate_leaders(_comments(spark, base_dir))


def duplicate_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated texts of the user repeating the most distinct texts."""
    return ex.duplicate_drilldown(_comments(spark, base_dir))


# ---------------------------------------------------------------------------
# Feature matrix and preprocessing

LATENCY_COLUMNS = ["mean_latency_minutes", "std_latency_minutes", "valid_comment_count", "filtered_comment_count"]
REPETITION_COLUMNS = [
    "max_duplicate_count",
    "avg_duplicate_count",
    "total_duplicates",
    "unique_comment_ratio",
    "comment_count",
]


def keyed_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Current comments plus the accounts and videos tables."""
    return {
        "comments": _comments(spark, base_dir),
        "accounts": _accounts(spark, base_dir),
        "videos": _videos(spark, base_dir),
    }


def feature_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """All per-user features, one wide row per user.

    Each feature reads the comments, so they are reduced to one row per comment only once and stored.
    """
    tables = keyed_tables(spark, base_dir)
    return mx.feature_join(tables | {"comments": materialize(tables["comments"])})


def _matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature matrix stored once, for jobs that read it several times."""
    return materialize(feature_join(spark, base_dir))


def feature_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, NULLs and numeric summary of every matrix column, saved beside the matrix."""
    out_dir = out_dir or _new_dir(spark, "profile")
    return save(mx.feature_profile(save(feature_join(spark, base_dir), f"{out_dir}/matrix")), f"{out_dir}/profile")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every numeric matrix column."""
    return mx.feature_importance(feature_join(spark, base_dir))


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which matrix columns are at most half NULL."""
    m = feature_join(spark, base_dir)
    return pp.drop_sparse_report(m, [c for c in m.columns if c != "userId"], 0.5)


def drop_constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which numeric matrix columns have no variation."""
    return mx.drop_constant_report(feature_join(spark, base_dir))


def impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency columns with NULLs filled by the column median."""
    m = pp.as_double(_matrix(spark, base_dir), LATENCY_COLUMNS)
    return pp.impute(m, LATENCY_COLUMNS, "median")


def log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + x) of the text repetition features."""
    return pp.log_transform(text_repetition_stats(spark, base_dir), REPETITION_COLUMNS)


def _diversity_doubles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.as_double(channel_diversity(spark, base_dir), ["unique_channel_count", "comment_count"])


def scale_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel diversity columns standardised (population deviation)."""
    return pp.scale(_diversity_doubles(spark, base_dir), ["unique_channel_count", "comment_count"], "standard")


def scale_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel diversity columns rescaled to the range of the fitting rows."""
    return pp.scale(_diversity_doubles(spark, base_dir), ["unique_channel_count", "comment_count"], "minmax")


def scale_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment counts scaled by median and interquartile range."""
    counts = pp.as_double(comment_count(spark, base_dir), ["comment_count"])
    return pp.scale(counts, ["comment_count"], "robust")


def scale_inverse_robust(spark: SparkSession, base_dir: str, epsilon: float = 1e-6) -> DataFrame:
    """Robust-scaled 1 / (mean latency + epsilon): very fast commenters stand out."""
    lat = comment_latency(spark, base_dir)
    y = lat.select("userId", pp.inverse_value(F.col("mean_latency_minutes"), epsilon).alias("inverse_latency"))
    return pp.scale(y, ["inverse_latency"], "robust")


def scale_weighted_inverse_robust(
    spark: SparkSession, base_dir: str, epsilon: float = 1e-6, log_weight: bool = True
) -> DataFrame:
    """Robust-scaled comment volume over mean latency."""
    lat = comment_latency(spark, base_dir)
    y = lat.select(
        "userId",
        pp.weighted_inverse_value(
            F.col("mean_latency_minutes"), F.col("valid_comment_count"), epsilon, log_weight
        ).alias("weighted_inverse_latency"),
    )
    return pp.scale(y, ["weighted_inverse_latency"], "robust")


def embedding_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric feature vectors with missing values filled by medians."""
    return mx.embedding_input(_matrix(spark, base_dir))


def user_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users a matrix is fitted on; by default every commenter."""
    return mx.user_selection(_comments(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seeded 80/20 split of the matrix users.

    Each side is stored with all features (``train``, ``test``), and with missing values filled by medians
    and features standardised, both fitted on the training users (``train_scaled``, ``test_scaled``).
    """
    out_dir = out_dir or _new_dir(spark, "split")
    matrix = _matrix(spark, base_dir)
    split = save(mx.train_test_split(matrix.select("userId"), 0.2, 42), f"{out_dir}/split")
    sides = {
        side: save(matrix.join(split.where(F.col("split") == side), "userId", "left_semi"), f"{out_dir}/{side}")
        for side in ("train", "test")
    }
    group = pp.GroupSpec("features", mx.numeric_columns(matrix), impute_strategy="median", scaling_method="standard")
    model = pp.FeatureGroupPreprocessor([group]).fit(sides["train"])
    for side, rows in sides.items():
        model.transform(rows).write.parquet(f"{out_dir}/{side}_scaled")
    return split


# ---------------------------------------------------------------------------
# Crawl pages and keyed-table maintenance


def _pages(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return crawl.read_pages(spark, base_dir)


def api_page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of every counted page of the five page tables."""
    return ig.api_page_scan(_pages(spark, base_dir))


def page_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages with status 200 whose body does not parse, per page table."""
    return unparsed_counts(_pages(spark, base_dir))


def channel_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload items of every channel handle's uploads playlist (no caps)."""
    p = _pages(spark, base_dir)
    return ig.channel_uploads(p["channel"], p["upload"])


def collection_caps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload and thread pages within the crawl's page caps."""
    p = _pages(spark, base_dir)
    return ig.collection_caps(p["upload"], p["thread"])


def video_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Details of every uploaded video the video pages describe."""
    p = _pages(spark, base_dir)
    return ig.video_enrich(ig.channel_uploads(p["channel"], p["upload"]), p["video"])


def thread_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per comment of every counted thread page."""
    return ig.thread_flatten(_pages(spark, base_dir)["thread"])


def author_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with their author's account details; unknown authors dropped."""
    p = _pages(spark, base_dir)
    return ig.author_enrich(ig.thread_flatten(p["thread"]), p["account"])


def author_enrich_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with their author's account details; unknown authors kept."""
    p = _pages(spark, base_dir)
    return ig.author_enrich(ig.thread_flatten(p["thread"]), p["account"], keep_unknown=True)


def crawl_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment rows of one batch load of the saved crawl pages.

    The load fills the keyed tables under ``out_dir/tables``; rows that break a rule go to
    ``out_dir/quarantine`` with their reasons.
    """
    out_dir = out_dir or _new_dir(spark, "crawl")
    pages = _pages(spark, base_dir)
    crawl.load_crawl(spark, pages, f"{out_dir}/tables", f"{out_dir}/quarantine")
    return crawl.crawl_comments(pages)


def _stored(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_table(spark, base_dir, name) for name in SCHEMAS}


def validate_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the keyed tables that break a required-field or length rule.

    The others go on to ``out_dir/valid``, and the failing ones to ``out_dir/quarantine`` with the columns
    that fail.
    """
    out_dir = out_dir or _new_dir(spark, "validated")
    stored = _stored(spark, base_dir)
    for name, table in stored.items():
        valid, rejected = ig.split_valid(table, name)
        valid.write.parquet(table_path(f"{out_dir}/valid", name))
        rejected.write.parquet(table_path(f"{out_dir}/quarantine", name))
    return ig.validate_rows(stored)


def comments_first_write(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current comments when each key's first write wins, appended to the comments table in ``out_dir``."""
    use_utc(spark)
    out_dir = out_dir or _new_dir(spark, "first_write")
    keyed_store.append_new_keys(spark, out_dir, "comments", read_table(spark, base_dir, "comments"))
    return keyed_store.read_or_empty(spark, out_dir, "comments")


def comments_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    current: DataFrame | None = None) -> DataFrame:
    """Current comments when each key's last write wins: a new snapshot in ``out_dir`` of the ``current``
    table (none, by default) with all stored loads applied."""
    use_utc(spark)
    path = f"{out_dir or _new_dir(spark, 'upsert')}/{uuid.uuid4().hex}"
    current = spark.createDataFrame([], SCHEMAS["comments"]) if current is None else current
    keyed_store.write_upsert_snapshot(current, read_table(spark, base_dir, "comments"), "commentId", path)
    return spark.read.parquet(path)


def comment_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state of each comment over all loads with the time it held, stored as a table of its own."""
    use_utc(spark)
    states = history.comment_history(read_table(spark, base_dir, "comments"))
    return save(states, f"{out_dir or _new_dir(spark, 'history')}/comment_history")


def foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """References between keyed tables that point at nothing."""
    return ig.foreign_key_check(_stored(spark, base_dir))


def hidden_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose subscriber count is hidden (-1)."""
    return accounts.where(F.col("subCount") == -1).select("userId")


def _save_tables(out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    return {name: save(table, table_path(out_dir, name)) for name, table in tables.items()}


def cascade_delete(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments removed when every account with a hidden subscriber count is deleted; what is left of the
    comments and accounts tables is stored."""
    use_utc(spark)
    comments, accounts = read_table(spark, base_dir, "comments"), _accounts(spark, base_dir)
    deleted = materialize(ig.cascade_delete(comments, hidden_accounts(accounts)))
    kept_comments, kept_accounts = ig.apply_delete(comments, accounts, hidden_accounts(accounts), deleted)
    _save_tables(out_dir or _new_dir(spark, "deleted"), comments=kept_comments, accounts=kept_accounts)
    return deleted


def uppercase_id_map(accounts: DataFrame) -> DataFrame:
    """old_id -> new_id mapping every account id to its upper-case form."""
    return accounts.select(F.col("userId").alias("old_id"), F.upper("userId").alias("new_id")).distinct()


def cascade_rekey(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments with account ids rewritten to upper case; both rewritten tables are stored."""
    use_utc(spark)
    accounts = _accounts(spark, base_dir)
    comments, accounts = ig.cascade_rekey(read_table(spark, base_dir, "comments"), accounts, uppercase_id_map(accounts))
    stored = _save_tables(out_dir or _new_dir(spark, "rekeyed"), accounts=accounts, comments=comments)
    return stored["comments"].select("commentId", "commenterId", "updatedAt")


# ---------------------------------------------------------------------------
# Graphs

FEATURE_STORE_SAMPLE = 10_000


def user_video_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """All distinct user-video edges."""
    return gr.user_video_graph(_comments(spark, base_dir))


def user_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-user edges weighted by shared videos, over all edges."""
    return gr.user_projection(gr.user_video_graph(_comments(spark, base_dir)))


def temporal_co_commenting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs commenting within an hour of each other on at least three videos."""
    return gr.temporal_co_commenting(_comments(spark, base_dir), 60, 3)


def pagerank_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of every commenter on the shared-video graph."""
    return gr.pagerank(gr.user_video_graph(_comments(spark, base_dir)))


def pagerank_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank on the graph of a seeded sample of 10,000 user-video edges."""
    edges = gr.user_video_graph(_comments(spark, base_dir), sample_size=FEATURE_STORE_SAMPLE, seed=42)
    return gr.pagerank(edges)


# ---------------------------------------------------------------------------
# Anomaly scoring


def _steady_delay_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores where lower means more anomalous: minus the latency variance score."""
    s = comment_latency_variance_score(spark, base_dir)
    return s.select("userId", (-F.col("latency_variance_score")).alias("anomaly_score"))


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.label_scores(materialize(_steady_delay_scores(spark, base_dir)), 0.1)


def anomaly_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users ranked by steady-delay anomaly score, most anomalous first; the ranking and its first 10 users
    are stored."""
    out_dir = out_dir or _new_dir(spark, "ranking")
    ranking = save(an.anomaly_ranking(_labelled(spark, base_dir)), f"{out_dir}/ranking")
    an.top_anomalies(ranking, 10).write.parquet(f"{out_dir}/most_anomalous")
    return ranking


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal and anomalous user counts under the steady-delay score."""
    return an.anomaly_summary(_labelled(spark, base_dir))


def anomaly_feature_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matrix features whose means differ most between anomalous and normal users."""
    m = feature_join(spark, base_dir)
    return an.anomaly_feature_contrast(_labelled(spark, base_dir), m, mx.numeric_columns(m))


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histogram of the steady-delay score per class."""
    return an.score_distribution(_labelled(spark, base_dir))


def score_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles and whiskers of the steady-delay score per class."""
    return an.score_quartiles(_labelled(spark, base_dir))


def model_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-filled feature vectors with constant columns removed."""
    m = _matrix(spark, base_dir)
    constant = {r["feature"] for r in mx.drop_constant_report(m).where("constant").collect()}
    keep = [c for c in mx.numeric_columns(m) if c not in constant]
    return mx.embedding_input(m.select("userId", *keep))


def isolation_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node table of 100 isolation trees grown on up to 256 users each."""
    return an.isolation_forest_fit(model_vectors(spark, base_dir).persist())


def isolation_forest_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score and label of every user."""
    return anomaly_scoring.score_users(model_vectors(spark, base_dir))


def anomaly_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Isolation-forest ranking of every matrix user, most anomalous first, stored with its summary."""
    return anomaly_scoring.run(model_vectors(spark, base_dir), out_dir or _new_dir(spark, "scoring")).ranking


def new_load_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts that the newest load brought comments of, scored with a model of the earlier loads."""
    tables = keyed_tables(spark, base_dir)
    version = load_scoring.latest_version(read_table(spark, base_dir, "load_versions"))
    return load_scoring.score_new_load(tables, version, out_dir or _new_dir(spark, "new_load"))


# ---------------------------------------------------------------------------
# Coordination


def copied_text_campaigns(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Texts that several accounts posted word for word; which accounts posted each text is stored."""
    comments = _comments(spark, base_dir)
    posters = save(co.text_posters(comments), f"{out_dir or _new_dir(spark, 'campaigns')}/text_posters")
    return co.copied_text_campaigns(comments, _videos(spark, base_dir), posters)


def steady_delay_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that comment together at a delay that each keeps on at least three videos."""
    return co.steady_delay_bursts(_comments(spark, base_dir), _videos(spark, base_dir))


def comment_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's runs of comments with pauses of at most half an hour."""
    return co.comment_sessions(_comments(spark, base_dir))


def review_casebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment of every account flagged by the steady-delay score, with its context."""
    flagged = anomaly_ranking(spark, base_dir).where("is_anomaly").select("userId", "anomaly_rank")
    tables = keyed_tables(spark, base_dir) | {"channels": read_table(spark, base_dir, "channels")}
    return an.casebook(flagged, **tables)


# ---------------------------------------------------------------------------
# Embedding


def behaviour_clusters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight groups of users with similar behaviour, described by their features; each user's group is stored."""
    matrix = _matrix(spark, base_dir)
    assigned = save(cl.assign_clusters(materialize(mx.embedding_input(matrix))), f"{out_dir or _new_dir(spark, 'clusters')}/user_clusters")
    return cl.describe_clusters(assigned, mx.numeric_columns(matrix))


def neighbor_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's 15 nearest users (euclidean) in filled feature space."""
    return em.neighbor_graph(embedding_input(spark, base_dir).persist(), k=15, metric="euclidean")


def neighbor_layout_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two layout coordinates per training user (the seeded 80% split)."""
    vectors = embedding_input(spark, base_dir)
    split = mx.train_test_split(vectors.select("userId"), 0.2, 42)
    train = vectors.join(split.where(F.col("split") == "train"), "userId", "left_semi")
    return em.layout(train.persist())


def user_embedding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two layout coordinates for every user of the feature matrix."""
    return em.layout(embedding_input(spark, base_dir).persist())


# ---------------------------------------------------------------------------
# Communities


def community_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Community of every commenter by modularity optimisation on the full graph."""
    return gf.communities(_comments(spark, base_dir))


def community_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities on the graph of a seeded sample of 10,000 user-video edges."""
    return gf.communities(_comments(spark, base_dir), sample_size=FEATURE_STORE_SAMPLE)


def community_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members per detected community."""
    return cm.community_sizes(community_assignments(spark, base_dir))


def community_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment of the members of the largest community, with names and titles."""
    comments = _comments(spark, base_dir)
    assignments = materialize(gf.communities(comments))
    target = cm.largest_community(assignments)
    return cm.community_comments(
        comments, _accounts(spark, base_dir), _videos(spark, base_dir), assignments,
        -1 if target is None else target,
    )


def co_commenting_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of the coordination graph: accounts linked by commenting
    within an hour of each other on at least three videos, weighted by the
    number of such videos."""
    pairs = materialize(gr.temporal_co_commenting(_comments(spark, base_dir), 60, 3))
    return cm.communities_of_pairs(pairs, "coCommentCount")


def community_anomaly_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each shared-audience community that the isolation forest flags."""
    assignments = materialize(community_assignments(spark, base_dir))
    return cm.community_anomaly_overlap(assignments, isolation_forest_score(spark, base_dir))


# ---------------------------------------------------------------------------
# Feature store and configured matrices


FEATURE_TABLES = ("comments", "accounts", "videos")


def feature_store(spark: SparkSession, base_dir: str, root: str | None = None,
                  tables: dict[str, DataFrame] | None = None) -> FeatureStore:
    """The stored features of the tables in ``base_dir``, computed from ``tables`` if those are at hand."""
    return FeatureStore(spark, root or _work_dir(spark, "feature_store"), tables or keyed_tables(spark, base_dir),
                        default_data_version("crawl", "1"), files_version(spark, base_dir, FEATURE_TABLES))


def graph_feature_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature matrix with each user's community, PageRank and number of co-commenters beside it.

    The graph features come from the feature store, as each takes a graph job of its own. All features share one
    stored table of comments.
    """
    tables = keyed_tables(spark, base_dir)
    tables["comments"] = materialize(tables["comments"])
    store = feature_store(spark, base_dir, tables=tables)
    matrix = mx.feature_join(tables)
    for name in ("communities", "pagerank", "co_commenters"):
        matrix = matrix.join(store.compute(name), "userId", "left")
    matrix = matrix.withColumns({
        "communityId": F.col("communityId").cast("long"),
        "coCommenterCount": F.coalesce("coCommenterCount", F.lit(0).cast("long")),
    })
    return save(matrix, f"{out_dir or _new_dir(spark, 'graph_matrix')}/matrix")


def feature_store_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency statistics computed once, stored, and served from the store on reuse."""
    store = feature_store(spark, base_dir)
    store.compute("comment_latency", min_comments=2)
    return store.compute("comment_latency", min_comments=2)


def feature_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue of stored feature tables after storing every per-user feature."""
    store = feature_store(spark, base_dir)
    for name in mx.DEFAULT_ORDER:
        store.compute(name)
    return store.lineage()


def feature_matrix_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The v5 configuration's scaled matrix of all selected users, with outputs written."""
    result = matrix_build.run(
        spark, keyed_tables(spark, base_dir), matrix_build.CONFIGS["v5"],
        _work_dir(spark, "matrices"), store_root=_work_dir(spark, "feature_store"),
        source=files_version(spark, base_dir, FEATURE_TABLES),
    )
    return result.matrices["all"]


def _v5_split(spark: SparkSession, base_dir: str):
    tables = keyed_tables(spark, base_dir)
    config = matrix_build.CONFIGS["v5"]
    frames, columns_of = [], {}
    for g in config["feature_groups"]:
        for f in g["features"]:
            d = mx.FEATURES[f]
            df = d.compute(tables, **{k: v for k, v in g["params"].items() if k in d.defaults})
            columns_of.setdefault(f, df.columns)
            frames.append(df)
    joined = mx.join_features(frames).persist()
    split = mx.train_test_split(joined.select("userId"), 0.2, 42)
    train = joined.join(split.where(F.col("split") == "train"), "userId", "left_semi")
    test = joined.join(split.where(F.col("split") == "test"), "userId", "left_semi")
    model = pp.FeatureGroupPreprocessor(matrix_build.group_specs(config, columns_of)).fit(train)
    return model, train, test


def preprocess_fit_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """v5 preprocessing fitted on the training users and applied to them."""
    model, train, _ = _v5_split(spark, base_dir)
    return model.transform(train)


def preprocess_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """v5 preprocessing fitted on the training users, applied to the test users."""
    model, _, test = _v5_split(spark, base_dir)
    return model.transform(test)


def crawl_ingest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment rows after streaming every saved page through an incremental load.

    The load also fills the keyed tables under ``out_dir/tables``, where the first write of a key wins.
    """
    use_utc(spark)
    work = out_dir or _new_dir(spark, "crawl_stream")
    paths = crawl_stream.StreamPaths(page_log=f"{work}/page_log", checkpoint=f"{work}/checkpoint")
    crawl_stream.run_stream(spark, base_dir, paths)
    crawl.load_crawl(spark, crawl_stream.logged_pages(spark, paths.page_log), f"{work}/tables", f"{work}/quarantine")
    return crawl_stream.current_comments(spark, paths.page_log)
