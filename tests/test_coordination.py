"""Copied texts, steady delays, sessions and the casebook against plain versions on made-up comments."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from crowdsift.operators import anomaly, coordination as co

START = dt.datetime(2025, 3, 1)
VIDEOS = [(f"v{i}", f"title {i}", START + dt.timedelta(hours=7 * i), f"ch{i % 3}") for i in range(8)]


def made_up_comments() -> list[tuple]:
    """Comments of 12 accounts, many at the edges of 5-minute delays and 30-minute pauses."""
    rng = random.Random(4)
    rows = []
    for i in range(500):
        video = rng.randrange(9)  # v8 has no row
        minutes = rng.choice([-1, 0, 4.999999, 5, 9, 10, 30, 60, 90, 90.00001]) + 420 * min(video, 7)
        text = rng.choice(["first!", "first! ", "", f"own {i}"])
        rows.append((f"c{i}", f"u{rng.randrange(12)}", f"v{video}", START + dt.timedelta(minutes=minutes), text))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    comments = spark.createDataFrame(made_up_comments(), "commentId string, userId string, videoId string, publishDate timestamp, commentText string")
    videos = spark.createDataFrame(VIDEOS, "videoId string, title string, publishDate timestamp, channelId string")
    return comments, videos


def test_copied_texts(tables):
    comments, videos = tables
    expected, channel = [], {v[0]: v[3] for v in VIDEOS}
    for text in {r[4] for r in made_up_comments()}:
        own = [r for r in made_up_comments() if r[4] == text]
        if len(users := {r[1] for r in own}) > 1:
            places = {r[2] for r in own}
            expected.append((text, len(users), len(own), len(places), len({channel[v] for v in places if v in channel}), min(r[3] for r in own), max(r[3] for r in own)))
    found = co.copied_text_campaigns(comments, videos, co.text_posters(comments)).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(found) == 3


def steady_groups(comments: list[tuple], videos: list[tuple]) -> list[tuple]:
    published = {v[0]: v[2] for v in videos}
    places = {(r[1], r[2], (r[3] - published[r[2]]) // dt.timedelta(minutes=5) * 5) for r in comments if r[2] in published and r[3] >= published[r[2]]}
    watched, groups = defaultdict(set), defaultdict(set)
    for user, video, start in places:
        watched[user, start].add(video)
    for user, video, start in places:
        if len(watched[user, start]) >= 3:
            groups[video, start].add(user)
    return sorted((video, start, sorted(users), len(users)) for (video, start), users in groups.items() if len(users) > 1)


def test_steady_delay_bursts(spark, tables):
    comments, videos = tables
    expected = steady_groups(made_up_comments(), VIDEOS)
    found = sorted((r.videoId, r.window_start_minutes, r.userIds, r.account_count) for r in co.steady_delay_bursts(comments, videos).collect())
    assert found == expected and len(found) > 5
    later = [r[:3] + (r[3] + dt.timedelta(minutes=3),) + r[4:] if r[2] == "v2" else r for r in made_up_comments()]
    moved = [v[:2] + (v[2] + dt.timedelta(minutes=3),) + v[3:] if v[0] == "v2" else v for v in VIDEOS]
    again = co.steady_delay_bursts(spark.createDataFrame(later, comments.schema), spark.createDataFrame(moved, videos.schema)).collect()
    assert sorted((r.videoId, r.window_start_minutes, r.userIds, r.account_count) for r in again) == expected


def test_sessions(tables):
    expected = []
    for user in {r[1] for r in made_up_comments()}:
        session: list[tuple] = []
        for row in sorted((r for r in made_up_comments() if r[1] == user), key=lambda r: r[3]) + [None]:
            if session and (row is None or row[3] - session[-1][3] > dt.timedelta(minutes=30)):
                gaps = [(b[3] - a[3]).total_seconds() for a, b in zip(session, session[1:])]
                expected.append((user, session[0][3], session[-1][3], len(session), len({r[2] for r in session}), len({r[4] for r in session}), min(gaps, default=None)))
                session = []
            session.append(row)
    assert sorted(map(tuple, co.comment_sessions(tables[0]).collect())) == sorted(expected)


def test_casebook_keeps_comments_without_context(spark, tables):
    comments, videos = tables
    flagged = spark.createDataFrame([("u1", 1.0), ("u2", 2.5)], "userId string, anomaly_rank double")
    accounts = spark.createDataFrame([("u1", "@one")], "userId string, username string")
    channels = spark.createDataFrame([("ch0", "News"), ("ch1", "More")], "channelId string, channelName string")
    found = {r.commentId: r for r in anomaly.casebook(flagged, comments, videos, accounts, channels).collect()}
    own = [r for r in made_up_comments() if r[1] in ("u1", "u2")]
    assert sorted(found) == sorted(r[0] for r in own)
    for comment, user, video, at, text in own:
        row, known = found[comment], [v for v in VIDEOS if v[0] == video]
        assert row.copies == sum(r[1] == user and r[4] == text for r in own)
        assert row.username == ("@one" if user == "u1" else None)
        assert row.channelName == ({"ch0": "News", "ch1": "More"}.get(known[0][3]) if known else None)
        assert row.latency_minutes == (pytest.approx((at - known[0][2]).total_seconds() / 60) if known else None)
