"""Answers stay exact when one post and one country dominate the data."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pytest

from feedlens.operators import insights
from feedlens.operators.cleaning import clean_feed
from feedlens.schemas import FEEDS
from feedlens.sources.messages import topic_feed_raw

HOT_POST = 7
PIN_COPIES, OTHER_COPIES = 120, 90


def invented_posts(n=600, seed=3):
    """Made-up posts for the test: (ind, uid, category, poster, followers, country, age, joined)."""
    rng = random.Random(seed)
    posts = []
    for ind in range(1, n + 1):
        country = "Hotland" if rng.random() < 0.7 else rng.choice(["Aland", "Bland", None])
        posts.append(
            (
                ind,
                f"u{ind % 450}",
                rng.choice(["art", "diy", "food", None]),
                rng.choice(["ann", "bo", "cy", None]),
                rng.choice([None, rng.randint(0, 3000)]),
                country,
                rng.choice([None, 15, 20, 30, 45, 60]),
                rng.choice([None, "2015-01-02T03:04:05", "2016-05-06T07:08:09"]),
            )
        )
    return posts


@pytest.fixture(scope="module")
def skewed(spark):
    posts = invented_posts()
    messages, offset = [], 0
    for ind, uid, cat, poster, fc, country, age, joined in posts:
        pin_n = PIN_COPIES if ind == HOT_POST else 1
        other_n = OTHER_COPIES if ind == HOT_POST else 1
        pin = {"index": ind, "unique_id": uid, "category": cat, "poster_name": poster,
               "follower_count": None if fc is None else str(fc)}
        geo = {"ind": ind, "country": country, "timestamp": "2020-01-01T00:00:00"}
        user = {"ind": ind, "first_name": "f", "last_name": str(ind % 7), "age": age, "date_joined": joined}
        for topic, rec, copies in (("studio.pin", pin, pin_n), ("studio.geo", geo, other_n), ("studio.user", user, other_n)):
            for _ in range(copies):
                messages.append((topic, 0, offset, json.dumps(rec)))
                offset += 1
    df = spark.createDataFrame(messages, "topic string, partition int, offset bigint, value string")
    feeds = {f: clean_feed(f, topic_feed_raw(df, f)).cache() for f in FEEDS}
    return posts, feeds


def band(age):
    if age is None or age < 18:
        return None
    return "18-24" if age <= 24 else "25-35" if age <= 35 else "36-50" if age <= 50 else "50+"


def test_top_category_by_country(skewed):
    posts, feeds = skewed
    uids = defaultdict(set)
    for ind, uid, cat, *_rest in posts:
        country = _rest[2]
        uids[(country, cat)].add(uid)
    best = defaultdict(int)
    for (country, _), s in uids.items():
        best[country] = max(best[country], len(s))
    want = Counter((c, cat, len(s)) for (c, cat), s in uids.items() if len(s) == best[c])
    got = Counter(tuple(r) for r in insights.top_category_by_country(feeds["pin"], feeds["geo"]).collect())
    assert got == want


def test_top_poster_by_country(skewed):
    posts, feeds = skewed
    rows = defaultdict(list)
    for ind, uid, cat, poster, fc, country, age, joined in posts:
        rows[country].append((fc, poster))

    def key(r):
        fc, poster = r
        return (fc is None, -(fc or 0), poster is None, poster or "")

    want = {c: min(r, key=key) for c, r in rows.items()}
    got = {r.country: (r.follower_count, r.poster_name) for r in insights.top_poster_by_country(feeds["pin"], feeds["geo"]).collect()}
    assert got == want


def test_weighted_medians(skewed):
    posts, feeds = skewed
    weighted = defaultdict(Counter)
    for ind, uid, cat, poster, fc, country, age, joined in posts:
        w = PIN_COPIES * OTHER_COPIES if ind == HOT_POST else 1
        year = None if joined is None else int(joined[:4])
        for key in (("age", band(age)), ("year", year), ("both", band(age), year)):
            weighted[key][fc] += w

    def lower_median(counter):
        values = sorted((v, w) for v, w in counter.items() if v is not None)
        n = sum(w for _, w in values)
        if n == 0:
            return None
        rank, seen = math.ceil(n / 2), 0
        for v, w in values:
            seen += w
            if seen >= rank:
                return v

    want = {k: lower_median(c) for k, c in weighted.items()}
    got = {}
    for r in insights.median_followers_by_age_group(feeds["pin"], feeds["user"]).collect():
        got[("age", r.age_groups)] = r.median_follower_count
    for r in insights.median_followers_by_join_year(feeds["pin"], feeds["user"]).collect():
        got[("year", r.post_year)] = r.median_follower_count
    for r in insights.median_followers_by_age_group_and_join_year(feeds["pin"], feeds["user"]).collect():
        got[("both", r.age_groups, r.post_year)] = r.median_follower_count
    assert got == want
