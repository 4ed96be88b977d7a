"""A six-post case worked out by hand: ties, repeats, orphans, NULL groups, bounds."""

from __future__ import annotations

import json

import pytest

from compare import norm_rows, spark_rows
from feedlens.operators import insights
from feedlens.operators.cleaning import clean_feed
from feedlens.schemas import FEEDS
from feedlens.sources.messages import topic_feed_raw

# Invented posts for the test: (ind, copies, unique_id, category, poster_name,
# follower_count, country, timestamp, first_name, last_name, age, date_joined).
POSTS = [
    (1, 2, "u1", "art", "ana", "500", "Chile", "2020-01-01T00:00:00", "Ann", "Lee", 18, "2015-03-01T08:00:00"),
    (2, 1, "u2", "diy", "bo", "2k", "Chile", "2020-12-31T23:59:59", "An", "nLee", 24, "2015-04-01T08:00:00"),
    (3, 1, "u3", "art", "cy", "1M", "Peru", "2021-05-01T12:00:00", "Cy", "Ode", 24, "2016-03-01T08:00:00"),
    (4, 1, "u4", "art", "User Info Error", "User Info Error", "Peru", "2021-06-01T12:00:00", "Di", None, 50, "2016-04-01T08:00:00"),
    (5, 1, "u5", "diy", "ed", "1M", "Peru", "unknown", "Ed", "Fox", 17, "2016-05-01T08:00:00"),
    (6, 1, "u6", "diy", "flo", "7", None, None, "Flo", "Gil", 51, "2017-03-01T08:00:00"),
]


@pytest.fixture(scope="module")
def feeds(spark):
    messages = []
    offset = 0
    for ind, copies, uid, cat, poster, fc, country, ts, first, last, age, joined in POSTS:
        for _ in range(copies):
            pin = {"index": ind, "unique_id": uid, "title": "t", "description": "d", "poster_name": poster,
                   "follower_count": fc, "tag_list": "a,b", "is_image_or_video": "image", "image_src": "x",
                   "downloaded": 1, "save_location": "Local save in /data/" + cat, "category": cat}
            messages.append(("studio.pin", 0, offset, json.dumps(pin)))
            if country is not None:
                geo = {"ind": ind, "timestamp": ts, "latitude": 1.0, "longitude": 2.0, "country": country}
                messages.append(("studio.geo", 0, offset, json.dumps(geo)))
            user = {"ind": ind, "first_name": first, "last_name": last, "age": age, "date_joined": joined}
            messages.append(("studio.user", 0, offset, json.dumps(user)))
            offset += 1
    df = spark.createDataFrame(messages, "topic string, partition int, offset bigint, value string")
    return {f: clean_feed(f, topic_feed_raw(df, f)).cache() for f in FEEDS}


def rows(df):
    return norm_rows(spark_rows(df))


def test_q1(feeds):
    got = rows(insights.top_category_by_country(feeds["pin"], feeds["geo"]))
    assert got == norm_rows([("Peru", "art", 2), ("Chile", "art", 1), ("Chile", "diy", 1)])


def test_q2(feeds):
    got = rows(insights.top_category_by_year(feeds["pin"], feeds["geo"]))
    assert got == norm_rows([("art", 2, 2021), ("art", 1, 2020), ("diy", 1, 2020), ("diy", 1, None)])


def test_q3(feeds):
    q3a = insights.top_poster_by_country(feeds["pin"], feeds["geo"])
    assert rows(q3a) == norm_rows([("Peru", 1000000, "cy"), ("Chile", 2000, "bo")])
    assert spark_rows(insights.country_of_top_poster(q3a)) == [("Peru", 1000000)]


def test_q4(feeds):
    got = rows(insights.top_category_by_age_group(feeds["pin"], feeds["user"]))
    assert got == norm_rows([("art", 2, "18-24"), ("art", 1, "36-50"), ("diy", 1, "50+"), ("diy", 1, None)])


def test_q5_copies_weigh(feeds):
    want = norm_rows([("18-24", 500), ("36-50", None), ("50+", 7), (None, 1000000)])
    assert rows(insights.median_followers_by_age_group(feeds["pin"], feeds["user"])) == want
    assert rows(insights.exact_median_followers_by_age_group(feeds["pin"], feeds["user"])) == want


def test_q6(feeds):
    assert rows(insights.users_joined_by_year(feeds["user"])) == norm_rows([(2015, 1), (2016, 2), (2017, 1)])


def test_q7(feeds):
    want = norm_rows([(2015, 500), (2016, 1000000), (2017, 7)])
    assert rows(insights.median_followers_by_join_year(feeds["pin"], feeds["user"])) == want
    assert rows(insights.exact_median_followers_by_join_year(feeds["pin"], feeds["user"])) == want


def test_q8_order(feeds):
    want = [(None, 2016, 1000000), ("18-24", 2016, 1000000), ("18-24", 2015, 500), ("36-50", 2016, None), ("50+", 2017, 7)]
    assert spark_rows(insights.median_followers_by_age_group_and_join_year(feeds["pin"], feeds["user"])) == want
    assert spark_rows(insights.exact_median_followers_by_age_group_and_join_year(feeds["pin"], feeds["user"])) == want
