"""Answers from tables folded and bucketed per post: same results, and joins without a shuffle."""

from __future__ import annotations

import re

import pytest

from feedlens.operators import insights
from feedlens.plans.batch import answers_from_posts, publish_clean_feeds
from feedlens.plans.feeds import topic_messages
from feedlens.sources.tables import new_run_dir


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feeds(spark, request):
    run = new_run_dir(spark, "test_by_post")
    clean = publish_clean_feeds(topic_messages(spark, request.getfixturevalue(request.param)), run)
    return clean, answers_from_posts(clean, run)


def test_folded_feeds_give_the_same_answers(feeds):
    clean, found = feeds
    plain = insights.nine_answers(clean["pin"], clean["geo"], clean["user"], sort=False)
    rows = [sorted(insights.label_answers(a).collect(), key=str) for a in (plain, found)]
    assert rows[0] == rows[1] and rows[0]


def test_joins_by_post_need_no_shuffle(spark, feeds):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pin, geo, user = (spark.table(f"{feed}_by_post") for feed in ("pin", "geo", "user"))
        for answer in (
            insights.distinct_posts_by_country_category(pin, geo),
            insights.top_poster_by_country(pin, geo),
            insights.top_category_by_age_group(pin, user),
            insights.follower_histogram(pin, user),
        ):
            plan = answer._jdf.queryExecution().executedPlan().toString()
            assert "Join" in plan and not re.search(r"Exchange hashpartitioning\(ind#", plan)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
