"""Jobs on trends, related tags and recovery agree with their reference SQL and hold on crafted rows."""

from __future__ import annotations

import base64
import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from feedlens.operators import recovery, trends
from feedlens.plans import recovery as R
from feedlens.plans import trends as P

CASES = [
    (P.signup_cohort_activity, P.SIGNUP_COHORT_ACTIVITY_SQL),
    (P.poster_follower_growth, P.POSTER_FOLLOWER_GROWTH_SQL),
    (P.related_tags, P.RELATED_TAGS_SQL),
    (P.post_dashboard_cube, P.POST_DASHBOARD_CUBE_SQL),
    (P.daily_category_leader_changes, P.DAILY_CATEGORY_LEADER_CHANGES_SQL),
    (R.unified_posts, R.UNIFIED_POSTS_SQL),
    (R.recover_quarantined_records, R.RECOVER_QUARANTINED_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, duck_views, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


@pytest.mark.parametrize("job", [j for j, _ in CASES], ids=[j.__name__ for j, _ in CASES])
def test_empty_tables_give_no_rows(spark, sf001, job):
    data_dir = tempfile.mkdtemp(prefix="feedlens-empty-")
    for name in ("topic_messages.parquet", "stream_records.parquet"):
        pq.write_table(pq.read_table(os.path.join(sf001, name)).slice(0, 0), os.path.join(data_dir, name))
    assert job(spark, data_dir).count() == 0


def test_stored_leaders_can_be_read_by_name_and_day(spark, sf001):
    P.daily_category_leader_changes(spark, sf001)
    stored = spark.table("category_leaders")
    days = {r[0] for r in stored.select("run_date").distinct().collect()}
    assert len(days) > 1 and all(isinstance(d, datetime.date) for d in days)
    again = P.daily_category_leader_changes(spark, sf001)
    assert spark.table("category_leaders").count() == stored.count() and again.count() > 0


def test_leaders_enter_and_leave(spark):
    d = [datetime.date(2024, 3, i) for i in range(1, 6)]
    pin = spark.createDataFrame(
        [(1, "a", "u1", d[0]), (2, "b", "u2", d[1]), (3, "b", "u3", d[3]), (4, None, None, d[0]), (1, "a", "u1", d[4])],
        "ind long, category string, unique_id string, day date",
    )
    geo = spark.createDataFrame([(i, None, d[0]) for i in (1, 2, 3, 4)], "ind long, country string, day date")
    history = trends.category_count_history(pin, geo, d[4])
    got = trends.leader_changes(trends.daily_leaders(history), history, d[4]).collect()
    assert sorted((r.run_date, r.category, r.change, r.category_count) for r in got) == [
        (d[0], "a", "entered", 1),
        (d[1], "b", "entered", 1),
        (d[3], "a", "left", 1),
    ]


def test_damaged_records_are_repaired(spark):
    # Payloads made up for the test: partition key, payload, expected post id (None: not recovered).
    cases = [
        ("5", '{"index": "5x", "title": "t"}', 5),
        ("6", '{"index": 6.0}', 6),
        ("7", '{"index": "99999999999999999999"}', 7),
        ("8", '{"index": {"a": [1]}}', 8),
        ("9", base64.b64encode(b'{"index": 10}').decode(), 10),
        ("11", base64.b64encode(b'{"index": true, "title": "t"}').decode(), 11),
        ("12", '{"index": 12}', None),  # was never damaged
        ("13", '{"index": 99999999999999999999}', None),
        ("14", '{"index": null}', None),
        ("15", '{"title": "t"}', None),
        ("pk-legacy", '{"index": "x"}', None),
        ("99999999999999999999", '{"index": "x"}', None),
        ("16", base64.b64encode(b'{"index": 16}').decode().rstrip("=") + "\n", None),
        ("17", '{"index": "x", "title": "cut', None),
    ]
    rows = [(key, bytearray(p.encode()), "feeds-studio-pin", "s", str(i)) for i, (key, p, _) in enumerate(cases)]
    records = spark.createDataFrame(
        rows * 2, "partition_key string, data binary, stream string, shard_id string, sequence_number string"
    )
    got = sorted((int(r.sequence_number), r.ind) for r in recovery.recovered_feeds(records).collect())
    assert got == [(i, ind) for i, (_, _, ind) in enumerate(cases) if ind is not None]
