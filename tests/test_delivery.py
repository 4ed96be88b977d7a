"""Delivery checks agree with their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_order, assert_same_rows
from feedlens.plans import delivery as D

CASES = [
    (D.latest_post_per_ind, D.LATEST_POST_PER_IND_SQL),
    (D.dedup_median_followers_by_age_group, D.DEDUP_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL),
    (D.orphan_posts, D.ORPHAN_POSTS_SQL),
    (D.feed_delivery_reconciliation, D.FEED_DELIVERY_RECONCILIATION_SQL),
    (D.stream_partition_key_load, D.STREAM_PARTITION_KEY_LOAD_SQL),
    (D.out_of_order_topic_messages, D.OUT_OF_ORDER_TOPIC_MESSAGES_SQL),
    (D.unparseable_feed_records, D.UNPARSEABLE_FEED_RECORDS_SQL),
    (D.decode_stream_payloads, D.DECODE_STREAM_PAYLOADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, duck_views, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


def test_partition_key_load_order_and_shares(spark, duck_views, sf01):
    df = D.stream_partition_key_load(spark, sf01)
    assert_same_order(df, duck_views(sf01), D.STREAM_PARTITION_KEY_LOAD_SQL, [2])
    totals = {}
    for r in df.collect():
        totals[r.stream] = totals.get(r.stream, 0) + r.share
    assert all(abs(v - 1) < 1e-9 for v in totals.values())


def test_late_messages_across_blocks(spark):
    import datetime

    from feedlens.operators.delivery import late_messages

    t0 = datetime.datetime(2024, 3, 1)
    h = datetime.timedelta(hours=1)
    rows = [
        ("a", 0, 0, t0 + 5 * h),
        ("a", 0, 1, t0 + 6 * h),
        ("a", 0, 2, t0 + 6 * h - datetime.timedelta(seconds=3600)),  # exactly one hour: not late
        ("a", 0, 3, t0 + 1 * h),  # 5 hours behind offset 1
        ("a", 0, 3, t0 + 1 * h),  # a copy
        ("a", 0, 7, t0 + 4 * h + datetime.timedelta(microseconds=1)),
        ("a", 1, 0, t0),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp_ntz")
    for block in (1, 2, 3, 1 << 20):
        got = sorted((r.offset, r.lateness_seconds) for r in late_messages(df, block_size=block).collect())
        assert got == [(3, 18000), (7, 7199)], block


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shard_load(spark, duck_views, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = D.stream_shard_load(spark, data_dir)
    assert_same_rows(df, duck_views(data_dir), D.STREAM_SHARD_LOAD_SQL)
    assert_same_order(df, duck_views(data_dir), D.STREAM_SHARD_LOAD_SQL, [0, 1, 2])


def test_unparseable_records_on_crafted_payloads(spark):
    from feedlens.operators.delivery import delivered_payloads, unparseable_records

    # Payloads made up for the test, each with the expected verdict.
    cases = [
        ('{"index": 5, "title": "ok"}', "pin", False),
        ('{"index": -5}', "pin", False),
        ('{"index": 5, "extra": [1, 2]}', "pin", False),
        ('{"index": 5, "downloaded": "yes"}', "pin", False),
        ('{"ind": 5}', "pin", True),  # the post feed's key is index
        ('{"index": "5"}', "pin", True),
        ('{"index": 5.0}', "pin", True),
        ('{"index": 1e3}', "pin", True),
        ('{"index": true}', "pin", True),
        ('{"index": null}', "pin", True),
        ('{"index": 99999999999999999999}', "pin", True),
        ('{}', "pin", True),
        ('[{"index": 5}]', "pin", True),
        ('{"index": 5, "title": "cut', "pin", True),
        ('eyJpbmRleCI6IDV9', "pin", True),
        ('{"ind": 7, "age": "twenty-3"}', "user", False),
        ('{"ind": "7x"}', "user", True),
        ('{"ind": 7}', "geo", False),
    ]
    messages = spark.createDataFrame(
        [(f"studio.{feed}", 0, i, v) for i, (v, feed, _) in enumerate(cases)],
        "topic string, partition int, offset bigint, value string",
    )
    records = spark.createDataFrame([], "stream string, sequence_number string, data binary")
    got = {int(r.position) for r in unparseable_records(delivered_payloads(messages, records)).collect()}
    assert got == {i for i, (_, _, bad) in enumerate(cases) if bad}
