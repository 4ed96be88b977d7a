"""Cleaning rules, single-rule jobs and joins agree with their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from feedlens.plans import batch as B
from feedlens.plans import columns as C

CASES = [
    (C.null_post_placeholders, C.NULL_POST_PLACEHOLDERS_SQL),
    (C.parse_follower_counts, C.PARSE_FOLLOWER_COUNTS_SQL),
    (C.strip_save_location_marker, C.STRIP_SAVE_LOCATION_MARKER_SQL),
    (C.author_user_names, C.AUTHOR_USER_NAMES_SQL),
    (C.age_group_labels, C.AGE_GROUP_LABELS_SQL),
    (C.post_at_offset, C.POST_AT_OFFSET_SQL),
    (C.join_posts_locations, C.JOIN_POSTS_LOCATIONS_SQL),
    (C.join_authors_posts, C.JOIN_AUTHORS_POSTS_SQL),
    (B.batch_clean_posts, C.BATCH_CLEAN_POSTS_SQL),
    (B.batch_clean_locations, C.BATCH_CLEAN_LOCATIONS_SQL),
    (B.batch_clean_authors, C.BATCH_CLEAN_AUTHORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, duck_views, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


def test_batch_clean_replaces_table_on_retry(spark, sf001):
    first = B.batch_clean_posts(spark, sf001).count()
    second = B.batch_clean_posts(spark, sf001)
    assert second.count() == first
    assert spark.table("pin").count() == first
    assert spark.table("global_temp.pin").count() == first
    assert spark.table("global_temp.pin_uncleaned").count() == first


def test_clean_schemas(spark, sf001):
    from feedlens.schemas import CLEAN_SCHEMA

    for job, feed in [(B.batch_clean_posts, "pin"), (B.batch_clean_locations, "geo"), (B.batch_clean_authors, "user")]:
        got = job(spark, sf001).schema
        assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in CLEAN_SCHEMA[feed].fields]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_archive_answers(spark, duck_views, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(B.batch_archive_answers(spark, data_dir), duck_views(data_dir), B.BATCH_ARCHIVE_ANSWERS_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_follower_count_parse_failures(spark, duck_views, request, folder):
    from compare import assert_same_order

    data_dir = request.getfixturevalue(folder)
    df = C.follower_count_parse_failures(spark, data_dir)
    assert_same_rows(df, duck_views(data_dir), C.FOLLOWER_COUNT_PARSE_FAILURES_SQL)
    assert_same_order(df, duck_views(data_dir), C.FOLLOWER_COUNT_PARSE_FAILURES_SQL, [0, 1])
