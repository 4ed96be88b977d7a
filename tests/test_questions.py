"""The questions over the topic archive agree with their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_order, assert_same_rows, duck_rows, norm_rows, spark_rows
from feedlens.plans import questions as Q

EXACT = [
    ("top_category_by_country", Q.TOP_CATEGORY_BY_COUNTRY_SQL),
    ("top_category_by_year", Q.TOP_CATEGORY_BY_YEAR_SQL),
    ("top_poster_by_country", Q.TOP_POSTER_BY_COUNTRY_SQL),
    ("country_of_top_poster", Q.COUNTRY_OF_TOP_POSTER_SQL),
    ("top_category_by_age_group", Q.TOP_CATEGORY_BY_AGE_GROUP_SQL),
    ("users_joined_by_year", Q.USERS_JOINED_BY_YEAR_SQL),
    ("distinct_posts_by_country_category", Q.DISTINCT_POSTS_BY_COUNTRY_CATEGORY_SQL),
    ("distinct_posts_by_year_category", Q.DISTINCT_POSTS_BY_YEAR_CATEGORY_SQL),
    ("top_k_posters_by_followers", Q.TOP_K_POSTERS_BY_FOLLOWERS_SQL),
    ("exact_median_followers_by_age_group", Q.EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL),
    ("exact_median_followers_by_join_year", Q.EXACT_MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL),
    ("exact_median_followers_by_age_group_and_join_year", Q.EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL),
]

# At these sizes the sketch holds every value, so its medians are exact.
SKETCHED = [
    ("median_followers_by_age_group", Q.MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL),
    ("median_followers_by_join_year", Q.MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL),
    ("median_followers_by_age_group_and_join_year", Q.MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL),
    ("approx_median_followers_by_category", Q.APPROX_MEDIAN_FOLLOWERS_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,sql", EXACT + SKETCHED, ids=[n for n, _ in EXACT + SKETCHED])
def test_question_matches_reference_sql(spark, duck_views, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(Q, name)(spark, data_dir)
    assert_same_rows(df, duck_views(data_dir), sql)


@pytest.mark.parametrize(
    "name,sql,keys",
    [
        ("top_category_by_country", Q.TOP_CATEGORY_BY_COUNTRY_SQL, [2]),
        ("top_category_by_year", Q.TOP_CATEGORY_BY_YEAR_SQL, [2]),
        ("top_poster_by_country", Q.TOP_POSTER_BY_COUNTRY_SQL, [1]),
        ("top_category_by_age_group", Q.TOP_CATEGORY_BY_AGE_GROUP_SQL, [1]),
        ("median_followers_by_age_group_and_join_year", Q.MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL, [0, 1]),
        ("top_k_posters_by_followers", Q.TOP_K_POSTERS_BY_FOLLOWERS_SQL, [0, 1, 2]),
    ],
)
def test_answers_are_sorted(spark, duck_views, sf01, name, sql, keys):
    assert_same_order(getattr(Q, name)(spark, sf01), duck_views(sf01), sql, keys)


def test_approx_distinct_within_bounds(spark, duck_views, odd):
    got = {(r[0], r[1]): r[2] for r in spark_rows(Q.approx_distinct_posts_by_country_category(spark, odd))}
    want = {(r[0], r[1]): r[2] for r in duck_rows(duck_views(odd), Q.DISTINCT_POSTS_BY_COUNTRY_CATEGORY_SQL)}
    assert set(got) == set(want)
    for k, exact in want.items():
        if exact <= 1:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.15 * exact


def test_repeating_input_rows_changes_nothing(spark, sf01):
    from feedlens.operators import insights
    from feedlens.plans.feeds import archived_feeds

    f = archived_feeds(spark, sf01)
    doubled = {k: v.unionAll(v) for k, v in f.items()}
    for fn, args in [
        (insights.top_category_by_country, ("pin", "geo")),
        (insights.top_category_by_year, ("pin", "geo")),
        (insights.top_poster_by_country, ("pin", "geo")),
        (insights.top_category_by_age_group, ("pin", "user")),
    ]:
        a = norm_rows(spark_rows(fn(*[f[x] for x in args])))
        b = norm_rows(spark_rows(fn(*[doubled[x] for x in args])))
        assert a == b, fn.__name__
    a = norm_rows(spark_rows(insights.users_joined_by_year(f["user"])))
    b = norm_rows(spark_rows(insights.users_joined_by_year(doubled["user"])))
    assert a == b
