"""Jobs that answer the questions over the archived feeds.

Each job reads ``topic_messages`` from the data folder, cleans the feeds it
needs and returns the answer as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import insights
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, archived_feeds

# Clean columns each kind of question reads; only the payload fields behind
# them are parsed.
POSTS_BY_PLACE = {"pin": ["ind", "category", "unique_id"], "geo": ["ind", "country"]}
POSTS_BY_YEAR = {"pin": ["ind", "category", "unique_id"], "geo": ["ind", "timestamp"]}
POSTERS_BY_PLACE = {"pin": ["ind", "follower_count", "poster_name"], "geo": ["ind", "country"]}
POSTS_BY_AUTHOR = {"pin": ["ind", "category", "unique_id"], "user": ["ind", "age", "date_joined"]}
FOLLOWERS_BY_AUTHOR = {"pin": ["ind", "follower_count"], "user": ["ind", "age", "date_joined"]}
AUTHOR_NAMES = {"user": ["user_name", "date_joined"]}
FOLLOWERS_BY_CATEGORY = {"pin": ["category", "follower_count"]}
FOLLOWERS_BY_POSTER = {"pin": ["poster_name", "follower_count"]}


def top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_PLACE)
    return insights.top_category_by_country(f["pin"], f["geo"])


def top_category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_YEAR)
    return insights.top_category_by_year(f["pin"], f["geo"])


def top_poster_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTERS_BY_PLACE)
    return insights.top_poster_by_country(f["pin"], f["geo"])


def country_of_top_poster(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTERS_BY_PLACE)
    return insights.country_of_top_poster(insights.top_poster_by_country(f["pin"], f["geo"]))


def top_category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_AUTHOR)
    return insights.top_category_by_age_group(f["pin"], f["user"])


def median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.median_followers_by_age_group(f["pin"], f["user"])


def users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, AUTHOR_NAMES)
    return insights.users_joined_by_year(f["user"])


def median_followers_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.median_followers_by_join_year(f["pin"], f["user"])


def median_followers_by_age_group_and_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.median_followers_by_age_group_and_join_year(f["pin"], f["user"])


def distinct_posts_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_PLACE)
    return insights.distinct_posts_by_country_category(f["pin"], f["geo"])


def distinct_posts_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_YEAR)
    return insights.distinct_posts_by_year_category(f["pin"], f["geo"])


def approx_distinct_posts_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, POSTS_BY_PLACE)
    return insights.approx_distinct_posts_by_country_category(f["pin"], f["geo"])


def approx_median_followers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_CATEGORY)
    return insights.approx_median_followers_by_category(f["pin"])


def top_k_posters_by_followers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_POSTER)
    return insights.top_k_posters_by_followers(f["pin"], k)


def exact_median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.exact_median_followers_by_age_group(f["pin"], f["user"])


def exact_median_followers_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.exact_median_followers_by_join_year(f["pin"], f["user"])


def exact_median_followers_by_age_group_and_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, FOLLOWERS_BY_AUTHOR)
    return insights.exact_median_followers_by_age_group_and_join_year(f["pin"], f["user"])


# Reference SQL (DuckDB dialect), each a complete query over topic_messages.
# Tests run them as an independent statement of each answer.
DISTINCT_POSTS_BY_COUNTRY_CATEGORY_SQL = ARCHIVED_FEEDS_SQL + """
SELECT country, category, count(DISTINCT unique_id) AS category_count
FROM pin_geo GROUP BY country, category
"""

DISTINCT_POSTS_BY_YEAR_CATEGORY_SQL = ARCHIVED_FEEDS_SQL + """
SELECT "year", category, count(DISTINCT unique_id) AS category_count
FROM pin_geo GROUP BY "year", category
"""

TOP_CATEGORY_BY_COUNTRY_SQL = ARCHIVED_FEEDS_SQL + """
, counts AS (
    SELECT country, category, count(DISTINCT unique_id) AS category_count
    FROM pin_geo GROUP BY country, category
)
SELECT c.country, c.category, c.category_count FROM counts c
WHERE c.category_count = (SELECT max(x.category_count) FROM counts x WHERE x.country IS NOT DISTINCT FROM c.country)
ORDER BY c.category_count DESC
"""

TOP_CATEGORY_BY_YEAR_SQL = ARCHIVED_FEEDS_SQL + """
, counts AS (
    SELECT "year", category, count(DISTINCT unique_id) AS category_count
    FROM pin_geo GROUP BY "year", category
)
SELECT c.category, c.category_count, c."year" FROM counts c
WHERE c.category_count = (SELECT max(x.category_count) FROM counts x WHERE x."year" IS NOT DISTINCT FROM c."year")
ORDER BY c."year" DESC NULLS LAST
"""

TOP_POSTER_BY_COUNTRY_SQL = ARCHIVED_FEEDS_SQL + """
SELECT country, follower_count, poster_name FROM (
    SELECT country, follower_count, poster_name,
           row_number() OVER (PARTITION BY country ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
    FROM pin_geo
) WHERE rn = 1
ORDER BY follower_count DESC NULLS LAST
"""

COUNTRY_OF_TOP_POSTER_SQL = ARCHIVED_FEEDS_SQL + """
SELECT country, follower_count FROM (
    SELECT country, follower_count, poster_name,
           row_number() OVER (PARTITION BY country ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
    FROM pin_geo
) WHERE rn = 1
ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST
LIMIT 1
"""

TOP_CATEGORY_BY_AGE_GROUP_SQL = ARCHIVED_FEEDS_SQL + """
, counts AS (
    SELECT age_groups, category, count(DISTINCT unique_id) AS category_count
    FROM user_pin GROUP BY age_groups, category
)
SELECT c.category, c.category_count, c.age_groups FROM counts c
WHERE c.category_count = (SELECT max(x.category_count) FROM counts x WHERE x.age_groups IS NOT DISTINCT FROM c.age_groups)
ORDER BY c.category_count DESC
"""

MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = ARCHIVED_FEEDS_SQL + """
SELECT age_groups, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM user_pin GROUP BY age_groups
"""

USERS_JOINED_BY_YEAR_SQL = ARCHIVED_FEEDS_SQL + """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, count(DISTINCT user_name) AS number_of_users_joined
FROM users GROUP BY 1
"""

MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = ARCHIVED_FEEDS_SQL + """
SELECT post_year, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM user_pin GROUP BY post_year
"""

MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL = ARCHIVED_FEEDS_SQL + """
SELECT age_groups, post_year, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM user_pin GROUP BY age_groups, post_year
ORDER BY age_groups ASC NULLS FIRST, post_year DESC NULLS LAST
"""

# The exact forms state the same medians; the sketch's answers are within its
# rank error of them.
EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL
EXACT_MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL
EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL = MEDIAN_FOLLOWERS_BY_AGE_GROUP_AND_JOIN_YEAR_SQL

APPROX_MEDIAN_FOLLOWERS_BY_CATEGORY_SQL = ARCHIVED_FEEDS_SQL + """
SELECT category, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM pin GROUP BY category
"""

TOP_K_POSTERS_BY_FOLLOWERS_SQL = ARCHIVED_FEEDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY follower_count DESC, poster_name ASC) AS INTEGER) AS "rank",
       poster_name, follower_count
FROM (SELECT poster_name, max(follower_count) AS follower_count FROM pin
      WHERE poster_name IS NOT NULL GROUP BY poster_name HAVING max(follower_count) IS NOT NULL)
ORDER BY follower_count DESC, poster_name ASC
LIMIT 10
"""
