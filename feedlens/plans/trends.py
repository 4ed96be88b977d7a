"""Jobs on how posts, posters and sign-ups develop over the archived feeds, and on related tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import activity, trends
from feedlens.plans.batch import publish_clean_feeds
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, archived_feeds, topic_messages
from feedlens.schemas import FEEDS
from feedlens.sources.messages import topic_feed_clean
from feedlens.sources.tables import new_run_dir, scan_table_path, scan_view, write_table


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sign-up year, how many of its users posted in each year."""
    f = archived_feeds(spark, data_dir, {"geo": ["ind", "timestamp"], "user": ["ind", "user_name", "date_joined"]})
    return trends.signup_cohort_activity(f["geo"], f["user"])


def poster_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each poster's follower count changed between their earliest and latest post."""
    f = archived_feeds(spark, data_dir, {"pin": ["ind", "poster_name", "follower_count"], "geo": ["ind", "timestamp"]})
    return trends.poster_follower_growth(f["pin"], f["geo"])


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags used together, to suggest further tags for a post."""
    return trends.related_tags(archived_feeds(spark, data_dir, {"pin": ["unique_id", "tag_list"]})["pin"])


def post_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and posters by country, year, category and age group, from the published clean views."""
    publish_clean_feeds(topic_messages(spark, data_dir), new_run_dir(spark, "post_dashboard_cube"))
    return trends.post_dashboard_cube(*[scan_view(spark, feed) for feed in FEEDS])


def daily_category_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a country's leading categories changed, had the daily batch run on every past day.

    Each day's leaders are stored in folder ``leaders/run_date=<day>`` of the run, and
    table ``category_leaders`` then shows this run's days in place of an earlier run's.
    """
    messages = topic_messages(spark, data_dir)
    last_day = messages.select(F.to_date(F.max("timestamp"))).first()[0]
    sent = F.to_date("msg_timestamp").alias("day")
    pin = topic_feed_clean(messages, "pin", with_metadata=True, columns=["ind", "category", "unique_id"])
    geo = topic_feed_clean(messages, "geo", with_metadata=True, columns=["ind", "country"])
    run = new_run_dir(spark, "daily_category_leader_changes")
    history = write_table(
        trends.category_count_history(pin.select("*", sent), geo.select("*", sent), last_day),
        "category_count_history",
        f"{run}/history",
    )
    leaders = trends.daily_leaders(history)
    write_table(leaders, "category_leaders", f"{run}/leaders", partition_by=["run_date"])
    stored = scan_table_path(spark, f"{run}/leaders", schema=leaders.schema)
    return trends.leader_changes(stored, history, last_day)


def active_posters_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active posters per country in the 1, 7 and 28 days up to each date, from one stored summary per country and day.

    The summaries stay in tables ``poster_sketches`` and ``follower_summaries``, where
    :func:`feedlens.operators.activity.activity_between` answers any other range of days.
    """
    f = archived_feeds(spark, data_dir, {"pin": ["ind", "poster_name", "follower_count"], "geo": ["ind", "country", "timestamp"]})
    run = new_run_dir(spark, "active_posters_over_time")
    posters = write_table(activity.poster_sketches(f["pin"], f["geo"]), "poster_sketches", f"{run}/posters")
    followers = write_table(activity.follower_summaries(f["pin"], f["geo"]), "follower_summaries", f"{run}/followers")
    return activity.active_posters_over_time(posters, followers)


# Reference SQL (DuckDB dialect).
# Exact counts, which the job estimates, and the sorted values behind each median.
EXACT_ACTIVE_POSTERS_SQL = ARCHIVED_FEEDS_SQL + """
, joined AS (
    SELECT country, CAST("timestamp" AS DATE) AS day, poster_name, follower_count FROM pin_geo WHERE "timestamp" IS NOT NULL
),
dated AS (
    SELECT j.*, CAST(unnest(generate_series(day, least(day + 27, (SELECT max(day) FROM joined)), INTERVAL 1 DAY)) AS DATE) AS "date"
    FROM joined j
)
SELECT country, "date", count(DISTINCT CASE WHEN day = "date" THEN poster_name END) AS posters_1,
       count(DISTINCT CASE WHEN day > "date" - 7 THEN poster_name END) AS posters_7, count(DISTINCT poster_name) AS posters_28,
       list_sort(list(follower_count) FILTER (follower_count IS NOT NULL)) AS follower_counts
FROM dated GROUP BY country, "date"
"""

SIGNUP_COHORT_ACTIVITY_SQL = ARCHIVED_FEEDS_SQL + """
, joined AS (
    SELECT CAST(year(u.date_joined) AS INTEGER) AS join_year, CAST(year(g."timestamp") AS INTEGER) AS active_year, u.user_name
    FROM geo g JOIN users u ON g.ind = u.ind
)
SELECT join_year, active_year, count(DISTINCT user_name) AS active_users, cohort_users,
       CASE WHEN cohort_users > 0 THEN count(DISTINCT user_name) / cohort_users END AS active_share
FROM joined JOIN (
    SELECT CAST(year(date_joined) AS INTEGER) AS y, count(DISTINCT user_name) AS cohort_users FROM users GROUP BY y
) ON join_year IS NOT DISTINCT FROM y
GROUP BY join_year, active_year, cohort_users
"""

POSTER_FOLLOWER_GROWTH_SQL = ARCHIVED_FEEDS_SQL + """
, r AS (
    SELECT *, min("timestamp") OVER (PARTITION BY poster_name) AS first_posted,
           max("timestamp") OVER (PARTITION BY poster_name) AS last_posted
    FROM pin_geo WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL AND "timestamp" IS NOT NULL
),
e AS (
    SELECT poster_name, count(DISTINCT ind) AS posts, first_posted, last_posted,
           max(follower_count) FILTER (WHERE "timestamp" = first_posted) AS first_followers,
           max(follower_count) FILTER (WHERE "timestamp" = last_posted) AS last_followers
    FROM r GROUP BY poster_name, first_posted, last_posted
)
SELECT *, CAST(last_followers AS BIGINT) - first_followers AS growth FROM e
"""

RELATED_TAGS_SQL = ARCHIVED_FEEDS_SQL + """
, t AS (
    SELECT DISTINCT unique_id, tag
    FROM (SELECT unique_id, unnest(string_split(tag_list, ',')) AS tag FROM pin WHERE unique_id IS NOT NULL)
    WHERE tag <> ''
),
n AS (SELECT tag, count(*) AS posts FROM t GROUP BY tag),
p AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS posts
    FROM t a JOIN t b ON a.unique_id = b.unique_id AND a.tag <> b.tag GROUP BY ALL
)
SELECT p.tag, p.related_tag, p.posts, p.posts / (a.posts + b.posts - p.posts) AS similarity
FROM p JOIN n a ON p.tag = a.tag JOIN n b ON p.related_tag = b.tag
"""

POST_DASHBOARD_CUBE_SQL = ARCHIVED_FEEDS_SQL + """
, j AS (
    SELECT pg.country, pg."year", up.category, up.age_groups, up.unique_id, up.poster_name
    FROM user_pin up JOIN (SELECT DISTINCT ind, country, CAST(year("timestamp") AS INTEGER) AS "year" FROM geo) pg
      ON up.ind = pg.ind
)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping("year") = 0 THEN 'year' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(age_groups) = 0 THEN 'age_groups' END) AS dimensions,
       country, "year", category, age_groups, count(DISTINCT unique_id) AS posts, count(DISTINCT poster_name) AS posters
FROM j GROUP BY CUBE (country, "year", category, age_groups)
HAVING count(*) > 0
"""

DAILY_CATEGORY_LEADER_CHANGES_SQL = ARCHIVED_FEEDS_SQL + """
, days AS (
    SELECT CAST(unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY)) AS DATE) AS d
    FROM topic_messages
),
located AS (
    SELECT g.country, p.category, p.unique_id, greatest(p.msg_ts, g.msg_ts)::DATE AS known
    FROM pin_meta p JOIN geo_raw g ON p.ind = g.ind
),
counts AS (
    SELECT d, country, category, count(DISTINCT unique_id) AS n FROM days JOIN located ON known <= d GROUP BY ALL
),
ranked AS (SELECT *, n = max(n) OVER (PARTITION BY d, country) AS leads FROM counts),
compared AS (
    SELECT t.d, t.country, t.category, t.n, t.leads, coalesce(y.leads, false) AS led
    FROM ranked t LEFT JOIN ranked y ON y.d = t.d - 1 AND y.country IS NOT DISTINCT FROM t.country
                                    AND y.category IS NOT DISTINCT FROM t.category
)
SELECT d AS run_date, country, category, CASE WHEN leads THEN 'entered' ELSE 'left' END AS change, n AS category_count
FROM compared WHERE leads <> led
"""
