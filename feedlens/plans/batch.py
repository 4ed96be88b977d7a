"""The daily batch: read the topic archive, write clean tables, answer the questions.

One Spark application does what a chain of scheduled notebooks would: load
each feed with its declared schema, clean it, store it as a table, publish
raw and clean views under the names the questions read, and compute the nine
answers from the stored tables. Every run writes a fresh folder and replaces
the catalog entries, so a retried run leaves no duplicate rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.cleaning import clean_feed
from feedlens.operators.insights import fold_copies, label_answers, nine_answers, top_category_by_country
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, topic_messages
from feedlens.schemas import FEEDS
from feedlens.sources.messages import topic_feed_raw
from feedlens.sources.tables import new_run_dir, publish_views, scan_view, write_bucketed_table, write_table


def clean_archived_feed(messages: DataFrame, feed: str, run_dir: str, table: str | None = None) -> DataFrame:
    """Parse, clean and store one feed; publish ``<feed>_uncleaned`` and ``<feed>`` views."""
    raw = topic_feed_raw(messages, feed)
    name = table or feed
    clean = write_table(clean_feed(feed, raw), name, f"{run_dir}/{name}")
    publish_views({f"{feed}_uncleaned": raw, feed: clean})
    return clean


def publish_clean_feeds(messages: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Clean and store all three feeds and publish their views."""
    # The three feeds are independent jobs; submitting them together lets their
    # tasks share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        tables = pool.map(lambda feed: clean_archived_feed(messages, feed, run_dir), FEEDS)
        return dict(zip(FEEDS, tables))


def batch_pipeline(spark: SparkSession, messages: DataFrame, run_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean all three feeds into tables and answer the nine questions.

    Returns the clean tables and the labelled answers, stored as table
    ``answers``.
    """
    clean = publish_clean_feeds(messages, run_dir)
    answers = label_answers(answers_from_posts(clean, run_dir))
    return clean, write_table(answers, "answers", f"{run_dir}/answers")


def answers_from_posts(clean: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """The nine answers, from tables in which each feed's records are folded per post.

    The tables ``<feed>_by_post`` are bucketed by ``ind``: each feed is shuffled once,
    after its copies are folded, and no join or grouping by post shuffles again.
    """

    def fold(feed: str) -> DataFrame:
        return write_bucketed_table(fold_copies(feed, clean[feed]), f"{feed}_by_post", f"{run_dir}/{feed}_by_post", "ind")

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        posts = dict(zip(FEEDS, pool.map(fold, FEEDS)))
    return nine_answers(posts["pin"], posts["geo"], posts["user"], sort=False, signups=clean["user"])


def batch_archive_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch over ``<data_dir>/topic_messages.parquet``."""
    _, answers = batch_pipeline(spark, topic_messages(spark, data_dir), new_run_dir(spark, "batch"))
    return answers


def batch_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived post topic into table ``pin``."""
    return clean_archived_feed(topic_messages(spark, data_dir), "pin", new_run_dir(spark, "batch_clean_posts"))


def batch_clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived location topic into table ``geo``."""
    return clean_archived_feed(topic_messages(spark, data_dir), "geo", new_run_dir(spark, "batch_clean_locations"))


def batch_clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived author topic into table ``user``."""
    return clean_archived_feed(topic_messages(spark, data_dir), "user", new_run_dir(spark, "batch_clean_authors"))


def top_category_from_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's leading categories, read from the clean views that the batch publishes to other notebooks."""
    run = new_run_dir(spark, "published_views")
    for feed in ("pin", "geo"):
        clean_archived_feed(topic_messages(spark, data_dir), feed, run)
    return top_category_by_country(scan_view(spark, "pin"), scan_view(spark, "geo"))


# Reference SQL (DuckDB dialect) for the labelled answers, appended to the clean
# feed CTEs of either transport.
NINE_ANSWERS_SQL = """
, c1 AS (SELECT country, category, count(DISTINCT unique_id) AS n FROM pin_geo GROUP BY ALL),
c2 AS (SELECT "year", category, count(DISTINCT unique_id) AS n FROM pin_geo GROUP BY ALL),
c4 AS (SELECT age_groups, category, count(DISTINCT unique_id) AS n FROM user_pin GROUP BY ALL),
q3a AS (
    SELECT country, follower_count, poster_name FROM (
        SELECT country, follower_count, poster_name,
               row_number() OVER (PARTITION BY country ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
        FROM pin_geo) WHERE rn = 1
)
SELECT 'q1' AS answer, country, category, NULL::INTEGER AS "year", NULL AS age_groups, NULL AS poster_name,
       NULL::INTEGER AS follower_count, n AS category_count, NULL::BIGINT AS number_of_users_joined, NULL::INTEGER AS median_follower_count
FROM c1 c WHERE n = (SELECT max(n) FROM c1 x WHERE x.country IS NOT DISTINCT FROM c.country)
UNION ALL
SELECT 'q2', NULL, category, "year", NULL, NULL, NULL, n, NULL, NULL
FROM c2 c WHERE n = (SELECT max(n) FROM c2 x WHERE x."year" IS NOT DISTINCT FROM c."year")
UNION ALL
SELECT 'q3a', country, NULL, NULL, NULL, poster_name, follower_count, NULL, NULL, NULL FROM q3a
UNION ALL
SELECT * FROM (
    SELECT 'q3b', country, NULL, NULL, NULL, NULL, follower_count, NULL, NULL, NULL FROM q3a
    ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'q4', NULL, category, NULL, age_groups, NULL, NULL, n, NULL, NULL
FROM c4 c WHERE n = (SELECT max(n) FROM c4 x WHERE x.age_groups IS NOT DISTINCT FROM c.age_groups)
UNION ALL
SELECT 'q5', NULL, NULL, NULL, age_groups, NULL, NULL, NULL, NULL, CAST(quantile_disc(follower_count, 0.5) AS INTEGER)
FROM user_pin GROUP BY age_groups
UNION ALL
SELECT 'q6', NULL, NULL, CAST(year(date_joined) AS INTEGER), NULL, NULL, NULL, NULL, count(DISTINCT user_name), NULL
FROM users GROUP BY 4
UNION ALL
SELECT 'q7', NULL, NULL, post_year, NULL, NULL, NULL, NULL, NULL, CAST(quantile_disc(follower_count, 0.5) AS INTEGER)
FROM user_pin GROUP BY post_year
UNION ALL
SELECT 'q8', NULL, NULL, post_year, age_groups, NULL, NULL, NULL, NULL, CAST(quantile_disc(follower_count, 0.5) AS INTEGER)
FROM user_pin GROUP BY age_groups, post_year
"""

BATCH_ARCHIVE_ANSWERS_SQL = ARCHIVED_FEEDS_SQL + NINE_ANSWERS_SQL
