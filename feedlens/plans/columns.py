"""Jobs that apply single cleaning rules and joins, for inspection and reuse.

The first group works on the source tables (``post_source``, ``author_source``);
the joins work on the clean archived feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, concat_names, parse_abbreviated_count, strip_marker
from feedlens.operators.cleaning import follower_count_parse_failures as parse_failures
from feedlens.operators.cleaning import null_sentinels
from feedlens.operators.relational import join_pin_geo, join_user_pin, rows_at_offset
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, archived_feeds, topic_messages
from feedlens.sources.messages import topic_feed_raw
from feedlens.sources.tables import read_source


def null_post_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``post_source`` with every 'missing' placeholder replaced by NULL."""
    return null_sentinels(read_source(spark, data_dir, "post_source"))


def parse_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower count text beside its integer value."""
    posts = read_source(spark, data_dir, "post_source")
    return posts.select(
        "index",
        F.col("follower_count").alias("follower_count_text"),
        parse_abbreviated_count("follower_count").alias("follower_count"),
    )


def follower_count_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower-count texts of archived post records that fail to parse, by frequency."""
    return parse_failures(topic_feed_raw(topic_messages(spark, data_dir), "pin"))


def strip_save_location_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save locations reduced to their path."""
    posts = read_source(spark, data_dir, "post_source")
    return posts.select("index", strip_marker("save_location").alias("save_location"))


def author_user_names(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """User names built from first and last name."""
    authors = read_source(spark, data_dir, "author_source")
    return authors.select("ind", concat_names("first_name", "last_name", sep).alias("user_name"))


def age_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author record with its age group."""
    authors = read_source(spark, data_dir, "author_source")
    return authors.select("ind", "age", age_group("age").alias("age_groups"))


def post_at_offset(spark: SparkSession, data_dir: str, offset: int = 100, n: int = 5) -> DataFrame:
    """Source posts at positions ``offset`` .. ``offset + n - 1`` of the id order."""
    posts = read_source(spark, data_dir, "post_source")
    return rows_at_offset(posts, "index", offset, n)


def join_posts_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean post record paired with every location record of the post."""
    f = archived_feeds(spark, data_dir)
    return join_pin_geo(f["pin"], f["geo"])


def join_authors_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean author record paired with every post record of the post."""
    f = archived_feeds(spark, data_dir)
    return join_user_pin(f["user"], f["pin"])


# Reference SQL (DuckDB dialect).
NULL_POST_PLACEHOLDERS_SQL = """
SELECT "index", unique_id,
    CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
    CASE WHEN description IN ('No description available', 'No description available Story format') THEN NULL ELSE description END AS description,
    CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
    CASE WHEN follower_count = 'User Info Error' THEN NULL ELSE follower_count END AS follower_count,
    CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
    is_image_or_video,
    CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
    downloaded, save_location, category
FROM post_source
"""

PARSE_FOLLOWER_COUNTS_SQL = r"""
WITH t AS (
    SELECT "index", follower_count, trim(follower_count) AS s,
           regexp_extract(trim(follower_count), '^([0-9]+)', 1) AS i,
           regexp_extract(trim(follower_count), '^[0-9]+\.([0-9]+)', 1) AS f,
           CASE right(trim(follower_count), 1) WHEN 'k' THEN 3 WHEN 'M' THEN 6 ELSE 0 END AS z
    FROM post_source
)
SELECT "index", follower_count AS follower_count_text,
    CASE WHEN regexp_full_match(s, '[0-9]+(\.[0-9]+)?[kM]?') AND length(ltrim(i, '0')) <= 12
         THEN TRY_CAST(CAST(i AS HUGEINT) * CAST(10 ** z AS HUGEINT)
                       + CASE WHEN z > 0 THEN CAST(rpad(left(f, z), z, '0') AS HUGEINT) ELSE 0 END AS INTEGER)
    END AS follower_count
FROM t
"""

FOLLOWER_COUNT_PARSE_FAILURES_SQL = ARCHIVED_FEEDS_SQL + r"""
SELECT follower_count AS follower_count_text, count(*) AS records
FROM pin_raw
WHERE follower_count IS NOT NULL AND follower_count <> 'User Info Error'
  AND (CASE WHEN regexp_full_match(fc_text, '[0-9]+(\.[0-9]+)?[kM]?') AND length(ltrim(fc_int, '0')) <= 12
            THEN TRY_CAST(CAST(fc_int AS HUGEINT) * CAST(10 ** fc_zeros AS HUGEINT)
                          + CASE WHEN fc_zeros > 0 THEN CAST(rpad(left(fc_frac, fc_zeros), fc_zeros, '0') AS HUGEINT) ELSE 0 END
                          AS INTEGER)
       END) IS NULL
GROUP BY follower_count
ORDER BY records DESC, follower_count_text
"""

STRIP_SAVE_LOCATION_MARKER_SQL = """
SELECT "index", replace(save_location, 'Local save in ', '') AS save_location FROM post_source
"""

AUTHOR_USER_NAMES_SQL = """
SELECT ind, first_name || last_name AS user_name FROM author_source
"""

AGE_GROUP_LABELS_SQL = """
SELECT ind, age,
    CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'
         WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age > 50 THEN '50+' END AS age_groups
FROM author_source
"""

POST_AT_OFFSET_SQL = """
SELECT * FROM post_source ORDER BY "index" LIMIT 5 OFFSET 100
"""

JOIN_POSTS_LOCATIONS_SQL = ARCHIVED_FEEDS_SQL + """
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category, country, coordinates, "timestamp"
FROM pin_geo
"""

JOIN_AUTHORS_POSTS_SQL = ARCHIVED_FEEDS_SQL + """
SELECT ind, user_name, age, date_joined, unique_id, title, description, follower_count, poster_name, tag_list,
       is_image_or_video, image_src, save_location, category
FROM user_pin
"""

BATCH_CLEAN_POSTS_SQL = ARCHIVED_FEEDS_SQL + "SELECT * FROM pin"
BATCH_CLEAN_LOCATIONS_SQL = ARCHIVED_FEEDS_SQL + "SELECT * FROM geo"
BATCH_CLEAN_AUTHORS_SQL = ARCHIVED_FEEDS_SQL + "SELECT * FROM users"
