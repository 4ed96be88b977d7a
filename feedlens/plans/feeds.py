"""Shared inputs of the jobs: the clean feeds read from a data folder.

A data folder holds the source tables and the transports as Parquet files
(``<name>.parquet``): ``topic_messages`` (the topic archive), ``stream_records``
and the three source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import FEEDS
from feedlens.sources.messages import topic_feed_clean
from feedlens.sources.tables import read_source


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "topic_messages")


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "stream_records")


def archived_feeds(spark: SparkSession, data_dir: str, columns: dict | None = None) -> dict[str, DataFrame]:
    """Clean ``pin``, ``geo`` and ``user`` frames parsed from the topic archive.

    ``columns`` maps a feed to the clean columns a job reads; only those feeds
    are built and only the payload fields behind their columns are parsed.
    """
    messages = topic_messages(spark, data_dir)
    if columns is None:
        return {feed: topic_feed_clean(messages, feed) for feed in FEEDS}
    return {feed: topic_feed_clean(messages, feed, columns=cols) for feed, cols in columns.items()}


# Reference SQL (DuckDB dialect) for the clean feeds, used by tests as an
# independent statement of the cleaning rules. A transport part defines the CTE
# msg (topic, partition, offset, msg_ts, v0) over topic messages or stream
# records; the shared part defines pin, geo, users and the joined pin_geo and
# user_pin. Queries append their own SELECT.
TOPIC_RECORDS_SQL = r"""
WITH msg AS (
    SELECT topic, "partition", "offset", "timestamp" AS msg_ts,
           CASE WHEN json_valid(value) THEN value END AS v0
    FROM topic_messages
    WHERE topic IN ('studio.pin', 'studio.geo', 'studio.user')
),
"""

STREAM_RECORDS_SQL = r"""
WITH msg AS (
    SELECT replace(stream, 'feeds-studio-', 'studio.') AS topic, CAST(NULL AS INTEGER) AS "partition",
           CAST(NULL AS BIGINT) AS "offset", approximate_arrival_timestamp AS msg_ts,
           CASE WHEN json_valid(t) THEN t END AS v0
    FROM (SELECT *, coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS t FROM stream_records)
    WHERE stream IN ('feeds-studio-pin', 'feeds-studio-geo', 'feeds-studio-user')
),
"""

FEEDS_FROM_RECORDS_SQL = r"""
rec AS (
    SELECT topic, "partition", "offset", msg_ts,
           CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v
    FROM msg
),
pin_raw AS (
    SELECT "partition", "offset", msg_ts,
        CASE WHEN json_type(v, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.index') AS BIGINT) END AS "index",
        json_extract_string(v, '$.unique_id') AS unique_id,
        json_extract_string(v, '$.title') AS title,
        json_extract_string(v, '$.description') AS description,
        json_extract_string(v, '$.poster_name') AS poster_name,
        json_extract_string(v, '$.follower_count') AS follower_count,
        trim(json_extract_string(v, '$.follower_count')) AS fc_text,
        regexp_extract(trim(json_extract_string(v, '$.follower_count')), '^([0-9]+)', 1) AS fc_int,
        regexp_extract(trim(json_extract_string(v, '$.follower_count')), '^[0-9]+\.([0-9]+)', 1) AS fc_frac,
        CASE right(trim(json_extract_string(v, '$.follower_count')), 1) WHEN 'k' THEN 3 WHEN 'M' THEN 6 ELSE 0 END AS fc_zeros,
        json_extract_string(v, '$.tag_list') AS tag_list,
        json_extract_string(v, '$.is_image_or_video') AS is_image_or_video,
        json_extract_string(v, '$.image_src') AS image_src,
        json_extract_string(v, '$.save_location') AS save_location,
        json_extract_string(v, '$.category') AS category
    FROM rec WHERE topic = 'studio.pin'
),
pin_meta AS (
    SELECT "partition", "offset", msg_ts,
        "index" AS ind,
        unique_id,
        CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END AS title,
        CASE WHEN description IN ('No description available', 'No description available Story format') THEN NULL ELSE description END AS description,
        CASE WHEN regexp_full_match(fc_text, '[0-9]+(\.[0-9]+)?[kM]?') AND length(ltrim(fc_int, '0')) <= 12
             THEN TRY_CAST(CAST(fc_int AS HUGEINT) * CAST(10 ** fc_zeros AS HUGEINT)
                           + CASE WHEN fc_zeros > 0 THEN CAST(rpad(left(fc_frac, fc_zeros), fc_zeros, '0') AS HUGEINT) ELSE 0 END
                           AS INTEGER)
        END AS follower_count,
        CASE WHEN poster_name = 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
        CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
        is_image_or_video,
        CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END AS image_src,
        replace(save_location, 'Local save in ', '') AS save_location,
        category
    FROM pin_raw
),
pin AS (
    SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
           is_image_or_video, image_src, save_location, category
    FROM pin_meta
),
geo_raw AS (
    SELECT "partition", "offset", msg_ts,
        CASE WHEN json_type(v, '$.ind') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.ind') AS BIGINT) END AS ind,
        json_extract_string(v, '$.timestamp') AS ts_text,
        CASE WHEN json_type(v, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN json_type(v, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.longitude') AS DOUBLE) END AS longitude,
        json_extract_string(v, '$.country') AS country
    FROM rec WHERE topic = 'studio.geo'
),
geo_meta AS (
    SELECT "partition", "offset", msg_ts, ind, country, [latitude, longitude] AS coordinates,
        CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS "timestamp"
    FROM geo_raw
),
geo AS (
    SELECT ind, country, coordinates, "timestamp" FROM geo_meta
),
user_raw AS (
    SELECT "partition", "offset", msg_ts,
        CASE WHEN json_type(v, '$.ind') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.ind') AS BIGINT) END AS ind,
        json_extract_string(v, '$.first_name') AS first_name,
        json_extract_string(v, '$.last_name') AS last_name,
        CASE WHEN json_type(v, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.age') AS INTEGER) END AS age,
        json_extract_string(v, '$.date_joined') AS joined_text
    FROM rec WHERE topic = 'studio.user'
),
user_meta AS (
    SELECT "partition", "offset", msg_ts, ind, first_name || last_name AS user_name, age,
        CASE WHEN regexp_full_match(joined_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(joined_text, '%Y-%m-%dT%H:%M:%S') END AS date_joined
    FROM user_raw
),
users AS (
    SELECT ind, user_name, age, date_joined FROM user_meta
),
pin_geo AS (
    SELECT p.*, g.country, g.coordinates, g."timestamp", CAST(year(g."timestamp") AS INTEGER) AS "year"
    FROM pin p JOIN geo g ON p.ind = g.ind
),
user_pin AS (
    SELECT u.*, p.unique_id, p.title, p.description, p.follower_count, p.poster_name, p.tag_list,
           p.is_image_or_video, p.image_src, p.save_location, p.category,
           CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
                WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '50+' END AS age_groups,
           CAST(year(u.date_joined) AS INTEGER) AS post_year
    FROM users u JOIN pin p ON u.ind = p.ind
)
"""

ARCHIVED_FEEDS_SQL = TOPIC_RECORDS_SQL + FEEDS_FROM_RECORDS_SQL
STREAMED_FEEDS_SQL = STREAM_RECORDS_SQL + FEEDS_FROM_RECORDS_SQL
