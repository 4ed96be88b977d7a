"""Jobs that check delivery: latest copies, orphans, copy counts, damage, order, load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import delivery, insights
from feedlens.operators.dedup import latest_per_key
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, archived_feeds, stream_records, topic_messages
from feedlens.schemas import CLEAN_COLUMNS
from feedlens.sources.messages import decode_stream_payloads as decode_payloads
from feedlens.sources.messages import topic_feed_clean
from feedlens.sources.tables import new_run_dir, write_table

SEND_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]


# Orphan and copy-count checks only need post ids.
IDS_ONLY = {"pin": ["ind"], "geo": ["ind"], "user": ["ind"]}


def latest_archived(messages: DataFrame, feed: str, columns=None) -> DataFrame:
    """One clean record per ``ind`` of ``feed``: the copy sent last.

    ``columns`` (default all) limits the clean columns kept (and parsed).
    """
    wanted = CLEAN_COLUMNS[feed] if columns is None else ["ind", *[c for c in columns if c != "ind"]]
    clean = topic_feed_clean(messages, feed, with_metadata=True, columns=wanted)
    return latest_per_key(clean, "ind", SEND_ORDER, wanted[1:])


def latest_post_per_ind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean post feed reduced to its latest copy per post, stored as ``pin_latest``."""
    latest = latest_archived(topic_messages(spark, data_dir), "pin")
    return write_table(latest, "pin_latest", new_run_dir(spark, "latest_post_per_ind") + "/pin_latest")


def dedup_median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median followers per age group, each post counted once."""
    messages = topic_messages(spark, data_dir)
    return insights.dedup_median_followers_by_age_group(
        latest_archived(messages, "pin", ["follower_count"]), latest_archived(messages, "user", ["age", "date_joined"])
    )


def orphan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, IDS_ONLY)
    return delivery.orphan_posts(f["pin"], f["geo"], f["user"])


def feed_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    f = archived_feeds(spark, data_dir, IDS_ONLY)
    return delivery.feed_delivery_reconciliation(f["pin"], f["geo"], f["user"])


def unparseable_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records without a readable post id, stored as table ``quarantine``."""
    payloads = delivery.delivered_payloads(topic_messages(spark, data_dir), stream_records(spark, data_dir))
    bad = delivery.unparseable_records(payloads)
    return write_table(bad, "quarantine", new_run_dir(spark, "unparseable_feed_records") + "/quarantine")


def stream_partition_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.partition_key_load(stream_records(spark, data_dir))


def stream_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.shard_load(stream_records(spark, data_dir))


def out_of_order_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_messages(topic_messages(spark, data_dir))


def decode_stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post payloads of the post stream, uncleaned, with sequence numbers."""
    return decode_payloads(stream_records(spark, data_dir), "pin")


# Reference SQL (DuckDB dialect).
LATEST_POST_PER_IND_SQL = ARCHIVED_FEEDS_SQL + """
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category
FROM (SELECT *, row_number() OVER (PARTITION BY ind ORDER BY msg_ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM pin_meta WHERE ind IS NOT NULL)
WHERE rn = 1
"""

DEDUP_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = ARCHIVED_FEEDS_SQL + """
, lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ind ORDER BY msg_ts DESC, "partition" DESC, "offset" DESC) AS rn
                        FROM pin_meta WHERE ind IS NOT NULL) WHERE rn = 1),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ind ORDER BY msg_ts DESC, "partition" DESC, "offset" DESC) AS rn
                      FROM user_meta WHERE ind IS NOT NULL) WHERE rn = 1)
SELECT CASE WHEN lu.age BETWEEN 18 AND 24 THEN '18-24' WHEN lu.age BETWEEN 25 AND 35 THEN '25-35'
            WHEN lu.age BETWEEN 36 AND 50 THEN '36-50' WHEN lu.age > 50 THEN '50+' END AS age_groups,
       CAST(quantile_disc(lp.follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM lu JOIN lp ON lu.ind = lp.ind
GROUP BY 1
"""

ORPHAN_POSTS_SQL = ARCHIVED_FEEDS_SQL + """
SELECT ind, has_location, has_author FROM (
    SELECT p.ind,
           EXISTS (SELECT 1 FROM geo g WHERE g.ind = p.ind) AS has_location,
           EXISTS (SELECT 1 FROM users u WHERE u.ind = p.ind) AS has_author
    FROM (SELECT DISTINCT ind FROM pin WHERE ind IS NOT NULL) p
) WHERE NOT (has_location AND has_author)
"""

FEED_DELIVERY_RECONCILIATION_SQL = ARCHIVED_FEEDS_SQL + """
, ids AS (SELECT ind FROM pin UNION SELECT ind FROM geo UNION SELECT ind FROM users),
c AS (
    SELECT i.ind,
           (SELECT count(*) FROM pin p WHERE p.ind = i.ind) AS pin_copies,
           (SELECT count(*) FROM geo g WHERE g.ind = i.ind) AS geo_copies,
           (SELECT count(*) FROM users u WHERE u.ind = i.ind) AS user_copies
    FROM ids i WHERE i.ind IS NOT NULL
)
SELECT * FROM c WHERE NOT (pin_copies = geo_copies AND geo_copies = user_copies)
"""

STREAM_PARTITION_KEY_LOAD_SQL = """
SELECT stream, partition_key, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY stream) AS share
FROM stream_records GROUP BY stream, partition_key
ORDER BY records DESC, stream, partition_key
"""

STREAM_SHARD_LOAD_SQL = """
SELECT stream, shard_id, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY stream) AS share
FROM stream_records GROUP BY stream, shard_id
ORDER BY records DESC, stream, shard_id
"""

OUT_OF_ORDER_TOPIC_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
r AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM m
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor(date_diff('microsecond', "timestamp", prev_max) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE date_diff('microsecond', "timestamp", prev_max) > 3600000000
"""

UNPARSEABLE_FEED_RECORDS_SQL = r"""
WITH p AS (
    SELECT 'topic' AS source, topic AS name, CAST("offset" AS VARCHAR) AS position,
           regexp_extract(topic, '\.([^.]+)$', 1) AS feed, value AS payload
    FROM topic_messages WHERE regexp_full_match(topic, 'studio\.(pin|geo|user)')
    UNION ALL
    SELECT 'stream', stream, sequence_number, regexp_extract(stream, '-([^-]+)$', 1),
           coalesce(try(decode(data)), CAST(data AS VARCHAR))
    FROM stream_records
),
v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS v0 FROM p),
o AS (SELECT *, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS obj FROM v)
SELECT source, name, position, payload FROM o
WHERE obj IS NULL
   OR json_type(obj, CASE WHEN feed = 'pin' THEN '$.index' ELSE '$.ind' END) NOT IN ('BIGINT', 'UBIGINT')
   OR json_type(obj, CASE WHEN feed = 'pin' THEN '$.index' ELSE '$.ind' END) IS NULL
   OR TRY_CAST(json_extract(obj, CASE WHEN feed = 'pin' THEN '$.index' ELSE '$.ind' END) AS BIGINT) IS NULL
"""

DECODE_STREAM_PAYLOADS_SQL = """
WITH s AS (
    SELECT sequence_number, coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS t
    FROM stream_records WHERE stream = 'feeds-studio-pin'
),
a AS (SELECT sequence_number, CASE WHEN json_valid(t) THEN t END AS v0 FROM s),
b AS (SELECT sequence_number, CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v FROM a)
SELECT sequence_number,
    CASE WHEN json_type(v, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.index') AS BIGINT) END AS "index",
    json_extract_string(v, '$.unique_id') AS unique_id,
    json_extract_string(v, '$.title') AS title,
    json_extract_string(v, '$.description') AS description,
    json_extract_string(v, '$.poster_name') AS poster_name,
    json_extract_string(v, '$.follower_count') AS follower_count,
    json_extract_string(v, '$.tag_list') AS tag_list,
    json_extract_string(v, '$.is_image_or_video') AS is_image_or_video,
    json_extract_string(v, '$.image_src') AS image_src,
    CASE WHEN json_type(v, '$.downloaded') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.downloaded') AS INTEGER) END AS downloaded,
    json_extract_string(v, '$.save_location') AS save_location,
    json_extract_string(v, '$.category') AS category
FROM b
"""
