"""Jobs that complete the post tables: both transports merged, damaged records repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import recovery
from feedlens.plans.feeds import FEEDS_FROM_RECORDS_SQL, stream_records, topic_messages
from feedlens.sources.tables import new_run_dir, write_table


def unified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and stream merged into table ``unified_posts``: each post once, with location and author."""
    posts = recovery.unified_posts(topic_messages(spark, data_dir), stream_records(spark, data_dir))
    return write_table(posts, "unified_posts", new_run_dir(spark, "unified_posts"))


def recover_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records without a readable post id, repaired and cleaned into table ``recovered_records``."""
    recovered = recovery.recovered_feeds(stream_records(spark, data_dir))
    return write_table(recovered, "recovered_records", new_run_dir(spark, "recover_quarantined_records"))


# Reference SQL (DuckDB dialect). Archive and stream records go through the clean
# feed CTEs together; a stream record has no partition and gets its place in the
# stream's order as offset.
UNIFIED_POSTS_SQL = r"""
WITH msg AS (
    SELECT topic, "partition", "offset", "timestamp" AS msg_ts, CASE WHEN json_valid(value) THEN value END AS v0
    FROM topic_messages WHERE topic IN ('studio.pin', 'studio.geo', 'studio.user')
    UNION ALL
    SELECT replace(stream, 'feeds-studio-', 'studio.'), NULL, row_number() OVER (ORDER BY sequence_number, shard_id),
           approximate_arrival_timestamp, CASE WHEN json_valid(t) THEN t END
    FROM (SELECT *, coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS t FROM stream_records)
    WHERE stream IN ('feeds-studio-pin', 'feeds-studio-geo', 'feeds-studio-user')
),
""" + FEEDS_FROM_RECORDS_SQL + """
, p AS (SELECT DISTINCT ON (ind) * FROM pin_meta WHERE ind IS NOT NULL
      ORDER BY ind, "partition" IS NULL, msg_ts DESC, "partition" DESC, "offset" DESC),
g AS (SELECT DISTINCT ON (ind) * FROM geo_meta WHERE ind IS NOT NULL
      ORDER BY ind, "partition" IS NULL, msg_ts DESC, "partition" DESC, "offset" DESC),
u AS (SELECT DISTINCT ON (ind) * FROM user_meta WHERE ind IS NOT NULL
      ORDER BY ind, "partition" IS NULL, msg_ts DESC, "partition" DESC, "offset" DESC)
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src,
       save_location, category, country, coordinates, "timestamp", user_name, age, date_joined
FROM p FULL JOIN g USING (ind) FULL JOIN u USING (ind)
"""

# A repaired payload goes through the same CTEs; its offset leads back to the record.
RECOVER_QUARANTINED_RECORDS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT stream, shard_id, sequence_number, partition_key,
           CASE WHEN stream = 'feeds-studio-pin' THEN 'index' ELSE 'ind' END AS field,
           coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS t
    FROM stream_records WHERE stream IN ('feeds-studio-pin', 'feeds-studio-geo', 'feeds-studio-user')
),
decoded AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[A-Za-z0-9+/]+={0,2}') AND length(t) % 4 = 0
                   THEN try(decode(from_base64(t))) ELSE t END AS d
    FROM texts
),
objects AS (
    SELECT *, t <> d AS was_encoded, CASE WHEN json_type(o) = 'OBJECT' THEN o END AS v, json_type(o, '$.' || field) AS kind
    FROM (SELECT *, CASE WHEN json_valid(d) THEN d END AS o FROM decoded)
),
repaired AS MATERIALIZED (
    SELECT stream, shard_id, sequence_number, row_number() OVER (ORDER BY stream, sequence_number, shard_id) AS id,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN v
                ELSE json_merge_patch(v, json_object(field, CAST(partition_key AS BIGINT))) END AS v
    FROM objects
    WHERE v IS NOT NULL AND kind <> 'NULL'
      AND CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN was_encoded
               ELSE regexp_full_match(partition_key, '[0-9]+') AND TRY_CAST(partition_key AS BIGINT) IS NOT NULL END
),
msg AS (
    SELECT replace(stream, 'feeds-studio-', 'studio.') AS topic, NULL AS "partition", id AS "offset", NULL AS msg_ts, v AS v0
    FROM repaired
),
""" + FEEDS_FROM_RECORDS_SQL + """
SELECT replace(r.stream, 'feeds-studio-', '') AS feed, r.shard_id, r.sequence_number, coalesce(p.ind, g.ind, u.ind) AS ind,
       unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src,
       save_location, category, country, coordinates, g."timestamp", user_name, age, date_joined
FROM repaired r LEFT JOIN pin_meta p ON p."offset" = r.id LEFT JOIN geo_meta g ON g."offset" = r.id
                LEFT JOIN user_meta u ON u."offset" = r.id
"""
