"""Jobs that run the stream pipelines over a data folder until the input is drained.

Each job reads the folder's ``stream_records`` (or ``topic_messages``) files as
a stream from the earliest record, with an available-now trigger, and returns the
resulting table. Tables and checkpoints lie in a lasting folder per job and data
folder: the next run, in whichever session, adds only records that are new. Pointed
at a live source with a processing-time trigger, the same functions run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import delivery, insights
from feedlens.plans.batch import NINE_ANSWERS_SQL
from feedlens.plans.feeds import ARCHIVED_FEEDS_SQL, STREAMED_FEEDS_SQL, topic_messages
from feedlens.streaming import archive as A
from feedlens.streaming import stateful as ST
from feedlens.streaming.compaction import LiveCounts
from feedlens.streaming.feeds import (
    NO_FILE_TOO_OLD,
    STREAM_RECORD_SCHEMA,
    STREAM_TABLE,
    TOPIC_MESSAGE_SCHEMA,
    await_all,
    file_stream,
    label_feeds,
    stream_append_table,
    stream_pipeline,
    stream_source,
)
from feedlens.sources.archive import read_archive
from feedlens.sources.messages import topic_feed_clean
from feedlens.sources.tables import job_dir, new_run_dir, write_table


def _records(spark: SparkSession, data_dir: str):
    return lambda: file_stream(spark, f"{data_dir.rstrip('/')}/stream_records.parquet", STREAM_RECORD_SCHEMA)


def _messages(spark: SparkSession, data_dir: str):
    return lambda: file_stream(spark, f"{data_dir.rstrip('/')}/topic_messages.parquet", TOPIC_MESSAGE_SCHEMA)


def run_feed_streams(spark: SparkSession, data_dir: str, feeds) -> dict[str, DataFrame]:
    """Bring the stream tables of ``feeds`` up to date with their record streams.

    All jobs share these tables, so each record is cleaned once whichever job comes first.
    """
    run = job_dir(spark, "feed_streams", data_dir)
    await_all(stream_pipeline(_records(spark, data_dir), run, feeds=feeds))
    return {f: filled_table(spark, STREAM_TABLE[f]) for f in feeds}


def filled_table(spark: SparkSession, name: str) -> DataFrame:
    """A table as the stream that just ended has left it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _append(stream: DataFrame, table: str, run: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``stream`` to ``table``, with files and checkpoint in the job's folder ``run``."""
    return stream_append_table(stream, table, f"{run}/checkpoints/{table}", f"{run}/tables/{table}", trigger)


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feed_streams(spark, data_dir, ["pin"])["pin"]


def stream_clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feed_streams(spark, data_dir, ["geo"])["geo"]


def stream_clean_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feed_streams(spark, data_dir, ["user"])["user"]


def stream_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stream jobs at once; their tables stacked with a ``feed`` label."""
    return label_feeds(run_feed_streams(spark, data_dir, ["pin", "geo", "user"]))


def answers_over_streamed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine answers computed over the tables the stream jobs filled."""
    t = run_feed_streams(spark, data_dir, ["pin", "geo", "user"])
    return insights.label_answers(insights.nine_answers(t["pin"], t["geo"], t["user"], sort=False))


def stream_deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post feed into ``pin_unique``, each post once."""
    run = job_dir(spark, "stream_deduplicate_posts", data_dir)
    q = _append(ST.deduplicated_posts(_records(spark, data_dir)()), "pin_unique", run)
    await_all({"pin": q})
    return filled_table(spark, "pin_unique")


def stream_category_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live distinct-post counts per (country, category) from the two streams.

    One stream joins posts and locations, a second one keeps the counts of what
    the first has joined. Neither goes over old records again.
    """
    run = job_dir(spark, "stream_category_counts_by_country", data_dir)
    records = _records(spark, data_dir)
    pairs = ST.category_pairs(records(), records())
    await_all({"pairs": _append(pairs, "category_pairs", run)})
    joined = stream_source(spark, "parquet", f"{run}/tables/category_pairs", pairs.schema, NO_FILE_TOO_OLD)
    group = ["country", "category"]
    await_all({"counts": _append(ST.count_updates(joined, group, "unique_id"), "category_count_updates", run)})
    return ST.latest_counts(filled_table(spark, "category_count_updates"), group, "category_count")


def start_trending_categories(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start counting the posts of each hour and category into table ``trending_category_updates``.

    With a trigger such as ``{"processingTime": "1 minute"}`` it runs until stopped;
    by default it takes what is available. :func:`trending_categories` reads the result,
    also while it runs.
    """
    run = job_dir(spark, "stream_trending_categories", data_dir)
    updates = ST.count_updates(ST.hourly_posts(_records(spark, data_dir)()), ["hour_start", "category"], "ind")
    return _append(updates, "trending_category_updates", run, trigger)


def trending_categories(spark: SparkSession) -> DataFrame:
    """Posts per hour and category so far, each with its change from the hour before."""
    updates = filled_table(spark, "trending_category_updates")
    return ST.hourly_change(ST.latest_counts(updates, ["hour_start", "category"], "posts"))


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour and category and what each category gained, brought up to date from the post stream."""
    await_all({"trending": start_trending_categories(spark, data_dir)})
    return trending_categories(spark)


def compact_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both live count tables, kept small while their streams go on: posts per country and category, and per hour and category.

    Each stream compacts its counts every few updates, and once more when it has caught up.
    """
    run = job_dir(spark, "compact_live_counts", data_dir)
    records = _records(spark, data_dir)
    pairs = ST.category_pairs(records(), records())
    await_all({"pairs": _append(pairs, "compacted_category_pairs", run)})
    joined = stream_source(spark, "parquet", f"{run}/tables/compacted_category_pairs", pairs.schema, NO_FILE_TOO_OLD)
    countries = LiveCounts(spark, f"{run}/countries", "country string, category string")
    hours = LiveCounts(spark, f"{run}/hours", "hour_start timestamp_ntz, category string")
    await_all(
        {
            "countries": countries.start(ST.count_updates(joined, countries.group, "unique_id"), f"{run}/checkpoints/countries"),
            "hours": hours.start(ST.count_updates(ST.hourly_posts(records()), hours.group, "ind"), f"{run}/checkpoints/hours"),
        }
    )
    countries.compact()
    hours.compact()
    return label_live_counts(countries.read("posts"), ST.hourly_change(hours.read("posts")))


def label_live_counts(countries: DataFrame, hours: DataFrame) -> DataFrame:
    """Both live tables as one, told apart by ``live_table``."""
    by_country = countries.select(
        F.lit("countries").alias("live_table"), "country", F.lit(None).cast("timestamp_ntz").alias("hour_start"),
        "category", "posts", F.lit(None).cast("long").alias("change"),
    )
    by_hour = hours.select(F.lit("hours"), F.lit(None).cast("string"), "hour_start", "category", "posts", "change")
    return by_country.union(by_hour)


def stream_archive_feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed topics with a stream; the archive as read back."""
    run = job_dir(spark, "stream_archive_feed_topics", data_dir)
    q = A.stream_archive_topics(_messages(spark, data_dir)(), f"{run}/topics", f"{run}/checkpoints/archive")
    await_all({"archive": q})
    return read_archive(spark, f"{run}/topics")


def incremental_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive messages not yet cleaned; the three tables, labelled."""
    run = job_dir(spark, "incremental_clean_archive", data_dir)
    await_all(A.start_incremental_clean(_messages(spark, data_dir), run))
    return label_feeds({f: filled_table(spark, t) for f, t in A.INCREMENTAL_TABLE.items()})


def compare_batch_and_stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post row counts that differ between the archive and stream post tables."""
    archived = topic_feed_clean(topic_messages(spark, data_dir), "pin", columns=["ind"])
    batch_pin = write_table(archived, "pin_compared", new_run_dir(spark, "compare_batch_and_stream_posts"))
    run = job_dir(spark, "compare_batch_and_stream_posts", data_dir)
    tables = {"pin": "pin_stream_compared"}
    await_all(stream_pipeline(_records(spark, data_dir), run, feeds=["pin"], tables=tables))
    stream_pin = filled_table(spark, tables["pin"])
    return delivery.compare_batch_and_stream(batch_pin, stream_pin)


# Reference SQL (DuckDB dialect).
_LABELLED_FEEDS_SQL = """
SELECT 'pin' AS feed, ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category, NULL AS country, CAST(NULL AS DOUBLE[]) AS coordinates,
       CAST(NULL AS TIMESTAMP) AS "timestamp", NULL AS user_name, CAST(NULL AS INTEGER) AS age,
       CAST(NULL AS TIMESTAMP) AS date_joined
FROM pin
UNION ALL
SELECT 'geo', ind, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, country, coordinates, "timestamp",
       NULL, NULL, NULL
FROM geo
UNION ALL
SELECT 'user', ind, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       user_name, age, date_joined
FROM users
"""

STREAM_CLEAN_POSTS_SQL = STREAMED_FEEDS_SQL + "SELECT * FROM pin"
STREAM_CLEAN_LOCATIONS_SQL = STREAMED_FEEDS_SQL + "SELECT * FROM geo"
STREAM_CLEAN_AUTHORS_SQL = STREAMED_FEEDS_SQL + "SELECT * FROM users"
STREAM_ALL_FEEDS_SQL = STREAMED_FEEDS_SQL + _LABELLED_FEEDS_SQL
INCREMENTAL_CLEAN_ARCHIVE_SQL = ARCHIVED_FEEDS_SQL + _LABELLED_FEEDS_SQL
ANSWERS_OVER_STREAMED_TABLES_SQL = STREAMED_FEEDS_SQL + NINE_ANSWERS_SQL

STREAM_DEDUPLICATE_POSTS_SQL = STREAMED_FEEDS_SQL + """
SELECT DISTINCT ON (ind) * FROM pin WHERE ind IS NOT NULL
"""

STREAM_CATEGORY_COUNTS_BY_COUNTRY_SQL = STREAMED_FEEDS_SQL + """
SELECT country, category, count(DISTINCT unique_id) AS category_count FROM pin_geo GROUP BY country, category
"""

STREAM_TRENDING_CATEGORIES_SQL = STREAMED_FEEDS_SQL + """
, hourly AS (
    SELECT date_trunc('hour', msg_ts) AS hour_start, category, count(DISTINCT ind) AS posts
    FROM pin_meta WHERE ind IS NOT NULL GROUP BY ALL
)
SELECT h.hour_start, h.category, h.posts, h.posts - coalesce(b.posts, 0) AS change
FROM hourly h LEFT JOIN hourly b
  ON b.hour_start = h.hour_start - INTERVAL 1 HOUR AND b.category IS NOT DISTINCT FROM h.category
"""

COMPACT_LIVE_COUNTS_SQL = f"""
SELECT 'countries' AS live_table, country, CAST(NULL AS TIMESTAMP) AS hour_start, category, category_count AS posts,
       CAST(NULL AS BIGINT) AS change
FROM ({STREAM_CATEGORY_COUNTS_BY_COUNTRY_SQL})
UNION ALL
SELECT 'hours', NULL, hour_start, category, posts, change FROM ({STREAM_TRENDING_CATEGORIES_SQL})
"""

STREAM_ARCHIVE_FEED_TOPICS_SQL = r"""
SELECT topic, "partition", value FROM topic_messages WHERE regexp_full_match(topic, 'studio\.(pin|geo|user)')
"""

COMPARE_BATCH_AND_STREAM_POSTS_SQL = r"""
WITH batch_ids AS (
    SELECT CASE WHEN json_type(v, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.index') AS BIGINT) END AS ind
    FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v
          FROM (SELECT CASE WHEN json_valid(value) THEN value END AS v0 FROM topic_messages WHERE topic = 'studio.pin'))
),
stream_ids AS (
    SELECT CASE WHEN json_type(v, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.index') AS BIGINT) END AS ind
    FROM (SELECT CASE WHEN json_type(v0) = 'OBJECT' THEN v0 END AS v
          FROM (SELECT CASE WHEN json_valid(t) THEN t END AS v0
                FROM (SELECT coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS t FROM stream_records
                      WHERE stream = 'feeds-studio-pin')))
),
b AS (SELECT ind, count(*) AS n FROM batch_ids WHERE ind IS NOT NULL GROUP BY ind),
s AS (SELECT ind, count(*) AS n FROM stream_ids WHERE ind IS NOT NULL GROUP BY ind)
SELECT coalesce(b.ind, s.ind) AS ind, coalesce(b.n, 0) AS batch_rows, coalesce(s.n, 0) AS stream_rows
FROM b FULL OUTER JOIN s ON b.ind = s.ind
WHERE coalesce(b.n, 0) <> coalesce(s.n, 0)
"""
