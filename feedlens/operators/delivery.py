"""Checks on how the feeds were delivered: gaps, copies, damage, order and load.

Per-post checks tag each side's ids and aggregate them in one pass, so every
comparison is a single shuffle of small rows with partial aggregation; no
outer joins of whole feeds are needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import decode_bytes
from feedlens.functions.json import json_object
from feedlens.schemas import FEED_TOPIC_PATTERN


def _tagged_ids(sides: dict[str, DataFrame], key: str = "ind") -> DataFrame:
    frames = [df.select(F.col(key).alias("ind"), F.lit(tag).alias("_side")) for tag, df in sides.items()]
    return reduce(lambda a, b: a.unionAll(b), frames).where(F.col("ind").isNotNull())


def orphan_posts(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Posts in the post feed whose location or author record never arrived."""
    ids = _tagged_ids({"pin": pin, "geo": geo, "user": user})
    flags = ids.groupBy("ind").agg(
        F.bool_or(F.col("_side") == "pin").alias("_has_post"),
        F.bool_or(F.col("_side") == "geo").alias("has_location"),
        F.bool_or(F.col("_side") == "user").alias("has_author"),
    )
    return flags.where(F.col("_has_post") & ~(F.col("has_location") & F.col("has_author"))).select(
        "ind", "has_location", "has_author"
    )


def copy_counts(sides: dict[str, DataFrame], key: str = "ind") -> DataFrame:
    """Rows per id on each side (0 when absent), one column ``<side>`` per side."""
    ids = _tagged_ids(sides, key)
    return ids.groupBy("ind").agg(
        *[F.count_if(F.col("_side") == tag).alias(tag) for tag in sides]
    )


def feed_delivery_reconciliation(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Ids whose copy counts differ between the three feeds."""
    counts = copy_counts({"pin_copies": pin, "geo_copies": geo, "user_copies": user})
    same = (F.col("pin_copies") == F.col("geo_copies")) & (F.col("geo_copies") == F.col("user_copies"))
    return counts.where(~same)


def compare_batch_and_stream(batch_pin: DataFrame, stream_pin: DataFrame) -> DataFrame:
    """Ids whose row counts differ between the archive-built and stream-built tables."""
    counts = copy_counts({"batch_rows": batch_pin, "stream_rows": stream_pin})
    return counts.where(F.col("batch_rows") != F.col("stream_rows"))


_KEY_SCHEMA = T.StructType([T.StructField("index", T.LongType()), T.StructField("ind", T.LongType())])


def delivered_payloads(messages: DataFrame, records: DataFrame, topic_pattern: str = FEED_TOPIC_PATTERN) -> DataFrame:
    """Topic messages of the feed topics and all stream records, as text payloads.

    Columns: source, name, position, feed and payload.
    """
    topics = messages.where(F.col("topic").rlike(topic_pattern)).select(
        F.lit("topic").alias("source"),
        F.col("topic").alias("name"),
        F.col("offset").cast("string").alias("position"),
        F.regexp_extract("topic", r"\.([^.]+)$", 1).alias("feed"),
        F.col("value").alias("payload"),
    )
    streams = records.select(
        F.lit("stream").alias("source"),
        F.col("stream").alias("name"),
        F.col("sequence_number").alias("position"),
        F.regexp_extract("stream", r"-([^-]+)$", 1).alias("feed"),
        decode_bytes("data").alias("payload"),
    )
    return topics.unionAll(streams)


def unparseable_records(payloads: DataFrame) -> DataFrame:
    """Payloads that are not a JSON object with an integer post id.

    The post id field is ``index`` for the post feed and ``ind`` otherwise. A
    missing, NULL, fractional, quoted or out-of-range id, an empty object,
    base64 text and truncated JSON all qualify; extra or mistyped other fields
    do not.
    """
    keys = json_object(F.col("payload"), _KEY_SCHEMA)
    key = F.when(F.col("feed") == "pin", keys["index"]).otherwise(keys["ind"])
    return payloads.where(key.isNull()).select("source", "name", "position", "payload")


def partition_key_load(records: DataFrame) -> DataFrame:
    """Records and share per (stream, partition key), busiest first.

    Stream totals are a tiny aggregate (one row per stream) joined back, so no
    window has to gather a whole stream in one task.
    """
    per_key = records.groupBy("stream", "partition_key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("stream").agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_key.join(totals, "stream")
        .select("stream", "partition_key", "records", (F.col("records") / F.col("_total")).alias("share"))
        .orderBy(F.desc("records"), "stream", "partition_key")
    )


def shard_load(records: DataFrame) -> DataFrame:
    """Records and share per (stream, shard), busiest first.

    Shows whether the partition keys spread a stream's traffic over its shards.
    """
    per_shard = records.groupBy("stream", "shard_id").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("stream").agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_shard.join(totals, "stream")
        .select("stream", "shard_id", "records", (F.col("records") / F.col("_total")).alias("share"))
        .orderBy(F.desc("records"), "stream", "shard_id")
    )


def late_messages(messages: DataFrame, max_lag_seconds: int = 3600, block_size: int = 1 << 20) -> DataFrame:
    """Messages sent more than ``max_lag_seconds`` before an earlier-offset message.

    Within each (topic, partition) the running maximum send time over smaller
    offsets is computed in blocks of ``block_size`` offsets: one aggregate gives
    each block's maximum, a window over the (few) blocks gives the maximum of
    all earlier blocks, and a window inside each block finishes the running
    maximum. No task ever sorts a whole topic partition. Rows equal in
    (topic, partition, offset) are copies and count once.
    """
    part = ["topic", "partition"]
    msgs = (
        messages.select(*part, "offset", "timestamp")
        .dropDuplicates([*part, "offset"])
        .withColumn("_block", F.floor(F.col("offset") / block_size))
    )
    blocks = msgs.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = msgs.withColumn("_before_in_block", F.max("timestamp").over(inside)).join(blocks, [*part, "_block"])
    prev = F.greatest(F.col("_before_block"), F.col("_before_in_block"))
    lag_us = F.expr("timestampdiff(MICROSECOND, timestamp, _prev)")
    return (
        running.withColumn("_prev", prev)
        .withColumn("_lag_us", lag_us)
        .where(F.col("_lag_us") > max_lag_seconds * 1_000_000)
        .select(*part, "offset", "timestamp", F.floor(F.col("_lag_us") / 1_000_000).cast("bigint").alias("lateness_seconds"))
    )
