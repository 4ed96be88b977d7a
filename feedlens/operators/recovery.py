"""Make the most of messy deliveries: merge both transports and repair damaged records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import decode_bytes
from feedlens.functions.json import json_object, parse_json_records
from feedlens.operators.cleaning import clean_feed
from feedlens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FEEDS, KEY_FIELD, RAW_SCHEMA, STREAM_OF
from feedlens.sources.messages import stream_feed_clean, topic_feed_clean

# What makes one delivered copy newer than another, most important first. A copy
# from the archive beats every copy from the stream.
_NEWEST = ["from_archive", "sent_at", "partition", "offset", "sequence_number", "shard_id"]


def _deliveries(messages: DataFrame, records: DataFrame, feed: str) -> DataFrame:
    """Every copy of ``feed`` from both transports: ``ind``, its rank ``_newest`` and the record in column ``feed``."""
    archived = topic_feed_clean(messages, feed, with_metadata=True).select(
        "*",
        F.lit(True).alias("from_archive"),
        F.col("msg_timestamp").alias("sent_at"),
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
    )
    streamed = stream_feed_clean(records, feed, with_metadata=True).select(
        "*",
        F.lit(False).alias("from_archive"),
        F.col("rec_arrival").alias("sent_at"),
        F.col("rec_sequence_number").alias("sequence_number"),
        F.col("rec_shard_id").alias("shard_id"),
    )
    both = archived.unionByName(streamed, allowMissingColumns=True).where(F.col("ind").isNotNull())
    return both.select("ind", F.struct(*_NEWEST).alias("_newest"), F.struct(*CLEAN_COLUMNS[feed][1:]).alias(feed))


def unified_posts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Each post once, with the newest post, location and author record that reached either transport.

    All feeds are merged by one aggregation on ``ind``, which keeps one record per
    feed and task before its shuffle. Columns of a feed that never delivered are NULL.
    """
    deliveries = [_deliveries(messages, records, feed) for feed in FEEDS]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deliveries)
    newest = [F.max_by(feed, F.when(F.col(feed).isNotNull(), F.col("_newest"))).alias(feed) for feed in FEEDS]
    return merged.groupBy("ind").agg(*newest).select("ind", *[f"{feed}.*" for feed in FEEDS])


# --- repair of quarantined records -----------------------------------------


def _from_base64(text: Column) -> Column:
    """The text that padded standard base64 stands for; NULL if ``text`` isn't that."""
    encoded = text.rlike(r"^[A-Za-z0-9+/]+={0,2}\z") & (F.length(text) % 4 == 0)
    return F.when(encoded, F.try_to_binary(text, F.lit("base64")).cast("string"))


def _key_as(text: Column, field: str, dtype: T.DataType) -> Column:
    return json_object(text, T.StructType([T.StructField(field, dtype)]))[field]


def recovered_records(records: DataFrame, feed: str) -> DataFrame:
    """Clean records of ``feed`` whose payload had no readable post id but can be repaired.

    Base64 text is decoded, and a post id that is no integer is replaced by the partition
    key if that is one. An id that is missing, NULL or too large stays lost. Copies of a
    record count once.
    """
    field = KEY_FIELD[feed]
    text = decode_bytes("data")
    unreadable = (
        records.where(F.col("stream") == STREAM_OF[feed])
        .where(_key_as(text, field, T.LongType()).isNull())
        .dropDuplicates(["shard_id", "sequence_number"])
        .withColumn("_text", F.coalesce(_from_base64(text), text))
    )
    # An integer beyond 64 bits reads as a double, quoted digits don't.
    written = _key_as(F.col("_text"), field, T.StringType())
    too_large = _key_as(F.col("_text"), field, T.DoubleType()).isNotNull() & written.rlike(r"^-?[0-9]+\z")
    digits = F.when(F.col("partition_key").rlike(r"^[0-9]+\z"), F.col("partition_key").try_cast("bigint"))
    keep = {
        "shard_id": "shard_id",
        "sequence_number": "sequence_number",
        "_spare_id": F.when(written.isNotNull() & ~too_large, digits),
    }
    raw = parse_json_records(unreadable, "_text", RAW_SCHEMA[feed], keep=keep)
    repaired = raw.withColumn(field, F.coalesce(field, "_spare_id")).where(F.col(field).isNotNull())
    return clean_feed(feed, repaired, carry=["shard_id", "sequence_number"])


def recovered_feeds(records: DataFrame) -> DataFrame:
    """:func:`recovered_records` of all feeds, labelled; columns that a feed lacks are NULL."""
    frames = [recovered_records(records, feed).withColumn("feed", F.lit(feed)) for feed in FEEDS]
    columns = dict.fromkeys(f.name for feed in FEEDS for f in CLEAN_SCHEMA[feed].fields)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select("feed", "shard_id", "sequence_number", *columns)
