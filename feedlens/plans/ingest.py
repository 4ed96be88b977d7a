"""Jobs of the producer side: envelopes, aligned samples, publishing and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import envelopes
from feedlens.plans.feeds import stream_records, topic_messages
from feedlens.sources.archive import archive_topics, publish_records, read_archive, scan_json_topic
from feedlens.schemas import TOPIC_OF
from feedlens.sources.tables import new_run_dir, read_source

SOURCE_TABLES = {"pin": "post_source", "geo": "geo_source", "user": "author_source"}


def source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_source(spark, data_dir, name) for feed, name in SOURCE_TABLES.items()}


def encode_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.encode_topic_envelopes(source_tables(spark, data_dir))


def encode_stream_envelopes(spark: SparkSession, data_dir: str, base64: bool = False) -> DataFrame:
    return envelopes.encode_stream_envelopes(source_tables(spark, data_dir), base64=base64)


def batch_stream_envelopes(spark: SparkSession, data_dir: str, max_records: int = 500) -> DataFrame:
    return envelopes.batch_stream_envelopes(stream_records(spark, data_dir), max_records)


def sample_aligned_feeds(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return envelopes.sample_aligned(source_tables(spark, data_dir), fraction, seed)


def publish_sampled_feeds(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Sample the sources and publish every copy to its topic and its stream.

    Messages are written under a fresh run folder, one folder per destination
    and name, and returned as read back.
    """
    sample = envelopes.sample_aligned(source_tables(spark, data_dir), fraction, seed)
    root = new_run_dir(spark, "publish_sampled_feeds") + "/messages"
    publish_records(envelopes.sampled_messages(sample), root)
    return spark.read.parquet(root).select("destination", "name", "partition_key", "payload")


def archive_feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed topics as JSON lines and return the archive as read back."""
    root = new_run_dir(spark, "archive_feed_topics") + "/topics"
    archive_topics(topic_messages(spark, data_dir), root)
    return read_archive(spark, root)


def scan_topic_archive_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed topics, then read each topic back with an inferred schema.

    The three inferred frames are stacked by column name (missing columns are
    NULL), with a ``topic`` column naming the source topic.
    """
    root = new_run_dir(spark, "scan_topic_archive_inferred") + "/topics"
    archive_topics(topic_messages(spark, data_dir), root)
    frames = [
        scan_json_topic(spark, f"{root}/topic={topic}").withColumn("topic", F.lit(topic))
        for topic in TOPIC_OF.values()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
