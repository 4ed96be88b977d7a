"""Read feed records out of topic messages and stream records.

A topic message carries one source row as JSON text in ``value``; a stream
record carries it as UTF-8 bytes in ``data``. Both are parsed against the
feed's declared schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import decode_bytes
from feedlens.functions.json import parse_json_records
from feedlens.operators.cleaning import clean_feed
from feedlens.schemas import CLEAN_INPUTS, RAW_SCHEMA, STREAM_OF, TOPIC_OF

# Message metadata kept beside parsed records when a caller asks for it.
TOPIC_METADATA = {"msg_topic": "topic", "msg_partition": "partition", "msg_offset": "offset", "msg_timestamp": "timestamp"}
STREAM_METADATA = {
    "rec_stream": "stream",
    "rec_shard_id": "shard_id",
    "rec_sequence_number": "sequence_number",
    "rec_arrival": "approximate_arrival_timestamp",
}


def raw_fields(feed: str, columns) -> list[str]:
    """Raw payload fields needed to build the given clean ``columns`` of ``feed``."""
    needed = []
    for c in columns:
        for f in CLEAN_INPUTS[feed][c]:
            if f not in needed:
                needed.append(f)
    return needed


def _parse_fields(df: DataFrame, column: str, feed: str, fields, keep) -> DataFrame:
    """Parse only ``fields`` of the payload; the other raw fields are typed NULLs.

    Skipping fields the caller never reads saves converting and copying their
    values (descriptions can be thousands of characters). The NULL stand-ins
    let the cleaners run unchanged and are pruned away by the optimizer.
    """
    full = RAW_SCHEMA[feed]
    if fields is None:
        return parse_json_records(df, column, full, keep=keep)
    schema = T.StructType([f for f in full.fields if f.name in fields])
    missing = {f.name: F.lit(None).cast(f.dataType) for f in full.fields if f.name not in fields}
    return parse_json_records(df, column, schema, keep=keep, extra=missing)


def topic_feed_raw(messages: DataFrame, feed: str, with_metadata: bool = False, fields=None) -> DataFrame:
    """Raw records of ``feed`` from topic messages (every partition and copy).

    The topic filter is an equality on a plain column, so it is pushed into
    the Parquet scan (and prunes folders when the archive is partitioned by
    topic). ``fields`` limits parsing to those payload fields.
    """
    rows = messages.where(F.col("topic") == TOPIC_OF[feed])
    keep = TOPIC_METADATA if with_metadata else None
    return _parse_fields(rows, "value", feed, fields, keep)


def stream_feed_raw(records: DataFrame, feed: str, keep: dict | None = None, fields=None) -> DataFrame:
    """Raw records of ``feed`` from stream records: bytes to text, then JSON."""
    rows = records.where(F.col("stream") == STREAM_OF[feed]).withColumn("_text", decode_bytes("data"))
    return _parse_fields(rows, "_text", feed, fields, keep)


def _clean(raw: DataFrame, feed: str, carry, columns) -> DataFrame:
    return clean_feed(feed, raw, carry=carry, columns=columns)


def topic_feed_clean(messages: DataFrame, feed: str, with_metadata: bool = False, columns=None) -> DataFrame:
    """Clean records of ``feed`` from topic messages.

    ``columns`` (default all) names the clean columns wanted; only the payload
    fields they are made from are parsed.
    """
    fields = None if columns is None else raw_fields(feed, columns)
    carry = list(TOPIC_METADATA) if with_metadata else []
    return _clean(topic_feed_raw(messages, feed, with_metadata, fields), feed, carry, columns)


def stream_feed_clean(records: DataFrame, feed: str, columns=None, with_metadata: bool = False) -> DataFrame:
    """Clean records of ``feed`` from stream records (batch or streaming)."""
    fields = None if columns is None else raw_fields(feed, columns)
    keep = STREAM_METADATA if with_metadata else {}
    return _clean(stream_feed_raw(records, feed, keep, fields), feed, list(keep), columns)


def decode_stream_payloads(records: DataFrame, feed: str = "pin") -> DataFrame:
    """Typed, uncleaned payloads of one stream, with the sequence number kept."""
    return stream_feed_raw(records, feed, keep={"sequence_number": "sequence_number"})
