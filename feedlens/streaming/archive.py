"""Streaming forms of the topic archive: continuous archiving and incremental cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.schemas import FEED_TOPIC_PATTERN, FEEDS
from feedlens.sources.archive import LINE_SEP, feed_topic_messages, from_line, to_line
from feedlens.sources.messages import topic_feed_clean
from feedlens.streaming.feeds import NO_FILE_TOO_OLD, stream_append_table

INCREMENTAL_TABLE = {"pin": "pin_incremental", "geo": "geo_incremental", "user": "user_incremental"}


def stream_archive_topics(
    messages: DataFrame, root: str, checkpoint: str, pattern: str = FEED_TOPIC_PATTERN, trigger: dict | None = None
) -> StreamingQuery:
    """Continuously write feed-topic messages as JSON lines by topic and partition.

    The file sink commits each micro-batch in its metadata log under ``root``,
    and the checkpoint (kept outside the topic folders) records the source
    position, so a restart archives each later message exactly once.
    """
    rows = feed_topic_messages(messages, pattern).select(
        to_line(F.col("value")).alias("value"), "topic", "partition"
    )
    return (
        rows.writeStream.format("text")
        .option("lineSep", LINE_SEP)
        .option("checkpointLocation", checkpoint)
        .option("path", root)
        .partitionBy("topic", "partition")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# Archive lines with the topic and partition taken from their folder names.
ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def archive_stream(spark: SparkSession, root: str, options: dict | None = None) -> DataFrame:
    """Stream the JSON-lines archive under ``root`` as (topic, partition, value).

    New files in any ``topic=<t>/partition=<p>`` folder are picked up by later
    micro-batches; the folder names fill ``topic`` and ``partition``. A stored
    ``null`` line is a message without a value.
    """
    lines = (
        spark.readStream.format("text")
        .schema(ARCHIVE_LINE_SCHEMA)
        .option("lineSep", LINE_SEP)
        .options(**(NO_FILE_TOO_OLD | (options or {})))
        .load(root)
    )
    return lines.select("topic", "partition", from_line(F.col("value")).alias("value"))


def start_incremental_clean(
    open_messages, run_dir: str, trigger: dict | None = None, tables: dict[str, str] = INCREMENTAL_TABLE
) -> dict[str, StreamingQuery]:
    """Clean only archive messages added since the last run, one query per feed.

    ``open_messages`` returns a fresh streaming DataFrame of archived messages.
    With the default available-now trigger each run processes what is new and
    stops; the per-table checkpoint remembers where the last run ended.
    """
    queries = {}
    for feed in FEEDS:
        table = tables[feed]
        queries[feed] = stream_append_table(
            topic_feed_clean(open_messages(), feed),
            table,
            checkpoint=f"{run_dir}/checkpoints/{table}",
            path=f"{run_dir}/tables/{table}",
            trigger=trigger,
        )
    return queries
