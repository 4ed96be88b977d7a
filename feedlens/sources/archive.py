"""The topic archive: JSON lines in folders by topic and partition.

The archive is what a sink connector leaves in object storage: one folder per
topic and partition, with many records per file (one JSON value per line).
The batch job reads it back with declared schemas; :func:`scan_json_topic`
also supports schema inference, as interactive notebooks use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import FEED_TOPIC_PATTERN

LINE_SEP = "\n"

# A message without a value (a tombstone) is stored as the JSON literal null,
# which every JSON reader also parses as "no record".
NULL_LINE = "null"


def to_line(value: Column) -> Column:
    """A value as one line: itself, or a JSON string where that would break or be misread."""
    quoted = F.to_json(F.struct(value.alias("v")))
    odd = value.rlike(r'[\r\n]|^"|^null$|^$')
    return F.when(value.isNull(), NULL_LINE).when(odd, quoted.substr(F.lit(6), F.length(quoted) - 6)).otherwise(value)


def from_line(line: Column) -> Column:
    """The value that :func:`to_line` stored."""
    quoted = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "v string")["v"]
    return F.when(line.startswith('"'), quoted).when(line != NULL_LINE, line)


def feed_topic_messages(messages: DataFrame, pattern: str = FEED_TOPIC_PATTERN) -> DataFrame:
    """Messages whose topic matches ``pattern`` (anchored, case-sensitive regex)."""
    return messages.where(F.col("topic").rlike(pattern))


def archive_layout(messages: DataFrame, records_per_file: int = 1_000_000) -> DataFrame:
    """Messages arranged for writing: (topic, partition, value), grouped into files.

    Consecutive offsets of one topic partition are kept together, at most
    ``records_per_file`` per group, so a busy partition is written by several
    tasks and no task writes thousands of tiny files.
    """
    group = F.floor(F.col("offset") / records_per_file)
    return (
        messages.repartition("topic", "partition", group)
        .sortWithinPartitions("topic", "partition", "offset")
        .select(to_line(F.col("value")).alias("value"), "topic", "partition")
    )


def archive_topics(
    messages: DataFrame, root: str, pattern: str = FEED_TOPIC_PATTERN, records_per_file: int = 1_000_000
) -> None:
    """Write matching messages as JSON lines under ``root/topic=<t>/partition=<p>/``."""
    layout = archive_layout(feed_topic_messages(messages, pattern), records_per_file)
    layout.write.mode("errorifexists").option("lineSep", LINE_SEP).partitionBy("topic", "partition").text(root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived messages as (topic, partition, value), values byte for byte.

    A stored ``null`` line is a message without a value.
    """
    df = spark.read.option("lineSep", LINE_SEP).text(root)
    return df.select("topic", F.col("partition").cast("int").alias("partition"), from_line(F.col("value")).alias("value"))


def scan_json_topic(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a topic folder of JSON lines (every partition below it).

    With ``schema`` the records are typed by it; without, Spark infers one
    (an extra pass over the data; integers become bigint, timestamps stay
    text and malformed lines appear in ``_corrupt_record``).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def publish_records(records: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write outgoing messages, one folder per destination and name.

    On a cluster the same rows go to a message broker with
    ``format("kafka")`` (topic = name, key = partition_key, value = payload);
    here they are stored as message files.
    """
    writer = records.write.mode("errorifexists").format(fmt).options(**(options or {}))
    writer.partitionBy("destination", "name").save(root)
