"""Stream jobs that decode, clean and append the three feeds.

Every step before the sink is stateless and identical to the batch cleaners,
so a record gives the same clean row whichever path it takes. Each output
table has a checkpoint folder of its own; restarting on it resumes after the
last committed micro-batch, appending each later record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.schemas import CLEAN_SCHEMA, FEEDS
from feedlens.sources.messages import stream_feed_clean, stream_feed_raw
from feedlens.sources.tables import point_table_at

# Transport schemas of record streams and topic messages.
STREAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("stream", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("approximate_arrival_timestamp", T.TimestampNTZType()),
    ]
)
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: File streams skip files much older than the newest one they know; a late delivery must not be skipped.
NO_FILE_TOO_OLD = {"maxFileAge": "36500d"}

STREAM_TABLE = {"pin": "pin_stream", "geo": "geo_stream", "user": "user_stream"}


def stream_source(
    spark: SparkSession, fmt: str, path: str | None = None, schema=None, options: dict | None = None
) -> DataFrame:
    """Subscribe to a source from its earliest record.

    ``fmt`` is any streaming source: ``kafka`` or a record-stream connector on
    a cluster (pass its options, e.g. the earliest starting position), or a
    file format (``parquet``, ``json``) over a folder where records land.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", options=None) -> DataFrame:
    """Stream a stored table, be it a single file or a folder of part files, oldest first.

    New part files are picked up by later micro-batches; the checkpoint records
    which files were already read, and a file that arrives with an old date is read
    like any other. The last character of the path is given as a
    pattern, since Spark streams a plain path only if it is a folder.
    """
    path = path.rstrip("/")
    return stream_source(spark, fmt, f"{path[:-1]}[{path[-1]}]", schema, NO_FILE_TOO_OLD | (options or {}))


def stream_decode(records: DataFrame, feed: str) -> DataFrame:
    """Keep one feed's records and type their payloads; no cleaning."""
    return stream_feed_raw(records, feed)


def stream_clean(records: DataFrame, feed: str) -> DataFrame:
    """Decode and clean one feed's records (the batch cleaners, unchanged)."""
    return stream_feed_clean(records, feed)


def stream_clean_pin(records: DataFrame) -> DataFrame:
    """Clean post records of a record stream."""
    return stream_clean(records, "pin")


def stream_clean_geo(records: DataFrame) -> DataFrame:
    """Clean location records of a record stream."""
    return stream_clean(records, "geo")


def stream_clean_user(records: DataFrame) -> DataFrame:
    """Clean author records of a record stream (same columns and types as the batch table)."""
    return stream_clean(records, "user")


def stream_append_table(
    df: DataFrame, table: str, checkpoint: str, path: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append a stream to ``table`` stored at ``path``, checkpointed at ``checkpoint``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
    what is available and stops. Use ``{"processingTime": "1 minute"}`` for a
    job that keeps running. In a new session the catalog may not know the table,
    or know it elsewhere; it is then pointed at ``path``, rows already there included.
    """
    point_table_at(df.sparkSession, table, path, df.schema, fmt)
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .queryName(f"{table}_{abs(hash(checkpoint)) % 10**8}")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.toTable(table)


def stream_pipeline(
    open_source,
    run_dir: str,
    feeds=FEEDS,
    trigger: dict | None = None,
    tables: dict[str, str] = STREAM_TABLE,
) -> dict[str, StreamingQuery]:
    """Start one query per feed, each on its own source, table and checkpoint.

    ``open_source`` is a no-argument callable returning a fresh streaming
    DataFrame of records; each query subscribes separately, so stopping one
    leaves the others running.
    """
    queries = {}
    for feed in feeds:
        table = tables[feed]
        queries[feed] = stream_append_table(
            stream_clean(open_source(), feed),
            table,
            checkpoint=f"{run_dir}/checkpoints/{table}",
            path=f"{run_dir}/tables/{table}",
            trigger=trigger,
        )
    return queries


def await_all(queries: dict[str, StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries.values():
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def label_feeds(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack clean feed tables with a ``feed`` label; absent columns are NULL."""
    columns = []
    for feed in FEEDS:
        for f in CLEAN_SCHEMA[feed].fields:
            if f.name not in [c for c, _ in columns]:
                columns.append((f.name, f.dataType))
    frames = []
    for feed, df in tables.items():
        cols = [F.lit(feed).alias("feed")]
        for name, dtype in columns:
            cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
