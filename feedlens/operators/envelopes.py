"""Wire formats of the producer: topic requests, stream puts and aligned samples.

Rows are serialized with ``to_json`` (explicit nulls, wall-clock timestamps),
so envelopes are built by Spark tasks, never row by row in Python.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.json import base64_text, row_struct, to_json_text
from feedlens.schemas import KEY_FIELD, STREAM_OF, TOPIC_OF


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_row_json(sources: dict[str, DataFrame]) -> DataFrame:
    """Each source row as a JSON object: ``feed``, ``id`` and ``row_json``."""
    frames = []
    for feed, df in sources.items():
        frames.append(
            df.select(
                F.lit(feed).alias("feed"),
                F.col(KEY_FIELD[feed]).cast("bigint").alias("id"),
                to_json_text(row_struct(df)).alias("row_json"),
            )
        )
    return _union(frames)


def encode_topic_envelopes(sources: dict[str, DataFrame]) -> DataFrame:
    """``{"records":[{"value": ROW}]}`` per source row, as the topic proxy expects."""
    frames = []
    for feed, df in sources.items():
        body = F.struct(F.array(F.struct(row_struct(df).alias("value"))).alias("records"))
        frames.append(
            df.select(
                F.lit(feed).alias("feed"),
                F.col(KEY_FIELD[feed]).cast("bigint").alias("id"),
                to_json_text(body).alias("envelope"),
            )
        )
    return _union(frames)


def encode_stream_envelopes(sources: dict[str, DataFrame], base64: bool = False) -> DataFrame:
    """``{"StreamName", "Data": ROW, "PartitionKey": id}`` per source row.

    The partition key is the post id, which spreads records over all shards.
    With ``base64`` the ``Data`` field is the base64 text of ROW's JSON.
    """
    frames = []
    for feed, df in sources.items():
        key = F.col(KEY_FIELD[feed])
        row = row_struct(df)
        data = base64_text(to_json_text(row).cast("binary")) if base64 else row
        body = F.struct(
            F.lit(STREAM_OF[feed]).alias("StreamName"),
            data.alias("Data"),
            key.cast("string").alias("PartitionKey"),
        )
        frames.append(
            df.select(F.lit(feed).alias("feed"), key.cast("bigint").alias("id"), to_json_text(body).alias("envelope"))
        )
    return _union(frames)


def batch_stream_envelopes(records: DataFrame, max_records: int = 500) -> DataFrame:
    """Pack stream records into put envelopes of 1 to ``max_records`` entries.

    Records are numbered within their stream and input split, and the number
    cuts envelopes. A split's size is bounded, so no task gathers a whole stream.
    The numbering is ordered by the record's own fields, so a retried task
    rebuilds the same envelopes and every record lands in exactly one of them.
    """
    rows = records.withColumn("_bucket", F.spark_partition_id())
    order = Window.partitionBy("stream", "_bucket").orderBy("shard_id", "sequence_number", "partition_key", "data")
    rows = rows.withColumn("_chunk", F.floor((F.row_number().over(order) - 1) / max_records))
    entry = F.struct(base64_text(F.col("data")).alias("Data"), F.col("partition_key").alias("PartitionKey"))
    grouped = rows.groupBy("stream", "_bucket", "_chunk").agg(
        F.count(F.lit(1)).alias("n_records"), F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    body = F.struct(F.col("stream").alias("StreamName"), F.col("_entries").alias("Records"))
    return grouped.select("stream", "n_records", to_json_text(body).alias("envelope"))


MAX_MEAN = 100


def poisson_copies(key: Column, seed: int, mean: float) -> Column:
    """Copy count drawn from Poisson(``mean``), fixed by (``seed``, ``key``).

    A 53-bit uniform from ``xxhash64(seed, key)`` is compared with the Poisson
    distribution function (inverse transform sampling). The same id gets the
    same count in every table and every run.
    """
    if mean < 0:
        raise ValueError("mean must be non-negative")
    if mean > MAX_MEAN:
        raise ValueError(f"mean must be at most {MAX_MEAN}: the expression has a term per possible count")
    if mean == 0:
        return F.lit(0)
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)
    limit = int(math.ceil(mean + 12 * math.sqrt(mean) + 12))
    term = math.exp(-mean)
    cdf = term
    count = F.lit(0)
    for k in range(limit + 1):
        count = count + F.when(u >= F.lit(cdf), 1).otherwise(0)
        term *= mean / (k + 1)
        cdf += term
        if cdf >= 1.0:
            break
    return count


def sample_aligned(sources: dict[str, DataFrame], fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Seeded sample with replacement that keeps related tables joinable.

    Every id gets a Poisson(``fraction``) copy count from (``seed``, id), so
    the same ids (with the same multiplicity) are drawn from every table. Each
    copy is one output row ``feed, id, row_json``. No shuffle is needed.
    """
    rows = source_row_json(sources)
    copies = poisson_copies(F.col("id"), seed, fraction)
    return rows.withColumn("_n", copies).where(F.col("_n") > 0).select(
        "feed", "id", "row_json", F.explode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_copy")
    ).drop("_copy")


def sampled_messages(sample: DataFrame) -> DataFrame:
    """Two messages per sampled copy: one for its topic, one for its stream."""
    topic_name = F.lit(None).cast("string")
    stream_name = F.lit(None).cast("string")
    for feed in TOPIC_OF:
        topic_name = F.when(F.col("feed") == feed, F.lit(TOPIC_OF[feed])).otherwise(topic_name)
        stream_name = F.when(F.col("feed") == feed, F.lit(STREAM_OF[feed])).otherwise(stream_name)
    topic = sample.select(
        F.lit("topic").alias("destination"),
        topic_name.alias("name"),
        F.lit(None).cast("string").alias("partition_key"),
        F.col("row_json").alias("payload"),
    )
    stream = sample.select(
        F.lit("stream").alias("destination"),
        stream_name.alias("name"),
        F.col("id").cast("string").alias("partition_key"),
        F.col("row_json").alias("payload"),
    )
    return topic.unionAll(stream)
