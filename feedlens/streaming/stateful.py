"""Stream jobs that keep state: post deduplication, live and hourly category counts.

State lives in the query's checkpoint (the state store), so a restart resumes
without losing or repeating records. No job bounds its state with a
watermark, because their results must hold however late a record comes; the
state grows with the number of distinct posts. On a cluster, run them with
the RocksDB state store provider.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from feedlens.sources.messages import stream_feed_clean
from feedlens.streaming.feeds import stream_clean

#: Groups are counted in this many parts, each with a state of its own, so that a busy one is spread.
COUNT_PARTS = 32


def deduplicated_posts(records: DataFrame) -> DataFrame:
    """Clean post records, each ``ind`` emitted the first time it is seen."""
    posts = stream_clean(records, "pin").where(F.col("ind").isNotNull())
    return posts.dropDuplicates(["ind"])


def category_pairs(pin_records: DataFrame, geo_records: DataFrame) -> DataFrame:
    """Distinct (country, category, unique_id) of joined post and location records.

    A stream-stream inner join on ``ind`` buffers both sides, so a pair forms
    whichever record arrives first. Each side is de-duplicated per post before
    the join, so the join state holds one row per distinct (post, attributes)
    however often a post is re-sent, and each such pair is emitted once;
    repeats and retries add nothing. Different posts sharing a ``unique_id``
    may emit the same triple; :func:`count_updates` counts it once.
    """
    posts = (
        stream_feed_clean(pin_records, "pin", ["ind", "category", "unique_id"])
        .where(F.col("ind").isNotNull())
        .select("ind", "category", "unique_id")
        .dropDuplicates(["ind", "category", "unique_id"])
    )
    places = (
        stream_feed_clean(geo_records, "geo", ["ind", "country"])
        .where(F.col("ind").isNotNull())
        .select("ind", "country")
        .dropDuplicates(["ind", "country"])
    )
    return posts.join(places, "ind").select("country", "category", "unique_id")


def hourly_posts(records: DataFrame) -> DataFrame:
    """The hour of arrival, category and id of every readable post record."""
    posts = stream_feed_clean(records, "pin", ["ind", "category"], with_metadata=True)
    # date_trunc would read the zone-free time in the session's zone, where an hour can be missing.
    midnight = F.col("rec_arrival").cast("date").cast("timestamp_ntz")
    hour = midnight + F.make_dt_interval(hours=F.hour("rec_arrival"))
    return posts.where(F.col("ind").isNotNull()).select(hour.alias("hour_start"), "category", "ind")


def count_updates(rows: DataFrame, group: list[str], member: str) -> DataFrame:
    """Running counts of the distinct non-NULL ``member`` values per ``group``, from a stream.

    Every micro-batch emits the new ``count`` of each group ``part`` that it changed.
    A value counts the first time it is seen in its group; NULL only makes the group known.

    One state holds the counts of all groups with the same first ``group`` column, as
    calls and states cost far more than rows. The other columns must be texts or numbers
    with few values for each of the first.
    """
    part = F.pmod(F.xxhash64(member), F.lit(COUNT_PARTS)).cast("int")
    seen_first = rows.dropDuplicates([*group, member]).withColumn("part", part)
    first, *others = group

    def add(key, frames, state):
        counts = {tuple(values): count for *values, count in json.loads(state.get[0])} if state.exists else {}
        changed = {}
        for frame in frames:
            for *values, known in zip(*(frame[name] for name in others), frame[member].notna()):
                values = tuple(None if pd.isna(value) else value for value in values)
                changed[values] = counts[values] = counts.get(values, 0) + int(known)
        state.update((json.dumps([[*values, count] for values, count in counts.items()]),))
        columns = {name: [values[i] for values in changed] for i, name in enumerate(others)}
        yield pd.DataFrame({first: [key[0]] * len(changed), **columns, "part": key[1], "count": list(changed.values())})

    return seen_first.groupBy(first, "part").applyInPandasWithState(
        add,
        seen_first.select(*group, "part", F.lit(0).cast("long").alias("count")).schema,
        "counts string",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def latest_counts(updates: DataFrame, group: list[str], name: str) -> DataFrame:
    """The count per ``group`` as of the latest :func:`count_updates`, as column ``name``.

    Counts only grow, so the largest one of a part is its latest.
    """
    parts = updates.groupBy(*group, "part").agg(F.max("count").alias("count"))
    return parts.groupBy(*group).agg(F.sum("count").alias(name))


def hourly_change(counts: DataFrame) -> DataFrame:
    """Posts per hour and category with the change from the hour just before (0 if it had none)."""
    by_hour = Window.partitionBy("category").orderBy("hour_start")
    one_hour = F.expr("INTERVAL 1 HOUR")
    follows = F.lag("hour_start").over(by_hour) == F.col("hour_start") - one_hour
    before = F.when(follows, F.lag("posts").over(by_hour)).otherwise(0)
    return counts.select("hour_start", "category", "posts", (F.col("posts") - before).alias("change"))
