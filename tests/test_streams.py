"""Stream jobs: same rows as batch, restarts resume exactly, state-based results."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, norm_rows, spark_rows
from feedlens.plans import streams as P
from feedlens.sources.messages import stream_feed_clean, topic_feed_clean
from feedlens.sources.tables import new_run_dir
from feedlens.streaming import archive as A
from feedlens.streaming import stateful as ST
from feedlens.streaming.compaction import LiveCounts
from feedlens.streaming.feeds import (
    STREAM_RECORD_SCHEMA,
    TOPIC_MESSAGE_SCHEMA,
    await_all,
    file_stream,
    stream_append_table,
    stream_pipeline,
    stream_source,
)

CASES = [
    (P.stream_clean_posts, P.STREAM_CLEAN_POSTS_SQL),
    (P.stream_clean_locations, P.STREAM_CLEAN_LOCATIONS_SQL),
    (P.stream_clean_authors, P.STREAM_CLEAN_AUTHORS_SQL),
    (P.stream_all_feeds, P.STREAM_ALL_FEEDS_SQL),
    (P.answers_over_streamed_tables, P.ANSWERS_OVER_STREAMED_TABLES_SQL),
    (P.stream_deduplicate_posts, P.STREAM_DEDUPLICATE_POSTS_SQL),
    (P.stream_category_counts_by_country, P.STREAM_CATEGORY_COUNTS_BY_COUNTRY_SQL),
    (P.stream_trending_categories, P.STREAM_TRENDING_CATEGORIES_SQL),
    (P.compact_live_counts, P.COMPACT_LIVE_COUNTS_SQL),
    (P.stream_archive_feed_topics, P.STREAM_ARCHIVE_FEED_TOPICS_SQL),
    (P.incremental_clean_archive, P.INCREMENTAL_CLEAN_ARCHIVE_SQL),
    (P.compare_batch_and_stream_posts, P.COMPARE_BATCH_AND_STREAM_POSTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_stream_job_matches_reference_sql(spark, duck_views, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir), sql)


def split_into_files(source: str, name: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` row slices under a new scratch folder."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="feedlens-split-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}.{name}")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_restart_appends_each_record_once(spark, sf01):
    slices = split_into_files(os.path.join(sf01, "stream_records.parquet"), "parquet", 3)
    landing = tempfile.mkdtemp(prefix="feedlens-landing-")
    run = new_run_dir(spark, "test_restart")
    tables = {"pin": "pin_restart", "geo": "geo_restart", "user": "user_restart"}

    def source():
        return file_stream(spark, landing, STREAM_RECORD_SCHEMA, options={"maxFilesPerTrigger": "1"})

    for i, path in enumerate(slices):
        os.link(path, os.path.join(landing, os.path.basename(path)))
        await_all(stream_pipeline(source, run, tables=tables))
        if i == 0:
            # A run with nothing new adds nothing.
            before = {f: spark.table(t).count() for f, t in tables.items()}
            await_all(stream_pipeline(source, run, tables=tables))
            assert before == {f: spark.table(t).count() for f, t in tables.items()}
    records = spark.read.parquet(os.path.join(sf01, "stream_records.parquet"))
    for feed, table in tables.items():
        want = norm_rows(spark_rows(stream_feed_clean(records, feed)))
        assert norm_rows(spark_rows(spark.table(table))) == want


def test_batch_equals_stream_on_same_payloads(spark, sf01):
    """Feeding topic payloads through the stream path gives the batch rows."""
    messages = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet"))
    as_records = messages.select(
        F.col("key").alias("partition_key"),
        F.col("value").cast("binary").alias("data"),
        F.regexp_replace("topic", r"^studio\.", "feeds-studio-").alias("stream"),
        F.lit("shardId-000000000000").alias("shard_id"),
        F.col("offset").cast("string").alias("sequence_number"),
        F.col("timestamp").alias("approximate_arrival_timestamp"),
    )
    for feed in ("pin", "geo", "user"):
        batch = topic_feed_clean(messages, feed)
        stream = stream_feed_clean(as_records, feed)
        assert batch.schema == stream.schema
        assert norm_rows(spark_rows(batch)) == norm_rows(spark_rows(stream))


def test_dedup_and_counts_survive_restart(spark, sf01):
    """After every restart the stored counts are those of all records so far, repeated ones counted once."""
    from feedlens.operators.insights import distinct_posts_by_country_category

    slices = split_into_files(os.path.join(sf01, "stream_records.parquet"), "parquet", 2)
    landing = tempfile.mkdtemp(prefix="feedlens-landing-")
    run = new_run_dir(spark, "test_stateful_restart")
    group = ["country", "category"]

    def source():
        return file_stream(spark, landing, STREAM_RECORD_SCHEMA)

    for path in slices + slices[:1]:
        name = os.path.basename(path)
        target = os.path.join(landing, name if not os.path.exists(os.path.join(landing, name)) else "again-" + name)
        os.link(path, target)  # the last pass re-delivers the first slice under a new name
        q1 = stream_append_table(ST.deduplicated_posts(source()), "pin_unique_t", f"{run}/c1", f"{run}/t1")
        q2 = stream_append_table(ST.category_pairs(source(), source()), "pairs_t", f"{run}/c2", f"{run}/t2")
        await_all({"a": q1, "b": q2})
        joined = stream_source(spark, "parquet", f"{run}/t2", spark.table("pairs_t").schema, {"maxFilesPerTrigger": "2"})
        await_all({"c": stream_append_table(ST.count_updates(joined, group, "unique_id"), "counts_t", f"{run}/c3", f"{run}/t3")})
        spark.catalog.refreshTable("counts_t")
        so_far = spark.read.parquet(landing)
        want = distinct_posts_by_country_category(stream_feed_clean(so_far, "pin"), stream_feed_clean(so_far, "geo"))
        assert norm_rows(spark_rows(ST.latest_counts(spark.table("counts_t"), group, "category_count"))) == norm_rows(spark_rows(want))
    unique = spark.table("pin_unique_t")
    assert unique.count() == unique.select("ind").distinct().count()
    records = spark.read.parquet(os.path.join(sf01, "stream_records.parquet"))
    pins = stream_feed_clean(records, "pin").where(F.col("ind").isNotNull())
    assert unique.count() == pins.select("ind").distinct().count()


def test_trending_hours_keep_their_clock_and_resume(spark):
    """Hours that daylight saving skips in the session's zone are hours like any other; later files update them."""
    data_dir = tempfile.mkdtemp(prefix="feedlens-parts-")

    def deliver(number, *posts):
        rows = [
            {"partition_key": "k", "data": f'{{"index": {ind}, "category": "{category}"}}'.encode(),
             "stream": "feeds-studio-pin", "shard_id": "s", "sequence_number": f"{number}{i}",
             "approximate_arrival_timestamp": datetime.datetime(2024, 3, 10, hour, 30)}
            for i, (ind, category, hour) in enumerate(posts)
        ]
        schema = pa.schema([("partition_key", pa.string()), ("data", pa.binary()), ("stream", pa.string()),
                            ("shard_id", pa.string()), ("sequence_number", pa.string()),
                            ("approximate_arrival_timestamp", pa.timestamp("us"))])
        add_part(data_dir, "stream_records", pa.Table.from_pylist(rows, schema), number)
        result = P.stream_trending_categories(spark, data_dir).collect()
        return sorted((r.hour_start.hour, r.category, r.posts, r.change) for r in result)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = deliver(0, (1, "a", 2), (1, "a", 2), (2, "a", 2), (3, "a", 3), (4, "b", 5))
        second = deliver(1, (1, "a", 2), (5, "a", 2), (3, "b", 4))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == [(2, "a", 2, 2), (3, "a", 1, -1), (5, "b", 1, 1)]
    assert second == [(2, "a", 3, 3), (3, "a", 1, -2), (4, "b", 1, 1), (5, "b", 1, 0)]


def test_running_counts_need_few_states(spark):
    """Made-up posts in two deliveries: 40 categories a country, NULL among them, share the states of their country."""
    source, run = tempfile.mkdtemp(prefix="feedlens-rows-"), new_run_dir(spark, "test_count_updates")
    fields = pa.schema([("country", pa.string()), ("category", pa.string()), ("post", pa.int64())])
    rows = [{"country": c, "category": f"k{i % 40}" if i % 40 else None, "post": i or None} for c in ("x", None) for i in range(2000)]
    for n, part in enumerate((rows[::2], rows[::3] + rows[1::2])):
        pq.write_table(pa.Table.from_pylist(part, fields), f"{source}/{n}.parquet")
        updates = ST.count_updates(file_stream(spark, source, spark.read.parquet(source).schema), ["country", "category"], "post")
        query = updates.writeStream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/updates")
        query.awaitTermination()
    states = [s["numRowsTotal"] for s in query.lastProgress["stateOperators"] if "applyInPandasWithState" in s["operatorName"]]
    assert states and max(states) <= 2 * ST.COUNT_PARTS
    found = ST.latest_counts(spark.read.parquet(f"{run}/updates"), ["country", "category"], "posts").collect()
    assert {tuple(r) for r in found} == {(c, f"k{i}" if i else None, 50 - (not i)) for c in ("x", None) for i in range(40)}


def test_category_counts_of_an_empty_stream(spark, sf01):
    data_dir = tempfile.mkdtemp(prefix="feedlens-parts-")
    os.makedirs(os.path.join(data_dir, "stream_records.parquet"))
    assert P.stream_category_counts_by_country(spark, data_dir).count() == 0
    table = pq.read_table(os.path.join(sf01, "stream_records.parquet"))
    add_part(data_dir, "stream_records", table.slice(0, 0), 0)
    assert P.stream_category_counts_by_country(spark, data_dir).count() == 0


def test_incremental_archive_runs_add_only_new_messages(spark, sf01):
    slices = split_into_files(os.path.join(sf01, "topic_messages.parquet"), "parquet", 3)
    landing = tempfile.mkdtemp(prefix="feedlens-landing-")
    run = new_run_dir(spark, "test_incremental")
    tables = {"pin": "pin_inc_t", "geo": "geo_inc_t", "user": "user_inc_t"}

    def source():
        return file_stream(spark, landing, TOPIC_MESSAGE_SCHEMA)

    for path in slices:
        os.link(path, os.path.join(landing, os.path.basename(path)))
        await_all(A.start_incremental_clean(source, run, tables=tables))
    messages = spark.read.parquet(os.path.join(sf01, "topic_messages.parquet"))
    for feed, table in tables.items():
        assert norm_rows(spark_rows(spark.table(table))) == norm_rows(spark_rows(topic_feed_clean(messages, feed)))


def test_stream_archive_restart(spark, odd):
    slices = split_into_files(os.path.join(odd, "topic_messages.parquet"), "parquet", 2)
    landing = tempfile.mkdtemp(prefix="feedlens-landing-")
    run = new_run_dir(spark, "test_stream_archive")
    for path in slices:
        os.link(path, os.path.join(landing, os.path.basename(path)))
        q = A.stream_archive_topics(file_stream(spark, landing, TOPIC_MESSAGE_SCHEMA),
                                    f"{run}/topics", f"{run}/checkpoint")
        await_all({"a": q})
    from feedlens.sources.archive import read_archive

    got = read_archive(spark, f"{run}/topics")
    want = spark.read.parquet(os.path.join(odd, "topic_messages.parquet")).where(
        F.col("topic").rlike(r"^studio\.(pin|geo|user)$")).select("topic", "partition", "value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_clean_from_json_lines_archive(spark, odd):
    from feedlens.sources.archive import archive_topics

    run = new_run_dir(spark, "test_archive_incremental")
    messages = spark.read.parquet(os.path.join(odd, "topic_messages.parquet"))
    archive_topics(messages, f"{run}/topics")
    tables = {"pin": "pin_arch_t", "geo": "geo_arch_t", "user": "user_arch_t"}
    await_all(A.start_incremental_clean(lambda: A.archive_stream(spark, f"{run}/topics"), run, tables=tables))
    for feed, table in tables.items():
        assert norm_rows(spark_rows(spark.table(table))) == norm_rows(spark_rows(topic_feed_clean(messages, feed)))


def test_named_stream_cleaners_match_batch(spark, sf01):
    from feedlens.streaming.feeds import stream_clean_geo, stream_clean_pin, stream_clean_user

    records = spark.read.parquet(os.path.join(sf01, "stream_records.parquet"))
    for fn, feed in ((stream_clean_pin, "pin"), (stream_clean_geo, "geo"), (stream_clean_user, "user")):
        assert norm_rows(spark_rows(fn(records))) == norm_rows(spark_rows(stream_feed_clean(records, feed)))


def add_part(data_dir: str, name: str, part, number: int, days_old: int = 0) -> None:
    folder = os.path.join(data_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{number}.parquet")
    pq.write_table(part, path)
    written = os.path.getmtime(path) - days_old * 86_400
    os.utime(path, (written, written))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_jobs_read_folders_of_part_files_and_resume(spark, duck_views, sf01, job, sql):
    """Three part files first, then a fourth with an old date: the second run of the job completes the first one's result."""
    data_dir = tempfile.mkdtemp(prefix="feedlens-parts-")
    tables = {n: pq.read_table(os.path.join(sf01, f"{n}.parquet")) for n in ("stream_records", "topic_messages")}
    for name, table in tables.items():
        step = -(-table.num_rows // 4)
        for i in range(3):
            add_part(data_dir, name, table.slice(i * step, step), i)
    first = job(spark, data_dir).count()
    for name, table in tables.items():
        add_part(data_dir, name, table.slice(3 * -(-table.num_rows // 4)), 3, days_old=30)
    again = job(spark, data_dir)
    assert_same_rows(again, duck_views(sf01), sql)
    assert first > 0


def test_second_run_reads_only_new_files(spark, sf01):
    from feedlens.sources.tables import job_dir

    data_dir = tempfile.mkdtemp(prefix="feedlens-parts-")
    table = pq.read_table(os.path.join(sf01, "topic_messages.parquet"))
    add_part(data_dir, "topic_messages", table.slice(0, 100), 0)
    P.incremental_clean_archive(spark, data_dir)
    add_part(data_dir, "topic_messages", table.slice(100, 50), 1)
    P.incremental_clean_archive(spark, data_dir)
    sources = os.path.join(job_dir(spark, "incremental_clean_archive", data_dir).removeprefix("file:"), "checkpoints", "pin_incremental", "sources", "0")
    batches = [open(os.path.join(sources, str(i))).read() for i in range(2)]
    assert "part-0" in batches[0] and "part-1" in batches[1] and "part-0" not in batches[1]


def test_readers_see_the_same_counts_around_a_compaction(spark):
    """Made-up running counts in seven deliveries, compacted after every third one and once halfway."""
    root, source = new_run_dir(spark, "test_compaction"), tempfile.mkdtemp(prefix="feedlens-updates-")
    fields = pa.schema([("category", pa.string()), ("part", pa.int32()), ("count", pa.int64())])
    live = LiveCounts(spark, f"{root}/counts", "category string", compact_after=3)
    assert live.read("posts").count() == 0
    for n in range(1, 8):
        rows = [{"category": "a", "part": 0, "count": n}, {"category": "a", "part": 1, "count": 2 * n}]
        if n == 2:
            rows.append({"category": None, "part": 0, "count": 1})
        pq.write_table(pa.Table.from_pylist(rows, fields), f"{source}/{n}.parquet")
        live.start(file_stream(spark, source, live.schema), f"{root}/checkpoint").awaitTermination()
        assert len(live.folders()) <= 3
    want = {("a", 7 + 14), (None, 1)}
    reader = live.read("posts")
    # A snapshot that was never completed is not read, and the next compaction does without it.
    stopped = os.path.join(root.removeprefix("file:"), "counts", f"{99:020d}-x-snapshot")
    os.makedirs(stopped)
    assert set(map(tuple, live.read("posts").collect())) == want
    live.compact()
    assert set(map(tuple, reader.collect())) == set(map(tuple, live.read("posts").collect())) == want
    live.compact()
    assert len(live.folders()) == 1
    assert len([n for n in os.listdir(os.path.dirname(stopped)) if n.endswith("update")]) == 0
    again = LiveCounts(spark, f"{root}/counts", "category string")
    assert set(map(tuple, again.read("posts").collect())) == want
