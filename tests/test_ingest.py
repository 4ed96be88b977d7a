"""Producer-side jobs: envelopes round-trip, batches are exact, samples stay aligned."""

from __future__ import annotations

import base64
import datetime
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators import envelopes
from feedlens.plans import ingest
from feedlens.plans.feeds import stream_records, topic_messages

KEY = {"pin": "index", "geo": "ind", "user": "ind"}


def expected_json_rows(spark, data_dir):
    """Source rows as the dicts their JSON must parse to, keyed by (feed, id)."""
    out = {}
    for feed, df in ingest.source_tables(spark, data_dir).items():
        for r in df.collect():
            d = r.asDict()
            for k, v in d.items():
                if isinstance(v, datetime.datetime):
                    fmt = "%Y-%m-%dT%H:%M:%S.%f" if v.microsecond else "%Y-%m-%dT%H:%M:%S"
                    d[k] = v.strftime(fmt)
            out[(feed, d[KEY[feed]])] = d
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_topic_envelopes_round_trip(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    want = expected_json_rows(spark, sf01)
    rows = ingest.encode_topic_envelopes(spark, sf01).collect()
    assert len(rows) == len(want)
    for r in rows:
        body = json.loads(r.envelope)
        assert list(body) == ["records"] and len(body["records"]) == 1
        assert body["records"][0]["value"] == want[(r.feed, r.id)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("b64", [False, True])
def test_stream_envelopes_round_trip(spark, request, folder, b64):
    sf01 = request.getfixturevalue(folder)
    want = expected_json_rows(spark, sf01)
    rows = ingest.encode_stream_envelopes(spark, sf01, base64=b64).collect()
    assert len(rows) == len(want)
    for r in rows:
        body = json.loads(r.envelope)
        assert body["StreamName"] == "feeds-studio-" + r.feed
        assert body["PartitionKey"] == str(r.id)
        data = body["Data"]
        if b64:
            assert "\n" not in data and "\r" not in data
            data = json.loads(base64.b64decode(data).decode("utf-8"))
        assert data == want[(r.feed, r.id)]


def test_json_rows_read_back_to_source_rows(spark, sf01):
    from pyspark.sql import types as T

    sources = ingest.source_tables(spark, sf01)
    rows = envelopes.source_row_json(sources)
    for feed, df in sources.items():
        text_schema = T.StructType(
            [T.StructField(f.name, T.StringType() if "timestamp" in f.dataType.typeName() else f.dataType)
             for f in df.schema.fields]
        )
        parsed = rows.where(F.col("feed") == feed).select(F.from_json("row_json", text_schema).alias("r")).select("r.*")
        for f in df.schema.fields:
            if "timestamp" in f.dataType.typeName():
                parsed = parsed.withColumn(f.name, F.to_timestamp_ntz(F.col(f.name)))
        assert parsed.exceptAll(df).count() == 0 and df.exceptAll(parsed).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("max_records", [500, 7])
def test_batch_stream_envelopes_laws(spark, request, folder, max_records):
    sf01 = request.getfixturevalue(folder)
    recs = stream_records(spark, sf01)
    out = envelopes.batch_stream_envelopes(recs, max_records).collect()
    got = Counter()
    per_stream = Counter()
    for r in out:
        body = json.loads(r.envelope)
        assert body["StreamName"] == r.stream
        assert 1 <= r.n_records <= max_records
        assert len(body["Records"]) == r.n_records
        per_stream[r.stream] += r.n_records
        for e in body["Records"]:
            got[(r.stream, base64.b64decode(e["Data"]), e["PartitionKey"])] += 1
    want = Counter((r.stream, bytes(r.data), r.partition_key) for r in recs.collect())
    assert got == want
    assert per_stream == Counter(r.stream for r in recs.collect())


def test_sample_aligned_laws(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    a = ingest.sample_aligned_feeds(spark, data_dir, fraction=1.0, seed=7)
    rows = a.collect()
    again = ingest.sample_aligned_feeds(spark, data_dir, fraction=1.0, seed=7).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    counts = Counter((r.feed, r.id) for r in rows)
    sources = ingest.source_tables(spark, data_dir)
    ids = {feed: {r[0] for r in df.select(KEY[feed]).collect()} for feed, df in sources.items()}
    for feed in ids:
        for other in ids:
            for i in ids[feed] & ids[other]:
                assert counts.get((feed, i), 0) == counts.get((other, i), 0)
        total = sum(v for (f, _), v in counts.items() if f == feed)
        assert abs(total - len(ids[feed])) <= 0.05 * len(ids[feed])
    other_seed = Counter((r.feed, r.id) for r in ingest.sample_aligned_feeds(spark, data_dir, 1.0, 8).collect())
    assert other_seed != counts


def test_poisson_copies_mean_and_spread(spark):
    df = spark.range(200_000).select(envelopes.poisson_copies(F.col("id"), 3, 2.5).alias("n"))
    stats = df.agg(F.mean("n").alias("m"), F.variance("n").alias("v"), F.min("n").alias("lo")).first()
    assert abs(stats.m - 2.5) < 0.03 and abs(stats.v - 2.5) < 0.06 and stats.lo == 0


def test_publish_sampled_feeds(spark, sf01):
    out = ingest.publish_sampled_feeds(spark, sf01, fraction=1.0, seed=42).collect()
    sample = ingest.sample_aligned_feeds(spark, sf01, fraction=1.0, seed=42).collect()
    assert len(out) == 2 * len(sample)
    topics = Counter(r.name for r in out if r.destination == "topic")
    streams = Counter(r.name for r in out if r.destination == "stream")
    assert set(topics) <= {"studio.pin", "studio.geo", "studio.user"}
    assert {n.replace("feeds-studio-", "studio.") for n in streams} == set(topics)
    assert all(r.partition_key is None for r in out if r.destination == "topic")
    assert all(r.partition_key == str(json.loads(r.payload)[KEY[r.name.rsplit("-", 1)[1]]])
               for r in out if r.destination == "stream")


def test_archive_round_trip(spark, odd):
    out = ingest.archive_feed_topics(spark, odd)
    msgs = topic_messages(spark, odd).where(F.col("topic").rlike(r"^studio\.(pin|geo|user)$"))
    want = msgs.select("topic", "partition", "value")
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert out.where(F.col("topic") == "studio.audit").count() == 0


def test_inferred_archive_scan(spark, sf001):
    df = ingest.scan_topic_archive_inferred(spark, sf001)
    assert {"index", "ind", "country", "first_name", "topic", "partition"} <= set(df.columns)
    n = topic_messages(spark, sf001).where(F.col("topic").rlike(r"^studio\.(pin|geo|user)$")).count()
    assert df.count() == n


def test_large_means_are_refused():
    with pytest.raises(ValueError, match="at most"):
        envelopes.poisson_copies(F.lit(1), 0, 700)


def test_zone_free_timestamps_keep_their_clock_in_any_zone(spark):
    from feedlens.functions.json import format_wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT timestamp_ntz'2020-03-08 02:30:00' AS a, timestamp_ntz'2020-03-08 02:30:00.0205' AS b")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(format_wall_clock(F.col("a")), format_wall_clock(F.col("b"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2020-03-08T02:30:00", "2020-03-08T02:30:00.020500")


def test_archive_returns_every_value_unchanged(spark):
    """Values made up to break a line-based archive."""
    from feedlens.sources.archive import archive_topics, read_archive
    from feedlens.sources.tables import new_run_dir

    values = ['{"index": 1}', "two\nlines", "a\r\nb", "null", "", None, '"quoted"', '"half', "tab\tback\\slash", "é\u2028x"]
    rows = [("studio.pin", 0, i, v) for i, v in enumerate(values)]
    root = new_run_dir(spark, "test_archive_values")
    archive_topics(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), root)
    assert Counter(r.value for r in read_archive(spark, root).collect()) == Counter(values)
    assert spark.read.option("lineSep", "\n").text(root).count() == len(values)
