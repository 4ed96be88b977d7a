"""Property tests against brute-force Python versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.columns import parse_abbreviated_count
from feedlens.operators.medians import exact_lower_median_by


def brute_lower_median(pairs):
    """Lower median of (value, weight) pairs; None when nothing counts."""
    expanded = sorted(v for v, w in pairs if v is not None for _ in range(w))
    if not expanded:
        return None
    return expanded[math.ceil(len(expanded) / 2) - 1]


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(12):
        size = 1 if g == 0 else rng.choice([3, 50, 400])
        for _ in range(size):
            if g == 1:
                v = None  # a group with no values
            elif g == 2:
                v = rng.choice([0, 65535, 65536, 65537, 131072, 2**31 - 1])  # bucket edges
            elif g == 3:
                v = rng.randint(-200_000, 200_000)
            else:
                v = rng.choice([None, rng.randint(0, 10), rng.randint(0, 5_000_000)])
            w = rng.choice([1, 1, 1, 2, 5, 0])
            rows.append((f"g{g}" if g != 4 else None, v, w))
    df = spark.createDataFrame(rows, "g string, v int, w int")
    got = {r.g: r.m for r in exact_lower_median_by(df, ["g"], "v", "m", "w").collect()}
    groups = {}
    for g, v, w in rows:
        groups.setdefault(g, []).append((v, w))
    assert got == {g: brute_lower_median(pairs) for g, pairs in groups.items()}


def test_exact_median_unweighted_with_two_keys(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", None]), rng.choice([1, 2, None]), rng.choice([None, rng.randint(0, 300_000)]))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "a string, b int, v int")
    got = {(r.a, r.b): r.m for r in exact_lower_median_by(df, ["a", "b"], "v", "m").collect()}
    groups = {}
    for a, b, v in rows:
        groups.setdefault((a, b), []).append((v, 1))
    assert got == {k: brute_lower_median(p) for k, p in groups.items()}


_SHAPE = re.compile(r"^([0-9]+)(\.([0-9]+))?([kM]?)$")


def brute_count(text):
    if text is None:
        return None
    m = _SHAPE.match(text.strip(" "))
    if not m:
        return None
    number = Decimal(m.group(1) + ("." + m.group(3) if m.group(3) else ""))
    value = math.floor(number * {"": 1, "k": 1000, "M": 1000000}[m.group(4)])
    return value if value <= 2**31 - 1 else None


count_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[0-9]{1,12}(\.[0-9]{1,8})?[kMK]? ?\Z", fullmatch=True),
    st.text(alphabet="0123456789.kMK ,-", max_size=12),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(count_texts, min_size=1, max_size=40))
def test_parse_abbreviated_count_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", parse_abbreviated_count(F.col("t")).alias("n")).collect()}
    assert got == {i: brute_count(t) for i, t in enumerate(texts)}


def test_results_agree_with_ansi_on_and_off(spark):
    import os

    from compare import norm_rows, spark_rows
    from feedlens.operators import insights
    from feedlens.plans.feeds import archived_feeds

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            f = archived_feeds(spark, data_dir)
            results[mode] = [norm_rows(spark_rows(f[k])) for k in ("pin", "geo", "user")] + [
                norm_rows(spark_rows(df)) for df in insights.nine_answers(f["pin"], f["geo"], f["user"]).values()
            ]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


_WALL_CLOCK = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")


def brute_timestamp(text):
    import datetime

    if text is None or not _WALL_CLOCK.match(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


timestamp_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A(1[0-9]{3}|20[0-9]{2})-[0-1][0-9]-[0-3][0-9]T[0-2][0-9]:[0-5][0-9]:[0-6][0-9]\Z", fullmatch=True),
    st.from_regex(r"\A20[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\Z", fullmatch=True),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(timestamp_texts, min_size=1, max_size=40))
def test_parse_timestamp_matches_brute_force(spark, texts):
    from feedlens.functions.columns import parse_timestamp

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_timestamp("t").alias("ts")).collect()}
    assert got == {i: brute_timestamp(t) for i, t in enumerate(texts)}
