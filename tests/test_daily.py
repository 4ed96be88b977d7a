"""Day-by-day jobs: the same answers as runs over everything, from summaries that are kept."""

from __future__ import annotations

import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from compare import norm_rows, spark_rows
from feedlens.operators import activity
from feedlens.operators.medians import lower_median_from_histogram
from feedlens.plans import batch, trends
from feedlens.plans.daily import answer_new_days
from feedlens.plans.feeds import topic_messages
from feedlens.sources.tables import new_run_dir, scan_table_path


def until(messages, day):
    return messages.where(F.col("timestamp").cast("date") <= F.lit(day))


def test_each_day_is_answered_like_a_full_run(spark, sf001):
    messages = topic_messages(spark, sf001)
    days = sorted(r[0] for r in messages.select(F.col("timestamp").cast("date")).distinct().collect())
    third, middle, last = days[2], days[len(days) // 2], days[-1]
    root = new_run_dir(spark, "test_daily_answers")
    answer_new_days(spark, until(messages, third), root)
    # The third day first lacks a part of its messages, then is run again.
    partial = until(messages, middle).where((F.col("timestamp").cast("date") != F.lit(third)) | (F.col("offset") % 2 == 0))
    answer_new_days(spark, partial, root)
    answers = answer_new_days(spark, messages, root)
    rows = defaultdict(list)
    for r in answers.collect():
        rows[r.run_date].append(tuple(r)[1:])
    assert sorted(rows) == days
    for day in (third, middle, last):
        _, full = batch.batch_pipeline(spark, until(messages, day), new_run_dir(spark, "test_daily_batch"))
        assert norm_rows(rows[day]) == norm_rows(spark_rows(full))


def test_a_run_without_new_messages_parses_nothing(spark, sf001, monkeypatch):
    from feedlens.plans import daily

    messages = until(topic_messages(spark, sf001), datetime.date(2024, 3, 2))
    root = new_run_dir(spark, "test_daily_answers")
    first = spark_rows(answer_new_days(spark, messages, root))
    monkeypatch.setattr(daily, "daily_records", None)
    assert norm_rows(spark_rows(answer_new_days(spark, messages, root))) == norm_rows(first)
    assert answer_new_days(spark, messages.limit(0), new_run_dir(spark, "test_daily_answers")).count() == 0


def close(estimate, exact):
    return estimate == exact if not exact else abs(estimate - exact) <= max(1, 0.1 * exact)


def near_median(value, counts):
    """Whether ``value`` stands within 1 % of the middle of the sorted ``counts``."""
    if not counts:
        return value is None
    target, slack = (len(counts) + 1) // 2, max(1, len(counts) / 100)
    return any(abs(i - target) <= slack for i, c in enumerate(counts, 1) if c == value)


def test_active_posters_are_near_the_exact_counts(spark, duck_views, sf01):
    exact = {r[:2]: r[2:] for r in duck_views(sf01).execute(trends.EXACT_ACTIVE_POSTERS_SQL).fetchall()}
    rows = trends.active_posters_over_time(spark, sf01).collect()
    assert len(rows) == len(exact) and {(r.country, r.date) for r in rows} == set(exact)
    for r in rows:
        *posters, counts = exact[r.country, r.date]
        assert all(map(close, r[2:5], posters))
        assert near_median(r.median_followers_28, counts)


def test_merged_summaries_answer_any_range_of_days(spark):
    """Made-up posts: 40,000 with all kinds of follower counts over ten days, one of them delivered 500 times."""
    day = datetime.datetime(2020, 1, 1)
    posts = spark.range(40_000).select(
        F.col("id").alias("ind"),
        F.concat(F.lit("p"), F.col("id") % 9000).alias("poster_name"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("int").alias("follower_count"),
    )
    posts = posts.unionByName(posts.where("ind = 7").withColumn("ind", F.explode(F.array_repeat("ind", 499))))
    places = spark.range(40_000).select(
        F.col("id").alias("ind"), F.lit("x").alias("country"), (F.lit(day) + F.make_dt_interval(F.col("id") % 10)).alias("timestamp")
    )
    run = new_run_dir(spark, "test_summaries")
    activity.follower_summaries(posts, places, kept=200).write.parquet(f"{run}/followers")
    followers = scan_table_path(spark, f"{run}/followers")
    assert followers.count() <= 10 * 201
    first, last = day.date() + datetime.timedelta(2), day.date() + datetime.timedelta(7)
    got = activity.activity_between(activity.poster_sketches(posts, places), followers, first, last).first()
    inside = posts.where("ind % 10 BETWEEN 2 AND 7")
    counts = sorted(r[0] for r in inside.select("follower_count").collect())
    assert close(got.posters, inside.select("poster_name").distinct().count())
    rank = sum(c < got.median_followers for c in counts)
    assert abs(rank - len(counts) / 2) <= len(counts) / 200 + 1


def test_histograms_are_never_broadcast(spark):
    """A histogram spread over many dates is far larger than the small table it comes from."""
    small = spark.range(1000).select(F.lit("x").alias("country"), F.col("id").alias("_v"), F.lit(1).alias("_c"))
    hist = small.select("*", F.explode(F.sequence(F.lit(1), F.lit(28))).alias("date"))
    medians = lower_median_from_histogram(hist, ["country", "date"], "median")
    plan = medians._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, medians.collect())) == [("x", date, 499) for date in range(1, 29)]
