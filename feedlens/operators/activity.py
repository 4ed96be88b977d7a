"""How many posters are active, and how many followers they have, from summaries per country and day.

A summary has a fixed size, however busy the day was, and summaries of any days can be
merged: distinct posters in a HyperLogLog sketch, follower counts in a list of values
that each stand for an equal share of the day's rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.medians import lower_median_from_histogram
from feedlens.operators.relational import distinct_per_post, join_pin_geo, per_post

#: A sketch of 2 ** 12 cells has a standard error of 1.6 %.
SKETCH_BITS = 12
#: Values kept of a country's day. A median of merged days is at most 1 / 1000 of the rows off.
KEPT_VALUES = 1000
WINDOWS = (1, 7, 28)


def _dated(geo: DataFrame) -> DataFrame:
    return geo.where(F.col("timestamp").isNotNull()).withColumn("day", F.col("timestamp").cast("date"))


def poster_sketches(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per country and day of posting with joined rows: a sketch of the distinct poster names."""
    joined = join_pin_geo(distinct_per_post(pin, ["poster_name"]), distinct_per_post(_dated(geo), ["country", "day"]))
    return joined.groupBy("country", "day").agg(F.hll_sketch_agg("poster_name", SKETCH_BITS).alias("posters"))


def follower_summaries(pin: DataFrame, geo: DataFrame, kept: int = KEPT_VALUES) -> DataFrame:
    """At most about ``kept`` follower counts (``_v``) per country and day, with the number of joined rows each stands for (``_c``).

    Copies are multiplied as numbers, never as rows. The largest of neighbouring
    counts stands for all of them, so no rank moves by more than 1 / ``kept``.
    """
    posts = per_post(pin, ["follower_count"]).where(F.col("follower_count").isNotNull())
    posts = posts.groupBy("ind", "follower_count").agg(F.count("*").alias("_posts"))
    places = per_post(_dated(geo), ["country", "day"]).groupBy("ind", "country", "day").agg(F.count("*").alias("_places"))
    rows = F.sum(F.col("_posts") * F.col("_places"))
    counts = join_pin_geo(posts, places).groupBy("country", "day", F.col("follower_count").cast("long").alias("_v")).agg(rows.alias("_c"))
    group = Window.partitionBy("country", "day")
    before = F.sum("_c").over(group.orderBy("_v")) - F.col("_c")
    share = F.floor(before * kept / F.sum("_c").over(group)).alias("_share")
    return counts.select("*", share).groupBy("country", "day", "_share").agg(F.max("_v").alias("_v"), F.sum("_c").alias("_c")).drop("_share")


def _estimate(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0))


def activity_between(posters: DataFrame, followers: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Active posters and median followers per country from ``first`` to ``last``, both included."""
    during = F.col("day").between(first, last)
    active = posters.where(during).groupBy("country").agg(_estimate(F.col("posters")).alias("posters"))
    medians = lower_median_from_histogram(followers.where(during), ["country"], "median_followers").withColumnRenamed("country", "_country")
    return active.join(medians, F.col("country").eqNullSafe(F.col("_country")), "left").drop("_country")


def active_posters_over_time(posters: DataFrame, followers: DataFrame) -> DataFrame:
    """For each country and date, the posters of the 1, 7 and 28 days up to it, and the median followers of the 28.

    Dates run to the latest one of any country. A date without posts in the 28 days
    up to it has no row. NULL is a country of its own.
    """
    last = posters.agg(F.max("day")).first()[0]

    def spread(summaries: DataFrame) -> DataFrame:
        """Each day's summary once for every date whose longest window holds it."""
        until = F.least(F.date_add("day", max(WINDOWS) - 1), F.lit(last).cast("date"))
        return summaries.select("*", F.explode(F.sequence("day", until)).alias("date"))

    def within(days: int) -> Column:
        return _estimate(F.when(F.col("day") > F.date_sub("date", days), F.col("posters"))).alias(f"posters_{days}")

    active = spread(posters).groupBy("country", "date").agg(*map(within, WINDOWS))
    medians = lower_median_from_histogram(spread(followers), ["country", "date"], "median_followers_28")
    medians = medians.withColumnsRenamed({"country": "_country", "date": "_date"})
    same = F.col("country").eqNullSafe(F.col("_country")) & (F.col("date") == F.col("_date"))
    return active.join(medians, same, "left").drop("_country", "_date")
