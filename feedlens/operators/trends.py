"""How posts, posters and sign-ups develop, and which tags go together.

Inputs are clean DataFrames with every delivered copy kept. As in
:mod:`feedlens.operators.insights`, each side of a join is first reduced to what
is distinct per post, so copies never multiply and a busy post, poster or
category shrinks inside each task before it is shuffled.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, extract_year
from feedlens.operators.relational import distinct_per_post, join_pin_geo, join_user_pin, top_with_ties

CUBE_DIMENSIONS = ["country", "year", "category", "age_groups"]


def signup_cohort_activity(geo: DataFrame, user: DataFrame) -> DataFrame:
    """Per sign-up year and year of posting, the users who posted and their share of all who joined that year."""
    members = user.withColumn("join_year", extract_year("date_joined"))
    posted = distinct_per_post(geo.withColumn("active_year", extract_year("timestamp")), ["active_year"])
    active = (
        distinct_per_post(members, ["user_name", "join_year"])
        .join(posted, "ind")
        .groupBy("join_year", "active_year")
        .agg(F.count_distinct("user_name").alias("active_users"))
    )
    cohorts = members.groupBy(F.col("join_year").alias("_year")).agg(F.count_distinct("user_name").alias("cohort_users"))
    share = F.try_divide("active_users", "cohort_users").alias("active_share")
    return active.join(cohorts, F.col("join_year").eqNullSafe(F.col("_year"))).select(
        "join_year", "active_year", "active_users", "cohort_users", share
    )


def poster_follower_growth(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Each poster's follower count at their earliest and at their latest post.

    Of several counts at the same time the largest is taken.
    """
    counts = (
        pin.where(F.col("ind").isNotNull() & F.col("poster_name").isNotNull() & F.col("follower_count").isNotNull())
        .groupBy("ind", "poster_name")
        .agg(F.max("follower_count").alias("followers"))
    )
    times = (
        geo.where(F.col("ind").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("ind")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    ends = counts.join(times, "ind").groupBy("poster_name").agg(
        F.count("ind").alias("posts"),
        F.min(F.struct("first", (-F.col("followers")).alias("minus_followers"))).alias("_first"),
        F.max(F.struct("last", "followers")).alias("_last"),
    )
    return ends.select(
        "poster_name",
        "posts",
        F.col("_first.first").alias("first_posted"),
        F.col("_last.last").alias("last_posted"),
        (-F.col("_first.minus_followers")).alias("first_followers"),
        F.col("_last.followers").alias("last_followers"),
        (F.col("_last.followers").cast("bigint") + F.col("_first.minus_followers")).alias("growth"),
    )


def related_tags(pin: DataFrame) -> DataFrame:
    """Pairs of tags that share posts, with the Jaccard similarity of their posts.

    A post (``unique_id``) has every tag that any of its records lists. Each pair is
    counted in one order and returned in both.
    """
    tagged = (
        pin.where(F.col("unique_id").isNotNull())
        .select("unique_id", F.explode(F.split("tag_list", ",")).alias("tag"))
        .where(F.col("tag") != "")
        .distinct()
    )
    other = tagged.select("unique_id", F.col("tag").alias("related_tag"))
    pairs = (
        tagged.join(other, "unique_id")
        .where(F.col("tag") < F.col("related_tag"))
        .groupBy("tag", "related_tag")
        .agg(F.count("unique_id").alias("posts"))
    )
    used = tagged.groupBy("tag").agg(F.count("unique_id").alias("_used"))
    used_other = used.select(F.col("tag").alias("related_tag"), F.col("_used").alias("_used_other"))
    similarity = F.col("posts") / (F.col("_used") + F.col("_used_other") - F.col("posts"))
    scored = pairs.join(used, "tag").join(used_other, "related_tag").withColumn("similarity", similarity)
    both_ways = F.array(
        F.struct("tag", "related_tag", "posts", "similarity"),
        F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"), "posts", "similarity"),
    )
    return scored.select(F.inline(both_ways))


def post_dashboard_cube(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Distinct posts and posters for every combination of the dashboard's dimensions, subtotals included.

    ``dimensions`` names the columns a row is broken down by; the others are NULL.
    """
    places = distinct_per_post(geo.withColumn("year", extract_year("timestamp")), ["country", "year"])
    authors = distinct_per_post(user.withColumn("age_groups", age_group("age")), ["age_groups"])
    posts = distinct_per_post(pin, ["category", "unique_id", "poster_name"])
    # The cube repeats every row once per subtotal, so equal rows are dropped before it.
    joined = join_user_pin(authors, join_pin_geo(posts, places)).drop("ind").distinct()
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    return (
        joined.cube(*CUBE_DIMENSIONS)
        .agg(
            F.concat_ws(",", *names).alias("dimensions"),
            F.count_distinct("unique_id").alias("posts"),
            F.count_distinct("poster_name").alias("posters"),
        )
        .select("dimensions", *CUBE_DIMENSIONS, "posts", "posters")
    )


# --- leading categories day by day -----------------------------------------


def category_count_history(pin: DataFrame, geo: DataFrame, last_day: datetime.date) -> DataFrame:
    """Distinct posts per (country, category) as they grow from day to day.

    ``pin`` and ``geo`` carry the ``day`` each record was sent. A row holds the count
    from day ``since`` through day ``until``. A post counts from the first day on which
    both its records are there, so one pass serves all days.
    """
    posts = pin.where(F.col("ind").isNotNull()).groupBy("ind", "category", "unique_id").agg(F.min("day").alias("_sent"))
    places = geo.where(F.col("ind").isNotNull()).groupBy("ind", "country").agg(F.min("day").alias("_placed"))
    first_seen = (
        join_pin_geo(posts, places)
        .groupBy("country", "category", "unique_id")
        .agg(F.min(F.greatest("_sent", "_placed")).alias("since"))
    )
    added = first_seen.groupBy("country", "category", "since").agg(F.count("unique_id").alias("_added"))
    # At most one row per day and group is left.
    by_day = Window.partitionBy("country", "category").orderBy("since")
    return added.select(
        "country",
        "category",
        "since",
        F.coalesce(F.date_sub(F.lead("since").over(by_day), 1), F.lit(last_day)).alias("until"),
        F.sum("_added").over(by_day).alias("category_count"),
    )


def daily_leaders(history: DataFrame) -> DataFrame:
    """Per day and country, the categories with the most distinct posts so far (ties kept)."""
    days = F.explode(F.sequence("since", "until")).alias("run_date")
    standings = history.select(days, "country", "category", "category_count")
    return top_with_ties(standings, ["run_date", "country"], "category_count")


def leader_changes(leaders: DataFrame, history: DataFrame, last_day: datetime.date) -> DataFrame:
    """Categories that entered or left a country's leaders, compared with the day before."""
    today = leaders.select("run_date", "country", "category", F.lit(True).alias("_leads"))
    day_before = leaders.select(F.date_add("run_date", 1).alias("run_date"), "country", "category", F.lit(False))
    changed = (
        today.unionAll(day_before.where(F.col("run_date") <= F.lit(last_day)))
        .groupBy("run_date", "country", "category")
        .agg(F.bool_or("_leads").alias("_entered"), F.count("_leads").alias("_days"))
        .where(F.col("_days") == 1)
        .alias("c")
    )
    same_group = F.col("c.country").eqNullSafe(F.col("h.country")) & F.col("c.category").eqNullSafe(F.col("h.category"))
    on_that_day = F.col("c.run_date").between(F.col("h.since"), F.col("h.until"))
    return changed.join(history.alias("h"), same_group & on_that_day).select(
        "c.run_date",
        "c.country",
        "c.category",
        F.when(F.col("_entered"), "entered").otherwise("left").alias("change"),
        "h.category_count",
    )
