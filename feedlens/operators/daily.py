"""The nine answers from stored daily summaries.

A day's messages are read once. What later days need of them is kept: the distinct
records of each post with their numbers of copies, and what the day adds to each
answer. A pair of records adds to the answers on the day its second record arrives,
so a day joins its own records with all earlier ones, and never two earlier ones.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, extract_year
from feedlens.operators.insights import label_answers
from feedlens.operators.medians import lower_median_from_histogram
from feedlens.operators.relational import asc_nulls_last_key, desc_nulls_last_key, top_one, top_with_ties
from feedlens.sources.messages import topic_feed_clean

#: Distinct records of each post and day.
RECORDS = {
    "posts": "day date, ind long, category string, unique_id string, follower_count int, poster_name string, copies long",
    "places": "day date, ind long, country string, year int, copies long",
    "authors": "day date, ind long, age_groups string, post_year int, copies long",
}
#: What each day adds to the answers.
ADDITIONS = {
    "posts_by_place": "day date, country string, year int, category string, unique_id string",
    "posts_by_age": "day date, age_groups string, category string, unique_id string",
    "top_posters": "day date, country string, follower_count int, poster_name string",
    "followers": "day date, age_groups string, post_year int, _v long, _c long",
    "user_names": "day date, post_year int, user_name string",
}


def day_of(time: str) -> Column:
    return F.col(time).cast("date").alias("day")


def daily_records(messages: DataFrame) -> dict[str, DataFrame]:
    """The tables of :data:`RECORDS`, and ``user_names``, from topic messages."""

    def clean(feed: str, columns: list[str]) -> DataFrame:
        return topic_feed_clean(messages, feed, with_metadata=True, columns=columns).withColumn("day", day_of("msg_timestamp"))

    def folded(records: DataFrame, *columns) -> DataFrame:
        return records.where(F.col("ind").isNotNull()).groupBy("day", "ind", *columns).agg(F.count("*").alias("copies"))

    joined_in = extract_year("date_joined").alias("post_year")
    return {
        "posts": folded(
            clean("pin", ["ind", "category", "unique_id", "follower_count", "poster_name"]),
            "category", "unique_id", "follower_count", "poster_name",
        ),
        "places": folded(clean("geo", ["ind", "country", "timestamp"]), "country", extract_year("timestamp").alias("year")),
        "authors": folded(clean("user", ["ind", "age", "date_joined"]), age_group("age").alias("age_groups"), joined_in),
        "user_names": clean("user", ["user_name", "date_joined"]).select("day", joined_in, "user_name").distinct(),
    }


def _new_pairs(old_a: DataFrame, new_a: DataFrame, old_b: DataFrame, new_b: DataFrame) -> DataFrame:
    """Joined records of which at least one is new, with the later day and the number of joined copies."""

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.withColumnsRenamed({"day": "_day", "copies": "_copies"})
        return a.join(b, "ind").withColumns({"day": F.greatest("day", "_day"), "copies": F.col("copies") * F.col("_copies")}).drop("_day", "_copies")

    return pairs(new_a, old_b.unionByName(new_b)).unionByName(pairs(old_a, new_b))


def daily_additions(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What the days of the ``new`` records add to the answers, given all ``old`` records."""
    placed = _new_pairs(old["posts"], new["posts"], old["places"], new["places"])
    written = _new_pairs(old["authors"], new["authors"], old["posts"], new["posts"])
    best = desc_nulls_last_key("follower_count") + asc_nulls_last_key("poster_name")
    followers = F.col("follower_count").cast("long").alias("_v")
    return {
        "posts_by_place": placed.select("day", "country", "year", "category", "unique_id").distinct(),
        "posts_by_age": written.select("day", "age_groups", "category", "unique_id").distinct(),
        "top_posters": top_one(placed, ["day", "country"], best, ["follower_count", "poster_name"]),
        "followers": written.groupBy("day", "age_groups", "post_year", followers).agg(F.sum("copies").alias("_c")),
    }


def answers_by_day(added: dict[str, DataFrame], days: list[datetime.date]) -> DataFrame:
    """The nine answers as they stood after each of ``days`` (``run_date``), from all that was added until then."""

    def until(rows: DataFrame) -> DataFrame:
        """Each row once for every run date that already knows it."""
        runs = F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("day"))
        return rows.select("*", F.explode(runs).alias("run_date")).drop("day")

    def members(rows: DataFrame, group: list[str], member: str, name: str) -> DataFrame:
        """Distinct non-NULL members per group: each counts from its first day on."""
        first = rows.groupBy(*group, member).agg(F.min("day").alias("day"))
        gained = first.groupBy(*group, "day").agg(F.count(member).alias("gained"))
        return until(gained).groupBy("run_date", *group).agg(F.sum("gained").alias(name))

    def leading(table: str, group: str) -> DataFrame:
        counts = members(added[table], [group, "category"], "unique_id", "category_count")
        return top_with_ties(counts, ["run_date", group], "category_count")

    by_followers = desc_nulls_last_key("follower_count")
    posters = top_one(
        until(added["top_posters"]), ["run_date", "country"], by_followers + asc_nulls_last_key("poster_name"), ["follower_count", "poster_name"]
    )
    histogram = until(added["followers"].groupBy("day", "age_groups", "post_year", "_v").agg(F.sum("_c").alias("_c")))

    def median(*group: str) -> DataFrame:
        return lower_median_from_histogram(histogram, ["run_date", *group], "median_follower_count")

    answers = {
        "q1": leading("posts_by_place", "country"),
        "q2": leading("posts_by_place", "year"),
        "q3a": posters,
        "q3b": top_one(posters, ["run_date"], by_followers + asc_nulls_last_key("country"), ["country", "follower_count"]),
        "q4": leading("posts_by_age", "age_groups"),
        "q5": median("age_groups"),
        "q6": members(added["user_names"], ["post_year"], "user_name", "number_of_users_joined"),
        "q7": median("post_year"),
        "q8": median("age_groups", "post_year"),
    }
    return label_answers(answers, keys=("run_date",))
