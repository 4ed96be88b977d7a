"""The questions asked of the clean feeds.

Inputs are clean DataFrames (``pin``, ``geo``, ``user``) with every delivered
copy kept. Joins are inner equi-joins on ``ind``: a post with ``a`` copies on
one side and ``b`` on the other gives ``a * b`` joined rows, which distinct
counts ignore and medians weigh, as the questions define them.

None of the questions materialises those ``a * b`` rows. Distinct counts and
maxima first collapse each side to distinct rows per post; medians fold copies
into counts per post and multiply them after the join. These reductions are
aggregations that combine inside each task before shuffling, so a post id (or
a country, or a poster) holding a large share of all rows is shrunk before it
reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, extract_year
from feedlens.operators.medians import DEFAULT_ACCURACY, approx_median_by, lower_median_from_histogram
from feedlens.operators.relational import (
    asc_nulls_last_key,
    count_distinct_by,
    desc_nulls_last_key,
    distinct_per_post,
    join_pin_geo,
    join_user_pin,
    per_post,
    top_k,
    top_one,
    top_with_ties,
)


#: What the questions read of each feed's records of a post.
ANSWER_FIELDS = {
    "pin": ["category", "unique_id", "follower_count", "poster_name"],
    "geo": ["country", "timestamp"],
    "user": ["age", "date_joined"],
}


def fold_copies(feed: str, df: DataFrame) -> DataFrame:
    """One row per post and distinct values of what the questions read, with the number of records in ``copies``.

    Every question that joins feeds answers the same from these rows.
    """
    fields = ANSWER_FIELDS[feed]
    return per_post(df, fields).groupBy("ind", *fields).agg(F.count(F.lit(1)).alias("copies"))


def _copies(df: DataFrame) -> Column:
    """How many records a row stands for."""
    return F.sum("copies") if "copies" in df.columns else F.count(F.lit(1))


# --- posts and locations ---------------------------------------------------


def distinct_posts_by_country_category(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct ``unique_id`` per (country, category) over joined rows."""
    joined = join_pin_geo(distinct_per_post(pin, ["category", "unique_id"]), distinct_per_post(geo, ["country"]))
    return count_distinct_by(joined, ["country", "category"], "unique_id", "category_count")


def distinct_posts_by_year_category(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct ``unique_id`` per (year of posting, category) over joined rows."""
    joined = join_pin_geo(
        distinct_per_post(pin, ["category", "unique_id"]),
        distinct_per_post(geo.withColumn("year", extract_year("timestamp")), ["year"]),
    )
    return count_distinct_by(joined, ["year", "category"], "unique_id", "category_count").select(
        "year", "category", "category_count"
    )


def approx_distinct_posts_by_country_category(pin: DataFrame, geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posts per (country, category).

    One pass with fixed-size sketches per group instead of the exact count's
    extra aggregation on (group, unique_id). ``rsd`` is the relative standard
    error; small counts are exact.
    """
    joined = join_pin_geo(distinct_per_post(pin, ["category", "unique_id"]), distinct_per_post(geo, ["country"]))
    return joined.groupBy("country", "category").agg(
        F.approx_count_distinct("unique_id", rsd).alias("approx_count")
    )


def top_category_by_country(pin: DataFrame, geo: DataFrame, sort: bool = True) -> DataFrame:
    """Per country, every category with the most distinct posts (ties kept).

    Sorted by count, largest first, unless ``sort`` is False.
    """
    counts = distinct_posts_by_country_category(pin, geo)
    top = top_with_ties(counts, ["country"], "category_count").select("country", "category", "category_count")
    return top.orderBy(F.desc("category_count")) if sort else top


def top_category_by_year(pin: DataFrame, geo: DataFrame, sort: bool = True) -> DataFrame:
    """Per year of posting, every category with the most distinct posts.

    Sorted by year, latest first and NULL last, unless ``sort`` is False.
    """
    counts = distinct_posts_by_year_category(pin, geo)
    top = top_with_ties(counts, ["year"], "category_count").select("category", "category_count", "year")
    return top.orderBy(F.desc_nulls_last("year")) if sort else top


def top_poster_by_country(pin: DataFrame, geo: DataFrame, sort: bool = True) -> DataFrame:
    """Per country, the one joined row with the most followers.

    NULL counts rank lowest; ties go to the lowest ``poster_name`` (code-point
    order, NULL last), so the answer is deterministic. The best row of a
    country is the best of its posts' best rows, so each post is first reduced
    to its own best row.
    """
    key = desc_nulls_last_key("follower_count") + asc_nulls_last_key("poster_name")
    values = ["follower_count", "poster_name"]
    best_per_post = top_one(per_post(pin, values), ["ind"], key, values)
    joined = join_pin_geo(best_per_post, distinct_per_post(geo, ["country"]))
    best = top_one(joined, ["country"], key, values).select("country", "follower_count", "poster_name")
    return best.orderBy(F.desc_nulls_last("follower_count")) if sort else best


def country_of_top_poster(top_posters: DataFrame) -> DataFrame:
    """The best row of :func:`top_poster_by_country`: one row, ties by country."""
    return top_k(
        top_posters.select("country", "follower_count"),
        [F.desc_nulls_last("follower_count"), F.asc_nulls_last("country")],
        1,
    )


def top_k_posters_by_followers(pin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` poster names with the largest follower count among their rows."""
    scores = (
        pin.where(F.col("poster_name").isNotNull())
        .groupBy("poster_name")
        .agg(F.max("follower_count").alias("follower_count"))
        .where(F.col("follower_count").isNotNull())
    )
    best = top_k(scores, [F.desc("follower_count"), F.asc("poster_name")], k)
    # At most k rows remain, so ranking them in one window is bounded.
    w = Window.orderBy(F.desc("follower_count"), F.asc("poster_name"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "poster_name", "follower_count")


# --- authors and posts -----------------------------------------------------


def _author_groups(user: DataFrame, others=()) -> DataFrame:
    return user.select(
        "ind",
        *others,
        age_group("age").alias("age_groups"),
        extract_year("date_joined").alias("post_year"),
    )


def top_category_by_age_group(pin: DataFrame, user: DataFrame, sort: bool = True) -> DataFrame:
    """Per age group, every category with the most distinct posts.

    Sorted by count, largest first, unless ``sort`` is False.
    """
    joined = join_user_pin(
        distinct_per_post(_author_groups(user), ["age_groups"]), distinct_per_post(pin, ["category", "unique_id"])
    )
    counts = count_distinct_by(joined, ["age_groups", "category"], "unique_id", "category_count")
    top = top_with_ties(counts, ["age_groups"], "category_count").select("category", "category_count", "age_groups")
    return top.orderBy(F.desc("category_count")) if sort else top


def median_followers_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median of follower counts per age group over joined rows.

    Computed exactly from copy counts (see :func:`_weighted_authors_posts`),
    which is within any rank error a sketch would be allowed and never builds
    the joined rows.
    """
    return exact_median_followers_by_age_group(pin, user)


def users_joined_by_year(user: DataFrame) -> DataFrame:
    """Distinct ``user_name`` per sign-up year (``post_year``), no join."""
    return user.groupBy(extract_year("date_joined").alias("post_year")).agg(
        F.count_distinct("user_name").alias("number_of_users_joined")
    )


def median_followers_by_join_year(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median of follower counts per sign-up year over joined rows (exact)."""
    return exact_median_followers_by_join_year(pin, user)


def median_followers_by_age_group_and_join_year(pin: DataFrame, user: DataFrame, sort: bool = True) -> DataFrame:
    """Lower median per (age group, sign-up year) over joined rows (exact), sorted."""
    return exact_median_followers_by_age_group_and_join_year(pin, user, sort)


def approx_median_followers_by_category(pin: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate lower median of follower counts per category, every copy counted."""
    return approx_median_by(pin, ["category"], "follower_count", "median_follower_count", accuracy)


# --- exact medians ---------------------------------------------------------


def _weighted_authors_posts(user: DataFrame, pin: DataFrame) -> DataFrame:
    """Joined author/post rows with duplicates folded into a weight.

    Each side is first reduced to one row per (ind, attributes) with its copy
    count; the join then multiplies the counts. This gives the same multiset as
    the plain join but never materialises ``a * b`` rows for a post delivered
    many times, and the counts are combined inside each task before shuffling.
    """
    folded = ["copies"] if "copies" in user.columns else []
    u = _author_groups(user, folded).where(F.col("ind").isNotNull())
    u = u.groupBy("ind", "age_groups", "post_year").agg(_copies(user).alias("_cu"))
    p = pin.where(F.col("ind").isNotNull()).groupBy("ind", "follower_count").agg(_copies(pin).alias("_cp"))
    return u.join(p, "ind").withColumn("_weight", F.col("_cu") * F.col("_cp"))


def follower_histogram(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Joined-row weight per (age_groups, post_year, follower count).

    One histogram serves every median over author and post records: coarser
    groupings sum it, so the join and its aggregation run once.
    """
    j = _weighted_authors_posts(user, pin)
    return j.groupBy("age_groups", "post_year", F.col("follower_count").cast("long").alias("_v")).agg(
        F.sum("_weight").alias("_c")
    )


def exact_median_followers_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Exact lower median of follower counts per age group (joined rows weigh)."""
    return lower_median_from_histogram(follower_histogram(pin, user), ["age_groups"], "median_follower_count")


def exact_median_followers_by_join_year(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Exact lower median of follower counts per sign-up year."""
    return lower_median_from_histogram(follower_histogram(pin, user), ["post_year"], "median_follower_count")


def exact_median_followers_by_age_group_and_join_year(pin: DataFrame, user: DataFrame, sort: bool = True) -> DataFrame:
    """Exact lower median per (age group, sign-up year).

    Sorted by age group (NULL first), then latest year first, unless ``sort``
    is False.
    """
    m = lower_median_from_histogram(
        follower_histogram(pin, user), ["age_groups", "post_year"], "median_follower_count"
    )
    return m.orderBy(F.asc_nulls_first("age_groups"), F.desc("post_year")) if sort else m


def dedup_median_followers_by_age_group(
    pin_latest: DataFrame, user_latest: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Median followers per age group with each post counted once.

    Inputs hold one row per ``ind`` (see :func:`feedlens.operators.dedup.latest_per_key`),
    so the join is one-to-one and a mergeable quantile sketch suffices.
    """
    joined = join_user_pin(_author_groups(user_latest), pin_latest.select("ind", "follower_count"))
    return approx_median_by(joined, ["age_groups"], "follower_count", "median_follower_count", accuracy)


# --- the nine answers as one table -----------------------------------------

ANSWER_COLUMNS = [
    ("answer", "string"),
    ("country", "string"),
    ("category", "string"),
    ("year", "int"),
    ("age_groups", "string"),
    ("poster_name", "string"),
    ("follower_count", "int"),
    ("category_count", "bigint"),
    ("number_of_users_joined", "bigint"),
    ("median_follower_count", "int"),
]


def nine_answers(pin: DataFrame, geo: DataFrame, user: DataFrame, sort: bool = True, signups: DataFrame | None = None) -> dict:
    """The nine answers, keyed q1, q2, q3a, q3b, q4 ... q8.

    With ``sort`` False the answers come unsorted, for callers that store or
    combine them (a union keeps no order, so sorting there is wasted work). The
    feeds may be folded by :func:`fold_copies`; then ``signups`` must be the clean
    author records, as sign-ups also count those without a post id.
    """
    q3a = top_poster_by_country(pin, geo, sort)
    # One follower histogram serves the three medians.
    hist = follower_histogram(pin, user)
    q8 = lower_median_from_histogram(hist, ["age_groups", "post_year"], "median_follower_count")
    return {
        "q1": top_category_by_country(pin, geo, sort),
        "q2": top_category_by_year(pin, geo, sort),
        "q3a": q3a,
        "q3b": country_of_top_poster(q3a),
        "q4": top_category_by_age_group(pin, user, sort),
        "q5": lower_median_from_histogram(hist, ["age_groups"], "median_follower_count"),
        "q6": users_joined_by_year(user if signups is None else signups),
        "q7": lower_median_from_histogram(hist, ["post_year"], "median_follower_count"),
        "q8": q8.orderBy(F.asc_nulls_first("age_groups"), F.desc("post_year")) if sort else q8,
    }


def label_answers(answers: dict, keys: tuple[str, ...] = ()) -> DataFrame:
    """One table of all answers: an ``answer`` label, shared columns, NULL elsewhere.

    ``post_year`` (q6 to q8) is stored in ``year``. Columns in ``keys``, which every
    answer has, come first.
    """
    frames = []
    for label, df in answers.items():
        df = df.withColumnRenamed("post_year", "year")
        cols = [*keys, F.lit(label).alias("answer")]
        for name, dtype in ANSWER_COLUMNS[1:]:
            c = F.col(name) if name in df.columns else F.lit(None)
            cols.append(c.cast(dtype).alias(name))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
