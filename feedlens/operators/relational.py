"""Joins, rankings and ordered selections used by the questions.

Rankings are written so that a hot group never has to be gathered whole:
per-group winners are found with aggregates that combine partially before the
shuffle, and windows only run over already-aggregated rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_pin_geo(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Inner join of posts and locations on ``ind`` (one ``ind`` kept).

    Every pair of copies of a post is a row; NULL and unmatched keys vanish.
    """
    return pin.join(geo, "ind", "inner")


def join_user_pin(user: DataFrame, pin: DataFrame) -> DataFrame:
    """Inner join of authors and posts on ``ind`` (one ``ind`` kept)."""
    return user.join(pin, "ind", "inner")


def per_post(df: DataFrame, columns) -> DataFrame:
    """``ind`` and ``columns`` of the rows that have a post id."""
    return df.select("ind", *columns).where(F.col("ind").isNotNull())


def distinct_per_post(df: DataFrame, columns) -> DataFrame:
    """Distinct (ind, columns) rows: repeated copies of a post collapse to one.

    Used before joins whose answer ignores repeats (distinct counts, maxima),
    so a post delivered many times never multiplies into ``a * b`` joined rows.
    The de-duplication combines within each task before its shuffle, so even
    a post id that holds a large share of all rows is reduced before it moves.
    """
    return per_post(df, columns).dropDuplicates(["ind", *columns])


def count_distinct_by(df: DataFrame, keys, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values per group; NULL keys form a group.

    Spark plans this as an aggregate on (keys, value) followed by a count, so a
    hot group is spread over many tasks before the final, tiny shuffle.
    """
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias))


def top_with_ties(df: DataFrame, partition, order: str) -> DataFrame:
    """Keep every row tied for the largest ``order`` value in its group.

    Meant for aggregated inputs (one row per group member). Spark inserts a
    per-partition group limit before the shuffle for this rank filter.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc(order))
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_one(df: DataFrame, keys, sort_key: list[Column], values: list[str]) -> DataFrame:
    """Exactly one row per group: the one whose ``sort_key`` is smallest.

    ``sort_key`` is a list of Columns compared in order (build descending or
    NULLS LAST orders with :func:`desc_key` / :func:`nulls_last_key`). It runs
    as one aggregate with partial combining, so a hot group costs no more than
    a cold one.
    """
    best = F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*sort_key))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best." + v).alias(v) for v in values]
    )


def desc_nulls_last_key(c: str) -> list[Column]:
    """Key parts that sort ``c`` descending with NULL last, for :func:`top_one`."""
    col = F.col(c)
    return [col.isNull(), -col.cast("long")]


def asc_nulls_last_key(c: str) -> list[Column]:
    """Key parts that sort ``c`` ascending with NULL last, for :func:`top_one`."""
    col = F.col(c)
    return [col.isNull(), col]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (Spark keeps only k rows per task)."""
    return df.orderBy(*order).limit(k)


def offset_limit(df: DataFrame, order: list[Column], offset: int, n: int) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + n - 1`` of ``order`` (0-based).

    Each task keeps at most ``offset + n`` rows; :func:`rows_at_offset` is for deep offsets.
    """
    return df.orderBy(*order).offset(offset).limit(n)


def rows_at_offset(df: DataFrame, key: str, offset: int, n: int, sortable: int = 1_000_000) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + n - 1`` by the integer column ``key``, NULL first, however deep.

    Rows are counted per range of keys, and only the ranges that hold the wanted
    positions are looked at further, until at most ``sortable`` rows are left to
    sort. Rows with the same key are ordered by a hash of all their columns.
    Returns fewer rows if the table ends first.
    """
    order = {"__key": F.col(key).cast("long"), "__tie": F.xxhash64(*df.columns)}
    rows = df.select(F.struct("*").alias("__row"), *(c.alias(name) for name, c in order.items()))
    found = _rows_between(rows, list(order), offset, offset + n, max(sortable, n))
    return found.orderBy(*order).select("__row.*")


def _rows_between(rows: DataFrame, keys: list[str], start: int, end: int, sortable: int) -> DataFrame:
    """Rows at positions ``start`` .. ``end - 1`` in the order of ``keys``."""
    if not keys:  # Equal in every column, so any of them will do.
        return rows.limit(end - start)
    key = F.col(keys[0])
    low, high, total = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if total <= sortable:
        return offset_limit(rows, [F.col(k).asc() for k in keys], start, end - start)
    if low is None or (low == high and not rows.where(key.isNull()).take(1)):
        return _rows_between(rows, keys[1:], start, end, sortable)
    # The finest power of two that cuts the keys into at most 4,097 ranges.
    bits = max(0, (high - low).bit_length() - 12)
    counts = rows.groupBy(F.shiftright(key, bits).alias("range")).count().orderBy("range").collect()
    whole, parts, before = [], [], 0
    for number, count in counts:
        here = key.isNull() if number is None else key.between(number << bits, ((number + 1) << bits) - 1)
        first, last = max(start - before, 0), min(end - before, count)
        if (first, last) == (0, count):
            whole.append(here)
        elif first < last:
            parts.append(_rows_between(rows.where(here), keys, first, last, sortable))
        before += count
    if whole:
        parts.append(rows.where(reduce(or_, whole)))
    return reduce(DataFrame.unionAll, parts) if parts else rows.limit(0)
