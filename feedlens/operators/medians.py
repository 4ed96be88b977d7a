"""Medians per group: the approximate sketch and an exact, skew-safe form.

Both return the *lower* median: with ``n`` non-NULL values sorted ascending,
the value at position ``ceil(n / 2)``. It is always an input value, never the
average of two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ACCURACY = 10000

# Values are split into coarse buckets of 2**16 consecutive integers, so a
# group never holds more than 2**16 buckets (32-bit values) nor more than 2**16
# distinct values inside the chosen bucket.
_BUCKET_BITS = 16
# The bucket of NULL: beyond that of any 64-bit value.
_NO_BUCKET = 1 << 48


def approx_median_by(df: DataFrame, keys, column: str, alias: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate lower median per group with Spark's quantile sketch.

    The sketch is built per task and merged, so it needs one shuffle of small
    summaries. Its rank error is at most ``n / accuracy``. NULL values are
    skipped; a group with only NULLs gives NULL.
    """
    return df.groupBy(*keys).agg(F.percentile_approx(column, 0.5, accuracy).alias(alias))


def exact_lower_median_by(
    df: DataFrame, keys, column: str, alias: str, weight: Column | str | None = None
) -> DataFrame:
    """Exact lower median of an integer column per group, optionally weighted.

    ``weight`` (a non-negative integer column, default 1) says how many times a
    row counts, which lets callers fold duplicates before a join instead of
    materialising them. See :func:`lower_median_from_histogram` for the method.
    """
    keys = list(keys)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    hist = df.groupBy(*keys, F.col(column).cast("long").alias("_v")).agg(F.sum(w.cast("long")).alias("_c"))
    return lower_median_from_histogram(hist, keys, alias)


def lower_median_from_histogram(hist: DataFrame, keys, alias: str) -> DataFrame:
    """Exact lower median per group from a histogram ``(keys..., _v, _c)``.

    ``_v`` is an integer value (NULL allowed, never counted) and ``_c`` its
    total weight; rows of equal (keys, _v) may repeat, so a finer histogram can
    be passed as is to get coarser groups. The group is carried as one struct
    column, so NULL group values match in joins and the window and joins below
    share a single hash partitioning. Steps, none of which gathers an
    unbounded group into one task:

    1. totals per (group, value), combined before shuffling;
    2. coarse pass: totals per (group, value >> 16) and a running sum over at
       most 2**16 buckets per group find the bucket holding rank ceil(n/2);
    3. fine pass: inside that bucket (at most 2**16 values) a running sum finds
       the value itself.

    Every group of the histogram gets a row; groups without non-NULL values
    get NULL.
    """
    keys = list(keys)
    group = ", ".join(f"'{k}', `{k}`" for k in keys)
    fields = ", ".join(f"_g.`{k}` AS `{k}`" for k in keys)
    query = f"""
    WITH hist AS (
        -- NULL values stay (in a last bucket that is never counted) so that a
        -- group without values still reaches the end, as one row with a NULL
        -- median. The bucket is never NULL, so both uses of this table are the
        -- same to Spark, and it is computed once.
        SELECT named_struct({group}) AS _g, _v, coalesce(shiftright(_v, {_BUCKET_BITS}), {_NO_BUCKET}) AS _b, sum(_c) AS _c
        FROM {{hist}}
        GROUP BY 1, 2, 3
    ),
    coarse AS (
        SELECT _g, _b, sum(_c) AS _bc FROM hist GROUP BY _g, _b
    ),
    ranked AS (
        SELECT _g, _b, _bc,
               sum(IF(_b = {_NO_BUCKET}, NULL, _bc)) OVER (PARTITION BY _g ORDER BY _b
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum,
               coalesce(sum(IF(_b = {_NO_BUCKET}, NULL, _bc)) OVER (PARTITION BY _g), 0) AS _total,
               row_number() OVER (PARTITION BY _g ORDER BY _b) AS _rank
        FROM coarse
    ),
    chosen AS (
        -- One row per group: the bucket holding the target rank, or (for a
        -- group with nothing counted) one row whose NULL bucket matches no value.
        SELECT _g, IF(_total = 0, NULL, _b) AS _b, _cum - _bc AS _before, floor((_total + 1) / 2) AS _target
        FROM ranked
        WHERE (_b <> {_NO_BUCKET} AND _cum - _bc < floor((_total + 1) / 2) AND floor((_total + 1) / 2) <= _cum)
           OR (_total = 0 AND _rank = 1)
    ),
    fine AS (
        -- A histogram can be far larger than the files it is made from, by whose
        -- size Spark would choose to send it whole to every task.
        SELECT /*+ MERGE(h) */ c._g, c._b, h._v, h._c, c._target,
               c._before + sum(h._c) OVER (PARTITION BY c._g ORDER BY h._v
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum
        FROM chosen c LEFT JOIN hist h ON c._g = h._g AND c._b = h._b
    )
    SELECT {fields}, CAST(_v AS INT) AS `{alias}`
    FROM fine
    WHERE _b IS NULL OR (_cum - _c < _target AND _target <= _cum)
    """
    return hist.sparkSession.sql(query, hist=hist)
