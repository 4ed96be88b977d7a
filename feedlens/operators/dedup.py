"""One row per key: keep the copy that was sent last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """For each non-NULL ``key``, the ``values`` of the row with the largest ``order``.

    ``order`` columns are compared left to right (for example send time, then
    partition, then offset). This is a single ``max_by`` aggregate, combined
    within each task before the shuffle, so a key with many copies costs one
    row per task rather than a sort of all its copies.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_latest"))
        .select(key, *[F.col("_latest." + v).alias(v) for v in values])
    )
