"""Parallel scans of source database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of integer ``column``.

    Each range is one task with its own connection and ``WHERE`` clause. The
    bounds only set the stride: the first range also takes values below
    ``lower`` and NULLs, the last everything from its start upwards, so no row
    is lost or read twice whatever the bounds are.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=partitions,
        properties=dict(properties or {}),
    )
