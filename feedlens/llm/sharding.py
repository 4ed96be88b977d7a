"""Shards of equal size that keep groups together.

Documents with the same text form a group. Groups go to shards by longest
processing time: sorted by size, each to the shard with the least so far. Groups
too small to matter one by one are first gathered into bins, so the driver places
a bounded number of units however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import id_order, stored, text_key

ROW_BYTES = 16
UNITS_PER_SHARD = 512
ROWS_PER_SORT = 200_000


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit: units by falling size, each to the least loaded shard."""
    heap = [(0, s) for s in range(shards)]
    where = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda u: (-sizes[u], u)):
        load, shard = heap[0]
        where[unit] = shard
        heapq.heapreplace(heap, (load + sizes[unit], shard))
    return where


def shard_documents(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Put each document into one of ``shards`` shards of nearly equal bytes; equal texts stay together.

    A document weighs the UTF-8 bytes of its text and 16 more. A null text counts
    as empty. A group larger than an equal share fills a shard of its own.

    Returns the columns ``keep`` (all by default) and ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard from 0 without gaps. Places
    are drawn by ``seed``, so that copies of a document don't follow one another.
    Input columns with these names are replaced.
    """
    added = ("size", "text_crc32", "shard", "slot")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        *keep,
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        id_order(id_col).alias("__doc"),
        text_key(text_col).alias("__key"),
    )
    group = ["__key", "text_crc32", "size"]
    marks = stored(rows.select("__doc", *group), "shard_marks")
    n_rows, total = marks.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bins = shards * UNITS_PER_SHARD
    bin_of = F.pmod(F.xxhash64("__key", "text_crc32"), F.lit(bins))
    groups = marks.groupBy(*group).agg(F.sum("size").alias("load"))
    large = F.col("load") * bins > total
    heavy = stored(groups.filter(large), "shard_groups").collect()
    light = groups.filter(~large).groupBy(bin_of.alias("bin")).agg(F.sum("load").alias("load")).orderBy("bin").collect()
    heavy.sort(key=lambda r: r[:3])
    where = longest_first([r.load for r in heavy] + [r.load for r in light], shards)

    spark = docs.sparkSession
    by_group = spark.createDataFrame(
        [(r[0], r[1], r[2], s) for r, s in zip(heavy, where, strict=False)], "__key long, text_crc32 long, size long, __own int"
    )
    by_bin = spark.createDataFrame([(r.bin, s) for r, s in zip(light, where[len(heavy) :], strict=True)], "__bin long, __shared int")
    parts = 1 + n_rows // (shards * ROWS_PER_SORT)
    part = F.pmod(F.xxhash64("__doc", "__key"), F.lit(parts))

    def placed(df: DataFrame) -> DataFrame:
        df = df.join(F.broadcast(by_group), group, "left").withColumn("__bin", bin_of).join(F.broadcast(by_bin), "__bin", "left")
        return df.withColumns({"shard": F.coalesce("__own", "__shared"), "__part": part})

    counts = placed(marks).groupBy("shard", "__part").count()
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    group_part = Window.partitionBy("shard", "__part")
    return (
        placed(rows)
        .withColumn("__number", F.row_number().over(group_part.orderBy("__doc", "__key")))
        .withColumn("__place", F.row_number().over(group_part.orderBy(F.xxhash64(F.lit(seed), "__number"), "__number")))
        .join(offsets, ["shard", "__part"])
        .select(*keep, "size", "text_crc32", "shard", (F.col("__before") + F.col("__place") - 1).alias("slot"))
    )
