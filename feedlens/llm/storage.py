"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.sources.tables import new_run_dir

NO_ID = 2**63 - 1
BITMAP_BITS = 1 << 15
MAX_BITMAPS = 1 << 14


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the files instead of repeating the work behind ``df``, and
    a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_order(id_col: str) -> Column:
    """The id as a long; rows without an id come after all others."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def text_key(text_col: str) -> Column:
    """A hash that, with the id, names a row whatever other rows share its id."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def without_placeholder(column: str) -> Column:
    """The id behind :func:`id_order`; null where a row has none."""
    return F.when(F.col(column) < NO_ID, F.col(column))


def split_by_membership(rows: DataFrame, column: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may occur in ``members``, and those where it certainly doesn't.

    Only the first part needs a join with ``members``. Hashes of the members are
    set in bitmaps, which are broadcast: 16 bits a member, 64 MB at most. More
    members than that fill the bitmaps, so more rows count as possible ones;
    none is lost. ``members`` is read twice and should be a stored table.
    """
    bitmaps = min(MAX_BITMAPS, 1 << (16 * members.count() // BITMAP_BITS).bit_length())
    cell = F.pmod(F.xxhash64(column), F.lit(bitmaps * BITMAP_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell)
    maps = members.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("__bucket", bucket).join(F.broadcast(maps), "__bucket", "left").withColumn("__possible", possible)
    return tuple(marked.filter(F.col("__possible") == side).select(*rows.columns) for side in (True, False))
