"""Single-step jobs over the source tables, one per DataFrame building block.

Each shows one step the cleaners and questions are made of (projection,
derived columns, drops, renames, filters, grouping on a computed year,
sorting, year extraction, payload decoding) on whole tables, so the step can
be inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import decode_bytes, extract_year, pack_coordinates
from feedlens.sources.tables import read_source

# Post columns in the order of the clean post table (without the dropped flag).
POST_COLUMNS = [
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "poster_name",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source posts with their columns picked and ordered as in the clean table."""
    return read_source(spark, data_dir, "post_source").select(*POST_COLUMNS)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source locations with coordinates and posting year added."""
    geo = read_source(spark, data_dir, "geo_source")
    return geo.withColumns(
        {"coordinates": pack_coordinates("latitude", "longitude"), "year": extract_year("timestamp")}
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source locations without the latitude and longitude columns."""
    return read_source(spark, data_dir, "geo_source").drop("latitude", "longitude")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source posts with ``index`` renamed to ``ind``."""
    return read_source(spark, data_dir, "post_source").withColumnsRenamed({"index": "ind"})


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source posts whose image was fetched (``downloaded`` = 1)."""
    return read_source(spark, data_dir, "post_source").where(F.col("downloaded") == 1)


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source locations counted per (year of posting, country)."""
    geo = read_source(spark, data_dir, "geo_source")
    return geo.groupBy(extract_year("timestamp").alias("year"), "country").agg(F.count(F.lit(1)).alias("posts"))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source authors, oldest first (NULL ages last), then by id."""
    return read_source(spark, data_dir, "author_source").orderBy(F.desc("age"), F.asc("ind"))


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source authors by age ascending with NULL first, then latest sign-up first, then id."""
    authors = read_source(spark, data_dir, "author_source")
    return authors.orderBy(F.asc_nulls_first("age"), F.desc("date_joined"), F.asc("ind"))


def extract_year_of_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source author's sign-up year."""
    authors = read_source(spark, data_dir, "author_source")
    return authors.select("ind", extract_year("date_joined").alias("post_year"))


def decode_record_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream record payloads as text, with their stream and sequence number."""
    records = read_source(spark, data_dir, "stream_records")
    return records.select("stream", "sequence_number", decode_bytes("data").alias("data"))


# Reference SQL (DuckDB dialect).
PROJECT_COLUMNS_SQL = """
SELECT "index", unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category
FROM post_source
"""

DERIVE_COLUMNS_SQL = """
SELECT ind, "timestamp", latitude, longitude, country, [latitude, longitude] AS coordinates,
       CAST(year("timestamp") AS INTEGER) AS "year"
FROM geo_source
"""

DROP_COLUMNS_SQL = """
SELECT ind, "timestamp", country FROM geo_source
"""

RENAME_COLUMNS_SQL = """
SELECT "index" AS ind, unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video,
       image_src, downloaded, save_location, category
FROM post_source
"""

FILTER_ROWS_SQL = """
SELECT * FROM post_source WHERE downloaded = 1
"""

GROUP_BY_EXPRESSION_SQL = """
SELECT CAST(year("timestamp") AS INTEGER) AS "year", country, count(*) AS posts
FROM geo_source GROUP BY 1, 2
"""

SORT_DESCENDING_SQL = """
SELECT * FROM author_source ORDER BY age DESC NULLS LAST, ind
"""

SORT_MIXED_SQL = """
SELECT * FROM author_source ORDER BY age ASC NULLS FIRST, date_joined DESC NULLS LAST, ind
"""

EXTRACT_YEAR_OF_JOINING_SQL = """
SELECT ind, CAST(year(date_joined) AS INTEGER) AS post_year FROM author_source
"""

DECODE_RECORD_BYTES_SQL = """
SELECT stream, sequence_number, coalesce(try(decode(data)), CAST(data AS VARCHAR)) AS data FROM stream_records
"""
