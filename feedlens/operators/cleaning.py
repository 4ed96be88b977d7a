"""Cleaners for the three feeds.

Each cleaner is one projection: it returns exactly one row per input row, does
not shuffle, and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    concat_names,
    null_if_in,
    pack_coordinates,
    parse_abbreviated_count,
    parse_timestamp,
    strip_marker,
)
from feedlens.schemas import PIN_PLACEHOLDERS


def null_sentinels(df: DataFrame, sentinels: dict[str, list[str]] = PIN_PLACEHOLDERS) -> DataFrame:
    """Turn per-column placeholder texts into NULL, keeping every row.

    Matching is exact and case-sensitive on the whole value; empty strings and
    values with other case or spacing stay. Keys that name no column are an
    error, so a misspelt column cannot silently skip its rule.
    """
    missing = [c for c in sentinels if c not in df.columns]
    if missing:
        raise ValueError(f"placeholder rules name unknown columns: {missing}")
    return df.withColumns({c: null_if_in(c, values) for c, values in sentinels.items()})


def _carry(carry) -> list[Column]:
    return [F.col(c) for c in carry]


def _placeholders_nulled(c: str) -> Column:
    values = PIN_PLACEHOLDERS.get(c)
    return null_if_in(c, values) if values else F.col(c)


def pin_columns() -> dict[str, Column]:
    """Clean post columns, in table order, as expressions over a raw record."""
    return {
        "ind": F.col("index").cast("bigint"),
        "unique_id": F.col("unique_id"),
        "title": _placeholders_nulled("title"),
        "description": _placeholders_nulled("description"),
        # A placeholder never parses as a count, so the parse alone gives NULL.
        "follower_count": parse_abbreviated_count("follower_count"),
        "poster_name": _placeholders_nulled("poster_name"),
        "tag_list": _placeholders_nulled("tag_list"),
        "is_image_or_video": F.col("is_image_or_video"),
        "image_src": _placeholders_nulled("image_src"),
        "save_location": strip_marker("save_location"),
        "category": F.col("category"),
    }


def geo_columns() -> dict[str, Column]:
    """Clean location columns: packed coordinates and a parsed timestamp."""
    return {
        "ind": F.col("ind").cast("bigint"),
        "country": F.col("country"),
        "coordinates": pack_coordinates("latitude", "longitude"),
        "timestamp": parse_timestamp("timestamp"),
    }


def user_columns(name_sep: str = "") -> dict[str, Column]:
    """Clean author columns: ``user_name`` built from the names, parsed join date."""
    return {
        "ind": F.col("ind").cast("bigint"),
        "user_name": concat_names("first_name", "last_name", name_sep),
        "age": F.col("age").cast("int"),
        "date_joined": parse_timestamp("date_joined"),
    }


COLUMN_RULES = {"pin": pin_columns, "geo": geo_columns, "user": user_columns}


def clean_feed(feed: str, raw: DataFrame, carry=(), columns=None) -> DataFrame:
    """Clean a raw record frame of ``feed`` (``pin``, ``geo`` or ``user``) in one projection.

    ``carry`` names extra columns kept in front (message metadata, labels);
    ``columns`` picks clean columns (default all, in table order).
    """
    rules = COLUMN_RULES[feed]()
    names = [c for c in rules if columns is None or c in columns]
    return raw.select(*_carry(carry), *[rules[c].alias(c) for c in names])


def clean_pin(raw: DataFrame, carry=()) -> DataFrame:
    """Clean raw post records.

    Placeholders become NULL, follower counts become integers, the save-location
    marker is removed, ``index`` is renamed ``ind`` and ``downloaded`` is dropped.
    """
    return clean_feed("pin", raw, carry)


def clean_geo(raw: DataFrame, carry=()) -> DataFrame:
    """Clean raw location records: pack coordinates and parse the timestamp."""
    return clean_feed("geo", raw, carry)


def clean_user(raw: DataFrame, carry=(), name_sep: str = "") -> DataFrame:
    """Clean raw author records: build ``user_name`` and parse the join date."""
    rules = user_columns(name_sep)
    return raw.select(*_carry(carry), *[e.alias(c) for c, e in rules.items()])


def follower_count_parse_failures(raw_pin: DataFrame) -> DataFrame:
    """Raw follower-count texts that are neither a placeholder nor parseable.

    One row per distinct text with the number of records carrying it, most
    frequent first: the formats the parser does not know yet.
    """
    text = F.col("follower_count")
    failed = text.isNotNull() & ~text.isin(PIN_PLACEHOLDERS["follower_count"]) & parse_abbreviated_count(text).isNull()
    return (
        raw_pin.where(failed)
        .groupBy(text.alias("follower_count_text"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), "follower_count_text")
    )
