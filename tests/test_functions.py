"""Edge values of the column functions and cleaners."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from feedlens.functions import (
    age_group,
    concat_names,
    pack_coordinates,
    parse_abbreviated_count,
    parse_timestamp,
    strip_marker,
)
from feedlens.operators.cleaning import null_sentinels


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_abbreviated_count(spark):
    cases = {
        "0": 0,
        "25k": 25000,
        "3M": 3000000,
        "1.5k": 1500,
        "1.2345k": 1234,
        " 25k": 25000,
        "25k ": 25000,
        "007": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "2K": None,
        "k": None,
        "-5": None,
        "3000M": None,
        "": None,
        "1,204": None,
        "1 204": None,
        "User Info Error": None,
        ".5k": None,
        "5.k": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", parse_abbreviated_count("x").alias("y")).collect()
    assert {r.x: r.y for r in rows} == cases


def test_strip_marker(spark):
    cases = {
        "Local save in /data/art": "/data/art",
        "/data/art": "/data/art",
        "Local save in Local save in /data/x": "/data/x",
        "local save in /data/x": "local save in /data/x",
        None: None,
    }
    rows = one_column(spark, list(cases)).select("x", strip_marker("x").alias("y")).collect()
    assert {r.x: r.y for r in rows} == cases


def test_concat_names(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("An", "nLee"), ("Ann", None), (None, "Lee")], "a string, b string")
    got = [r.n for r in df.select(concat_names("a", "b").alias("n")).collect()]
    assert got == ["AnnLee", "AnnLee", None, None]
    got = [r.n for r in df.select(concat_names("a", "b", " ").alias("n")).collect()]
    assert got[0] == "Ann Lee"


def test_parse_timestamp(spark):
    values = [
        "2021-03-04T05:06:07",
        "2021-03-04 05:06:07",
        "2021-03-04T05:06:07.250000",
        "2021-02-30T00:00:00",
        "2021-3-4T05:06:07",
        "unknown",
        None,
    ]
    got = [r.t for r in one_column(spark, values).select(parse_timestamp("x").alias("t")).collect()]
    assert got[0] == datetime.datetime(2021, 3, 4, 5, 6, 7)
    assert got[1:] == [None] * 6


def test_pack_coordinates(spark):
    df = spark.createDataFrame([(1.5, None), (2.0, -3.0)], "lat double, lon double")
    got = [r.c for r in df.select(pack_coordinates("lat", "lon").alias("c")).collect()]
    assert got == [[1.5, None], [2.0, -3.0]]


def test_age_group(spark):
    cases = {17: None, None: None, 18: "18-24", 24: "18-24", 25: "25-35", 35: "25-35", 36: "36-50", 50: "36-50", 51: "50+", 84: "50+"}
    rows = one_column(spark, list(cases), "int").select("x", age_group("x").alias("g")).collect()
    assert {r.x: r.g for r in rows} == cases


def test_null_sentinels(spark):
    df = spark.createDataFrame(
        [
            ("No Title Data Available", "User Info Error", "No description available"),
            ("no title data available", "User Info Error ", "No description available Story format"),
            ("", "user info error", "No Title Data Available"),
        ],
        "title string, poster_name string, description string",
    )
    out = null_sentinels(df, {"title": ["No Title Data Available"], "poster_name": ["User Info Error"],
                              "description": ["No description available", "No description available Story format"]})
    assert [tuple(r) for r in out.collect()] == [
        (None, None, None),
        ("no title data available", "User Info Error ", None),
        ("", "user info error", "No Title Data Available"),
    ]


def test_null_sentinels_rejects_unknown_column(spark):
    import pytest

    df = spark.createDataFrame([("x",)], "image_src string")
    with pytest.raises(ValueError):
        null_sentinels(df, {"img_src": ["Image src error."]})


def test_cleaners_keep_row_counts_and_do_not_shuffle(spark, sf01):
    from feedlens.plans.feeds import archived_feeds, topic_messages
    from feedlens.schemas import TOPIC_OF

    messages = topic_messages(spark, sf01)
    for feed, df in archived_feeds(spark, sf01).items():
        assert df.count() == messages.where(F.col("topic") == TOPIC_OF[feed]).count()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_only_whole_json_objects_are_parsed(spark):
    """Damaged payloads made up for the test: nothing but one JSON object counts."""
    from pyspark.sql import functions as F

    from feedlens.functions.json import json_object

    good = ['{"index": 5}', ' {"index": 5, "x": [1, {"y": "]"}]} ', '{"index": 5, "x": "y"}']
    bad = ['{"index":5} junk', '{"index":5}{"index":6}', '{"index":5},{"index":6}', "{'index':5}", '{"index":5', '[{"index":5}]',
           '{"index":5}],"x":[1', '{"index":5}],"r":[{"index":6}', "null", "", "5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", json_object(F.col("t"), _schema("index long"))["index"].alias("v")).collect()}
    assert [got[i] for i in range(len(good + bad))] == [5] * len(good) + [None] * len(bad)


def _schema(text):
    from pyspark.sql import types as T

    return T._parse_datatype_string(text)


def test_counts_with_a_line_break_are_null(spark):
    from pyspark.sql import functions as F

    from feedlens.functions.columns import parse_abbreviated_count

    assert spark.range(1).select(parse_abbreviated_count(F.lit("25k\n"))).first()[0] is None


def test_failed_write_leaves_the_old_table(spark):
    import pytest
    from pyspark.sql import functions as F

    from feedlens.sources.tables import new_run_dir, write_table

    write_table(spark.range(3), "kept_t", new_run_dir(spark, "test_kept"))
    with pytest.raises(Exception, match="broken"):
        write_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), "kept_t", new_run_dir(spark, "test_kept"))
    assert spark.table("kept_t").count() == 3
