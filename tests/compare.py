"""Helpers to compare Spark results with reference SQL results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(df, con, sql):
    got = norm_rows(spark_rows(df))
    want = norm_rows(duck_rows(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


def assert_same_order(df, con, sql, key_positions):
    """Row order agrees on the listed sort-key positions."""
    got = [tuple(norm_value(r[i]) for i in key_positions) for r in spark_rows(df)]
    want = [tuple(norm_value(r[i]) for i in key_positions) for r in duck_rows(con, sql)]
    assert got == want
