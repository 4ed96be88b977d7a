"""Deep offsets equal a full sort, whatever keys repeat or are missing."""

from __future__ import annotations

import random

import pytest

from feedlens.operators.relational import rows_at_offset


@pytest.fixture(scope="module")
def table(spark):
    """Made-up rows: a hot key, NULL keys, extreme keys and whole rows that repeat."""
    draw = random.Random(4)
    keys = [draw.choice([7, 7, None, draw.randrange(-50, 50), draw.randrange(10**12)]) for _ in range(600)] + [-(2**63), 2**63 - 1]
    rows = [(k, f"t{i % 150}") for i, k in enumerate(keys)] + [(7, "same")] * 80
    return spark.createDataFrame(rows, "id long, text string").repartition(5).cache()


@pytest.mark.parametrize(("offset", "n"), [(0, 5), (150, 30), (380, 7), (677, 50), (681, 5), (900, 5), (3, 0)])
def test_deep_offset_equals_a_full_sort(table, offset, n):
    everything = sorted(table.collect(), key=lambda r: (r.id is not None, r.id or 0))
    got = rows_at_offset(table, "id", offset, n, sortable=20)
    assert got.columns == table.columns
    assert [r.id for r in got.collect()] == [r.id for r in everything[offset : offset + n]]


def test_pages_cover_every_row_once(table):
    pages = [rows_at_offset(table, "id", start, 171, sortable=100).collect() for start in range(0, 684, 171)]
    assert sorted((r for page in pages for r in page), key=str) == sorted(table.collect(), key=str)
