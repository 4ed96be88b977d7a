"""Stretches of words that repeat with a fixed period.

A run is a maximal stretch in which words ``period`` places apart are equal. Runs
are found with a dictionary of basic factors: for each power of two, every group
of that many words gets a number, made from the numbers of its two halves, so
equal groups have equal numbers. A group that returns shortly after itself proposes
its distance as a period, and the dictionary then tells how far the proposal holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import NOT_SPACE, Words, chunks, mix, split_words

#: The length of the shortest groups that propose periods. Every third place proposes periods up to 14 words.
LEAST_GROUP = 4
RUNS = "array<struct<start:long,length:long,period:long>>"


def basic_factors(words: Words) -> list[np.ndarray]:
    """Level ``k`` numbers the groups of ``2 ** k`` words by their first word; -1 where a text has the group only once."""
    text = words.text_of_word()
    text_end = words.first[1:][text]
    own = mix(words.hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    levels, place, keys = [], np.arange(len(own)), own
    while True:
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[number] > 1
        level = np.full(len(own), -1, np.int32)
        level[place[again]] = number[again]
        if not again.any():
            return levels
        levels.append(level)
        half = 1 << (len(levels) - 1)
        place = place[again]
        place = place[place + 2 * half <= text_end[place]]
        place = place[level[place + half] >= 0]
        keys = level[place].astype(np.int64) * len(own) + level[place + half]


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or right before them; ``a < b``."""
    total = np.zeros(len(a), np.int64)
    alive = np.arange(len(a))
    for k in reversed(range(len(levels))):
        going, size = alive, 1 << k
        while len(going):
            i, j = (a[going] - total[going] - size, b[going] - total[going] - size) if back else (a[going] + total[going], b[going] + total[going])
            inside = (i >= 0) & (j < len(levels[k]))
            going, i, j = going[inside], i[inside], j[inside]
            equal = (levels[k][i] == levels[k][j]) & (levels[k][i] >= 0)
            going = going[equal]
            total[going] += size
            if k < len(levels) - 1:
                break
    return total


def find_runs(words: Words, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least ``least`` words (12 or more) and two periods: first word, length and smallest period.

    Word numbers count through all texts; no run crosses from one text into the
    next. Sorted by first word, then period.

    Aligned groups of ``g`` words look for their next occurrences up to ``4 * g - 2``
    words ahead. So close together, occurrences form an arithmetic progression, and
    a run of period ``2 * g - 1`` or more holds an aligned group together with its copy.
    """
    levels = basic_factors(words)
    start = length = period = np.zeros(0, np.int64)
    for k in range(LEAST_GROUP.bit_length() - 1, len(levels)):
        group = 1 << k
        low, step = (1, group - 1) if group == LEAST_GROUP else (2 * group - 1, group)
        high = 4 * group - 2
        place = np.flatnonzero(levels[k] >= 0)
        key = levels[k][place].astype(np.int64) * (len(levels[k]) + high + 1) + place
        order = np.argsort(key)
        # Inside a run of a period up to the group's length, only multiples of that period can follow.
        reach = np.zeros(len(levels[k]), np.int64)
        short = period <= group
        np.maximum.at(reach, start[short], (start + length)[short])
        asks = (place % step == 0) & (np.maximum.accumulate(reach)[place] < place + high + group)
        at, key = place[asks], (key[order], key[asks])
        first = np.searchsorted(key[0], key[1] + low)
        count = np.searchsorted(key[0], key[1] + high, side="right") - first
        at = np.repeat(at, count)
        found = place[order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(at))]]
        before = _agreement(levels, at, found, back=True)
        held = before + _agreement(levels, at, found, back=False) + found - at
        enough = held >= np.maximum(least, 2 * (found - at))
        start = np.concatenate([start, (at - before)[enough]])
        length = np.concatenate([length, held[enough]])
        period = np.concatenate([period, (found - at)[enough]])
        # A multiple of the smallest period gives the same stretch once more.
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    text = words.text_of_word()[kept]
    follows = np.zeros(len(kept), np.int64)
    follows[:-1] = text[1:] == text[:-1]
    # Each kept word but a text's last takes the byte behind it along, as the space.
    end = words.end[kept] + follows
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[kept]] += 1
    change[end] -= 1
    data = words.data.copy()
    data[words.end[kept][follows == 1]] = 0x20
    sizes = np.bincount(text, end - words.start[kept], len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    data = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 12, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the runs of each text, and cut every run down to its first period.

    Words are what stands between ASCII white space. Returns the columns ``keep``
    of every row (all by default) and

    - ``runs``: (start, length, period) of each run of at least ``least`` words and
      two periods, by start, then period; starts count words from 0. Runs may overlap;
    - ``collapsed_text``: the words left when each run loses all but its first
      ``period`` words, joined by one space.

    Null and empty texts have no runs and an empty ``collapsed_text``. Input columns
    with these two names are replaced. Texts are read in slices of about 1 MB; a
    longer one is read whole, at 4 bytes a word and level of its dictionary.
    """
    if least < 12:
        raise ValueError("runs of less than 12 words may be missed")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed_text")]
    source = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))

    def scan(batches):
        for batch in chunks(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            start, length, period = find_runs(words, least)
            text = words.text_of_word()[start]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start - words.first[text], length, period)], ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.ListArray.from_arrays(pa.array(offsets), runs),
                    _joined(words, np.flatnonzero(np.cumsum(change)[:-1] == 0)),
                ],
                ["row", "runs", "collapsed_text"],
            )

    row = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(scan, f"row {row}, runs {RUNS}, collapsed_text string").select("row.*", "runs", "collapsed_text")
