"""Removal of passages that an earlier document already holds.

Two documents share a passage where ``length`` consecutive words agree. The
later document (by id) loses every word of the passage; the first one keeps it.

The work is done in runs. A window of ``length`` words is filed under its
anchor, the smallest hash among the shorter word groups inside it, so equal
windows share an anchor and neighbouring windows mostly do too.

1. Each partition counts its documents' anchors in a count-min sketch. The
   merged sketch never counts too few, so a window whose anchor it has seen in
   only one document occurs nowhere else.
2. The remaining runs are grouped exactly: whole runs first, which folds
   thousands of copies into one row before any shuffle, then single windows
   where runs under the same anchor differ.
3. Texts with repeated passages are joined with the places to cut. All others
   pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import id_order, split_by_membership, stored, text_key, without_placeholder
from feedlens.llm.words import NOT_SPACE, chunks, mix, split_words, window_hashes, window_starts

LONGEST_RUN = 64
BLOCK_CELLS = 1 << 16
SKETCH_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BYTES_PER_ANCHOR = 100
RUNS = "anchor long, digest long, doc long, key long, start int, n int, windows array<long>"
SPANS = "array<struct<start:int,n:int>>"


def anchored_runs(words, length: int):
    """Stretches of windows under one anchor: text, first window, window count, anchor, and all window hashes."""
    groups = 1 << max(0, (2 * length // 3).bit_length() - 1)
    anchors = window_hashes(words, length - groups + 1)
    step = 1
    while step < groups:
        anchors = np.minimum(anchors[:-step], anchors[step:])
        step *= 2
    starts = window_starts(words, length)
    text = words.text_of_word()[starts]
    anchor = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(begins, np.diff(np.append(begins, len(starts))))
    begins = np.flatnonzero(place % LONGEST_RUN == 0)
    return text[begins], starts[begins], np.diff(np.append(begins, len(starts))), anchor[begins]


def _cells(anchors: np.ndarray, width_bits: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch."""
    return [
        (mix(anchors * np.uint64(odd)) >> np.uint64(64 - width_bits)) + np.uint64(row << width_bits)
        for row, odd in enumerate(SKETCH_ROWS)
    ]


def sketch_anchors(docs: DataFrame, length: int, width_bits: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether two documents or more may share it."""

    def count(batches):
        found = []
        for batch in chunks(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            text, _, _, anchor = anchored_runs(words, length)
            order = np.lexsort((anchor, text))
            text, anchor = text[order], anchor[order]
            once = np.ones(len(text), bool)
            once[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            found.append(np.concatenate(_cells(anchor[once], width_bits)))
        if not found:
            return
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        cells = np.repeat(cells, np.minimum(counts, 2))
        blocks = cells // BLOCK_CELLS
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        parts = np.split((cells % BLOCK_CELLS).astype(np.uint16), cuts)
        numbers = blocks[np.concatenate([[0], cuts])] if len(cells) else []
        rows = [(int(b), p.tobytes()) for b, p in zip(numbers, parts, strict=False)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())],
                ["block", "cells"],
            )

    def merge(batches):
        for batch in batches:
            numbers = batch.column("block").to_numpy()
            for number in np.unique(numbers):
                cells = batch.column("cells").take(pa.array(np.flatnonzero(numbers == number)))
                counts = np.bincount(np.frombuffer(b"".join(cells.to_pylist()), np.uint16), minlength=BLOCK_CELLS)
                bits = [[np.packbits(counts >= least).tobytes()] for least in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), *(pa.array(b, pa.binary()) for b in bits)],
                    ["block", "once", "twice"],
                )

    parts = docs.select("text").mapInArrow(count, "block int, cells binary")
    merged = parts.repartition("block").mapInArrow(merge, "block int, once binary, twice binary")
    size = len(SKETCH_ROWS) << width_bits
    once, twice = np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)
    for block, some, more in merged.collect():
        at = slice(block * BLOCK_CELLS // 8, (block + 1) * BLOCK_CELLS // 8)
        some, more = np.frombuffer(some, np.uint8), np.frombuffer(more, np.uint8)
        twice[at] |= more | (once[at] & some)
        once[at] |= some
    return twice


def repeated_runs(docs: DataFrame, length: int, width_bits: int, sketch: np.ndarray) -> DataFrame:
    """Every run whose anchor the sketch has in two documents or more, with its window hashes."""
    bits = docs.sparkSession.sparkContext.broadcast(sketch)

    def scan(batches):
        for batch in chunks(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            text, start, n, anchor = anchored_runs(words, length)
            maybe = np.ones(len(text), bool)
            for cells in _cells(anchor, width_bits):
                maybe &= (bits.value[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
            text, start, n, anchor = text[maybe], start[maybe], n[maybe], anchor[maybe]
            if not len(text):
                continue
            offsets = np.concatenate([[0], np.cumsum(n)])
            place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n)
            windows = window_hashes(words, length)[np.repeat(start, n) + place]
            digest = np.add.reduceat(mix(windows + place.astype(np.uint64)), offsets[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(digest.view(np.int64)),
                    batch.column("doc").take(pa.array(text)),
                    batch.column("key").take(pa.array(text)),
                    pa.array((start - words.first[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(windows.view(np.int64))),
                ],
                ["anchor", "digest", "doc", "key", "start", "n", "windows"],
            )

    return docs.mapInArrow(scan, RUNS)


def covered_spans(runs: DataFrame) -> DataFrame:
    """Windows of each document that a document with a smaller id also holds, as (start, count).

    First owners are stored before they are joined, so that both sides of the join
    are plain shuffles: Spark then splits a passage that very many documents share.
    """
    owners = F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
    first = stored(runs.groupBy("anchor", "digest").agg(*owners), "first_runs")
    whole = (
        runs.select("anchor", "digest", "doc", "key", "start", "n")
        .join(first.filter("first_doc < last_doc"), ["anchor", "digest"])
        .filter("doc > first_doc")
        .select("doc", "key", "start", "n")
    )
    differing = first.groupBy("anchor").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a <> b")
    differing = stored(differing.select("anchor"), "differing_passages")
    heads = first.join(differing, "anchor")
    compared, _ = split_by_membership(runs, "anchor", differing)
    windows = (
        compared.join(heads, ["anchor", "digest"])
        .filter("doc = first_doc")
        .select("anchor", "doc", "key", "start", F.posexplode("windows").alias("place", "window"))
        .select("anchor", "window", "doc", "key", (F.col("start") + F.col("place")).alias("start"))
    )
    earliest = stored(windows.groupBy("anchor", "window").agg(*owners).filter("first_doc < last_doc"), "first_windows")
    single = (
        windows.join(earliest, ["anchor", "window"])
        .filter("doc > first_doc")
        .select("doc", "key", "start", F.lit(1).alias("n"))
    )
    return whole.unionByName(single)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_sketch_bits: int = 28,
) -> DataFrame:
    """Cut from each document the passages of ``length`` words that a document with a smaller id holds.

    Words are what stands between ASCII white space. Returns one row per input
    row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining
    words joined by one space). A null or empty text has no words and keeps an
    empty text. Rows that share an id never remove each other's words; rows
    without an id count as later than all others. Other columns are ignored.

    The sketch grows with the input up to ``2 ** max_sketch_bits`` cells in each
    of its two rows (a broadcast of 64 MB by default). Beyond that it lets more
    runs through to the exact step; the result is the same.
    """
    source = docs.select(id_order(id_col).alias("doc"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width_bits = min(max_sketch_bits, max(16, (4 * size // BYTES_PER_ANCHOR).bit_length()))
    sketch = sketch_anchors(source, length, width_bits)
    runs = stored(repeated_runs(source, length, width_bits, sketch), "repeated_passages")
    spans = covered_spans(runs).groupBy("doc", "key").agg(F.collect_list(F.struct("start", "n")).cast(SPANS).alias("spans"))
    spans = stored(spans, "repeated_spans")
    repeating, unique = split_by_membership(source, "doc", spans)
    id_type = docs.schema[id_col].dataType

    def cut(batches):
        for batch in chunks(batches):
            rows = []
            spans_column = batch.column("spans")
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                removed = np.zeros(len(words) + 1, np.int64)
                if spans_column[i].is_valid:
                    values = spans_column[i].values
                    start = values.field("start").to_numpy()
                    np.add.at(removed, start, 1)
                    np.add.at(removed, start + values.field("n").to_numpy() + length - 1, -1)
                gone = np.cumsum(removed)[:-1] > 0
                kept = words if not gone.any() else [words[k] for k in np.flatnonzero(~gone)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.string()),
                ],
                [id_col, "n_words", "n_removed", "kept_text"],
            )

    return (
        repeating.join(spans, ["doc", "key"], "left")
        .unionByName(unique.withColumn("spans", F.lit(None).cast(SPANS)))
        .select(without_placeholder("doc").cast(id_type).alias("id"), "text", "spans")
        .mapInArrow(cut, f"`{id_col}` {id_type.simpleString()}, n_words long, n_removed long, kept_text string")
    )
