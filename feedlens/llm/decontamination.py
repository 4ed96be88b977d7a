"""Training documents that quote benchmark items.

The word windows of the benchmark form a hash set that is broadcast to every
task, in blocks of bounded size. Documents are scanned window by window against
it, and every hit is verified word by word before it counts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.storage import stored
from feedlens.llm.words import ALPHANUMERIC, chunks, split_words, window_hashes, window_starts

FILTER_BITS = 20
QUOTED = "struct<n_words:long,n_hit:long,spans:array<struct<start:long,n:long>>,items:array<string>>"


def _windows(text: str | None, length: int) -> list[bytes]:
    """The windows of one item: ``length`` words each, or all its words if it has fewer."""
    words = split_words(pa.array([text], pa.string()), ALPHANUMERIC, lower=True)
    n = len(words.start)
    width = min(length, n)
    return [words.bytes_of(i, width) for i in range(n - width + 1)] if n else []


def item_windows(benchmark: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of all items: the window's text and its item."""

    def cut(batches):
        for batch in batches:
            found = [(i.as_py(), w) for i, t in zip(*batch.columns, strict=True) for w in set(_windows(t.as_py(), length))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.string()), pa.array([w.decode() for _, w in found], pa.string())],
                ["item", "window"],
            )

    return benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")).mapInArrow(
        cut, "item string, window string"
    )


def _blocks(windows: DataFrame, most: int):
    """The windows as dictionaries {window: items} of at most ``most`` rows each."""
    rows = windows.count()
    count = 1 if rows <= most else 2 * -(-rows // most)
    for block in range(count):
        part = windows if count == 1 else windows.filter(F.pmod(F.xxhash64("window", "item"), F.lit(count)) == block)
        found = defaultdict(list)
        for item, window in part.collect():
            found[window.encode()].append(item)
        yield dict(found)


def _table(block: dict[bytes, list]) -> dict[int, tuple[np.ndarray, np.ndarray, dict]]:
    """Per window length: a bitmap over the leading hash bits, the sorted hashes, and the windows themselves."""
    by_length = defaultdict(dict)
    for window, items in block.items():
        by_length[window.count(b" ") + 1][window] = items
    out = {}
    for length, windows in by_length.items():
        words = split_words(pa.array([w.decode() for w in windows], pa.string()), ALPHANUMERIC)
        hashes = np.unique(window_hashes(words, length)[words.first[:-1]])
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
        out[length] = (maybe, hashes, windows)
    return out


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    max_windows: int = 500_000,
) -> DataFrame:
    """Find where ``docs`` quote ``length`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. An item of fewer words is searched as a whole; an item
    or document without words never matches. Items with the same id are one; an
    item without an id is called ''.

    Returns the columns ``keep`` of every row (all by default) and ``quoted``, a
    struct of ``n_words``, ``n_hit`` (words inside any match), ``spans`` (first
    word and length of each stretch of such words) and ``items`` (sorted ids). An
    input column named ``quoted`` is replaced.

    At most ``max_windows`` benchmark windows are broadcast at once. A larger
    benchmark is searched in several passes over the documents.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "quoted"]
    windows = stored(item_windows(benchmark, length, id_col, text_col).distinct(), "benchmark_windows")
    carried = list(dict.fromkeys([*keep, "text"]))
    rows = docs.select(*carried, F.lit(None).cast(QUOTED).alias("quoted"))
    blocks = _blocks(windows, max_windows)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        out = carried if following is not None else keep
        shared = docs.sparkSession.sparkContext.broadcast(_table(block))
        schema = T.StructType([*(rows.schema[c] for c in out), T.StructField("quoted", rows.schema["quoted"].dataType)])
        rows = rows.mapInArrow(_scanner(shared, out), schema)
        if following is not None:
            rows = stored(rows, "contamination")
        block = following
    return rows


def _scanner(shared, out: list[str]):
    """A function for mapInArrow that adds the matches of one block of windows to ``quoted``."""

    def scan(batches):
        for batch in chunks(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            text_of = words.text_of_word()
            edges = np.zeros(len(words.start) + 1, np.int64)
            items = [set() for _ in range(batch.num_rows)]
            for i, before in enumerate(batch.column("quoted").to_pylist()):
                if before:
                    items[i].update(before["items"])
                    for span in before["spans"]:
                        edges[words.first[i] + span["start"]] += 1
                        edges[words.first[i] + span["start"] + span["n"]] -= 1
            for length, (maybe, hashes, known) in shared.value.items():
                start = window_starts(words, length)
                found = window_hashes(words, length)[start]
                likely = maybe[found >> np.uint64(64 - FILTER_BITS)]
                start, found = start[likely], found[likely]
                place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                for at in start[hashes[place] == found].tolist():
                    quoted = known.get(words.bytes_of(at, length))
                    if quoted:
                        items[text_of[at]].update(quoted)
                        edges[at] += 1
                        edges[at + length] -= 1
            hit = np.cumsum(edges)[:-1] > 0
            new = hit.copy()
            new[1:] &= ~hit[:-1] | (text_of[1:] != text_of[:-1])
            begins = np.flatnonzero(new)
            lengths = np.add.reduceat(hit, begins, dtype=np.int64) if len(begins) else begins
            spans = [[] for _ in items]
            for text, start, n in zip(text_of[begins].tolist(), begins.tolist(), lengths.tolist(), strict=True):
                spans[text].append({"start": start - int(words.first[text]), "n": n})
            quoted = [
                {"n_words": int(n), "n_hit": sum(x["n"] for x in s), "spans": s, "items": sorted(i)}
                for n, s, i in zip(np.diff(words.first), spans, items, strict=True)
            ]
            arrays = [batch.column(c) for c in out] + [pa.array(quoted, batch.schema.field("quoted").type)]
            yield pa.RecordBatch.from_arrays(arrays, [*out, "quoted"])

    return scan


def remove_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without its quotes from the benchmark, all columns as they were.

    ``remove`` is ``"documents"`` to drop every document with a match, or
    ``"spans"`` to cut the matching stretches out of the texts and keep the rest.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    # An input column of this name steps aside until the matches are gone.
    marked = mark_contamination(docs.withColumnRenamed("quoted", "__quoted"), benchmark, length)
    if remove == "documents":
        return marked.filter("quoted.n_hit = 0").drop("quoted").withColumnRenamed("__quoted", "quoted")

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, quoted in enumerate(batch.column("quoted").to_pylist()):
                if quoted["spans"]:
                    words = split_words(pa.array([texts[i]], pa.string()), ALPHANUMERIC)
                    raw, at, left = texts[i].encode(), 0, []
                    for span in quoted["spans"]:
                        left.append(raw[at : words.start[span["start"]]])
                        at = words.end[span["start"] + span["n"] - 1]
                    texts[i] = b"".join([*left, raw[at:]]).decode()
            columns = {c: batch.column(c) for c in batch.schema.names if c != "quoted"}
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return marked.mapInArrow(cut, marked.drop("quoted").schema).withColumnRenamed("__quoted", "quoted")
