"""Phrases whose words belong together.

All phrases of one word are counted first, then of two words and so on. A phrase can
only be frequent if both phrases of one word less inside it are, so each pass counts
little beyond what it is looking for. Every task counts in a HAT-trie and spills whole
subtrees as sorted runs, which are merged per prefix partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored
from feedlens.llm.words import chunks, mix, split_words, window_hashes, window_starts

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_BREAKS | np.isin(np.arange(256), list(b" \t")))
LEAD_BITS = 16
#: A container with more phrases is full.
BURST = 1 << 15
MAX_FILTER_BITS = 28
#: Bits of a phrase's hash that stand for it where chance matches do no harm.
KEY_BITS = 40
_MAP_BITS = 1 << 15
COUNTS = "lang string, phrase string, n long"


class PhraseTrie:
    """Counts of phrases in hash containers under a shallow trie.

    A phrase's key begins with ``LEAD_BITS`` bits of its first word's hash, so a range
    of keys is a row of whole subtrees. A container holds the phrases of one range
    and sums up repeats when it is full; if that doesn't make room, it bursts in two.
    """

    def __init__(self):
        self.low = np.zeros(1, np.uint64)
        self.parts: list[list[tuple[np.ndarray, pa.RecordBatch]]] = [[]]

    def __len__(self) -> int:
        return sum(len(keys) for parts in self.parts for keys, _ in parts)

    def add(self, keys: np.ndarray, rows: pa.RecordBatch) -> None:
        """Add ``rows`` of phrases and counts, with their keys, which must rise."""
        cuts = np.append(np.searchsorted(keys, self.low), len(keys))
        for c in reversed(range(len(self.parts))):
            a, b = int(cuts[c]), int(cuts[c + 1])
            if a < b:
                self.parts[c].append((keys[a:b], rows.slice(a, b - a)))
            if sum(len(k) for k, _ in self.parts[c]) > BURST:
                self._make_room(c)

    def _make_room(self, c: int) -> None:
        keys, rows = _summed(self.parts[c])
        middle = int(np.searchsorted(keys, keys[len(keys) // 2]))
        if 2 * len(keys) <= BURST or not middle:
            self.parts[c] = [(keys, rows)]
            return
        self.low = np.insert(self.low, c + 1, keys[middle])
        self.parts[c : c + 1] = [[(keys[:middle], rows.slice(0, middle))], [(keys[middle:], rows.slice(middle))]]

    def spill(self, most: int) -> Iterator[pa.RecordBatch]:
        """Take out the fullest containers until at most ``most`` phrases are left; each is a run sorted by key."""
        sizes = [sum(len(k) for k, _ in parts) for parts in self.parts]
        left = sum(sizes)
        for c in sorted(range(len(sizes)), key=lambda c: -sizes[c]):
            if left <= most:
                return
            if sizes[c]:
                yield _summed(self.parts[c])[1]
            self.parts[c] = []
            left -= sizes[c]


def _summed(parts: list[tuple[np.ndarray, pa.RecordBatch]]) -> tuple[np.ndarray, pa.RecordBatch]:
    """All ``parts`` as one run in which each key stands once."""
    rows = pa.concat_batches([r for _, r in parts])
    keys, first, number = np.unique(np.concatenate([k for k, _ in parts]), return_index=True, return_inverse=True)
    counts = np.bincount(number, rows.column("n").to_numpy()).astype(np.int64)
    rows = rows.take(pa.array(first))
    return keys, _rows(rows.column("lang"), rows.column("phrase"), counts)


def _rows(langs, phrases, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"]
    )


def _phrase_hashes(words, length: int, langs: pa.Array) -> np.ndarray:
    """A hash of language and phrase for ``length`` words from each word on."""
    coded = langs.dictionary_encode()
    own = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    by_text = np.array(own, np.uint64)[coded.indices.to_numpy()]
    hashes = window_hashes(words, length)
    return mix(hashes + by_text[words.text_of_word()[: len(hashes)]])


def _phrase_keys(phrases: DataFrame, length: int) -> DataFrame:
    """The first ``KEY_BITS`` bits of each phrase's hash, as ``key``."""

    def keys(batches):
        for batch in chunks(batches, "phrase"):
            words = split_words(batch.column("phrase"), _WORD)
            found = _phrase_hashes(words, length, batch.column("lang"))[window_starts(words, length)]
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(64 - KEY_BITS)).astype(np.int64))], ["key"])

    return phrases.mapInArrow(keys, "key long")


def _phrase_filter(keys: DataFrame) -> np.ndarray:
    """Bits for all phrase ``keys``: 16 a phrase, 32 MB at most. More phrases let more others through."""
    width = min(MAX_FILTER_BITS, max(15, (16 * keys.count()).bit_length()))
    cell = F.shiftright("key", KEY_BITS - width) + 1
    maps = (
        keys.select(cell.alias("cell"))
        .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    )
    bits = np.zeros((1 << width) // 8, np.uint8)
    for bucket, part in maps.collect():
        at = (bucket - 1) * _MAP_BITS // 8
        bits[at : at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _known(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which ``hashes`` may belong to phrases in the filter ``bits``."""
    cells = hashes >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _starts(words, length: int, langs: pa.Array, shorter: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``length`` words begin whose parts of one word less may be in the filter ``shorter``."""
    at = window_starts(words, length)
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.start]
    at = at[piece[at] == piece[at + length - 1]]
    if shorter is not None:
        parts = _known(_phrase_hashes(words, length - 1, langs), shorter)
        at = at[parts[at] & parts[at + 1]]
    return at


def _frequent_keys(texts: DataFrame, length: int, shorter, least: int, most_held: int) -> DataFrame:
    """The ``key`` of every phrase that occurs ``least`` times or more, and of few others.

    Keys are far shorter than phrases. Phrases that share one are counted together, so none is missed.
    """

    def scan(batches):
        held, size = [], 0
        for batch in chunks(batches):
            words = split_words(batch.column("text"), _WORD, lower=True)
            at = _starts(words, length, batch.column("lang"), shorter.value if shorter else None)
            found = _phrase_hashes(words, length, batch.column("lang"))[at] >> np.uint64(64 - KEY_BITS)
            held.append(np.unique(found, return_counts=True))
            size += len(held[-1][0])
            if size > most_held:
                yield _key_counts(held)
                held, size = [], 0
        if size:
            yield _key_counts(held)

    counts = texts.mapInArrow(scan, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least).select("key")


def _key_counts(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, number = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    counts = np.bincount(number, np.concatenate([n for _, n in held])).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["key", "n"])


def count_phrases(
    texts: DataFrame, length: int, shorter: DataFrame | None = None, most_held: int = 1_000_000, least: int = 1
) -> DataFrame:
    """How often each phrase of ``length`` words occurs per language, if ``least`` times or more: (lang, phrase, n).

    ``texts`` has the columns ``lang`` and ``text``. With ``shorter``, phrases are
    left out unless both phrases of one word less in them may be among its rows.
    Phrases of one word come with an empty one that counts all words. A task
    holds about ``most_held`` phrases and spills the rest.

    Most pairs of frequent words are rare. They are counted by key first, so that
    few of them are written out in words.
    """
    context = texts.sparkSession.sparkContext
    shared, chosen = None, None
    if shorter is not None:
        shared = context.broadcast(_phrase_filter(_phrase_keys(shorter, length - 1)))
    if length == 2 and least > 1:
        chosen = context.broadcast(_phrase_filter(stored(_frequent_keys(texts, length, shared, least, 4 * most_held), "phrase_keys")))

    def scan(batches):
        trie = PhraseTrie()
        for batch in chunks(batches):
            words = split_words(batch.column("text"), _WORD, lower=True)
            langs, text = batch.column("lang"), words.text_of_word()
            if length == 1:
                yield _rows(langs, [""] * len(langs), np.diff(words.first))
            at = _starts(words, length, langs, shared.value if shared else None)
            hashes = _phrase_hashes(words, length, langs)[at]
            if chosen:
                frequent = _known(hashes, chosen.value)
                at, hashes = at[frequent], hashes[frequent]
            hashes = hashes >> np.uint64(LEAD_BITS)
            lead = words.hashes[at] >> np.uint64(64 - LEAD_BITS) << np.uint64(64 - LEAD_BITS)
            keys, first, count = np.unique(lead | hashes, return_index=True, return_counts=True)
            if not len(keys):
                continue
            at = at[first]
            offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
            each = pa.StringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(words.data[_WORD[words.data]]))
            phrase = pc.binary_join_element_wise(*(each.take(pa.array(at + i)) for i in range(length)), " ")
            trie.add(keys, _rows(langs.take(pa.array(text[at])), phrase, count))
            if len(trie) > most_held:
                yield from trie.spill(most_held // 2)
        yield from trie.spill(0)

    prefix = F.substring_index("phrase", " ", 2)
    rest = F.substring("phrase", F.length(prefix) + 1, F.length("phrase"))
    runs = texts.mapInArrow(scan, COUNTS).select("lang", prefix.alias("prefix"), rest.alias("rest"), "n")
    counts = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least).select("lang", F.concat("prefix", "rest").alias("phrase"), "n")


def mine_phrases(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    most: int = 2000,
    swallowed_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` phrases of each language whose words occur together most often for how common they are.

    ASCII letters count as lower case. Words stand between spaces and tabs; no phrase
    crosses a line end or one of ``.,;:!?``. Phrases of 2 to ``longest`` words that
    occur ``least`` times or more are cut in two parts at every word. A phrase of
    ``a`` occurrences whose parts occur ``l`` and ``r`` times scores
    ``2000000 * a / (l + r)``, rounded down, at its weakest cut. It is dropped if a
    longer one of these phrases holds it and is at least ``swallowed_percent`` % as frequent.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Ties go to the more frequent phrase, then by code point.
    Null texts are empty, a null language counts as ``und``; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent, shorter = None, None
    for length in range(1, longest + 1):
        found = count_phrases(texts, length, shorter, least=least)
        shorter = stored(found.withColumn("words", F.lit(length)), "phrases")
        frequent = shorter if frequent is None else frequent.unionByName(shorter)
        shorter = shorter.filter("phrase <> ''").select("lang", "phrase")
    words = F.split("phrase", " ")

    def part(first, count):
        return F.array_join(F.slice(words, first, count), " ")

    phrases = frequent.filter("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r) AS LONG)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("from"))
    longer = inner.groupBy("lang", part(F.col("from"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < swallowed_percent * F.col("a"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(longer, ["lang", "phrase"], "left")
        .filter(alone)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .filter(F.col("rank") <= most)
        .join(frequent.filter("phrase = ''").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
