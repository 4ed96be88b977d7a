"""Licence notices found through a positional index of rare words.

Known wordings, from one-line notices to whole licence texts, are templates. Each
has a key phrase that must be complete. How rare words are across all documents
decides which two words of a key phrase a template is filed under. The rare words
of a document are looked up in this index: each occurrence proposes templates and
the places where their key phrase would begin. Places that both words propose are
kept, and there every word of the key phrase is verified.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import license_texts

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A place is ``notice * SPAN + word``; no text has this many words.
SPAN = 1 << 30


@dataclass(frozen=True)
class Notice:
    """A known wording: its licence, its text, and the key phrase in it that must be complete."""

    label: str
    text: str
    key: str

    def words(self) -> list[str]:
        """The words of the text, split like those of documents."""
        return [w for w in re.split(SEPARATOR, self.text.translate(str.maketrans(UPPER, UPPER.lower()))) if w]

    def key_start(self) -> int:
        """Where in the text the key phrase begins."""
        words, key = self.words(), self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


#: Phrases that name a licence wherever they occur.
BASE = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "licensed under the gnu general public license version", "general public license"),
)
#: Licence texts and customary notices.
MORE = (
    Notice("mit", license_texts.MIT, "permission is hereby granted free of charge"),
    Notice("bsd", license_texts.BSD, "redistribution and use in source and binary forms"),
    Notice("isc", license_texts.ISC, "permission to use copy modify and or distribute"),
    Notice("zlib", license_texts.ZLIB, "provided as is without any express or implied warranty"),
    Notice("public-domain", license_texts.UNLICENSE, "released into the public domain"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("epl", "terms of the eclipse public license", "eclipse public license"),
    Notice("creative-commons", "licensed under cc by 4 0", "licensed under cc by"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("creative-commons", "licensed under a creative commons attribution license", "creative commons attribution"),
    Notice("all-rights-reserved", "copyright all rights reserved", "all rights reserved"),
)
INDEX = """
    first map<string, array<bigint>>, second map<string, array<bigint>>, labels array<string>, keys array<array<string>>,
    texts array<array<struct<word: string, at: int, weight: double>>>
"""


def split_words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), SEPARATOR), "")


def word_rarity(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all rows of ``texts`` (column ``words``)."""
    once = texts.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
    total, seen = texts.count(), dict(once.groupBy("word").count().collect())
    return {w: math.log((total + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}


def build_index(notices: list[Notice], rarity: dict[str, float]) -> dict:
    """The notices' postings under the ``first`` and ``second`` rarest word of their key phrases, and what they are verified with.

    A posting plus the position of its word in a document is the place where the
    key phrase would begin.
    """
    index = {"first": {}, "second": {}, "labels": [], "keys": [], "texts": []}
    for number, notice in enumerate(notices):
        words, key, start = notice.words(), notice.key.split(), notice.key_start()
        rarest = sorted(range(len(key)), key=lambda i: -rarity[key[i]])
        for side, offset in (("first", rarest[0]), ("second", rarest[min(1, len(key) - 1)])):
            index[side].setdefault(key[offset], []).append(number * SPAN - offset)
        total = sum(rarity[w] for w in words)
        index["labels"].append(notice.label)
        index["keys"].append(key)
        index["texts"].append([{"word": w, "at": i - start, "weight": rarity[w] / total} for i, w in enumerate(words)])
    for one, other in (("first", "second"), ("second", "first")):
        index[one] |= {w: [] for w in index[other] if w not in index[one]}
    return index


def _word(place: Column) -> Column:
    return F.pmod(place, F.lit(SPAN)).cast("int")


def _of_notice(values: Column, place: Column) -> Column:
    return F.get(values, F.floor(place / SPAN).cast("int"))


def scan_licenses(docs: DataFrame, more: tuple[Notice, ...] = MORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased; a null text has none. Returns one row per input row:
    the id, ``n_words``, ``n_base`` (places of the phrases in ``BASE``),
    ``first_word`` and ``last_word`` (the first and last such place; null without
    one), ``base_labels`` and ``labels`` (with those of ``more``; sorted, joined by
    commas, '' if there are none) and ``score``, the largest share of a notice's
    text found around its key phrase, rare words counting more. Other columns are
    ignored.
    """
    notices = [*BASE, *more]
    texts = docs.select(F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("words"))
    rarity = word_rarity(texts, sorted({w for n in notices for w in n.words()}))
    content = build_index(notices, rarity)
    index, words = F.from_json(F.lit(json.dumps(content)), INDEX), F.col("words")

    hits = F.transform(words, lambda w, i: F.when(w.isin(sorted(content["first"])), F.struct(w.alias("word"), i.alias("at"))))
    found = texts.select("id", "words", F.filter(hits, F.isnotnull).alias("hits"))

    def proposed(side: str) -> Column:
        return F.flatten(F.transform("hits", lambda h: F.transform(F.element_at(index[side], h.word), lambda p: p + h.at)))

    def complete(place: Column) -> Column:
        key = _of_notice(index["keys"], place)
        return F.slice(words, _word(place) + 1, F.size(key)) == key

    def share(place: Column) -> Column:
        def add(total: Column, t: Column) -> Column:
            return total + F.when(F.get(words, _word(place) + t["at"]) == t["word"], t["weight"]).otherwise(0.0)

        return F.aggregate(_of_notice(index["texts"], place), F.lit(0.0), add)

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: _of_notice(index["labels"], p)))), ",")

    both = found.select("id", "words", F.array_intersect(proposed("first"), proposed("second")).alias("places"))
    places = both.select("id", "words", F.filter("places", complete).alias("places"))
    base = places.select("*", F.filter("places", lambda p: p < len(BASE) * SPAN).alias("base"))
    starts = F.transform("base", _word)
    return base.select(
        F.col("id").alias(id_col),
        F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("places", share)), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
