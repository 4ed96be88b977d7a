"""Phrase mining, run detection and token counts against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import phrases, queries
from feedlens.llm.periodic_runs import collapse_runs, find_runs
from feedlens.llm.token_counts import count_in_chunks, token_count
from feedlens.llm.words import NOT_SPACE, split_words

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mined(docs, least, longest, most):
    """All phrases counted in plain dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        swallowed = {
            p[i : i + n]
            for p, a in often.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * a >= 80 * found[p[i : i + n]]
        }
        rows = []
        for p, a in often.items():
            score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if p not in swallowed:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("burst", [4, 1 << 14])
def test_phrases_equal_plain_counting(spark, burst, monkeypatch):
    monkeypatch.setattr(phrases, "BURST", burst)
    rng = random.Random(5)
    words = ["A", "a", "b", "é", "c\x00", "dd", "É"]
    docs = [
        ("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randint(0, 80))), rng.choice(["x", "y", None]))
        for _ in range(60)
    ]
    docs += [(None, "x"), ("", None), ("a b c " * 2000, "hot"), ("a b", "hot")]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    got = phrases.mine_phrases(table, least=5, most=20).collect()
    assert sorted(map(tuple, got)) == mined(docs, 5, 4, 20)


def test_a_full_trie_spills_and_loses_nothing(spark):
    docs = [(" ".join(f"w{i * j % 97}" for i in range(300)), "x") for j in range(1, 20)]
    table = spark.createDataFrame(docs, "text string, lang string").coalesce(1)
    whole = phrases.count_phrases(table, 2).collect()
    assert sorted(phrases.count_phrases(table, 2, most_held=50).collect()) == sorted(whole)
    assert sum(r.n for r in whole) == 19 * 299


def test_rare_pairs_are_sorted_out_by_their_keys(spark):
    docs = [(" ".join(f"w{i * j % 97}" for i in range(300)), "x" if j % 2 else "y") for j in range(1, 20)]
    table = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    often = phrases.count_phrases(table, 2).filter("n >= 4").collect()
    assert sorted(phrases.count_phrases(table, 2, least=4, most_held=50).collect()) == sorted(often)
    keys = phrases._frequent_keys(table, 2, None, least=4, most_held=50)
    assert 0 < keys.count() == len(often) < phrases.count_phrases(table, 2).count()


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def runs_of(words, least=12):
    """Every period tried at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_trying_every_period():
    rng = random.Random(2)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            letters, n = rng.choice([1, 2, 2, 3, 5]), rng.randint(0, 90)
            words = [chr(97 + rng.randrange(letters)) for _ in range(n)]
            if n and rng.random() < 0.6:
                start, period = rng.randrange(n), rng.randint(1, max(1, n // 2))
                words = [words[min(n - 1, start + (i - start) % period)] if i >= start else w for i, w in enumerate(words)]
            texts.append(words)
        split = split_words(pa.array([" ".join(w) for w in texts]), NOT_SPACE)
        start, length, period = find_runs(split)
        text = split.text_of_word()[start]
        for i, words in enumerate(texts):
            own = text == i
            got = list(zip((start[own] - split.first[i]).tolist(), length[own].tolist(), period[own].tolist(), strict=True))
            assert got == runs_of(words)


def test_collapsed_texts(spark):
    docs = [
        (1, "x " + "a  b\n" * 8 + "c", "kept"),
        (2, "no run é here", None),
        (3, None, None),
        (4, "", None),
        (4, "z " * 5000, None),
    ]
    table = spark.createDataFrame(docs, "id long, text string, runs string")
    got = sorted(collapse_runs(table).collect(), key=lambda r: (r.id, r.collapsed_text))
    assert [(r.id, [tuple(x) for x in r.runs], r.collapsed_text) for r in got] == [
        (1, [(1, 16, 2)], "x a b c"),
        (2, [], "no run é here"),
        (3, [], ""),
        (4, [], ""),
        (4, [(0, 5000, 1)], "z"),
    ]
    assert collapse_runs(table.filter("id > 9")).count() == 0


@pytest.mark.parametrize("name", TOKENIZERS)
def test_spliced_chunks_count_like_whole_texts(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(3)
    # Special strings, white space, composed characters and words longer than a chunk.
    odd = ["<|endoftext|>", " " * 150, "ẹ́", "don'll", "x" * 700, "각", "İ", "12345678", "!" * 9, "中文" * 40, "\n\n"]
    plain = ["the cat sat on the mat, ", "Überall gibt es Wörter ", "it's we've they'll "]
    for _ in range(150):
        text = "".join(rng.choice(rng.choice([odd, plain])) for _ in range(rng.randint(1, 80)))
        whole = len(tokenizer.encode(text, add_special_tokens=False))
        assert count_in_chunks(tokenizer, text, rng.choice([200, 500, 1000]), 10) == whole


def test_token_counts_of_a_table(spark):
    from tokenizers import Tokenizer

    long = "some words, and <|endoftext|> more. " * 9000
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "hello world"), (4, long)], "id long, text string")
    path = tokenizer_path(TOKENIZERS[0])
    got = docs.select("id", token_count(docs, path).alias("n")).collect()
    whole = len(Tokenizer.from_file(path).encode(long, add_special_tokens=False))
    assert [r.n for r in got] == [0, 0, 2, whole]


def test_queries_cover_every_document(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counted = queries.count_tokens(spark, odd)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert counted.agg(F.count("*"), F.sum("n_bytes")).first() == docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranked = queries.find_phrases(spark, odd)
    assert ranked.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and ranked.filter("a < 30").count() == 0
