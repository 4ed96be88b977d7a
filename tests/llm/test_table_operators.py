"""Toxicity, URL rules, mixing, sharding and components: held-out accuracy, brute force and laws."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import mixing, sharding, toxicity, url_filter
from feedlens.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def test_toxicity_learns_insults_but_no_groups(spark):
    """Made-up sentences: toxic ones mention one group far more often than clean ones do."""
    draw = random.Random(3)
    filler = [f"word{i}" for i in range(200)]
    rows, labels = [(9000, None, "a", ""), (9001, "", "a", "")], []
    for i in range(1200):
        toxic = i % 4 == 0
        words = draw.choices(filler, k=30) + (["fool", "pest"][: draw.randrange(1, 3)] if toxic else [])
        if draw.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        draw.shuffle(words)
        rows.append((i, " ".join(words), "a", ""))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([*labels, (None, 1), (9000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.filter("doc_id < 800 or doc_id is null"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in range(800, 1200)]) > 0.95
    assert scores[9000] == scores[9001] < 0.5
    assert abs(model.score("the muslims met word1") - model.score("the people met word1")) < 0.05
    plain = toxicity.fit_toxicity(docs, labels.filter("doc_id < 800"), counterfactual_weight=0.0)
    assert plain.score("the muslims met word1") - plain.score("the people met word1") > 0.1
    assert 0 <= toxicity.fit_toxicity(docs, labels.filter("toxic = 0")).score("any") < 0.1
    assert 0 <= toxicity.fit_toxicity(docs.limit(0), labels).score("any") < 0.1


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "a.example.org", "/en/12"), ("block", "", "/x")]
    hosts, paths = ["org", "example.org", "www.Example.ORG", "a.example.org", "myexample.org", "com", "", "org:80"], ["", "/", "/es", "/es/", "/es/4", "/en/1", "/en/123", "/en/2", "/x/y"]
    urls = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?a=/es/#b", "#top")] + [None, "", "example.org/es/"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for r in got:
        host, path = url_filter.split_url(urls[r.page_id])
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert len(got) == len(urls)
    with pytest.raises(ValueError):
        url_filter.build_trie([("maybe", "org", "/")])


@pytest.fixture(scope="module")
def docs(spark):
    """Documents of uneven sources with copies, repeated rows, nulls and one long text."""
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(1, 80) + str(i), draw.choice("aaaaabc") if i % 50 else None, "") for i in range(2000)]
    rows += [(3000 + i, "copy of a text", "d", "") for i in range(600)] + rows[:20] + [(5000, None, "a", ""), (None, "x y", "b", ""), (5001, "w " * 20_000, "a", "")]
    return spark.createDataFrame(rows, DOCS).repartition(7)


def test_mix_comes_to_its_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count() and {"size", "mix_size"} <= set(rows[0].asDict())
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.mix_size == len((r.text or "").split()) and len(r.mix_shards) <= 3
        size[r.source] += r.mix_size
        taken[r.source] += r.mix_size * len(r.mix_shards)
        target[r.source] = r.mix_target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in size)
    again = mixing.plan_mix(docs.repartition(3)).collect()
    assert Counter((r.doc_id, r.text, tuple(r.mix_shards)) for r in rows) == Counter((r.doc_id, r.text, tuple(r.mix_shards)) for r in again)
    mixed = mixing.mix_documents(docs, shard_words=10_000)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.mix_shards) for r in rows)


def target_sizes(spark, totals, weights):
    rows = spark.createDataFrame([(str(i), t, w) for i, (t, w) in enumerate(zip(totals, weights, strict=True))], "source string, total long, weight double")
    return [r.target for r in mixing.with_targets(rows).orderBy("source").collect()]


def test_target_sizes_and_quotas(spark):
    assert target_sizes(spark, [100, 10, 90], [5.0, 2.0, 1.0]) == pytest.approx([170 * 5 / 6, 30, 170 / 6])
    assert target_sizes(spark, [0, 0], [1.0, 1.0]) == [0, 0]
    assert target_sizes(spark, [10, 10], [1.0, 1.0]) == [10, 10]
    quotas = mixing.shard_quotas(np.array([700, 20, 0]), 7, np.random.default_rng(0))
    assert quotas.sum(axis=0).tolist() == [700, 20, 0] and np.ptp(quotas.sum(axis=1)) <= 3 and (quotas >= 0).all()


def test_any_number_of_sources_comes_to_its_targets(spark):
    """Thousands of small sources beside a large one and one without words, with odd names and clashing columns."""
    name = F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 1000 == 1, None).otherwise(F.concat(F.lit("É~a"), (F.col("id") % 3000).cast("string")))
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") * 7 % 40 + 1).cast("int")).alias("text"), name.alias("source"), F.lit("own").alias("mix_size")
    )
    docs = docs.unionByName(spark.createDataFrame([(-1, None, "silent", "own")], docs.schema))
    rows = mixing.plan_mix(docs, shard_words=1000, keep=["doc_id", "source"]).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_size * len(r.mix_shards)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, rate = set(), 0
    while True:  # reshare what full sources can't take
        rate = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weights[s] for s in names if s not in full)
        above = {s for s in names if 3 * sizes[s] < weights[s] * rate}
        if above <= full:
            break
        full |= above
    assert len(names) > 2000 and len(rows) == 12_001
    for r in rows:
        assert r.mix_source_size == sizes[r.source] and r.mix_target == pytest.approx(min(3 * sizes[r.source], weights[r.source] * rate))
        assert abs(taken[r.source] - r.mix_target) <= 41 and len(r.mix_shards) <= 3
    load = Counter(s for r in rows for s in r.mix_shards for _ in range(r.mix_size))
    assert set(load) == set(range(-(-sum(sizes.values()) // 1000)))
    mixed = mixing.mix_documents(docs, shard_words=1000)
    assert mixed.columns == docs.columns and {r.mix_size for r in mixed.collect()} == {"own"}


def test_shards_are_equal_and_keep_copies_together(docs):
    rows = sharding.shard_documents(docs, shards=8).collect()
    load, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text or ""].add(r.shard)
    assert len(rows) == docs.count() and set(load) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in where.values())
    rest = sorted(load.values())[:-1]  # one shard may hold little beside the long text
    assert rest[-1] - rest[0] < 0.02 * rest[-1]


def test_components(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(200)] + [(draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(250)]
    root = {n: n for pair in links for n in pair}
    for _ in range(400):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    alone = {n for n in root if all(a == b for a, b in links if n in (a, b))}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n not in alone}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mixing.mix_documents(none).count() == sharding.shard_documents(none).count() == 0
    assert connected_components(none.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))).count() == 0


def test_rows_without_a_member_skip_the_join(spark):
    from feedlens.llm.storage import split_by_membership

    rows = spark.createDataFrame([(i if i % 50 else None, "x") for i in range(5000)], "doc long, other string")
    members = spark.createDataFrame([(i,) for i in range(1, 5000, 7)], "doc long")
    possible, absent = split_by_membership(rows, "doc", members)
    assert possible.columns == absent.columns == rows.columns
    assert sorted(possible.unionAll(absent).collect(), key=str) == sorted(rows.collect(), key=str)
    assert absent.join(members, "doc").count() == 0
    assert absent.count() > 3500
    assert split_by_membership(rows, "doc", members.limit(0))[1].count() == 5000


def test_copies_of_a_document_are_spread_over_its_shard(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.format_string("text %d", "id").alias("text"))
    docs = docs.unionByName(docs).unionByName(docs)
    rows = sharding.shard_documents(docs, shards=1).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(900))
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 20


def test_a_document_without_words_keeps_to_the_most_uses():
    assert mixing.block_uses(np.array([0, 10, 0]), 30.0).max() == 3
