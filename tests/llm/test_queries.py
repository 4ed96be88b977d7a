"""The corpus queries over a whole data folder."""

from __future__ import annotations

import hashlib
import re

from feedlens.llm import queries


def test_secret_digest(spark, sf01):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    rows = queries.find_secrets(spark, sf01).collect()
    assert len(rows) == len(texts) and any(r.n_hex for r in rows)
    for r in rows:
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[r.doc_id])
            if len(m[group]) >= least
        ]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == i for s in spans) for i in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_groups_and_quotes_cover_every_document(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").count()
    groups = queries.group_near_duplicates(spark, odd).collect()
    assert len(groups) == docs and all(r.component_id <= r.doc_id and len(r.fingerprint) == 16 for r in groups)
    quotes = queries.find_benchmark_quotes(spark, odd).collect()
    assert len(quotes) == docs and all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) for r in quotes)


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    placed = corpus_pipeline.run(spark, sf001)
    assert placed.columns == [*docs.columns, "size", "text_crc32", "shard", "slot"] and placed.count() > 0
