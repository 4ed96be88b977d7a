"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.decontamination import mark_contamination
from feedlens.llm.license_scan import scan_licenses
from feedlens.llm.mixing import plan_mix
from feedlens.llm.phrases import mine_phrases
from feedlens.llm.quality_rules import judge_quality
from feedlens.llm.secret_scan import BASE, scan_secrets
from feedlens.llm.sharding import shard_documents
from feedlens.llm.simhash import simhash_components
from feedlens.llm.storage import without_placeholder
from feedlens.llm.substring_dedup import remove_repeated_passages
from feedlens.llm.token_counts import token_count
from feedlens.llm.toxicity import fit_toxicity, toxicity_score
from feedlens.llm.url_filter import filter_urls
from feedlens.sources.tables import read_source

TOXIC_FROM = 0.7
TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def held_out() -> Column:
    """Whether a document is kept from training, for measuring accuracy: a third of them, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs, labels = read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    cut = remove_repeated_passages(read_source(spark, data_dir, "documents"), length=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(read_source(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site lists allow or block each page."""
    return filter_urls(read_source(spark, data_dir, "pages"), URL_RULES)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest id."""
    groups = simhash_components(read_source(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select(
        without_placeholder("doc").alias("doc_id"), "fingerprint", without_placeholder("component").alias("component_id")
    )


def find_benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is quoted from benchmark items."""
    docs, benchmark = read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark")
    marked = mark_contamination(docs, benchmark, length=10, keep=["doc_id"])
    return marked.select(
        "doc_id",
        "quoted.n_words",
        "quoted.n_hit",
        F.size("quoted.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("quoted.items", ","), 256).alias("items_sha256"),
        (F.col("quoted.n_hit") > 0).alias("contaminated"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is good enough to keep."""
    return judge_quality(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))


def weigh_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix with set source weights."""
    plan = plan_mix(read_source(spark, data_dir, "documents"), keep=["doc_id"])
    return plan.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.size("mix_shards")).alias("taken"),
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 40 shards of equal bytes."""
    placed = shard_documents(read_source(spark, data_dir, "documents"), shards=40, keep=["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    found = scan_secrets(read_source(spark, data_dir, "documents"))
    clear = F.filter("secrets", lambda s: s.order <= len(BASE))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind, *_ in BASE),
        F.sha2(listed(clear), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a model's context. ``TOKENIZER_DIR`` names the tokenizers' folder."""
    docs = read_source(spark, data_dir, "documents")
    tokens = token_count(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of each language."""
    return mine_phrases(read_source(spark, data_dir, "documents"))
