"""From raw documents to training shards.

Each stage takes the documents that the one before it kept. Toxic texts go first,
then near-duplicates and texts that quote the benchmark; what is left is mixed to
the source weights and dealt out to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.decontamination import remove_contamination
from feedlens.llm.mixing import mix_documents
from feedlens.llm.queries import TOXIC_FROM, held_out
from feedlens.llm.sharding import shard_documents
from feedlens.llm.simhash import keep_one_per_group
from feedlens.llm.storage import stored
from feedlens.llm.toxicity import fit_toxicity, toxicity_score
from feedlens.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = fit_toxicity(docs, read_source(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(toxicity_score(docs, model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs, shingle=3, max_bits=2)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return remove_contamination(docs, read_source(spark, sf_dir, "benchmark"), length=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard_documents(docs, shards=40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
