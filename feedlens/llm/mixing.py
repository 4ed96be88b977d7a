"""Mixing sources to target weights.

Each source is cut into blocks of random documents. From block sizes alone it is
decided how often each block is used, so that every source comes to its target,
and which output shards take the uses. Sources that hold a fair part of all words
(there can't be many) are dealt out together: a tree of shard ranges splits their
quotas by multivariate hypergeometric draws, which makes every range a fair sample
of the mix while the quotas stay exact. All other sources, however many, are
planned by Spark tasks, one source at a time. Each shard then takes its own piece
of every source's permuted blocks and is shuffled on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import id_order, stored, text_key

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Blocks per source.
BLOCKS = 1024
#: A source with at least this part of all words is dealt out by the tree.
LARGE = 1 / 1024
#: Ranges of shards that the tree deals blocks to; within a range, documents are spread by hash.
MAX_RANGES = 64
PLAN = "__of string, __part int, __source_size long, __target double, __ranges array<int>"
PLAN_COLUMNS = ["__of", "__part", "__source_size", "__target", "__ranges"]


def weigh_sources(totals: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``totals`` with a ``weight`` each: ``weights`` in turn, by code point of ``source``, the null source last."""
    sorted_parts = stored(totals.orderBy(F.asc_nulls_last("source")).select("*", F.monotonically_increasing_id().alias("place")), "mix_sources")
    # A place is the number of the sorted part in the high bits, and the row in it in the low 33.
    part, row = F.shiftright("place", 33).cast("int"), F.col("place").bitwiseAND((1 << 33) - 1)
    counts = dict(sorted_parts.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(counts.get(i, 0) for i in range(max(counts, default=0) + 1))]) % len(weights)
    turn = (F.get(F.lit(before.tolist()), part) + row) % len(weights)
    return sorted_parts.select("source", "total", F.get(F.lit(list(weights)), turn.cast("int")).alias("weight"))


def with_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``total``, ``weight``) with their ``target`` size.

    Targets share the total size in proportion to the weights, none above
    ``max_repeats`` times its source. What a full source can't take goes to the
    others by weight. Only the size per unit of weight passes through the driver.
    """
    most = F.col("total") * float(max_repeats)
    rate, full = 0.0, None
    while True:
        capped = most < F.col("weight") * rate
        taken, free, left_out, size = sources.agg(
            F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped), F.sum("total")
        ).first()
        if not free or (full is not None and left_out <= full):
            break
        rate, full = ((size or 0) - (taken or 0.0)) / free, left_out
    return sources.withColumn("target", F.least(most, F.col("weight") * rate))


def block_uses(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often to use each block (in random order) for a total size near ``target``."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(len(sizes), np.int64)
    rounds = int(target // total)
    uses = np.full(len(sizes), rounds, np.int64)
    left = target - rounds * total
    for block, size in enumerate(sizes.tolist()):
        if left > 0 and size <= left:
            uses[block] += 1
            left -= size
    over = np.where(uses == rounds, sizes, np.inf)
    if len(over) and over.min() < 2 * left:
        uses[np.argmin(over)] += 1
    return uses


def shard_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split the sources' ``counts`` among ``shards``: one row per shard, columns adding up to ``counts``."""
    quotas = np.zeros((shards, len(counts)), np.int64)
    ranges = [(0, shards, counts)]
    while ranges:
        low, high, here = ranges.pop()
        if high - low == 1:
            quotas[low] = here
            continue
        middle = (low + high) // 2
        take = int(here.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(here, take, method="marginals")
        ranges += [(low, middle, left), (middle, high, here - left)]
    return quotas


def deal(uses: np.ndarray, taken_by: np.ndarray, rng: np.random.Generator) -> list[list[int]]:
    """Give the uses of a source's blocks, in random order, to the shard ranges ``taken_by``: those of each block."""
    drawn = rng.permutation(np.repeat(np.arange(len(uses)), uses))
    order = np.argsort(drawn, kind="stable")
    return [part.tolist() for part in np.split(taken_by[order], np.cumsum(uses)[:-1])]


def plan_large(blocks: pd.DataFrame, ranges: int, seed: int) -> list[tuple]:
    """Plan the sources that hold a fair part of all words together."""
    rng = np.random.default_rng(seed)
    groups = [g for _, g in blocks.sort_values(["source", "block"], na_position="last").groupby("source", dropna=False, sort=False)]
    if not groups:
        return []
    uses = [block_uses(g["n"].to_numpy(np.int64), g["target"].iloc[0]) for g in groups]
    quotas = shard_quotas(np.array([u.sum() for u in uses], np.int64), ranges, rng)
    plan = []
    for i, g in enumerate(groups):
        where = deal(uses[i], np.repeat(np.arange(ranges), quotas[:, i]), rng)
        source = None if pd.isna(g["source"].iloc[0]) else g["source"].iloc[0]
        plan += [(source, b, t, x, w) for b, t, x, w in zip(g["block"].tolist(), g["total"].tolist(), g["target"].tolist(), where, strict=True)]
    return plan


def plan_small(blocks: DataFrame, ranges: int, seed: int) -> DataFrame:
    """Plan each remaining source by itself: its blocks go to all ranges in turn, from a random one on."""

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        rng = np.random.default_rng([seed, int(rows["key"].iloc[0])])
        uses = block_uses(rows["n"].to_numpy(np.int64), rows["target"].iloc[0])
        where = deal(uses, (rng.integers(ranges) + np.arange(uses.sum())) % ranges, rng)
        return rows[["source", "block", "total", "target"]].assign(ranges=where).set_axis(PLAN_COLUMNS, axis=1)

    # A group holds one source, so at most BLOCKS rows.
    return blocks.withColumn("key", F.pmod(F.xxhash64("source"), F.lit(1 << 62))).groupBy("source").applyInPandas(plan, PLAN)


def _hash(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), id_order(id_col), text_key(text_col))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_words: int = 20_000_000,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decide how often each document goes into the mix, and into which output shards.

    A document's size is its number of words between white space. Sources sorted
    by code point, the null source last, take ``weights`` in turn. A source's
    target is its share by weight of the total size, at most ``max_repeats`` times
    what it has. Documents are taken whole, so a source comes to its target within
    the size of a small document or of 1/1024 of the source. There may be any
    number of sources.

    Returns the columns ``keep`` of every row (all by default) and ``mix_size``,
    ``mix_source_size``, ``mix_target`` and ``mix_shards``, the shards that take
    the document, one entry per use. Null texts have no words. The same input and
    seed always give the same mix.
    """
    spark = docs.sparkSession
    block = F.pmod(_hash(seed, id_col, text_col), F.lit(BLOCKS)).cast("int")
    sizes = docs.select(F.col(source_col).alias("source"), F.regexp_count(F.col(text_col), F.lit(WORD)).alias("n"), block.alias("block"))
    blocks = stored(sizes.groupBy("source", "block").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")), "mix_blocks")
    sources = with_targets(weigh_sources(blocks.groupBy("source").agg(F.sum("n").alias("total")), weights), max_repeats)
    size = sources.agg(F.sum("total")).first()[0] or 0
    shards = max(1, -(-size // shard_words))
    ranges = min(shards, MAX_RANGES)

    targets = sources.select(F.col("source").alias("__source"), "total", "target")
    sized = blocks.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    is_large = F.col("total") >= max(1.0, LARGE * size)
    # At most 1 / LARGE sources of BLOCKS blocks each.
    large = spark.createDataFrame(plan_large(sized.filter(is_large).toPandas(), ranges, seed), PLAN)
    plan = stored(large.unionByName(plan_small(sized.filter(~is_large), ranges, seed)), "mix_plan")

    added = ("mix_size", "mix_source_size", "mix_target", "mix_shards")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    rows = docs.select(
        *keep,
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("mix_size"),
        F.col(source_col).alias("__source"),
        block.alias("__block"),
        F.shiftright(_hash(seed, id_col, text_col), 20).alias("__spread"),
    )
    same = F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__block") == F.col("__part"))

    def shard(number: Column) -> Column:
        first, after = (F.floor((number + i) * shards / ranges) for i in (0, 1))
        return (first + F.pmod("__spread", after - first)).cast("int")

    return rows.join(plan, same).select(
        *keep, "mix_size", F.col("__source_size").alias("mix_source_size"), F.col("__target").alias("mix_target"), F.transform("__ranges", shard).alias("mix_shards")
    )


def mix_documents(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed documents, each as often as :func:`plan_mix` uses it, in shuffled shards with all columns as they were."""
    whole = docs.withColumn("__row", F.struct("*"))
    used = plan_mix(whole, seed=seed, id_col=id_col, keep=["__row"], **options).select("__row", F.posexplode("mix_shards").alias("__use", "__shard"))
    order = F.xxhash64(F.lit(seed), "__use", id_order(f"__row.{id_col}"))
    return used.repartition("__shard").sortWithinPartitions("__shard", order).select("__row.*")
