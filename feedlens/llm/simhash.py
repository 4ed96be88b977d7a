"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are joined with themselves as a binary trie: pairs of trie nodes
are walked together from the root, their differing bits add up, and a pair is
dropped once it has more than the error budget. The upper trie is cut into
leaves of bounded size on the driver, from counts alone; each pair of leaves
within the budget is then walked in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.storage import id_order, stored, text_key

SEED = 42
BITS = 64
LEAF_ROWS = 100_000
#: Leaves are cut at least this deep, so that small inputs spread over tasks as well.
LEAST_DEPTH = 3
STEP_BITS = 8
PAIRS_AT_ONCE = 1 << 18
BRUTE_PAIRS = 16
_TOP = 1 << (BITS - 1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], SEED) for s, e in zip(start[: len(words) - width + 1].tolist(), end[width - 1 :].tolist(), strict=True)),
        np.uint64,
        len(words) - width + 1,
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Rows (doc, key, fp); ``fp`` is the unsigned fingerprint shifted into the range of a long, so order is kept."""

    def scan(batches):
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) - _TOP for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("key"), pa.array(found, pa.int64())], ["doc", "key", "fp"]
            )

    return docs.mapInArrow(scan, "doc long, key long, fp long")


def trie_leaves(prints: DataFrame, most: int = LEAF_ROWS) -> list[tuple[int, int]]:
    """Trie nodes (unsigned lowest value, depth) that cover all values in order, of at most ``most`` rows each.

    Only nodes that are too full are counted again, ``STEP_BITS`` deeper; at
    full depth a node holds a single distinct fingerprint.
    """
    spark = prints.sparkSession
    leaves, full, depth = [], [0], 0
    while full:
        rows = prints
        if depth:
            cut = spark.createDataFrame([(x >> (BITS - depth),) for x in full], "node long")
            rows = prints.withColumn("node", _prefix(depth)).join(cut, "node", "left_semi")
        depth += STEP_BITS
        counts = dict(rows.groupBy(_prefix(depth).alias("node")).count().collect())
        deeper = []
        for parent in full:
            pending = [(parent, depth - STEP_BITS)]
            sizes = [counts.get((parent >> (BITS - depth)) + i, 0) for i in range(1 << STEP_BITS)]
            while pending:
                low, at = pending.pop()
                span = 1 << (depth - at)
                offset = (low - parent) >> (BITS - depth)
                size = sum(sizes[offset : offset + span])
                if size <= most and at >= LEAST_DEPTH:
                    leaves.append((low, at))
                elif at == depth:
                    deeper.append(low)
                else:
                    pending += [(low, at + 1), (low + (1 << (BITS - at - 1)), at + 1)]
        full = deeper if depth < BITS else []
    return sorted(leaves)


def _prefix(depth: int):
    """The first ``depth`` bits of the fingerprint as a number from 0."""
    unsigned = F.col("fp").bitwiseXOR(F.lit(-_TOP))
    return F.shiftrightunsigned(unsigned, BITS - depth) if depth < BITS else unsigned


def leaf_pairs(leaves: list[tuple[int, int]], budget: int) -> list[tuple[int, int]]:
    """Pairs of leaves (each with itself too) whose common bits differ in at most ``budget`` places."""
    low = np.array([x for x, _ in leaves], np.uint64)
    depth = np.array([d for _, d in leaves], np.int64)
    masks = np.array([((1 << d) - 1) << (BITS - d) for d in depth.tolist()], np.uint64)
    pairs = []
    for i in range(len(leaves)):
        errors = np.bitwise_count((low[i:] ^ low[i]) & masks[i:] & masks[i])
        pairs += [(i, i + int(j)) for j in np.flatnonzero(errors <= budget)]
    return pairs


def close_pairs(a: np.ndarray, b: np.ndarray, budget: int):
    """Index pairs (arrays i, j) with ``a[i]`` and ``b[j]`` at most ``budget`` bits apart; both sorted and distinct.

    Walks the tries of both arrays together. A node is a range of its sorted
    array; its children at a bit are the values without and with that bit.
    """
    stack = [(BITS - 1, np.array([[0, len(a), 0, len(b), 0]], np.int64))]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > PAIRS_AT_ONCE:
            half = len(nodes) // 2
            stack += [(bit, nodes[:half]), (bit, nodes[half:])]
            continue
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= BRUTE_PAIRS
        if bit < 0:
            small[:] = True
        if small.any():
            a0, a1, b0, b1, _ = nodes[small].T
            count = (a1 - a0) * (b1 - b0)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            width = np.repeat(b1 - b0, count)
            i, j = np.repeat(a0, count) + place // width, np.repeat(b0, count) + place % width
            near = np.bitwise_count(a[i] ^ b[j]) <= budget
            yield i[near], j[near]
        nodes = nodes[~small]
        if not len(nodes):
            continue
        a0, a1, b0, b1, errors = nodes.T
        a_mid, b_mid = _first_with_bit(a, a0, bit), _first_with_bit(b, b0, bit)
        children = np.concatenate(
            [
                np.stack([p, q, r, s, errors + differ], axis=1)
                for p, q, r, s, differ in (
                    (a0, a_mid, b0, b_mid, 0),
                    (a_mid, a1, b_mid, b1, 0),
                    (a0, a_mid, b_mid, b1, 1),
                    (a_mid, a1, b0, b_mid, 1),
                )
            ]
        )
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= budget)
        stack.append((bit - 1, children[alive]))


def _first_with_bit(values: np.ndarray, low: np.ndarray, bit: int) -> np.ndarray:
    """Where the values with ``bit`` begin in the nodes that start at ``low`` and agree in all higher bits."""
    here = np.uint64(1 << bit)
    return np.searchsorted(values, (values[low] & ~(here | (here - np.uint64(1)))) | here)


def linked_fingerprints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``budget`` bits of one another, directly or in steps.

    Each task reduces the pairs it finds to stars, so it returns fewer links
    than it holds fingerprints, however dense a cluster is.
    """
    leaves = trie_leaves(prints)
    starts = np.array([x for x, _ in leaves], np.uint64)
    partners: list[list[tuple[int, bool]]] = [[] for _ in leaves]
    for number, (i, j) in enumerate(leaf_pairs(leaves, budget)):
        partners[i].append((number, False))
        if i != j:
            partners[j].append((number, True))
    flat = [x for p in partners for x in p]
    pair, right = np.array([x for x, _ in flat], np.int64), np.array([x for _, x in flat], bool)
    first = np.concatenate([[0], np.cumsum([len(p) for p in partners])])
    shared = prints.sparkSession.sparkContext.broadcast((starts, first, pair, right))

    def deal(batches):
        starts, first, pair, right = shared.value
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            leaf = np.searchsorted(starts, fp.view(np.uint64) ^ np.uint64(_TOP), side="right") - 1
            count = first[leaf + 1] - first[leaf]
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[leaf], count)
            for cut in range(0, len(at), 100_000):
                part = slice(cut, cut + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[at[part]]), pa.array(right[at[part]]), pa.array(np.repeat(fp, count)[part])],
                    ["pair", "right", "fp"],
                )

    def walk(table: pa.Table) -> pa.Table:
        fp = table.column("fp").to_numpy().view(np.uint64) ^ np.uint64(_TOP)
        right = table.column("right").to_numpy()
        a = np.sort(fp[~right])
        b = np.sort(fp[right]) if right.any() else a
        values = np.unique(np.concatenate([a, b]))
        root = np.arange(len(values))
        at_a, at_b = np.searchsorted(values, a), np.searchsorted(values, b)
        for i, j in close_pairs(a, b, budget) if len(b) else ():
            _unite(root, at_a[i], at_b[j])
        joined = np.flatnonzero(root != np.arange(len(values)))
        signed = (values ^ np.uint64(_TOP)).view(np.int64)
        return pa.table({"a": signed[joined], "b": signed[root[joined]]})

    return prints.mapInArrow(deal, "pair long, right boolean, fp long").groupBy("pair").applyInArrow(walk, "a long, b long")


def _unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the sets of each pair; every element keeps pointing at its set's smallest member."""
    while len(i):
        ri, rj = root[i], root[j]
        apart = ri != rj
        i, j, ri, rj = i[apart], j[apart], ri[apart], rj[apart]
        np.minimum.at(root, np.maximum(ri, rj), np.minimum(ri, rj))
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def simhash_components(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc`` (the id as a long; the largest long
    where there is none), ``key`` (a hash of the text), ``fingerprint`` (16
    hexadecimal digits), ``component`` (the smallest ``doc`` of the group) and
    ``root`` (a fingerprint of the group as a long, which no other group has).
    Texts without words, null ones included, have the fingerprint 0 and are
    grouped like any other. Other columns are ignored.
    """
    source = docs.select(id_order(id_col).alias("doc"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    rows = stored(with_fingerprints(source, shingle), "simhash")
    classes = stored(rows.groupBy("fp").agg(F.min("doc").alias("first_doc")), "simhash_classes")
    roots = connected_components(linked_fingerprints(classes.select("fp"), max_bits))
    members = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = members.groupBy("root").agg(F.min("first_doc").alias("component"))
    return rows.join(members.join(smallest, "root").select("fp", "component", "root"), "fp").select(
        "doc", "key", F.lower(F.lpad(F.hex(F.col("fp").bitwiseXOR(F.lit(-_TOP))), 16, "0")).alias("fingerprint"), "component", "root"
    )


def keep_one_per_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest id stays, unchanged.

    Among rows that share that id, one stays. A group without any id keeps one row.
    """
    groups = simhash_components(docs, shingle, max_bits, id_col, text_col)
    heads = groups.groupBy("root").agg(F.min(F.struct("doc", "key")).alias("head"))
    marked = docs.withColumns({"__doc": id_order(id_col), "__key": text_key(text_col)})
    kept = marked.join(heads.select(F.col("head.doc").alias("__doc"), F.col("head.key").alias("__key")), ["__doc", "__key"], "left_semi")
    return kept.dropDuplicates(["__doc", "__key"]).drop("__doc", "__key")
