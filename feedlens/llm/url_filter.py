"""Allow and block lists over hosts and paths.

All rules form one trie: first the labels of the host from the right, then the
segments of the path. The trie is broadcast, and each URL is judged by walking
it once; the deepest rule on the way decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULE_BYTES = 64 << 20
_TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_TO_LOWER), slash + path


def build_trie(rules: list[tuple[str, str, str]]) -> dict:
    """A trie of rules (verdict, host, path prefix).

    A node is {"next": children by host label, "paths": path trie}. A path node
    is {"next": children by whole segment, "ends": {last segment's beginning: rule}}.
    """
    root: dict = {"next": {}, "paths": None}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict must be 'allow' or 'block', not {verdict!r}")
        node = root
        for label in reversed(host.translate(_TO_LOWER).split(".")) if host else ():
            node = node["next"].setdefault(label, {"next": {}, "paths": None})
        node["paths"] = node["paths"] or {"next": {}, "ends": {}}
        *segments, last = path.split("/")
        node = node["paths"]
        for segment in segments:
            node = node["next"].setdefault(segment, {"next": {}, "ends": {}})
        rule = (host + path, verdict)
        if node["ends"].get(last, (None, "allow"))[1] == "allow":
            node["ends"][last] = rule  # of two equal rules, block wins
    return root


def _longest_path_rule(node: dict, path: str):
    """The longest rule whose path begins ``path``."""
    best = None
    for segment in path.split("/"):
        ends = node["ends"]
        if ends:
            fits = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), None)
            best = fits or best
        node = node["next"].get(segment)
        if node is None:
            break
    return best


def match(trie: dict, host: str, path: str):
    """The rule (text, verdict) with the longest host and path together, or None."""
    node, best = trie, None
    labels = reversed(host.split(".")) if host else iter(())
    while node is not None:
        found = _longest_path_rule(node["paths"], path) if node["paths"] else None
        if found and (best is None or len(found[0]) >= len(best[0])):
            best = found
        label = next(labels, None)
        node = node["next"].get(label) if label is not None else None
    return best


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    A rule (``"allow"`` or ``"block"``, host, path prefix) fits its host and all
    subdomains where the URL's path begins with the rule's. Without a fitting
    rule, ``default`` is the verdict and ``rule`` is null. Returns the id,
    ``host``, ``path``, ``rule`` and ``verdict`` of every row; other columns are
    ignored. A null URL has an empty host and path.
    """
    size = sum(len(part.encode()) for rule in rules for part in rule)
    if size > MAX_RULE_BYTES:
        raise ValueError(f"the rules hold {size} bytes; at most {MAX_RULE_BYTES} are sent to every task")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batches):
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            found = [match(trie.value, host, path) or (None, default) for host, path in parts]
            columns = [[h for h, _ in parts], [p for _, p in parts], [r for r, _ in found], [v for _, v in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.string()) for c in columns)], [id_col, "host", "path", "rule", "verdict"]
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).mapInArrow(
        judge, f"`{id_col}` {id_type}, host string, path string, rule string, verdict string"
    )
