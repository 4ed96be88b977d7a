"""Secrets in texts, linked across their parts.

Clear cases (a password assignment, a key with a known prefix, a long hexadecimal
string) are reported on their own. Weaker candidates, such as a lone user name or
a random-looking string, are reported only where a part that completes them
stands in the same scope: a name or endpoint with a secret, a secret with either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

#: Clear secrets: kind, pattern, the group that is measured, and its fewest characters.
BASE = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Parts that only mean something together.
PARTS = (
    ("name", r"""(?i:access_?key_?id|client_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", 0, 0),
    (
        "random",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])",
        0,
        0,
    ),
    ("endpoint", r"(?i:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3)://[^\x00-\x20\x22'<>]{4,}", 0, 0),
)
KINDS = tuple(kind for kind, *_ in (*BASE, *PARTS))
#: What completes a weak candidate. An endpoint is no secret and is never reported.
#: The value of a name can look random ("own"); it is no secret that belongs to a name.
COMPLETED_BY = {"name": ("assign", "hex", "random"), "random": ("access", "name", "endpoint"), "own": ("access", "endpoint")}
SCOPE_CHARS = 400


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Per match from left to right: the characters since the last one, its own, and those of its group."""
    lengths = [F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length) for g in (0, group)]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    both = F.zip_with(*lengths, lambda n, m: F.struct(n.alias("n"), m.alias("measured")))
    found = F.zip_with(F.slice(gaps, F.lit(1), F.size(both)), both, lambda gap, m: F.struct(gap.alias("gap"), m.n.alias("n"), m.measured.alias("measured")))
    rows = F.transform(found, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), m.gap.alias("gap"), m.n.alias("n"), m.measured.alias("measured")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:int,n:int,measured:int>>"))


def _placed(found: DataFrame) -> DataFrame:
    """All parts that are long enough as (row, kind, start, end), in characters of their text."""
    so_far = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap").cast("long") + F.col("n")).over(so_far)
    least = F.create_map(*(F.lit(x) for kind, _, _, n in (*BASE, *PARTS) for x in (kind, n)))
    return (
        found.select("row", F.inline("parts"))
        .withColumn("end", end)
        .filter(F.col("measured") >= least[F.col("kind")])
        .select("row", "kind", (F.col("end") - F.col("n")).alias("start"), "end")
    )


def completed_candidates(parts: DataFrame, scope_chars: int) -> DataFrame:
    """Weak candidates with a completing part at most ``scope_chars`` characters away.

    An interval join by scope: parts are summed up per stretch of text that they
    touch and kind, by their first start and last end. Two parts that touch the
    same stretch are too close for a candidate out of reach of both to lie between.
    """
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    named = F.max(F.when(F.col("kind") == "name", F.col("end"))).over(so_far) > F.col("start")
    parts = parts.withColumn("role", F.when((F.col("kind") == "random") & named, "own").otherwise(F.col("kind")))
    touched = parts.withColumn("scope", F.explode(F.sequence(F.floor(F.col("start") / scope_chars), F.floor(F.col("end") / scope_chars))))
    wanted = parts.filter(F.col("role").isin(*COMPLETED_BY)).withColumn("scope", F.explode(F.sequence(
        F.floor((F.col("start") - scope_chars) / scope_chars), F.floor((F.col("end") + scope_chars) / scope_chars)
    )))
    wanted = wanted.withColumn("by", F.explode(F.create_map(*(x for k, by in COMPLETED_BY.items() for x in (F.lit(k), F.array(*map(F.lit, by)))))[F.col("role")]))
    there = touched.groupBy("row", "scope", F.col("role").alias("by")).agg(F.min("start").alias("from"), F.max("end").alias("to"))
    near = wanted.join(there, ["row", "scope", "by"]).filter(
        (F.col("from") <= F.col("end") + scope_chars) & (F.col("to") >= F.col("start") - scope_chars)
    )
    return near.select("row", "kind", "start", "end").distinct()


def scan_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: the id and ``secrets``, an array of structs
    (``start``, ``order``, ``end``, ``kind``) sorted by start, then by the order of
    ``KINDS``. Positions count characters from 0, the end is exclusive. Kinds in
    ``BASE`` are always reported, others only when completed. A null text counts
    as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = F.concat(*(_matches(text, kind, pattern, group) for kind, pattern, group, _ in (*BASE, *PARTS)))
    found = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), parts.alias("parts")), "secrets")
    placed = _placed(found.filter(F.size("parts") > 0))
    clear = placed.filter(F.col("kind").isin(*(kind for kind, *_ in BASE)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = clear.unionByName(completed_candidates(placed, scope_chars)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("secrets")
    )
    none = F.array().cast(spans.schema["secrets"].dataType)
    return found.join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))
