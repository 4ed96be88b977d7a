"""Quality rules whose cutoffs keep false rejections below a stated risk.

Every document gets a badness from its repetition, symbols and capitals. For each
stratum (a language, say) the strictest cutoff is chosen at which labelled good
documents show, by an exact binomial bound, that at most ``risk`` of all good ones
are rejected. The bounds hold together: their error is shared by all the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: A share of each kind that makes a document as bad as 1.
SCALES = {"symbols": 0.1, "repeated words": 0.3, "repeated lines": 0.3, "capitals": 0.3}
CUTOFFS = tuple(2 ** (k / 4) for k in range(-12, 13))


def with_value(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more.

    Windows are sorted by hash with their positions, so equal ones are
    neighbours; then the stretches that repeated windows cover are added up.
    """
    last = F.size(words) - width
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("h"), i.alias("at")),
    )

    def repeated(order: Column) -> Column:
        return F.filter(order, lambda w, k: (w.h == F.get(order, k - 1).h) | (w.h == F.get(order, k + 1).h))

    places = F.array_sort(F.transform(with_value(F.array_sort(windows), repeated), lambda w: w.at))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc.n + at + width - F.greatest(at, acc.end)).alias("n"), (at + width).alias("end")),
        lambda acc: acc.n,
    )
    return F.when(last > 0, covered).otherwise(0)


def text_measures(docs: DataFrame, text_col: str, keep: dict[str, Column]) -> DataFrame:
    """Counts over each whole text, beside the columns ``keep``. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        *(c.alias(n) for n, c in keep.items()),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    return parts.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        words_in_repeated_windows(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def badness() -> Column:
    """The worst of the shares, each against its scale; 0 for a text without words."""
    shares = {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "repeated words": F.try_divide("n_repeat_words", "n_words"),
        "repeated lines": F.try_divide("n_dup_lines", "n_lines"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
    }
    return F.greatest(*(F.coalesce(shares[k], F.lit(0.0)) / F.lit(s) for k, s in SCALES.items()))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` trials of chance ``p``, for ``k`` below ``n * p``."""
    odds = p / (1 - p)
    start = F.struct((n * F.log1p(F.lit(-p))).alias("log"), F.exp(n * F.log1p(F.lit(-p))).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        log = acc.log + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (acc.sum + F.exp(log)).alias("sum"))

    return F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add, lambda acc: acc.sum)).otherwise(start.sum)


def safe_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """Per stratum, the lowest cutoff proven to reject at most ``risk`` of good documents: (stratum, cutoff).

    ``good`` has a row (stratum, badness) per labelled good document. With
    probability ``1 - error`` all cutoffs keep their promise at once. A stratum
    with too few labels for any proof is left out.
    """
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*(F.count_if(F.col("badness") > c) for c in CUTOFFS)).alias("rejected")
    )
    tests = counts.count() * len(CUTOFFS)
    tried = counts.select("stratum", "n", F.posexplode("rejected").alias("cutoff", "k"))
    proven = F.when(F.col("k") < F.col("n") * risk, binomial_tail(F.col("k"), F.col("n"), risk) <= error / max(1, tests))
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    return tried.filter(proven).groupBy("stratum").agg(F.min(F.get(cutoffs, F.col("cutoff"))).alias("cutoff"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    risk: float = 0.01,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    A document fails the fixed rules (``base_failed``) with fewer than 50 words,
    or with over half its words in repeated three-word windows. Others are
    rejected if their badness exceeds their stratum's cutoff, which
    :func:`safe_cutoffs` finds from the documents labelled 1. A stratum without a
    proven cutoff rejects nothing more; null is a stratum of its own.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``badness``,
    ``base_failed`` and ``kept``. A null text counts as empty.
    """
    measures = text_measures(docs, text_col, {"id": F.col(id_col), "stratum": F.col(stratum_col)})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(measures.withColumns({"badness": badness(), "base_failed": failed}), "quality")
    ids = labels.filter(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    cutoffs = safe_cutoffs(rows.filter("not base_failed").join(ids, "id").select("stratum", "badness"), risk, error)
    cutoffs = cutoffs.withColumnRenamed("stratum", "of")
    return rows.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "badness", "base_failed"),
        (~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("badness") <= F.col("cutoff")))).alias("kept"),
    )
