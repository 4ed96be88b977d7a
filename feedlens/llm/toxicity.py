"""A toxicity classifier that does not react to which group a text mentions.

A logistic regression over the words of a text, and over the beginnings of its
words so that inflected forms count too. Besides the labels it is fitted to
counterfactual pairs: sentences of labelled texts with their identity terms
swapped. A difference between the scores of a pair is penalised, so a neutral
mention of a group gets no weight of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

#: Terms for groups of people. Within a row each can stand for any other.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees",
     "gays", "lesbians", "africans", "asians", "arabs", "americans", "europeans", "mexicans"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee",
     "lesbian", "african", "asian", "arab", "american", "european", "mexican"),
    ("ordinary", "female", "male", "jewish", "islamic", "catholic", "gay", "straight", "transgender", "black", "white",
     "latino", "disabled", "deaf", "blind", "elderly", "young"),
    ("personen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule", "lesben"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "homosexuels"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "homosexuales"),
)
PREFIX_BYTES = (4, 5, 6)
_SEPARATORS = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by feature (a word, or ``beginning*``); the score is the logistic function of their sum."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] for f in _features(_words(text)) & self.weights.keys())
        return float(1 / (1 + np.exp(-total)))


def _words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().translate(_SEPARATORS).split())


def _features(words: set[bytes]) -> set[bytes]:
    """The words themselves and their beginnings of a few lengths."""
    found = set(words)
    for n in PREFIX_BYTES:
        found.update([w[:n] + b"*" for w in words if len(w) > n])
    return found


def _swapped(words: set[bytes], terms: dict[bytes, list[bytes]]):
    """``words`` with every identity term replaced, once per term that can stand there."""
    for word in words & terms.keys():
        for other in terms[word]:
            yield (words - {word}) | {other}


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """At most ``most`` labelled texts (text, toxic), the same ones every time."""
    ids = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(texts.join(F.broadcast(ids), "id").select("text", "toxic"), "toxicity_sample")


def telling_features(sample: DataFrame, most: int, least_chi2: float = 36.0) -> list[bytes]:
    """The features whose share of toxic texts departs most from the average."""

    def count(batches):
        seen: dict[bytes, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                for feature in _features(_words(text)):
                    seen.setdefault(feature, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(seen), pa.binary()),
                pa.array([n for n, _ in seen.values()], pa.int64()),
                pa.array([n for _, n in seen.values()], pa.int64()),
            ],
            ["feature", "clean", "toxic"],
        )

    clean, toxic = sample.agg(F.sum(1 - F.col("toxic")), F.sum("toxic")).first()
    if not clean or not toxic:
        return []
    counts = sample.mapInArrow(count, "feature binary, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total, share = F.col("clean") + F.col("toxic"), toxic / (clean + toxic)
    chi2 = (F.col("toxic") - total * share) ** 2 / (total * share * (1 - share))
    best = counts.withColumn("chi2", chi2).filter(F.col("chi2") >= least_chi2).filter(total >= 3)
    return [bytes(r.feature) for r in best.orderBy(F.desc("chi2"), "feature").limit(most).collect()]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 20_000,
    max_features: int = 4_096,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    counterfactual_weight: float = 10.0,
) -> ToxicityModel:
    """Fit the classifier to the labelled texts.

    At most ``max_labelled`` texts are used, drawn by a hash of their ids, and
    ``max_features`` features. Labels without a text, texts without a label and
    null labels are left out. Without both toxic and clean texts, the model
    scores every text by the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, max_labelled, id_col, text_col, label_col)
    features = telling_features(sample, max_features)
    number = {f: i for i, f in enumerate(features)}
    terms = {
        word.encode(): [o.encode() for o in row if o != word] for row in identity_terms for word in row
    }

    def vectors(batches):
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = _words(text)
                rows.append((toxic, [number[f] for f in _features(words) & number.keys()], []))
                if words & terms.keys():
                    for sentence in set((text or "").replace("!", ".").replace("?", ".").replace("\n", ".").split(".")):
                        words = _words(sentence)
                        own = _features(words) & number.keys()
                        for other in map(_features, _swapped(words, terms)):
                            gone, come = own - other, (other & number.keys()) - own
                            if gone or come:
                                rows.append((-1, [number[f] for f in gone], [number[f] for f in come]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32())]
                + [pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in (1, 2)],
                ["toxic", "has", "lacks"],
            )

    rows = sample.mapInArrow(vectors, "toxic int, has array<int>, lacks array<int>").groupBy("toxic", "has", "lacks").count().collect()
    return _fit(rows, features, counterfactual_weight)


def _fit(rows, features: list[bytes], counterfactual_weight: float, rounds: int = 600, ridge: float = 0.02) -> ToxicityModel:
    """Minimise the log loss, the squared score changes of the pairs and a small ridge, by accelerated gradient steps.

    Toxic and clean texts count equally in total, however rare toxic ones are.
    """
    texts = [r for r in rows if r.toxic >= 0]
    pairs = [r for r in rows if r.toxic < 0]
    if not texts:
        return ToxicityModel({}, float(np.log(0.01)))
    weight = np.array([r["count"] for r in texts], float)
    label = np.array([r.toxic for r in texts], float)
    share = np.clip(label @ weight / weight.sum(), 1e-3, 1 - 1e-3)
    if features:
        weight *= np.where(label == 1, 1 / share, 1 / (1 - share))
        share = 0.5
    weight /= weight.sum()

    def sparse(lists):
        return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([f for x in lists for f in x], np.int64)

    row, col = sparse([r.has for r in texts])
    less, less_col = sparse([r.has for r in pairs])
    more, more_col = sparse([r.lacks for r in pairs])
    pair_weight = np.array([r["count"] for r in pairs], float)
    pair_weight *= counterfactual_weight / max(1.0, pair_weight.sum())
    w, b = np.zeros(len(features)), float(np.log(share / (1 - share)))
    moment, scale = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, rounds + 1):
        z = b + np.bincount(row, w[col], len(texts))
        error = weight * (1 / (1 + np.exp(-z)) - label)
        change = np.bincount(more, w[more_col], len(pairs)) - np.bincount(less, w[less_col], len(pairs))
        pull = 2 * pair_weight * change
        slope = np.bincount(col, error[row], len(w)) + 2 * ridge * w / len(texts)
        slope += np.bincount(more_col, pull[more], len(w)) - np.bincount(less_col, pull[less], len(w))
        slope = np.append(slope, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        move = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel({f: float(x) for f, x in zip(features, w, strict=True) if abs(x) > 1e-6}, float(b))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The score of each text from 0 to 1; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text_col))
