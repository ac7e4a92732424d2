"""Toxicity scores from a linear classifier over character n-grams.

Features are hashed n-grams, weighted by their naive Bayes log-count ratio
between toxic and other texts; a logistic regression is fitted on top.  The
classifier is fitted on a bounded sample of the labelled documents and then
scores whole texts of any number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import tables

#: Lengths of the n-grams, and the number of hashed features as a power of two.
SIZES, FEATURE_BITS = (4, 5, 6), 19

#: Labelled documents that the classifier is fitted on, at most.
MAX_SAMPLE = 40_000

#: Documents of every :data:`FOLDS`-th fold are held out from fitting.
FOLDS = 5

#: An n-gram counts as evidence if it is this many standard deviations away
#: from its expected share of toxic texts, and at least so many texts have it.
LEAST_DEVIATIONS, LEAST_COUNT = 4.0, 12

_GAP = " " * max(SIZES)


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every position of ``texts``, one row per n-gram length, and where texts start."""
    plain = [" ".join(t.lower().split()) for t in texts]
    codes = np.frombuffer(_GAP.join(["", *plain, ""]).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter((len(t) + len(_GAP) for t in plain), np.int64, len(texts))
    rows, state = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        shifted = np.zeros(len(codes), np.uint32)
        shifted[: len(codes) - n + 1] = codes[n - 1 :]
        state = state * np.uint32(0x01000193) + shifted + np.uint32(n)
        if n in SIZES:
            mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            rows.append((mixed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32))
    return np.stack(rows), np.concatenate([[0], np.cumsum(lengths)])


def _batches(texts: list[str], size: int = 1 << 20):
    """Consecutive ranges of texts of about ``size`` characters together."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i == len(texts) - 1:
            yield first, i + 1
            first, total = i + 1, 0


def present(texts: list[str], wanted: np.ndarray):
    """Pairs (text, feature) of the ``wanted`` features that occur, each once."""
    found = [np.zeros((2, 0), np.int64)]
    for a, b in _batches(texts):
        features, starts = ngram_features(texts[a:b])
        at = np.flatnonzero(wanted[features])
        values, at = features.ravel()[at], at % features.shape[1]
        owner = np.clip(np.searchsorted(starts, at, side="right") - 1, 0, b - a - 1)
        pairs = np.unique(owner.astype(np.int64) << FEATURE_BITS | values)
        found.append(np.stack([a + (pairs >> FEATURE_BITS), pairs & ((1 << FEATURE_BITS) - 1)]))
    return np.concatenate(found, axis=1)


@dataclass
class Classifier:
    """``weights`` by hashed feature; zero for n-grams that tell nothing."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        owner, feature = present(texts, self.weights != 0)
        logits = self.bias + np.bincount(owner, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def texts_with(texts: list[str]) -> np.ndarray:
    """How many of ``texts`` have each feature, however often they repeat it."""
    counts, mark = np.zeros(1 << FEATURE_BITS, np.int32), np.zeros(1 << FEATURE_BITS, bool)
    for a, b in _batches(texts):
        features, starts = ngram_features(texts[a:b])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            mark[features[:, start:end]] = True
            found = np.flatnonzero(mark)
            counts[found] += 1
            mark[found] = False
    return counts


def _count_ratios(counts: np.ndarray) -> np.ndarray:
    """Naive Bayes log-count ratios, zero where the counts may be chance."""
    other, toxic = counts.astype(np.float64)
    share = toxic.sum() / max(1.0, counts.sum())
    total = other + toxic
    deviation = (toxic - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    ratio = np.log((toxic + 1) / (toxic.sum() + len(toxic))) - np.log((other + 1) / (other.sum() + len(other)))
    return np.where((total >= LEAST_COUNT) & (np.abs(deviation) >= LEAST_DEVIATIONS), ratio, 0.0)


def _fit_regression(ratios, features, lengths, labels, steps=400, penalty=1e-4, size=1 << 20):
    """Logistic regression on ratio-scaled presence features by accelerated gradient steps.

    ``features`` lists the features of each text one after another, ``lengths``
    their number per text.  Each step takes them in parts of about ``size``, so
    that it needs little memory besides the list.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    cuts = np.unique(np.searchsorted(ends, [*range(0, int(ends[-1]), size), ends[-1]]))
    texts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    seen, place = np.zeros(len(ratios), bool), np.zeros(len(ratios), np.int32)
    for part in texts:
        seen[features[ends[part.start] : ends[part.stop]]] = True
    used = np.flatnonzero(seen)
    place[used] = np.arange(len(used))
    columns = [place[features[ends[part.start] : ends[part.stop]]] for part in texts]
    scale = ratios[used]

    def by_text(weights):
        sums, scaled = np.zeros(len(labels)), scale * weights
        for part, column in zip(texts, columns, strict=True):
            owner = np.repeat(np.arange(part.stop - part.start), lengths[part])
            sums[part] = np.bincount(owner, scaled[column], part.stop - part.start)
        return sums

    def by_feature(amounts):
        sums = np.zeros(len(used))
        for part, column in zip(texts, columns, strict=True):
            sums += np.bincount(column, scale[column] * np.repeat(amounts[part], lengths[part]), len(used))
        return sums / len(labels)

    weights, bias = np.ones(len(used)) * 0.1, 0.0
    speed, drift = np.zeros(len(used)), 0.0
    # The steepest curvature, by power iteration, bounds the step that converges.
    probe, curvature = np.ones(len(used)), 1.0
    for _ in range(20):
        probe = by_feature(by_text(probe))
        curvature = max(np.linalg.norm(probe), 1e-9)
        probe /= curvature
    rate = 1 / (0.25 * (curvature * 1.2 + 1) + penalty)
    for _ in range(steps):
        ahead, level = weights + 0.95 * speed, bias + 0.95 * drift
        logits = level + by_text(ahead)
        error = 1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels
        slope = by_feature(error) + penalty * ahead
        speed, drift = 0.95 * speed - rate * slope, 0.95 * drift - rate * error.mean()
        weights, bias = weights + speed, bias + drift
    out = np.zeros(len(ratios))
    out[used] = weights * scale
    return Classifier(out, float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> Classifier:
    """Fit a classifier on at most ``max_sample`` labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (0 or 1; null: unlabelled).  The sample is chosen by a hash of the id.
    Without toxic or without other examples every text scores their share.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_sample)
    )
    # The sample has at most max_sample short rows, whatever the corpus holds.
    sample = session.materialize(
        docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("text", "toxic")
        .repartition(8),
        "toxicity-sample",
    )

    def count(batches):
        counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            for toxic, part in batch.groupby("toxic"):
                counts[toxic] += texts_with(list(part.text))
        yield pd.DataFrame({"counts": [counts.tobytes()]})

    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for row in sample.mapInPandas(count, "counts binary").toLocalIterator():
        counts += np.frombuffer(row.counts, np.int32).reshape(2, -1)
    ratios = _count_ratios(counts)
    wanted = ratios != 0

    def describe(batches):
        for batch in batches:
            doc, feature = present(list(batch.text), wanted)
            cuts = np.searchsorted(doc, np.arange(len(batch) + 1))
            data = feature.astype(np.int32)
            yield pd.DataFrame(
                {"toxic": batch.toxic, "features": [data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]}
            )

    rows = sample.mapInPandas(describe, "toxic int, features binary").toPandas()
    truth = rows.toxic.to_numpy(np.float64)
    if not len(truth) or truth.min() == truth.max():
        share = truth.mean() if len(truth) else 0.0
        return Classifier(np.zeros(1 << FEATURE_BITS), 20.0 * (2 * share - 1))
    features = np.frombuffer(b"".join(rows.features), np.int32)
    return _fit_regression(ratios, features, rows.features.str.len().to_numpy() // 4, truth)


def score(docs: DataFrame, classifier: Classifier, text: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, 0 to 1, added; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t if isinstance(t, str) else "" for t in texts]), dtype="float64")

    return docs.withColumn(score_col, probability(F.col(text)))


def fit_on_training_folds(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on the labels of every fold but the held-out one."""
    return fit(docs, labels.where(tables.fold(F.col("doc_id"), FOLDS) != 0))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """The toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = tables.read(spark, path, "documents").select("doc_id", "text")
    classifier = fit_on_training_folds(docs, tables.read(spark, path, "labels"))
    return score(docs, classifier).select(
        "doc_id",
        F.coalesce(tables.fold(F.col("doc_id"), FOLDS) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
