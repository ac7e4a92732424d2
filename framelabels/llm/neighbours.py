"""Approximate nearest neighbours by cosine similarity.

Vectors are scaled to length one, rotated at random and dealt to lists by their
nearest centre.  Within each probed list, distances grow over blocks of
columns; after each block a test on the partial distance abandons candidates
that are very unlikely to reach the best found so far.  What remains is scored
exactly on the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelabels.llm import tables

#: Vectors that the centres are fitted on, at most, and centres at most.
MAX_SAMPLE, MAX_LISTS = 20_000, 1024

#: Share of the lists that each query probes, and the fewest.
PROBED_SHARE, LEAST_PROBED = 0.6, 8

#: Columns of a block, and how many standard deviations the test allows.
BLOCK, ALLOWANCE = 16, 2.1

#: Vectors of a list that one task searches at a time; longer lists are split.
PART_ROWS = 20_000


@dataclass
class Lists:
    """A random rotation and the centres of the lists, in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int = 5) -> Lists:
        """Centres of ``sample`` (rows of length one) by k-means; about the root of ``size`` lists."""
        source = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(source.normal(size=(sample.shape[1],) * 2))
        rows = np.unique(sample @ rotation, axis=0)
        count = max(1, min(MAX_LISTS, len(rows), math.isqrt(size)))
        centres = rows[source.permutation(len(rows))[:count]]
        for _ in range(8):
            nearest = (rows @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rows)
            sizes = np.bincount(nearest, minlength=count)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        return cls(rotation, centres)

    @property
    def probes(self) -> int:
        return min(len(self.centres), max(LEAST_PROBED, math.ceil(PROBED_SHARE * len(self.centres))))

    def nearest(self, unit: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each rotated vector."""
        closeness = unit @ self.centres.T - 0.5 * (self.centres**2).sum(1)
        return np.argsort(-closeness, 1, kind="stable")[:, :count]


def _stack(column) -> np.ndarray:
    return np.stack([np.asarray(x, np.float64) for x in column]) if len(column) else np.zeros((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def scan(query: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
    """Candidates (columns of ``columns``) that may be among the ``count`` nearest to ``query``.

    Those that look nearest after one block are measured in full and set the
    bound to beat.
    """
    width, total = columns.shape
    alive = np.arange(total)
    if total <= 8 * count:
        return alive
    bound, partial = math.inf, np.zeros(total)
    for start in range(0, width, BLOCK):
        block = columns[start : start + BLOCK]
        if len(alive) < total:
            block = block[:, alive]
        partial = partial + ((block - query[start : start + BLOCK, None]) ** 2).sum(0)
        seen = min(width, start + BLOCK)
        if not start:
            likely = np.argpartition(partial, 8 * count - 1)[: 8 * count]
            full = ((columns[:, likely] - query[:, None]) ** 2).sum(0)
            bound = np.partition(full, count - 1)[count - 1]
        # In rotated space the seen columns hold about seen / width of the distance.
        slack = (1 + ALLOWANCE / math.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
        keep = partial * (width / seen) <= bound * slack + 1e-12
        alive, partial = alive[keep], partial[keep]
    return alive


def search(vectors: DataFrame, queries: DataFrame, count: int = 5, ids: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest ``vectors`` of each of the ``queries``, other than itself.

    Both frames need an id (long) and an array of numbers.  Vectors that are
    null or zero, hold a null or non-finite component or differ in length from
    most others take no part.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller id.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        values = F.transform(F.col(vector), lambda x: x.cast("double"))
        frame = frame.select(F.col(ids).cast("long").alias("id"), values.alias("v")).where(F.col("id").isNotNull())
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        return frame.where(F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)))

    base, asked = usable(vectors), usable(queries)
    widths = base.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], result)
    width, size = widths[0]["width"], widths[0]["count"]
    base, asked = (frame.where(F.size("v") == width) for frame in (base, asked))
    # The sample has at most MAX_SAMPLE short rows, whatever the table holds.
    sample = base.orderBy(F.xxhash64("id"), "id").limit(MAX_SAMPLE).toPandas()
    shared = spark.sparkContext.broadcast(Lists.fit(_unit(_stack(sample.v)), size))

    def placed(batches):
        for batch in batches:
            if len(batch):
                lists = shared.value.nearest(_unit(_stack(batch.v)) @ shared.value.rotation, 1)
                yield pd.DataFrame({"list": lists[:, 0], "id": batch.id, "v": batch.v})

    stored = base.mapInPandas(placed, "list int, id long, v array<double>")
    # There are at most MAX_LISTS lists; a long one is searched in several parts.
    parts = {r["list"]: -(-r["count"] // PART_ROWS) for r in stored.groupBy("list").count().collect()}

    def probing(batches):
        for batch in batches:
            if len(batch):
                lists = shared.value.nearest(_unit(_stack(batch.v)) @ shared.value.rotation, shared.value.probes)
                rows = [(a, b, i, v) for i, v, near in zip(batch.id, batch.v, lists, strict=True) for a in near for b in range(parts.get(a, 0))]
                yield pd.DataFrame(rows, columns=["list", "part", "id", "v"])

    def best(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            candidates = candidates.sort_values("id")
            numbers, rows = candidates.id.to_numpy(), _stack(candidates.v)
            columns = np.ascontiguousarray((_unit(rows) @ shared.value.rotation).T)
            norms = np.linalg.norm(rows, axis=1)
            originals = _stack(wanted.v)
            for number, original, query in zip(wanted.id, originals, _unit(originals) @ shared.value.rotation, strict=True):
                # One more than wanted, as the query may find itself.
                near = scan(query, columns, count + 1)
                near = near[numbers[near] != number]
                scores = rows[near] @ original / (norms[near] * np.linalg.norm(original))
                top = np.lexsort((numbers[near], -scores))[:count]
                found += zip([number] * len(top), numbers[near][top], scores[top], strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    several = [F.lit(x) for pair in parts.items() for x in pair]
    stored = stored.withColumn("part", F.pmod(F.xxhash64("id"), F.create_map(*several)[F.col("list")]).cast("int"))
    wanted = asked.mapInPandas(probing, "list int, part int, id long, v array<double>")
    pairs = (
        stored.groupBy("list", "part")
        .cogroup(wanted.groupBy("list", "part"))
        .applyInPandas(best, "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    vectors = tables.read(spark, path, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
