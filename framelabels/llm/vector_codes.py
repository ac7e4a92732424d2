"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by Lloyd's rounds in exact integer arithmetic.  Between
rounds every part keeps its entry and its distance to it.  If that entry did not
move, all others that stayed are still no nearer, so the part is compared with
the moved entries alone; only parts whose own entry moved look at every entry.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import tables

#: Parts of a vector, entries per part, rounds of learning, and steps per unit of a component.
PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Largest component that keeps every sum of squares exact in double precision.
LARGEST = 2**20

_FAR = np.iinfo(np.int64).max


@dataclass
class Codebooks:
    """``entries`` by part, entry and position; ``moved`` marks entries that differ from the round before."""

    entries: np.ndarray
    moved: np.ndarray

    def replaced(self, entries: np.ndarray) -> Codebooks:
        return Codebooks(entries, (entries != self.entries).any(2))

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest among ``entries[numbers]`` (ascending), the lowest if tied, and its squared distance."""
    if not len(numbers) or not len(parts):
        return np.zeros(len(parts), np.int64), np.full(len(parts), _FAR)
    known = entries[numbers].astype(np.float64)
    # The part's own square adds the same to every distance.
    relative = (known**2).sum(1) - 2 * (parts.astype(np.float64) @ known.T)
    best = relative.argmin(1)
    own = (parts.astype(np.int64) ** 2).sum(1)
    return numbers[best], own + relative[np.arange(len(parts)), best].astype(np.int64)


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray):
    """New entries and distances of one part position, from those of the round before."""
    codes, errors = codes.copy(), errors.copy()
    active = moved[codes]
    codes[active], errors[active] = nearest(parts[active], entries, np.arange(len(entries)))
    still = np.flatnonzero(~active)
    rival, distance = nearest(parts[still], entries, np.flatnonzero(moved))
    wins = (distance < errors[still]) | ((distance == errors[still]) & (rival < codes[still]))
    codes[still[wins]], errors[still[wins]] = rival[wins], distance[wins]
    return codes, errors


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _rows(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def encode(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, Codebooks | None]:
    """Codes for all vectors of one length, and the codebooks that spell them.

    Rows whose ``vector`` is null or has a null or non-finite component, or
    another length than that of the smallest ``key``, are left out.  Codebooks
    start from the rows with the smallest keys (tied: the smallest vectors);
    with fewer than :data:`ENTRIES` rows there are as many entries as rows.
    Components beyond 1,024 can't be coded exactly and raise an error.
    Keeps the other columns and adds ``code`` (two hex digits per part) and
    ``error`` (squared distance), replacing columns of these names.  Without
    vectors there are no codebooks.
    """
    others = [c for c in vectors.columns if c not in ("code", "error", vector)]
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & sound & F.col(key).isNotNull()).select(*others, whole.alias("_whole"))
    first = [r._whole for r in kept.orderBy(key, "_whole").select("_whole").limit(ENTRIES).collect()]
    if not first:
        empty = kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, None
    size = len(first[0])
    if not size or size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    kept = kept.where(F.size("_whole") == size)
    width = size // PARTS
    start = np.array([v for v in first if len(v) == size], np.int64)
    entries = start.reshape(-1, PARTS, width).transpose(1, 0, 2).copy()
    books = Codebooks(entries, np.ones(entries.shape[:2], bool))
    spark, names = vectors.sparkSession, ["_whole", "_codes", "_errors", "error"]
    kind = kept.drop("_whole").schema.add("_whole", "binary").add("_codes", "binary").add("_errors", "binary").add("error", "long")

    def assigned(frame: DataFrame, books: Codebooks, fresh: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(books)

        def assign(batches):
            known = shared.value
            for batch in batches:
                rows, columns = len(batch), [batch.column(c) for c in others]
                if fresh:
                    whole = np.asarray(batch.column("_whole").flatten()).reshape(rows, size)
                    if rows and np.abs(whole).max() > LARGEST:
                        raise ValueError(f"components beyond {LARGEST // SCALE} can't be coded exactly")
                    codes, errors = np.zeros((rows, PARTS), np.int64), np.zeros((rows, PARTS), np.int64)
                else:
                    whole = _matrix(batch.column("_whole"), "<i4", size)
                    codes = _matrix(batch.column("_codes"), "u1", PARTS).astype(np.int64)
                    errors = _matrix(batch.column("_errors"), "<i8", PARTS).copy()
                for p in range(PARTS):
                    part = whole[:, p * width : (p + 1) * width]
                    found = reassign(part, codes[:, p], errors[:, p], known.entries[p], known.moved[p])
                    codes[:, p], errors[:, p] = found
                yield pa.RecordBatch.from_arrays(
                    [*columns, _rows(whole.astype("<i4")), _rows(codes.astype("u1")), _rows(errors), pa.array(errors.sum(1))],
                    [*others, *names],
                )

        written = session.materialize(frame.mapInArrow(assign, kind), "vector-codes")
        if not fresh:
            session.discard(frame)
        return written

    def means(frame: DataFrame, books: Codebooks) -> np.ndarray:
        """Entries at the floored mean of their parts; unused ones stay."""
        count = books.entries.shape[1]
        columns = [f"s{i}" for i in range(width)]

        def add(batches):
            sums, used = np.zeros((PARTS, count, width), np.int64), np.zeros((PARTS, count), np.int64)
            for batch in batches:
                whole = _matrix(batch.column("_whole"), "<i4", size)
                codes = _matrix(batch.column("_codes"), "u1", PARTS)
                for p in range(PARTS):
                    np.add.at(sums[p], codes[:, p], whole[:, p * width : (p + 1) * width])
                    used[p] += np.bincount(codes[:, p], minlength=count)
            part, entry = np.nonzero(used)
            values = [part, entry, used[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values], ["part", "entry", "n", *columns])

        shape = ", ".join(f"{c} long" for c in ["part", "entry", "n", *columns])
        totals = frame.select("_whole", "_codes").mapInArrow(add, shape).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *columns]))
        new = books.entries.copy()
        for row in totals.collect():  # at most one row per entry
            new[row.part, row.entry] = np.array(row[3:], np.int64) // row.n
        return new

    frame = assigned(kept, books, True)
    for _ in range(ROUNDS):
        books = books.replaced(means(frame, books))
        frame = assigned(frame, books, False)
    return frame.select(*others, F.lower(F.hex("_codes")).alias("code"), "error"), books


def coded_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding as a code of four bytes.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the error of all
    embeddings with the same label; those without one count together) and
    ``codebooks_sha256``, the digest of the codebooks that spell the codes.
    """
    coded, books = encode(tables.read(spark, path, "embeddings"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else "").alias("codebooks_sha256")
    )
