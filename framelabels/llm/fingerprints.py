"""64-bit fingerprints of words and word or byte windows, and the search for repeated ones.

A fingerprint is a polynomial hash read off prefix sums, so a window costs the
same whatever its length.  :func:`repeated` finds which fingerprints occur
elsewhere in a whole corpus: each group of texts sends every fingerprint once to
the task that owns its slice of the hash space, and gets back those found
elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words: tab to carriage return, and the space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Texts are hashed in groups of about this many bytes.
GROUP_BYTES = 1 << 20

#: Bytes of text whose fingerprints one slice of the hash space holds, about.
SLICE_BYTES = 1 << 24

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, GROUP_BYTES * 2)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:stop]`` for each pair of positions."""
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def byte_values(buffer: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[buffer]


def groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about :data:`GROUP_BYTES` each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= GROUP_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, where words start and stop in them, and the number of words of each text."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[buffer]])))
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    counts = np.diff(np.searchsorted(edges[::2], text_ends), prepend=0)
    return buffer, edges[::2], edges[1::2], counts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of every word of ``texts``, and the number of words of each text."""
    buffer, starts, stops, counts = word_spans(texts)
    return span_hashes(byte_values(buffer), starts, stops), counts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` consecutive entries of ``words``."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def as_bytes(texts: pd.Series) -> list[bytes]:
    """UTF-8 of each text; null is empty."""
    return [t.encode() if isinstance(t, str) else b"" for t in texts]


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_values, values)
    return sorted_values[np.minimum(at, len(sorted_values) - 1)] == values


def dealt(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """Deal texts into groups, and fingerprints into slices, of sizes that don't depend on the cluster.

    Returns the rows as ``id`` (long), ``data`` (UTF-8; null is empty) and
    ``group``, and the number of slices.  All rows with one id share a group;
    those without an id are spread by their text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("data"))
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    key = F.when(F.col("id").isNull(), F.xxhash64("data")).otherwise(F.xxhash64("id"))
    return docs.withColumn("group", F.pmod(key, F.lit(size // GROUP_BYTES + 1))), size // SLICE_BYTES + 1


def ask(slices: int, group: int, prints: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """A group's question where else its fingerprints occur, split by the slices that know.

    Each fingerprint goes out once, with its smallest owner and whether
    another owner (without ``owners``: another place) in the group has it.
    """
    order = np.argsort(prints, kind="stable") if owners is None else np.lexsort((owners, prints))
    prints = prints[order]
    new = np.ones(len(prints), bool)
    new[1:] = prints[1:] != prints[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(prints)) - 1 if len(first) else first
    several = last > first if owners is None else owners[order][last] > owners[order][first]
    prints = prints[first]
    lowest = np.zeros(0, np.int64) if owners is None else owners[order][first]
    # The high bits choose the slice, so that sorted entries stay together.
    owner = ((prints >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(slices + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    columns = [[x[cuts[k] : cuts[k + 1]].tobytes() for k in used] for x in (prints, several, lowest)]
    return pa.table(
        [pa.array(used, pa.int64()), pa.array([group] * len(used), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
        ["slice", "group", "prints", "several", "owners"],
    )


#: Schema of what :func:`ask` returns.
ASKED = "slice long, group long, prints binary, several binary, owners binary"


def repeated(asked: DataFrame) -> DataFrame:
    """For each group, those of its fingerprints that occur more than once in the corpus.

    ``asked`` comes from :func:`ask`.  With owners, only fingerprints with
    several owners count.  Returns ``group``, ``prints`` and ``owners`` (the
    smallest in the corpus, if there are owners), in at most one row per group
    and slice; a fingerprint that all texts share costs a slice one entry per group.
    """

    def answer(rows: pa.Table) -> pa.Table:
        parts = {c: rows.column(c).to_pylist() for c in ("group", "prints", "several", "owners")}
        prints = np.frombuffer(b"".join(parts["prints"]), np.uint64)
        several, owners = np.frombuffer(b"".join(parts["several"]), bool), np.frombuffer(b"".join(parts["owners"]), np.int64)
        owned = len(owners) > 0
        order = np.lexsort((owners, prints)) if owned else np.argsort(prints, kind="stable")
        new = np.ones(len(prints), bool)
        new[1:] = prints[order][1:] != prints[order][:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(prints)) - 1
        found = np.logical_or.reduceat(several[order], first)
        found |= owners[order][last] > owners[order][first] if owned else last > first
        run = np.empty(len(prints), np.int64)
        run[order] = np.cumsum(new) - 1
        known = found[run]
        lowest = owners[order][first][run] if owned else owners
        ends = np.cumsum([len(p) // 8 for p in parts["prints"]]).tolist()
        told = []
        for group, a, b in zip(parts["group"], [0, *ends[:-1]], ends, strict=True):
            part = known[a:b]
            if part.any():
                told.append((group, prints[a:b][part].tobytes(), lowest[a:b][part].tobytes() if owned else b""))
        groups, values, ids = zip(*told, strict=True) if told else ((), (), ())
        return pa.table([pa.array(groups, pa.int64()), pa.array(values, pa.binary()), pa.array(ids, pa.binary())], ["group", "prints", "owners"])

    return asked.groupBy("slice").applyInArrow(answer, "group long, prints binary, owners binary")


def joined(told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A group's answers from :func:`repeated` as sorted fingerprints and their owners."""
    prints = np.frombuffer(b"".join(told.column("prints").to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(told.column("owners").to_pylist()), np.int64)
    order = np.argsort(prints, kind="stable")
    return prints[order], owners[order] if len(owners) else owners
