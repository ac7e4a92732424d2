"""Removal of long byte strings that occur more than once.

Every string of the wanted length has a landmark: the 32 bytes in it with the
smallest hash.  Equal strings have equal landmarks, so only pieces of text
around landmarks that repeat are compared, each slice of landmarks in one task.
There, an index of suffix arrays grows in levels of doubling size: a new batch
of pieces is sorted, scanned against every level for long matches, and merged
with levels of its own size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.llm import fingerprints as fp
from framelabels.llm import tables

#: Bytes of a string that counts as repeated, and of a landmark.
LENGTH, LANDMARK = 200, 32

#: Suffixes of a new batch, and bytes of text whose pieces are indexed together, about.
BATCH_SUFFIXES, TASK_BYTES = 60_000, 1 << 21


def pieces(texts: list[bytes], length: int = LENGTH):
    """Runs of neighbouring strings of ``length`` bytes with one landmark.

    Returns the joined texts and, per run, its text, its first string's start
    in the joined texts, its number of strings and its landmark's hash.
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    sizes = np.fromiter((len(t) for t in texts), np.int64, len(texts))
    begins = np.cumsum(sizes + 1) - sizes - 1
    span = length - LANDMARK + 1
    places = np.arange(max(0, len(buffer) - LANDMARK + 1))
    if len(places) < span:
        none = np.zeros(0, np.int64)
        return buffer, begins, none, none, none, none.view(np.uint64)
    hashes = fp.span_hashes(fp.byte_values(buffer), places, places + LANDMARK)
    # The hash's upper half with the place below it: the smallest is the leftmost of the lowest.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    starts = np.concatenate([b + np.arange(max(0, s - length + 1)) for b, s in zip(begins, sizes, strict=True)])
    mark = (np.minimum(back[starts], ahead[starts + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(mark, prepend=-1))
    owner = np.searchsorted(begins, starts[first], side="right") - 1
    return buffer, begins, owner, starts[first], np.diff(np.append(first, len(mark))), hashes[mark[first]]


@dataclass
class SuffixLevels:
    """Suffix arrays of doubling size; ``hits`` marks suffixes met more than once by their number."""

    length: int = LENGTH
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    hits: list[np.ndarray] = field(default_factory=list)

    def add(self, suffixes: np.ndarray, numbers: np.ndarray) -> None:
        """Index a batch of suffixes, each cut to ``length`` bytes, and note all matches."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, numbers = suffixes[order], numbers[order]
        same = suffixes[1:] == suffixes[:-1]
        self.hits += [numbers[1:][same], numbers[:-1][same]]
        for known, owners in self.levels:
            at = np.minimum(np.searchsorted(known, suffixes), len(known) - 1)
            match = known[at] == suffixes
            self.hits += [numbers[match], owners[at[match]]]
        # One suffix stands for its equals from here on.
        new = np.append(True, ~same) if len(suffixes) else np.zeros(0, bool)
        suffixes, numbers = suffixes[new], numbers[new]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(suffixes):
            known, owners = self.levels.pop()
            suffixes, numbers = np.concatenate([known, suffixes]), np.concatenate([owners, numbers])
            order = np.argsort(suffixes, kind="stable")
            suffixes, numbers = suffixes[order], numbers[order]
        if len(suffixes):
            self.levels.append((suffixes, numbers))


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per text, which of its strings of ``length`` bytes occur more than once in ``texts``."""
    index, counts = SuffixLevels(length), np.array([max(0, len(t) - length + 1) for t in texts], np.int64)
    ends, first = np.cumsum(counts), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + BATCH_SUFFIXES)))
        batch = [t for t in texts[first:last] if len(t) >= length]
        if batch:
            cut = [np.ndarray(len(t) - length + 1, f"S{length}", t, strides=(1,)) for t in batch]
            index.add(np.concatenate(cut), np.arange(ends[first] - counts[first], ends[min(last, len(texts)) - 1]))
        first = last
    flags = np.zeros(counts.sum(), bool)
    for numbers in index.hits:
        flags[numbers] = True
    return np.split(flags, ends[:-1])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs ``doc_id`` (long) and ``text``; every row counts as a text of
    its own, also with a missing or repeated id.  Strings are judged on the
    input and never cross texts.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary: a
    cut may split a character).  Null is empty.
    """
    if length < LANDMARK:
        raise ValueError(f"length must be at least {LANDMARK}")
    texts, slices = fp.dealt(docs)
    groups, tasks = texts.groupBy("group"), slices * (fp.SLICE_BYTES // TASK_BYTES)

    def landmarks(rows: pa.Table) -> pa.Table:
        marks = pieces(rows.column("data").to_pylist(), length)[-1]
        return fp.ask(slices, rows.column("group")[0].as_py(), marks)

    def marked(rows: pa.Table, known: np.ndarray):
        """Joined texts and the pieces around landmarks in ``known``: text, start in it, data and digest."""
        buffer, begins, owner, starts, counts, marks = pieces(rows.column("data").to_pylist(), length)
        use = fp.contains(known, marks)
        owner, starts, counts, marks = owner[use], starts[use], counts[use], marks[use]
        data = buffer.tobytes()
        parts = [data[s : s + c + length - 1] for s, c in zip(starts.tolist(), counts.tolist(), strict=True)]
        return owner, starts - begins[owner], marks, parts, [hashlib.blake2b(t, digest_size=16).digest() for t in parts]

    def suspects(rows: pa.Table, told: pa.Table) -> pa.Table:
        """Each different piece of a group once, with how often the group has it."""
        found = {}
        if rows.num_rows and told.num_rows:
            _, _, marks, parts, digests = marked(rows, fp.joined(told)[0])
            for mark, part, digest in zip(marks.view(np.int64).tolist(), parts, digests, strict=True):
                found.setdefault(digest, [mark, part, 0])[2] += 1
        marks, parts, times = zip(*found.values(), strict=True) if found else ((), (), ())
        group = rows.column("group")[0].as_py() if rows.num_rows else 0
        return pa.table(
            [pa.array([group] * len(found), pa.int64()), pa.array(marks, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.int64()), pa.array(parts, pa.binary())],
            ["group", "mark", "piece", "n", "data"],
        )

    def index(rows: pa.Table) -> pa.Table:
        flags = repeated_starts(rows.column("data").to_pylist(), length)
        hits = [np.packbits(f | (n > 1)).tobytes() if n > 1 or f.any() else None for f, n in zip(flags, rows.column("n").to_pylist(), strict=True)]
        return pa.table([rows.column("piece"), pa.array(hits, pa.binary())], ["piece", "hits"]).drop_null()

    def cut(rows: pa.Table, told: pa.Table) -> pa.Table:
        texts = rows.column("data").to_pylist()
        starts = [[] for _ in texts]
        if texts and told.num_rows:
            hits = dict(zip(told.column("piece").to_pylist(), told.column("hits").to_pylist(), strict=True))
            known = np.unique(told.column("mark").to_numpy()).view(np.uint64)
            owner, begins, _, _, digests = marked(rows, np.sort(known))
            for text, begin, digest in zip(owner.tolist(), begins.tolist(), digests, strict=True):
                if digest in hits:
                    starts[text].append(begin + np.flatnonzero(np.unpackbits(np.frombuffer(hits[digest], np.uint8))))
        removed, spans, kept = [], [], []
        for text, found in zip(texts, starts, strict=True):
            gone = np.zeros(0, bool)
            if found:
                steps = np.zeros(len(text) + 1, np.int64)
                at = np.concatenate(found)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + length, -1)
                gone = np.cumsum(steps[:-1]) > 0
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(text)
        sizes = [len(t) for t in texts]
        return pa.table(
            [rows.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    # All steps see the same groups, so Spark shuffles the texts once.
    shared = fp.repeated(groups.applyInArrow(landmarks, fp.ASKED))
    kind = "group long, mark long, piece binary, n long, data binary"
    found = groups.cogroup(shared.groupBy("group")).applyInArrow(suspects, kind)
    # Equal pieces, however many, are indexed once.
    distinct = found.groupBy("mark", "piece").agg(F.sum("n").alias("n"), F.first("data").alias("data"))
    hits = distinct.groupBy(F.pmod("mark", F.lit(tasks)).alias("task")).applyInArrow(index, "piece binary, hits binary")
    told = found.select("group", "mark", "piece").join(hits, "piece")
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return groups.cogroup(told.groupBy("group")).applyInArrow(cut, kind)


def documents_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """Byte strings that occur more than once, removed from every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the remaining bytes.
    """
    found = remove_repeated_strings(tables.read(spark, path, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
