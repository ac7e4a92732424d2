"""Removal of word passages that an earlier document already has.

A difference cover modulo :data:`PERIOD` holds, for any two positions, a shift
below the period that puts both on the cover.  Hashing short windows only where
a document's position is on the cover is therefore enough: two equal passages
of ``PERIOD - 1 + ANCHOR`` words or more always share an anchor at the same
place in both.  Only around shared anchors are whole windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.llm import fingerprints as fp
from framelabels.llm import tables

#: Differences of these residues give every residue modulo the period.
PERIOD, COVER = 7, (1, 2, 4)
ON_COVER = np.isin(np.arange(PERIOD), COVER)

#: Words of a passage that counts as repeated.
WINDOW = 13


def _positions(counts: np.ndarray) -> np.ndarray:
    """Each word's position in its own text."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _windows(words, counts, size):
    """Where a window of ``size`` words starts within one text, and all window hashes."""
    room = np.repeat(counts, counts) - _positions(counts) >= size
    hashes = np.zeros(len(words), np.uint64)
    found = fp.window_hashes(words, size)
    hashes[: len(found)] = found
    return room, hashes


def cut_words(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone`` and the white space after each; all else stays as it is."""
    _, starts, _, _ = fp.word_spans([text])
    # Each word's bytes last until the next word starts; what comes before the first one is kept.
    lengths = np.diff(np.concatenate([[0], starts, [len(text)]]))
    keep = np.repeat(np.concatenate([[True], ~gone]), lengths)
    return np.frombuffer(text, np.uint8)[keep].tobytes()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that a smaller id also has.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space.  Windows are judged on
    the input texts.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (kept words joined by one space or, with ``keep_layout``, the text
    with its own white space between them).  Null and empty texts have no
    words and an empty ``kept``; texts shorter than the window lose nothing;
    rows that share an id are never duplicates of one another; rows without an
    id are kept whole.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"window must be at least {PERIOD}")
    texts, slices = fp.dealt(docs)
    groups = texts.groupBy("group")

    def hashed(rows: pa.Table):
        """Ids, words and word counts of a group's texts; without ids, which match nothing, no words."""
        ids = rows.column("id").to_pylist()
        texts = [b"" if i is None else t for i, t in zip(ids, rows.column("data").to_pylist(), strict=True)]
        return np.array([i or 0 for i in ids], np.int64), *fp.word_hashes(texts)

    def anchors(rows: pa.Table) -> pa.Table:
        _, words, counts = hashed(rows)
        room, hashes = _windows(words, counts, anchor)
        return fp.ask(slices, rows.column("group")[0].as_py(), hashes[room & ON_COVER[_positions(counts) % PERIOD]])

    def extended(rows: pa.Table, told: pa.Table) -> pa.Table:
        if not rows.num_rows or not told.num_rows:
            return fp.ask(slices, 0, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        ids, words, counts = hashed(rows)
        room, hashes = _windows(words, counts, anchor)
        hit = room & ON_COVER[_positions(counts) % PERIOD] & fp.contains(fp.joined(told)[0], hashes)
        # A window may start up to PERIOD - 1 words before a shared anchor.
        near = np.convolve(hit[::-1], np.ones(PERIOD, np.int64))[: len(hit)][::-1] > 0
        room, hashes = _windows(words, counts, window)
        return fp.ask(slices, rows.column("group")[0].as_py(), hashes[near & room], np.repeat(ids, counts)[near & room])

    def cut(rows: pa.Table, told: pa.Table) -> pa.Table:
        ids, words, counts = hashed(rows) if rows.num_rows else (np.zeros(0, np.int64),) * 3
        gone = np.zeros(len(words), bool)
        if told.num_rows and len(words):
            prints, owners = fp.joined(told)
            room, hashes = _windows(words, counts, window)
            at = np.minimum(np.searchsorted(prints, hashes), len(prints) - 1)
            starts = np.flatnonzero(room & (prints[at] == hashes) & (owners[at] < np.repeat(ids, counts)))
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + window, -1)
            gone = np.cumsum(steps[:-1]) > 0
        ends, totals, removed, kept = np.cumsum(counts), [], [], []
        for text, start, end in zip(rows.column("data").to_pylist(), ends - counts, ends, strict=True):
            words, part = text.split(), gone[start:end]
            totals.append(len(words))
            removed.append(int(part.sum()))
            if keep_layout:
                kept.append((cut_words(text, part) if removed[-1] else text).decode())
            else:
                kept.append(b" ".join([w for w, g in zip(words, part.tolist(), strict=True) if not g] if removed[-1] else words).decode())
        return pa.table(
            [rows.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )

    # All three steps see the same groups, so Spark shuffles the texts once.
    shared = fp.repeated(groups.applyInArrow(anchors, fp.ASKED))
    copied = fp.repeated(groups.cogroup(shared.groupBy("group")).applyInArrow(extended, fp.ASKED))
    return groups.cogroup(copied.groupBy("group")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Word passages repeated from earlier documents, removed from every document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    digest of the kept words joined by one space.
    """
    return remove_repeated_passages(tables.read(spark, path, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
