"""Alignment of two tokenizers over the same texts.

Both token rows of a text are merged by their byte ends.  Texts of a batch are
merged in lockstep: one NumPy state vector holds every text's position in
tokenizer A's and tokenizer B's tokens, each step links the two current tokens
and moves on whichever ends first (both, where they end together: a cut), and
finished texts leave the vector.  Long texts take several places in it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelabels import session
from framelabels.llm import tables
from framelabels.llm.byte_tokens import ByteTokenizer

#: Tokenizer files within the folder that TOKENIZER_DIR names.
TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Tokens of A that one place of the state vector handles.
LANE = 256

#: Characters that are merged at a time, and that share one list of token pairs.
STEP_CHARS, BLOCK_CHARS = 1 << 19, 1 << 23


@dataclass
class PieceTokenizer:
    """A SentencePiece model by the content of its file."""

    content: bytes
    _model: object = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> PieceTokenizer:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _prepare(self) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._spelled = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._model = model

    @property
    def spelled(self) -> list[bytes]:
        """The bytes of each piece, by id."""
        if self._model is None:
            self._prepare()
        return self._spelled

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; the model puts a space before it."""
        if self._model is None:
            self._prepare()
        return self._model.encode(texts, num_threads=1)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray):
    """Link the tokens of many texts, laid end to end, that share bytes.

    ``ends_a`` and ``ends_b`` are the byte ends of all tokens, ``bounds_a`` the
    first token of A of each text and the number of all.  Returns the linked
    tokens of A and of B, in no order, and for each row of tokens which ones
    end where the other row has an end.
    """
    lanes = [np.arange(x, y, LANE) for x, y in zip(bounds_a[:-1], bounds_a[1:], strict=True)]
    a = np.concatenate([np.zeros(0, np.int64), *lanes])
    stop = np.append(a[1:], len(ends_a))[: len(a)]
    begins = np.where(a > 0, ends_a[np.maximum(a, 1) - 1], 0)[: len(a)] if len(a) else a
    b = np.searchsorted(ends_b, begins, side="right")
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    links_a, links_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cut_a[a[together]] = True
        cut_b[b[together]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


class Aligner:
    """Two tokenizers and the written form of their token numbers."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer) -> None:
        self.first, self.second = first, second
        self.sizes = [np.array([len(t) for t in k.spelled]) for k in (first, second)]
        # Each number followed by a comma, or by what follows the last of its group.
        self.names = [
            np.array([[f"{i}," for i in range(len(k.spelled))], [f"{i}{mark}" for i in range(len(k.spelled))]], object)
            for k, mark in ((first, "|"), (second, ";"))
        ]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a space and each text, in both tokenizers; none where their bytes differ from it."""
        rows_a, rows_b = [self.first.encode(" " + t) if t else [] for t in texts], self.second.encode(texts)
        bytes_a, bytes_b = self.first.spelled, self.second.spelled
        for k, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or b"".join([bytes_a[i] for i in rows_a[k]]) != whole or b"".join([bytes_b[i] for i in rows_b[k]]) != whole:
                rows_a[k] = rows_b[k] = []
        return rows_a, rows_b

    def align(self, texts: list[str]):
        """Per text its counts of tokens, groups and links and its written groups; and its linked id pairs.

        The pairs are (text, pair, number) rows, sorted; a pair is A's id times
        the size of B's vocabulary plus B's id.
        """
        rows_a, rows_b = self.tokens(texts)
        n_a, n_b = (np.fromiter(map(len, rows), np.int64, len(texts)) for rows in (rows_a, rows_b))
        ids_a, ids_b = (np.fromiter((i for row in rows for i in row), np.int64) for rows in (rows_a, rows_b))
        bounds_a, bounds_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        links_a, links_b, cut_a, cut_b = merge(np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b]), bounds_a)

        # Groups are written one after another, each with its tokens of A before those of B.
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        groups = int(cut_a.sum())
        until_a, until_b = np.cumsum(np.bincount(group_a, minlength=groups)), np.cumsum(np.bincount(group_b, minlength=groups))
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[np.arange(len(ids_a)) + np.append(0, until_b)[group_a]] = self.names[0][cut_a.view(np.int8), ids_a]
        written[np.arange(len(ids_b)) + until_a[group_b]] = self.names[1][cut_b.view(np.int8), ids_b]
        edges = (bounds_a + bounds_b).tolist()
        spelled = ["".join(written[x:y].tolist())[:-1] for x, y in zip(edges[:-1], edges[1:], strict=True)]

        owner = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(owner, cut_a, len(texts)).astype(np.int64)
        n_links = np.bincount(owner[links_a], minlength=len(texts))
        wide = len(self.names[1][0])
        span = len(self.names[0][0]) * wide
        found, number = np.unique(owner[links_a] * span + ids_a[links_a] * wide + ids_b[links_b], return_counts=True)
        return (n_a, n_b, n_groups, n_links, spelled), (found // span, found % span, number)


def align(docs: DataFrame, first: ByteTokenizer, second: PieceTokenizer) -> DataFrame:
    """Align the tokens of both tokenizers over a space and each whole text.

    ``docs`` needs ``doc_id`` and ``text``; each row counts, also with a missing
    or repeated id.  Texts that are null or empty, or that a tokenizer doesn't
    spell back exactly, have no tokens.  Returns ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups`` (runs of bytes between places where both have an end),
    ``n_links`` (tokens of A and B sharing a byte), ``groups`` (token ids as
    ``a1,a2|b1;a3|b2,b3``) and, for :func:`with_link_counts`, the linked pairs:
    texts of one ``block`` number their ``links`` in one list of ``pairs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def blocks(texts: list[str], chars: int):
        start = size = 0
        for k, text in enumerate(texts):
            size += len(text)
            if size >= chars or k == len(texts) - 1:
                yield start, k + 1
                start, size = k + 1, 0

    def merged(batches):
        aligner, block = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            aligner = aligner or Aligner(*shared.value)
            ids, texts = batch.column("doc_id"), [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in blocks(texts, BLOCK_CHARS):
                counts, owners, pairs, numbers = [], [], [], []
                for x, y in blocks(texts[begin:end], STEP_CHARS):
                    values, (owner, pair, number) = aligner.align(texts[begin + x : begin + y])
                    counts.append(values)
                    owners.append(owner + x)
                    pairs.append(pair)
                    numbers.append(number)
                known, place = np.unique(np.concatenate(pairs), return_inverse=True)
                owner, number = np.concatenate(owners), np.concatenate(numbers)
                # A link's place in the block's list and how often the text has it.
                links = np.stack([place, number], 1).astype("<i4")
                cuts = np.searchsorted(owner, np.arange(end - begin + 1)).tolist()
                totals = np.bincount(place, number, len(known)).astype("<i8")
                lists = pa.array([np.stack([known, totals], 1).tobytes(), *[None] * (end - begin - 1)], pa.binary())
                columns = [pa.array(np.concatenate([c[k] for c in counts])) for k in range(4)]
                groups = pa.array([g for c in counts for g in c[4]], pa.string())
                packed = pa.array([links[p:q].tobytes() for p, q in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                number = pa.array(np.full(end - begin, block))
                yield pa.RecordBatch.from_arrays([ids.slice(begin, end - begin), *columns, groups, number, packed, lists], names)
                block += 1

    kind = T.StructType([docs.schema["doc_id"]])
    for name, data_type in zip(["n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "pairs"], ["long"] * 4 + ["string", "long", "binary", "binary"], strict=True):
        kind = kind.add(name, data_type)
    names = kind.names
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(merged, kind)


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add how usual the links of each text are in the whole corpus.

    A pair's count is how many links hold it, in all texts.  ``n_best`` counts
    a text's links whose pair no other token of A beats for that token of B,
    ``count_sum`` adds up the counts of its links.  ``aligned`` comes from
    :func:`align`, with ``size_b`` the size of B's vocabulary; columns that
    aren't needed should be dropped before, as it is written once.  Texts meet
    their counts in blocks, so a pair that every text has travels once a block.
    """
    aligned = session.materialize(aligned, "aligned-tokens")

    def listed(batches):
        for batch in batches:
            for block, pairs in zip(batch.column("block").to_pylist(), batch.column("pairs").to_pylist(), strict=True):
                rows = np.frombuffer(pairs, "<i8").reshape(-1, 2)
                columns = [np.full(len(rows), block), np.arange(len(rows)), rows[:, 0].copy(), rows[:, 1].copy()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "pair", "n"])

    asked = aligned.where("pairs is not null").select("block", "pairs").mapInArrow(listed, "block long, place long, pair long, n long")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % size_b))
    told = asked.join(counts.withColumn("best", F.col("count") == highest), "pair").select("block", "place", "count", "best")

    kept = [f for f in aligned.schema.fields if f.name not in ("block", "links", "pairs")]
    names = [*(f.name for f in kept), "n_best", "count_sum"]
    kind = T.StructType([*kept]).add("n_best", "long").add("count_sum", "long")

    def summed(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("place").to_numpy())
        count = answers.column("count").to_numpy()[order]
        best = answers.column("best").to_numpy()[order]
        links = [np.frombuffer(x, "<i4").reshape(-1, 2) for x in texts.column("links").to_pylist()]
        n_best = pa.array([int(x[best[x[:, 0]], 1].sum()) for x in links], pa.int64())
        count_sum = pa.array([int(count[x[:, 0]] @ x[:, 1].astype(np.int64)) for x in links], pa.int64())
        return pa.Table.from_arrays([*(texts.column(f.name) for f in kept), n_best, count_sum], names)

    return aligned.drop("pairs").groupBy("block").cogroup(told.groupBy("block")).applyInArrow(summed, kind)


def aligned_documents(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """How two public tokenizers cut every document.

    ``folder`` holds :data:`TOKENIZER_A` and :data:`TOKENIZER_B`; it defaults
    to TOKENIZER_DIR.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` (see :func:`align` and
    :func:`with_link_counts`) and ``groups_sha256``, the digest of the groups,
    empty for documents without tokens.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    first = ByteTokenizer.load(os.path.join(folder, TOKENIZER_A))
    second = PieceTokenizer.load(os.path.join(folder, TOKENIZER_B))
    aligned = align(tables.read(spark, path, "documents"), first, second)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    short = aligned.withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(short, len(second.spelled)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
