"""Packing of tokenised documents into sequences of one length.

Sum-of-squares packing: pieces come longest first, and each goes into the open
sequence after which the squared numbers of open sequences per remaining gap
add up to the least.  That keeps gaps of all sizes at hand, so that later pieces
fill sequences exactly.  A new sequence is opened only if a piece fits nowhere.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelabels import session
from framelabels.llm import tables
from framelabels.llm.byte_tokens import ByteTokenizer

#: Tokens of a sequence, and the id that ends a document.
LENGTH, END = 2048, 0

#: Tokenizer file within the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"

#: Pieces that one task packs, about; each task leaves a few sequences with room.
TASK_PIECES = 30_000


def cut_starts(n_tokens: int, length: int) -> list[int]:
    """Where the pieces of a document start: full pieces at its end, the rest before them."""
    return [0, *range(n_tokens % length or length, n_tokens, length)]


def token_pieces(docs: DataFrame, tokenizer: ByteTokenizer, length: int = LENGTH, end: int = END) -> DataFrame:
    """Every document as pieces of at most ``length`` tokens, the last token being ``end``.

    ``docs`` needs ``doc_id`` and ``text`` (null is empty); each of its rows
    counts, also with a missing or repeated id.  Only longer documents are cut.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        for batch in batches:
            # A few documents at a time, so that the ids of a batch never lie in memory together.
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.array([*shared.value.encode(text or ""), end], "<u4")
                    edges = cut_starts(len(tokens), length)
                    for piece, (a, b) in enumerate(zip(edges, [*edges[1:], len(tokens)], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    kind = T.StructType([docs.schema["doc_id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, kind)


class OpenSequences:
    """Sequences with room left, by how much; the newest of equal ones is filled first."""

    def __init__(self, length: int, first: int = 0) -> None:
        self.length, self.next = length, first
        self.counts = np.zeros(length + 1)
        self.waiting: list[list[int]] = [[] for _ in range(length + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``size`` tokens, and the piece's offset there."""
        # Halved change of the sum of squares: one gap less of the old size, one more of the new.
        change = np.where(self.counts[size:] > 0, self.counts[: self.length + 1 - size] - self.counts[size:] + 1, np.inf)
        change[0] -= 0.5  # a full sequence leaves no gap
        rest = int(change.argmin())
        if change[rest] == np.inf:
            sequence, gap, self.next = self.next, self.length, self.next + 1
        else:
            gap = size + rest
            sequence = self.waiting[gap].pop()
            self.counts[gap] -= 1
        if gap > size:
            self.waiting[gap - size].append(sequence)
            self.counts[gap - size] += 1
        return sequence, self.length - gap


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Place every piece in a sequence of at most ``length`` tokens, using as few sequences as it can.

    ``pieces`` needs ``length`` (1 to ``length``) and keeps its other columns;
    ``sequence_id`` and ``offset`` are added, or replaced if they are there.
    Pieces of a sequence follow each other without gaps from offset 0.
    """
    pieces = session.materialize(pieces.drop("sequence_id", "offset"), "pieces-to-pack")
    tasks = pieces.count() // TASK_PIECES + 1

    def place(batches):
        sequences = OpenSequences(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [sequences.place(size) for size in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed, strict=True) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    kind = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length")).mapInArrow(place, kind)


def packed_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of 2,048.

    ``tokenizer`` defaults to :data:`TOKENIZER` in the folder TOKENIZER_DIR.
    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (checksum of its ids), ``sequence_id`` and ``offset``.
    """
    model = ByteTokenizer.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), parse_special=True)
    pieces = token_pieces(tables.read(spark, path, "documents"), model)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
