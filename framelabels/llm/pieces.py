"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reads a text once; at every
position it follows its output links to all pieces that end there, and a
Viterbi search keeps the best-scored segmentation so far.  Characters that no
piece covers become their UTF-8 bytes, so decoding returns the exact text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelabels.llm import tables

#: Stands for a space within pieces.
SPACE = "▁"

#: Model file within the folder that TOKENIZER_DIR names.
MODEL = "piece_bpe_32k.model"

#: Bytes that a task's remembered words may take, about, and what each takes besides its letters and ids.
REMEMBERED, OVERHEAD = 1 << 24, 200

#: Texts that are encoded or decoded at a time.
TEXTS = 256


@dataclass
class Vocabulary:
    """Pieces with their scores and ids, and the ids of single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    _automaton: object = field(default=None, repr=False)
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)
    _used: int = field(default=0, repr=False)
    _lengths: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model that has byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        left_out = {*byte_ids, *(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in ids if i not in left_out}, byte_ids)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _prepare(self) -> None:
        automaton = ahocorasick.Automaton()
        for piece, (number, score) in self.pieces.items():
            automaton.add_word(piece, (len(piece), score, number))
        automaton.make_automaton()
        self._automaton = automaton
        self._single = {p for p in self.pieces if len(p) == 1}
        self._unknown = min((s for _, s in self.pieces.values()), default=0.0) - 10
        # Where no piece spans the start of a word or a line feed, the best
        # segmentation of a text is that of its words, one after another.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S) for p in self.pieces)
        self._words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else "(?s).+")

    def _spell(self) -> None:
        spelled = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self._letters = np.frombuffer(b"".join(parts), np.uint8)
        self._lengths = np.array([len(p) for p in parts])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def segment(self, word: str) -> list[int]:
        """Ids of the best-scored segmentation of ``word``, spaces already replaced."""
        if self._automaton is None:
            self._prepare()
        # A character that is a piece never needs its bytes, which score less.
        spelled = not self._single.issuperset(word)
        best, step, reached = [-math.inf] * (len(word) + 1), [(1, 0.0, -1)] * (len(word) + 1), 1
        best[0] = 0.0
        for end, piece in self._automaton.iter(word):
            end += 1
            while spelled and reached <= end:
                best[reached] = best[reached - 1] + self._unknown
                reached += 1
            total = best[end - piece[0]] + piece[1]
            if total > best[end]:
                best[end], step[end] = total, piece
        ids, at = [], len(word)
        while at:
            length, _, number = step[at]
            if number < 0:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            else:
                ids.append(number)
            at -= length
        ids.reverse()
        return ids

    def _encode_word(self, word: str) -> bytes:
        found = self._known.get(word)
        if found is None:
            found = array("i", self.segment(word)).tobytes()
            if len(word) < 64:
                if self._used > REMEMBERED:
                    self._known.clear()
                    self._used = 0
                self._known[word] = found
                self._used += len(word) + len(found) + OVERHEAD
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if self._automaton is None:
            self._prepare()
        if not text:
            return np.zeros(0, np.int32)
        # The sign for a space, met in a text, is spelled in bytes to stay itself.
        sign = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        parts = (" " + text).split(SPACE)
        coded = (b"".join(map(self._encode_word, self._words.findall(p.replace(" ", SPACE)))) for p in parts)
        return np.frombuffer(sign.join(coded), np.int32)

    def decode(self, ids) -> str:
        """The text that :meth:`encode` turned into ``ids``."""
        if self._lengths is None:
            self._spell()
        ids = np.asarray(ids, np.int64)
        lengths = self._lengths[ids]
        skipped = self._starts[ids] - (np.cumsum(lengths) - lengths)
        letters = self._letters[np.repeat(skipped, lengths) + np.arange(lengths.sum())]
        return letters.tobytes().decode("utf-8", "replace")[1:]


def _with_column(docs: DataFrame, source: str, name: str, kind: T.DataType, convert) -> DataFrame:
    """``docs`` with ``name`` made from ``source`` by ``convert``, a few texts at a time, so that no batch piles up."""
    others = [f for f in docs.schema.fields if f.name != name]

    def converted(batches):
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                part = batch.slice(first, TEXTS)
                columns = [part.column(f.name) for f in others]
                yield pa.RecordBatch.from_arrays([*columns, convert(part.column(source))], [*(f.name for f in others), name])

    return docs.mapInArrow(converted, T.StructType([*others, T.StructField(name, kind)]))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text as last column; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def coded(texts: pa.Array) -> pa.Array:
        found = [shared.value.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return _with_column(docs, text, ids, T.ArrayType(T.IntegerType()), coded)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of ids spells as last column; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def spelled(column: pa.Array) -> pa.Array:
        return pa.array([None if x.values is None else shared.value.decode(x.values.to_numpy()) for x in column], pa.string())

    return _with_column(docs, ids, text, T.StringType(), spelled)


def encoded_documents(spark: SparkSession, path: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids, decoded again to prove that nothing was lost.

    ``model`` defaults to :data:`MODEL` in the folder TOKENIZER_DIR.  Returns
    ``doc_id``, ``piece_ids``, ``n_pieces`` and ``exact``: whether decoding
    gives the text back (null counts as empty).
    """
    vocabulary = Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = tables.read(spark, path, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = decode(encode(docs, vocabulary), vocabulary)
    return coded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("exact")
    )
