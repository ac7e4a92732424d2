"""Language of whole texts from a bidirectional recurrent network over bytes.

A text is cut into chunks that run through two gated recurrent layers side by
side, one in each direction.  Every byte position gets language probabilities;
a document's are their mean.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.llm import tables

#: Bytes of a chunk, units of each direction.
CHUNK, UNITS = 96, 6

#: Labelled documents that the network is trained on, at most, and chunks taken of each.
MAX_SAMPLE, CHUNKS_EACH = 6_000, 4

#: Documents of every :data:`FOLDS`-th fold are held out from training.
FOLDS = 5

#: Chunks that run through the network side by side.
SIDE_BY_SIDE = 2048

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, from -1 to 1; several times faster here than the hyperbolic tangent."""
    scale = np.abs(x)
    scale += 1
    return np.divide(x, scale, out=scale)


def _gate(x: np.ndarray) -> np.ndarray:
    """Softsign moved to 0 to 1."""
    out = _squash(x)
    out += 1
    out *= 0.5
    return out


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of :data:`CHUNK`, padded with -1, and each row's text."""
    counts = np.array([-(-len(t) // CHUNK) for t in texts], np.int64)
    rows = np.full((counts.sum(), CHUNK), -1, np.int16)
    flat, at = rows.reshape(-1), 0
    for text, count in zip(texts, counts, strict=True):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
        at += count * CHUNK
    return rows, np.repeat(np.arange(len(texts)), counts)


@dataclass
class Network:
    """Weights of both directions: a table of inputs by byte, recurrent weights, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 3) -> Network:
        source = np.random.default_rng(seed)

        def draw(*shape):
            return source.normal(0, 0.3, shape).astype(np.float32)

        weights = {"out": draw(2 * UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            # Row 256 is the input of padding.
            weights |= {f"in_{way}": draw(257, 3 * UNITS), f"gates_{way}": draw(UNITS, 2 * UNITS), f"new_{way}": draw(UNITS, UNITS)}
        return cls(languages, weights)

    def run(self, rows: np.ndarray, way: str, keep: bool = False):
        """Hidden states after every byte, time first; with ``keep`` also what backpropagation needs."""
        inputs = [np.ascontiguousarray(x) for x in np.split(self.weights[f"in_{way}"], 3, 1)]
        onto_update, onto_reset = (np.ascontiguousarray(x) for x in np.split(self.weights[f"gates_{way}"], 2, 1))
        new, kind = self.weights[f"new_{way}"], self.weights["out"].dtype
        steps = range(CHUNK) if way == "f" else range(CHUNK - 1, -1, -1)
        states = np.zeros((CHUNK, len(rows), UNITS), kind)
        state, kept = np.zeros((len(rows), UNITS), kind), []
        index = np.ascontiguousarray(rows.T % 257, np.intp)
        for t in steps:
            # Clipping changes no index here; it spares numpy a slow check of each.
            of_update, of_reset, of_new = (np.take(x, index[t], 0, np.empty_like(state), "clip") for x in inputs)
            of_update += state @ onto_update
            of_reset += state @ onto_reset
            update, reset = _gate(of_update), _gate(of_reset)
            of_new += (reset * state) @ new
            fresh = _squash(of_new)
            if keep:
                kept.append((t, state, update, reset, fresh))
            state = np.add(state, update * (fresh - state), out=states[t])
        return (states, kept) if keep else states

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of every position, time first."""
        out = self.weights["out"]
        logits = self.run(rows, "f").reshape(-1, UNITS) @ out[:UNITS]
        logits += self.run(rows, "b").reshape(-1, UNITS) @ out[UNITS:]
        # Hidden states lie within -1 and 1, so this bounds every logit.
        logits += self.weights["bias"] - (np.abs(out).sum(0).max() + self.weights["bias"].max() - 60)
        np.exp(logits, out=logits)
        logits /= logits @ np.ones((len(self.languages), 1), logits.dtype)
        return logits.reshape(CHUNK, len(rows), -1)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text."""
        rows, owner = chunks(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(rows), SIDE_BY_SIDE):
            part = rows[a : a + SIDE_BY_SIDE]
            labelled = self.label(part)
            labelled *= (part.T >= 0)[:, :, None]
            pooled = labelled.sum(0)
            np.add.at(total, owner[a : a + SIDE_BY_SIDE], pooled)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross entropy over all positions, by backpropagation through time."""
        (ahead, kept_f), (back, kept_b) = self.run(rows, "f", True), self.run(rows, "b", True)
        out = self.weights["out"]
        states = np.concatenate([ahead, back], 2)
        logits = states @ out + self.weights["bias"]
        error = np.exp(logits - logits.max(2, keepdims=True))
        error /= error.sum(2, keepdims=True)
        error[:, np.arange(len(rows)), target] -= 1
        real = (rows.T >= 0).astype(np.float32)[:, :, None]
        error *= real / max(1.0, real.sum())
        slopes = {"out": np.einsum("tbh,tbl->hl", states, error), "bias": error.sum((0, 1))}
        into = error @ out.T
        for way, kept, slope in (("f", kept_f, into[:, :, :UNITS]), ("b", kept_b, into[:, :, UNITS:])):
            gates, new = self.weights[f"gates_{way}"], self.weights[f"new_{way}"]
            d_in, d_gates, d_new = (np.zeros_like(self.weights[f"{k}_{way}"]) for k in ("in", "gates", "new"))
            carry, bytes_in, slopes_in = np.zeros_like(slope[0]), [], []
            for t, state, update, reset, fresh in reversed(kept):
                carry = carry + slope[t]
                d_fresh = carry * update * (1 - np.abs(fresh)) ** 2
                d_kept = d_fresh @ new.T
                d_both = np.concatenate(
                    [carry * (fresh - state) * _gate_slope(update), d_kept * state * _gate_slope(reset)], 1
                )
                d_gates += state.T @ d_both
                d_new += (reset * state).T @ d_fresh
                bytes_in.append(rows[:, t] % 257)
                slopes_in.append(np.concatenate([d_both, d_fresh], 1))
                carry = carry * (1 - update) + d_both @ gates.T + d_kept * reset
            seen = np.concatenate(bytes_in)
            for unit, column in enumerate(np.concatenate(slopes_in).T):
                d_in[:, unit] = np.bincount(seen, column, 257)
            slopes |= {f"in_{way}": d_in, f"gates_{way}": d_gates, f"new_{way}": d_new}
        return slopes

    def train(self, rows: np.ndarray, target: np.ndarray, steps: int = 300, size: int = 192, rate: float = 0.02, seed: int = 4):
        """Adam over random batches of chunks."""
        source = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            pick = source.integers(0, len(rows), size)
            for k, slope in self.gradients(rows[pick], target[pick]).items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope**2 - second[k])
                scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return self


def fit(docs: DataFrame, max_sample: int = MAX_SAMPLE) -> Network:
    """Train on at most ``max_sample`` documents with a ``lang``, chosen by a hash of their id.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Up to :data:`CHUNKS_EACH`
    chunks spread over each text are used.  Without any example the network
    knows no language.
    """
    sample = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(F.xxhash64(F.col("doc_id")).alias("draw"), "doc_id", "lang")
        .orderBy("draw", "doc_id")
        .limit(max_sample)
    )

    def spread(batches):
        for batch in batches:
            rows = []
            for lang, text in zip(batch.lang, batch.text, strict=True):
                data = text.encode()
                starts = np.linspace(0, max(0, len(data) - CHUNK), CHUNKS_EACH if len(data) > CHUNK else 1).astype(int)
                rows += [(lang, data[s : s + CHUNK]) for s in starts]
            yield pd.DataFrame(rows, columns=["lang", "data"])

    # The sample has at most max_sample short rows, whatever the corpus holds.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample.select("doc_id", "lang")), "doc_id")
        .mapInPandas(spread, "lang string, data binary")
        .toPandas()
        .sort_values(["lang", "data"])
    )
    languages = sorted(set(found.lang))
    network = Network.fresh(languages)
    if len(languages) > 1:
        rows, owner = chunks([bytes(x) for x in found.data])
        network.train(rows, np.searchsorted(languages, found.lang)[owner])
    return network


def identify(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` added or replaced, from the whole text.

    Null texts, texts without a letter, and any text when the network knows no
    language are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        known = [isinstance(t, str) and bool(shared.value.languages) and bool(_LETTER.search(t)) for t in texts]
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        at = np.flatnonzero(known)
        if len(at):
            chances = shared.value.predict([texts.iloc[i].encode() for i in at])
            out.loc[at, "lang_pred"] = np.array(shared.value.languages, object)[chances.argmax(1)]
            out.loc[at, "score"] = chances.max(1)
        return out

    found = docs.withColumn("_found", language(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = tables.read(spark, path, "documents")
    held_out = F.coalesce(tables.fold(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    network = fit(docs.select("doc_id", "text", "lang").where(~held_out))
    found = identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
