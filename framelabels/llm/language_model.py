"""Log probabilities of texts under a log-bilinear language model.

Every word seen often enough has vectors of its own, so the vocabulary grows
with the corpus; only rarer words share vectors, by their last letters, and
follow their counts among those that share them.  The two words before a token
predict it in two steps, each normalised: its class, then the word within the
class.  The network is trained by noise-contrastive estimation on the whole
corpus: a first part sets the directions of the vectors, then tasks go on from
there, each on its own texts, and what they learnt is averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import fingerprints as fp
from framelabels.llm import tables

#: Groups of rare words by their last letters.
GROUPS = 23

#: Words seen less often than this, or than :data:`LEAST_SHARE` times the root of the corpus' length, are rare.
LEAST_COUNT, LEAST_SHARE = 50, 0.01

#: Frequent words whose counts every task gets; the counts of all others are looked up where they are kept.
FREQUENT = 20_000

#: Width of the vectors, noise draws of a step, tokens of a step and the rate of learning.
WIDTH, NOISE, EXAMPLES, RATE = 24, 64, 1024, 0.1

#: Tokens that the first part holds, and that a task learns from afterwards, about.
FIRST, SHARE = 2_000_000, 6_000_000

#: Vectors that are averaged together.
BLOCK = 2048

#: Documents of one fold in :data:`FOLDS` are held out.
FOLDS, HELD_OUT = 7, 2

END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the tokens of lower-cased texts, each text closed by an end; their letter groups; tokens per text."""
    buffer, starts, stops, counts = fp.word_spans([t.lower() for t in texts])
    last = stops - 1
    last = np.where((buffer[last] < 48) & (last > starts), last - 1, last)
    group = (buffer[last].astype(np.int64) * 31 + buffer[np.maximum(last - 1, starts)]) % GROUPS
    ends = np.cumsum(counts + 1) - 1
    hashes, groups = np.full(len(starts) + len(texts), END), np.full(len(starts) + len(texts), -1)
    word = np.ones(len(hashes), bool)
    word[ends] = False
    hashes[word], groups[word] = fp.span_hashes(fp.byte_values(buffer), starts, stops), group
    return hashes, groups, counts + 1


@dataclass
class Network:
    """Vectors of items: the end of a text, the groups of rare words, then the frequent words by class.

    ``vectors`` holds each item's as the word before last, as the last word and
    as the next word, then those of the classes.  The last column is the bias.
    """

    counts: np.ndarray  # of the items
    first: np.ndarray  # each class's first item, and the number of items
    vectors: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int = 6) -> Network:
        """Predicts by counts alone.  Words, most frequent first, are cut into classes of equal sums of roots."""
        words = np.cumsum(np.sqrt(counts[1 + GROUPS :]))
        cuts = np.linspace(0, words[-1], int(np.sqrt(len(words))) + 1)[:-1] if len(words) else []
        first = np.concatenate([np.arange(1 + GROUPS), 1 + GROUPS + np.unique(np.searchsorted(words, cuts)), [len(counts)]]).astype(np.int64)
        first = np.unique(first)
        size = len(counts)
        vectors = np.random.default_rng(seed).normal(0, 0.1, (3 * size + len(first) - 1, WIDTH + 1)).astype(np.float32)
        vectors[:size, -1], vectors[size : 2 * size, -1] = 0, 1
        shares = np.concatenate([counts, np.add.reduceat(counts, first[:-1])]) + 1.0
        vectors[2 * size :, -1] = np.log(shares / (counts.sum() + 1))
        return cls(counts, first, vectors)

    def classes(self, items: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[items]

    def logs(self, earlier: np.ndarray, before: np.ndarray, items: np.ndarray) -> np.ndarray:
        """log10 probability of each item after the two before it."""
        size, classes = len(self.counts), self.classes(items)
        context = self.vectors.take(earlier, 0) + self.vectors.take(size + before, 0)

        def normalised(context, outs, chosen):
            logits = context @ outs.T
            picked = logits[np.arange(len(chosen)), chosen]
            top = logits.max(1)
            logits -= top[:, None]
            return picked - top - np.log(np.exp(logits, out=logits).sum(1))

        # Tokens after the same two words share the sum over all classes.
        _, first, same = np.unique(earlier * size + before, return_index=True, return_inverse=True)
        outs, sums = self.vectors[3 * size :], np.empty(len(first), np.float32)
        for a in range(0, len(first), EXAMPLES):
            logits = context.take(first[a : a + EXAMPLES], 0) @ outs.T
            top = logits.max(1)
            logits -= top[:, None]
            sums[a : a + EXAMPLES] = top + np.log(np.exp(logits, out=logits).sum(1))
        logs = np.einsum("ew,ew->e", context, outs.take(classes, 0)) - sums[same].astype(np.float64)
        order = np.argsort(classes.astype(np.int16 if len(self.first) < 1 << 15 else np.int64), kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(len(self.first)))
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)):
            outs = self.vectors[2 * size + self.first[k] : 2 * size + self.first[k + 1]]
            for a in range(cuts[k], cuts[k + 1], EXAMPLES):
                part = order[a : min(a + EXAMPLES, cuts[k + 1])]
                logs[part] += normalised(context.take(part, 0), outs, items[part] - self.first[k])
        return logs / np.log(10)

    def learn(self, parts, seed: int = 7) -> np.ndarray:
        """Train on all of ``parts``, arrays (word before last, last word, next word); returns each vector's summed squared slopes."""
        source, size, vectors = np.random.default_rng(seed), len(self.counts), self.vectors
        squares = np.full(len(vectors), 1e-6, np.float32)
        # Noise follows the roots of the counts, so that rarer words are drawn often enough.
        levels = []
        for start, counts in ((2 * size, self.counts), (3 * size, np.add.reduceat(self.counts, self.first[:-1]))):
            noise = np.sqrt(counts + 1.0)
            noise /= noise.sum()
            levels.append((start, np.cumsum(noise), np.log(NOISE * noise).astype(np.float32)))

        def move(rows, slopes):
            order = np.argsort(rows)
            rows = rows[order]
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            # Sums of each row's slopes, as differences of running sums.
            running = np.cumsum(slopes.take(order, 0), 0, dtype=np.float64)
            running = running.take(np.append(starts[1:], len(rows)) - 1, 0)
            running[1:] -= running[:-1].copy()
            rows, slopes = rows[starts], running.astype(np.float32)
            told = squares[rows] + np.einsum("rw,rw->r", slopes, slopes) / slopes.shape[1]
            squares[rows] = told
            slopes *= (RATE / np.sqrt(told + 1))[:, None]
            vectors[rows] = vectors.take(rows, 0) - slopes

        for earlier, before, items in parts:
            mixed = source.permutation(len(items))
            classes = self.classes(items)
            for a in range(0, len(items), EXAMPLES):
                pick = mixed[a : a + EXAMPLES]
                one, two = earlier[pick], size + before[pick]
                context, into, rows, slopes = vectors.take(one, 0) + vectors.take(two, 0), 0, [], []
                for (start, draw, chance), right in zip(levels, (items[pick], classes[pick]), strict=True):
                    wrong = np.minimum(np.searchsorted(draw, source.random(NOISE)), len(draw) - 1)
                    outs, others = vectors.take(start + right, 0), vectors.take(start + wrong, 0)
                    hit = np.einsum("ew,ew->e", context, outs) - chance[right]
                    miss = context @ others.T
                    miss -= chance[wrong]
                    hit = -1 / (1 + np.exp(np.minimum(hit, 50)))
                    np.exp(np.minimum(np.negative(miss, out=miss), 50, out=miss), out=miss)
                    np.reciprocal(np.add(miss, 1, out=miss), out=miss)
                    into = into + hit[:, None] * outs + miss @ others
                    rows += [start + right, start + wrong]
                    slopes += [hit[:, None] * context, miss.T @ context]
                into[:, -1] = 0
                move(np.concatenate([one, two, *rows]), np.concatenate([into, into, *slopes]))
        return squares


@dataclass
class Model:
    """Corpus counts and the network."""

    total: int
    distinct: int
    frequent: np.ndarray  # fingerprints, ascending
    counts: np.ndarray
    own_item: np.ndarray  # of the frequent words; 0 if they have no vectors of their own
    group_logs: np.ndarray  # log10 of the mass within each group of rare words, by item
    ends: int  # texts counted
    network: Network

    def items(self, hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's item, and its place among the frequent words or -1."""
        place = np.full(len(hashes), -1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            place = np.where(self.frequent[at] == hashes, at, -1)
        own = np.where(place >= 0, self.own_item[place] if len(self.frequent) else 0, 0)
        return np.where(hashes == END, 0, np.where(own > 0, own, 1 + groups)), place


def contexts(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items two places and one place before each token; before a text stand ends."""
    before = np.concatenate([[0], items[:-1]])
    earlier = np.concatenate([[0], before[:-1]])
    earlier[np.cumsum(counts) - counts] = 0
    return earlier, before


def train(texts: DataFrame, model: Model) -> None:
    """Train the model's network on all ``texts``."""
    network, context = model.network, texts.sparkSession.sparkContext

    def learn_from(texts: DataFrame) -> None:
        shared = context.broadcast(model)

        def learn(batches):
            model = shared.value
            start = model.network
            own = Network(start.counts, start.first, start.vectors.copy())

            def parts():
                for batch in batches:
                    texts = fp.as_bytes(batch.text)
                    for a, b in fp.groups(texts):
                        hashes, groups, counts = tokens(texts[a:b])
                        items, _ = model.items(hashes, groups)
                        yield *contexts(items, counts), items

            squares = own.learn(parts())
            for a in range(0, len(squares), BLOCK):
                part = slice(a, a + BLOCK)
                yield pd.DataFrame({"block": [a // BLOCK], "weights": [squares[part].tobytes()], "vectors": [own.vectors[part].tobytes()]})

        def average(group: pd.DataFrame) -> pd.DataFrame:
            # A task counts for a vector by how much its texts told about it.
            total = weight = 0
            for w, v in zip(group.weights, group.vectors, strict=True):
                w = np.frombuffer(w, np.float32).astype(np.float64)[:, None]
                total, weight = total + w * np.frombuffer(v, np.float32).reshape(len(w), -1), weight + w
            return pd.DataFrame({"block": group.block[:1], "vectors": [(total / weight).astype(np.float32).tobytes()]})

        learnt = texts.mapInPandas(learn, "block int, weights binary, vectors binary")
        for row in learnt.groupBy("block").applyInPandas(average, "block int, vectors binary").collect():
            values = np.frombuffer(row.vectors, np.float32).reshape(-1, WIDTH + 1)
            network.vectors[row.block * BLOCK : row.block * BLOCK + len(values)] = values
        shared.unpersist()

    if model.total > SHARE:
        sampled = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * FIRST / model.total)
        learn_from(texts.where(sampled).repartition(1))
    learn_from(texts.coalesce(max(1, round(model.total / SHARE))))


def fit(docs: DataFrame) -> Model:
    """Count the words of all ``docs`` (``text``; null is empty) and train the network on all of them."""

    def count(batches):
        for batch in batches:
            texts = fp.as_bytes(batch.text)
            parts = [tokens(texts[a:b])[:2] for a, b in fp.groups(texts)]
            if not parts:
                continue
            hashes, groups = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "letters": groups[first], "n": times})

    texts = docs.select("text")
    words = texts.mapInPandas(count, "word long, letters int, n long").groupBy("word", "letters").agg(F.sum("n").alias("n"))
    words = session.materialize(words, "word-counts")
    sums = {r.letters: r for r in words.groupBy("letters").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total = int(sum(r.n for r in sums.values()))
    known = words.where("letters >= 0")
    size = known.where(F.col("n") >= max(LEAST_COUNT, LEAST_SHARE * total**0.5)).count()
    top = known.orderBy(F.desc("n"), "word").limit(max(FREQUENT, size)).toPandas()
    mass = np.zeros(1 + GROUPS)
    for letters, r in sums.items():
        if letters >= 0:
            mass[1 + letters] = r.n + r.v
    own = top.head(size)
    np.subtract.at(mass, 1 + own.letters.to_numpy(np.int64), own.n.to_numpy(np.int64) + 1)
    mass[1:] += 1  # one share for words never seen
    ends = sums[-1].n if -1 in sums else 0
    counts = np.concatenate([[ends], mass[1:], own.n.to_numpy(np.float64)])
    top["own"] = np.where(np.arange(len(top)) < size, np.arange(len(top)) + 1 + GROUPS, 0)
    top["print"] = top.word.to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("print")
    model = Model(
        total,
        int(sum(r.v for r in sums.values())),
        top.print.to_numpy(np.uint64),
        top.n.to_numpy(np.int64),
        top.own.to_numpy(np.int64),
        np.log10(np.maximum(mass, 1)),
        ends,
        Network.untrained(counts),
    )
    if total:
        train(texts, model)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score each whole text of ``docs`` (``doc_id``, ``text``, ``held_out``; null is not held out).

    ``model`` must come from the rows that are not held out.  Returns for every
    row, also if its ``doc_id`` is null or repeated,
    ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (by the model).  A null or empty
    text is just its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches):
        model = shared.value
        spread = np.log10(model.total + model.distinct + 1)
        for batch in batches:
            texts = fp.as_bytes(batch.text)
            for a, b in fp.groups(texts):
                hashes, groups, counts = tokens(texts[a:b])
                items, place = model.items(hashes, groups)
                owner = np.repeat(np.arange(b - a), counts)
                settled = place >= 0
                times = np.where(settled, model.counts[place] if len(model.counts) else 0, 0)
                times = np.where(hashes == END, model.ends, times)
                within = np.log10(times + 1.0)
                rare = (items > 0) & (items <= GROUPS)
                logs = model.network.logs(*contexts(items, counts), items)
                logs[rare] += within[rare] - model.group_logs[items[rare]]
                sums = [np.bincount(owner, x, b - a) for x in (times > 0, within - spread, logs)]
                local = pd.DataFrame({"id": batch.id.to_numpy()[a:b], "n": counts, "known": sums[0], "base": sums[1], "score": sums[2]})
                ask = ~settled & (hashes != END)
                ids, kept = batch.id.to_numpy(np.int64)[a:b][owner[ask]], ~batch.held_out.to_numpy(bool)[a:b][owner[ask]]
                hashes = hashes[ask]
                bucket = (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(int(local.id.iloc[0] % buckets), local.to_numpy(np.float64)[:, 1:].tobytes(), local.id.to_numpy(np.int64).tobytes(), b"", b"")]
                for k in np.flatnonzero(np.diff(cuts)):
                    part = order[cuts[k] : cuts[k + 1]]
                    rows.append((int(k), b"", ids[part].tobytes(), hashes[part].tobytes(), kept[part].tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "settled", "ids", "words", "counted"])

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        settled = group.settled.str.len() > 0
        done, asked = group[settled], group[~settled]
        names = ["n_tokens", "n_known", "base_score", "score"]
        known = pd.DataFrame(np.frombuffer(b"".join(done.settled), np.float64).reshape(-1, 4), columns=names)
        known.insert(0, "id", np.frombuffer(b"".join(done.ids), np.int64))
        ids, words, counted = (np.frombuffer(b"".join(asked[c]), k) for c, k in (("ids", np.int64), ("words", np.uint64), ("counted", bool)))
        found, number = np.unique(words, return_inverse=True)
        times = np.bincount(number, counted, len(found))[number]
        docs, owner = np.unique(ids, return_inverse=True)
        logs = np.bincount(owner, np.log10(times + 1), len(docs))
        rare = pd.DataFrame({"id": docs, "n_tokens": 0.0, "n_known": np.bincount(owner, times > 0, len(docs)), "base_score": logs, "score": logs})
        return pd.concat([known, rare])

    kind = "bucket int, settled binary, ids binary, words binary, counted binary"
    # Written, so that a row keeps its number when a task runs again.
    held_out = F.coalesce("held_out", F.lit(False)).alias("held_out")
    rows = session.materialize(docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text", held_out), "texts")
    parts = rows.select("id", "text", "held_out").mapInPandas(deal, kind)
    sums = parts.groupBy("bucket").applyInPandas(look_up, "id long, n_tokens double, n_known double, base_score double, score double")
    sums = sums.groupBy("id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_tokens", "n_known")], *[F.sum(c).alias(c) for c in ("base_score", "score")]
    )
    return rows.select("id", "doc_id").join(sums, "id").drop("id")


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.
    """
    docs = tables.read(spark, path, "documents").select("doc_id", "text")
    held_out = F.coalesce(tables.fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = fit(docs.where(~F.col("held_out")))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
