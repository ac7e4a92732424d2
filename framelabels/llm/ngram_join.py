"""Near copies: documents whose sets of word n-grams overlap strongly.

MinHash signatures form a forest: every tree orders documents by a sequence of
minima, so documents under one prefix are candidates.  Prefixes start at full
depth and are shortened until a pair at the wanted similarity meets in some
tree with the target probability.  Candidates are then compared exactly.

Documents with equal sets form one class and are compared once.  Prefix groups
are compared in blocks, one pair of blocks per task, and only counts and a
spanning set of links leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import fingerprints as fp
from framelabels.llm import tables

#: Words of an n-gram, and the Jaccard similarity from which documents are linked.
WORDS, SIMILARITY = 5, 0.8

#: Trees of the forest, their full depth, and the share of linked pairs to find.
TREES, DEPTH, RECALL = 16, 8, 0.998

#: Documents of a block; a task compares two blocks.
BLOCK = 1024

_FACTORS = np.random.default_rng(9).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix under which a pair still meets in some tree with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def ngram_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram fingerprints of each text, ascending, and how many each has.

    A text of fewer words than an n-gram has one, of all its words.
    """
    sets, sizes = [np.zeros(0, np.uint64)], []
    for a, b in fp.groups(texts):
        words, counts = fp.word_hashes(texts[a:b])
        for end, count in zip(np.cumsum(counts), counts, strict=True):
            own = np.unique(fp.window_hashes(words[end - count : end], min(WORDS, count))) if count else words[:0]
            sets.append(own)
            sizes.append(len(own))
    return np.concatenate(sets), np.array(sizes, np.int64)


def _signatures(depth: int):
    def sign(batches):
        for batch in batches:
            grams, sizes = ngram_sets(fp.as_bytes(batch.text))
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            prefixes, digest = np.zeros((len(full), TREES), np.uint64), np.zeros((2, len(batch)), np.int64)
            digest[1] = batch.id  # a text without words is a class of its own
            if len(full):
                for tree in range(TREES):
                    for level in range(depth):
                        least = np.minimum.reduceat(fp.mix(grams * _FACTORS[tree * DEPTH + level]), starts)
                        prefixes[:, tree] = fp.mix(prefixes[:, tree] * np.uint64(31) + least)
                digest[0, full] = np.add.reduceat(fp.mix(grams), starts).view(np.int64)
                digest[1, full] = np.add.reduceat(fp.mix(grams ^ _FACTORS[0]), starts).view(np.int64)
            rows = np.empty(len(batch), object)
            rows[:] = [[]] * len(batch)
            for at, row in zip(full, prefixes.view(np.int64), strict=True):
                rows[at] = row
            yield pd.DataFrame({"id": batch.id, "d1": digest[0], "d2": digest[1], "prefixes": rows})

    return sign


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every set of ``left`` with every one of ``right``."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    grams, number = np.unique(np.concatenate(left + right), return_inverse=True)
    owners = [np.repeat(np.arange(len(s)), s) for s in sizes]
    numbers = number[: sizes[0].sum()], number[sizes[0].sum() :]
    both = (np.bincount(numbers[0], minlength=len(grams)) > 0) & (np.bincount(numbers[1], minlength=len(grams)) > 0)
    place, common = np.cumsum(both) - 1, np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(both.sum()), 2048):
        parts = []
        for owner, own, side in zip(owners, numbers, (left, right), strict=True):
            use = both[own] & (place[own] >= first) & (place[own] < first + 2048)
            table = np.zeros((len(side), 2048), np.float32)
            table[owner[use], place[own[use]] - first] = 1
            parts.append(table)
        common += parts[0] @ parts[1].T
    return common / (sizes[0][:, None] + sizes[1][None, :] - common)


def _compare(similarity: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Per document its number of links found here first, and the smallest id it is connected to here."""
        group = group.sort_values("id").reset_index(drop=True)
        tree, same = group.tree.iloc[0], group.one.iloc[0] == group.other.iloc[0]
        left = group if same else group[group.block == group.one]
        right = group if same else group[group.block == group.other]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        sets = [[np.frombuffer(x, np.uint64) for x in side.grams] for side in (left, right)]
        linked = _overlaps(*sets) >= similarity - 1e-6
        ids = left.id.to_numpy(), right.id.to_numpy()
        linked &= ids[0][:, None] != ids[1][None, :]
        # A pair that an earlier tree brings together is counted there.
        signs = [np.stack([np.asarray(x) for x in side.prefixes]) for side in (left, right)]
        new = linked.copy()
        for earlier in range(tree):
            new &= signs[0][:, earlier][:, None] != signs[1][:, earlier][None, :]
        # Smallest ids spread along links until each document knows that of its component.
        roots, last = [ids[0], ids[1]], None
        while last is None or any((r != o).any() for r, o in zip(roots, last, strict=True)):
            last = list(roots)
            for side, table in enumerate((linked, linked.T)):
                roots[side] = np.minimum(roots[side], np.where(table, roots[1 - side], np.iinfo(np.int64).max).min(1))
        out = [pd.DataFrame({"id": ids[0], "links": new.sum(1), "root": roots[0]})]
        if not same:
            out.append(pd.DataFrame({"id": ids[1], "links": new.sum(0), "root": roots[1]}))
        return pd.concat(out)

    return links


def _components(links: DataFrame) -> DataFrame:
    """The smallest id that each id is connected to, from links (``id``, ``root``)."""
    edges = session.materialize(links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct(), "links")
    while True:
        # Each id hands its smallest neighbour to all others, so paths halve in every round.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = edges.join(least, "a").select("a", "b", "low")
        other = least.select(F.col("a").alias("b"), F.col("low").alias("low_b"))
        hung = hung.join(other, "b").select("a", "b", "low", "low_b")
        pairs = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (("a", "low"), ("b", "low"), ("a", "low_b"), ("b", "low_b"))])
        moved = hung.select(F.explode(pairs).alias("e")).select("e.*").where("a != b")
        moved = moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        moved = session.materialize(moved, "links")
        # Done when every id hangs directly on one that hangs on nothing.
        several = moved.groupBy("a").count().where("count > 1").limit(1).count()
        deep = moved.join(moved.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if not several and not deep:
            return moved.select(F.col("a").alias("class"), F.col("b").alias("group_id"))
        edges = moved


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``similarity`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; rows without an id are left
    out.  Returns per document ``doc_id``, ``class_id`` (smallest id with the
    same n-grams), ``n_links`` (other classes it is linked with) and
    ``group_id`` (smallest id it is connected to through links).  Null and
    empty texts are linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")).where("id is not null")
    signed = docs.mapInPandas(_signatures(prefix_depth(similarity)), "id long, d1 long, d2 long, prefixes array<long>")
    signed = session.materialize(signed, "signatures")
    classes = signed.groupBy("d1", "d2").agg(F.min("id").alias("class"), F.first("prefixes").alias("prefixes"))
    classes = session.materialize(classes, "classes")

    places = classes.select(F.col("class").alias("id"), F.posexplode("prefixes").alias("tree", "prefix"))
    # Two sums of whole hashes tell groups of different members apart; halves of a hash can't overflow a sum.
    hashes = F.xxhash64("id"), F.xxhash64(F.lit(1), "id")
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    members = F.struct(*[F.sum(half).alias(f"sum{i}") for i, half in enumerate(halves)])
    groups = places.groupBy("tree", "prefix").agg(F.count("*").alias("n"), members.alias("members"))
    # Trees that bring the same documents together need one comparison, in the first of them.
    groups = groups.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("tree", "prefix")).alias("g")).select("n", "g.*")
    places = places.join(groups, ["tree", "prefix"]).groupBy("id").agg(F.collect_list(F.struct("tree", "prefix", "n")).alias("groups"))
    chosen = places.join(classes.select(F.col("class").alias("id"), "prefixes"), "id")

    def grams(batches):
        for batch in batches:
            values, sizes = ngram_sets(fp.as_bytes(batch.text))
            ends = np.cumsum(sizes)
            yield pd.DataFrame(
                {"id": batch.id, "grams": [values[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], "groups": batch.groups, "prefixes": batch.prefixes}
            )

    kind = "id long, grams binary, groups array<struct<tree:int,prefix:long,n:long>>, prefixes array<long>"
    sets = docs.join(chosen, "id").mapInPandas(grams, kind)
    sets = sets.select("id", "grams", "prefixes", F.explode("groups").alias("g")).select("id", "grams", "prefixes", "g.*")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sets = sets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id", "tree"), F.col("blocks")).cast("int"))
    sets = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = sets.withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
    found = sets.groupBy("tree", "prefix", "one", "other").applyInPandas(_compare(similarity), "id long, links long, root long")
    found = session.materialize(found, "comparisons")

    counts = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("n_links"))
    classes = classes.drop("prefixes").join(counts, "class", "left").join(_components(found), "class", "left")
    return signed.join(classes, ["d1", "d2"]).select(
        F.col("id").alias("doc_id"),
        F.col("class").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "class").alias("group_id"),
    )


def linked_documents(spark: SparkSession, path: str) -> DataFrame:
    """Near copies among all documents: ``doc_id``, ``class_id``, ``n_links``, ``group_id``."""
    return near_copies(tables.read(spark, path, "documents"))
