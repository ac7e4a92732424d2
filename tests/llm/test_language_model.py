import math
import random
from collections import Counter

import numpy as np

from framelabels.llm import language_model
from framelabels.llm.language_model import GROUPS, fit, score
from tests.llm.texts import prose


def test_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 60)
    rows = [(i, ("The cat " * 3 if i % 2 else "der Hund É ") + prose(i, 30, 400), i % 5 == 0) for i in range(200)]
    rows += [(900, None, False), (901, "", True), (902, "Only here", False), (903, "NEVER\tseen é", True), (904, prose(5, 30_000), False)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, held_out boolean, score double").repartition(6)
    model = fit(docs.where("not held_out"))

    def split(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(w for _, text, held_out in rows if not held_out for w in split(text))
    assert (model.total, model.distinct) == (sum(counts.values()), len(counts))
    spread = math.log10(model.total + model.distinct + 1)
    found = {r.doc_id: r for r in score(docs, model).collect()}
    for i, text, _ in rows:
        words = split(text)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert abs(found[i].base_score - sum(math.log10(counts[w] + 1) - spread for w in words)) < 1e-6 * len(words)
    held_out = [found[i] for i in range(0, 200, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    # After any two items the probabilities of all next ones sum to one; so do a group's words and one unseen word.
    items = np.arange(len(model.network.counts))
    assert len(items) == 1 + GROUPS + sum(n >= language_model.LEAST_COUNT for w, n in counts.items() if w)
    for earlier, before in ((0, 0), (0, 3), (GROUPS + 1, GROUPS + 2), (items[-1], 5)):
        logs = model.network.logs(np.full(len(items), earlier), np.full(len(items), before), items)
        assert abs((10**logs).sum() - 1) < 1e-4


def test_words_follow_their_context_in_a_vocabulary_that_grows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FIRST", 20_000)
    monkeypatch.setattr(language_model, "SHARE", 30_000)
    # Made-up pairs: the second word always follows the first, and all have the same last letters.
    source = random.Random(4)
    rows = [(i, " ".join(f"a{k}xyz b{k}xyz" for k in source.choices(range(100), k=100)), False) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(6)
    model = fit(docs)
    assert len(model.network.counts) == 1 + GROUPS + 200
    asked = [(k * 2 + same, f"a{k}xyz b{k if same else (k + 37) % 100}xyz", True) for k in range(100) for same in (0, 1)]
    found = {r.doc_id: r.score for r in score(spark.createDataFrame(asked, docs.schema), model).collect()}
    assert sum(found[2 * k + 1] > found[2 * k] + 0.5 for k in range(100)) >= 95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    row = score(docs, fit(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0


def test_every_row_has_its_own_score(spark):
    rows = [(1, "a b c", False), (1, "a b", False), (1, "a b", False), (None, "a", None), (None, "c c c c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = score(docs, fit(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found) == [(0, 2, 2), (0, 5, 5), (1, 3, 3), (1, 3, 3), (1, 4, 4)]
