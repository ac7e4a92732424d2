import random
from collections import Counter

import numpy as np

from framelabels.llm import suffix_dedup
from framelabels.llm.suffix_dedup import remove_repeated_strings, repeated_starts
from tests.llm.texts import prose


def by_hand(rows, length):
    """Every string of every text counted."""
    texts = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    found = {}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = True
        spans = sum(bool(g) and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found[i] = (len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone]))
    return found


def test_levels_find_what_counting_finds(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH_SUFFIXES", 40)
    source = random.Random(1)
    texts = [bytes(source.choices(b"ab\0", k=source.randrange(30))) for _ in range(200)]
    counts = Counter(t[k : k + 8] for t in texts for k in range(len(t) - 7))
    for text, flags in zip(texts, repeated_starts(texts, 8), strict=True):
        assert flags.tolist() == [counts[text[k : k + 8]] > 1 for k in range(len(text) - 7)]


def test_removes_exactly_the_repeated_strings(spark):
    source = random.Random(2)
    passages = [prose(k, 60).replace("w1", "é") for k in range(8)]
    rows = []
    for i in range(160):
        text = prose(500 + i, source.randrange(60))
        for _ in range(source.randrange(3)):
            passage = source.choice(passages)
            text += passage[source.randrange(60) : len(passage) - source.randrange(60)] + prose(source.randrange(10**6), 5)
        rows.append((i, text))
    rows += [(900, None), (901, ""), (902, "x" * 199), (903, "y" * 230), (904, "z" * 200), (905, "z" * 200), (906, prose(3, 9000))]
    docs = spark.createDataFrame([(i, t, b"") for i, t in rows], "doc_id long, text string, data binary").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert found == by_hand(rows, 200)
    assert remove_repeated_strings(docs.limit(0)).collect() == []


def test_rows_without_an_id_or_with_the_same_one_count_each(spark):
    text, other = "a" + prose(1, 90), prose(2, 90)
    rows = [(None, text), (None, other), (7, text), (7, "b" + other), (7, "short")]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found)
    assert got == sorted([(0, len(text), len(text), b""), (0, len(other), len(other), b""), (7, len(text), len(text), b""), (7, len(other) + 1, len(other), b"b"), (7, 5, 0, b"short")])
