import random
import tracemalloc

import numpy as np

from framelabels.llm.toxicity import _fit_regression, fit, score
from tests.llm.texts import prose

#: Mild insults, made up as the mark of a toxic text.
INSULTS = ("nitwit", "blockhead", "scoundrel")


def made_up(i, toxic, n=80):
    words = prose(i, n).split()
    if toxic:
        words[random.Random(i).randrange(n)] = INSULTS[i % 3]
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, made_up(i, i % 4 == 0)) for i in range(1200)] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(1200)] + [(5000, 0), (5001, 1), (7, 0), (9, None)], "doc_id long, toxic int"
    )
    classifier = fit(docs, labels)
    asked = [(i, made_up(i, i % 2 == 0), "x") for i in range(3000, 3100)]
    odd = [(1, None, "x"), (2, "", "x"), (3, made_up(1, False, 30_000), "x"), (4, "NITWIT!", "x")]
    found = {r.doc_id: r.score for r in score(spark.createDataFrame(asked + odd, "doc_id long, text string, toxic string"), classifier).collect()}
    assert all((found[i] >= 0.5) == (i % 2 == 0) for i in range(3000, 3100))
    assert max(found[1], found[2], found[3]) < 0.5 <= found[4]


def test_without_examples_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    for rows, expected in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert round(score(docs, fit(docs, labels)).first().score) == expected


def test_regression_needs_little_memory_besides_its_features():
    texts, each = 3000, 1000
    features = np.random.default_rng(1).integers(0, 5000, texts * each).astype(np.int32)
    features[::each] = np.arange(texts) % 2
    ratios = np.full(5000, 0.01)
    ratios[:2] = -1, 1
    tracemalloc.start()
    found = _fit_regression(ratios, features, np.full(texts, each), np.arange(texts) % 2.0, steps=40, size=1 << 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.weights[1] > 0 > found.weights[0]
    assert peak < 3 * features.nbytes
