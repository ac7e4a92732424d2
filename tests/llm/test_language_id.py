import random

import numpy as np

from framelabels.llm import language_id
from framelabels.llm.language_id import Network, chunks, fit, identify

WORDS = {
    "en": "the of and thing with that from this have been".split(),
    "de": "der die und nicht für über schön keit ung ßen".split(),
}


def made_up(lang, seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_gradients_match_finite_differences():
    source = np.random.default_rng(0)
    network = Network.fresh(["a", "b"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rows = source.integers(97, 105, (3, language_id.CHUNK)).astype(np.int16)
    rows[1, 50:] = -1
    target, real = np.array([0, 1, 1]), rows.T >= 0

    def loss():
        return -(np.log(network.label(rows)[:, np.arange(3), target]) * real).sum() / real.sum()

    for name, slope in network.gradients(rows, target).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight, step = network.weights[name][at], 1e-3
        sides = []
        for moved in (weight + step, weight - step):
            network.weights[name][at] = moved
            sides.append(loss())
        network.weights[name][at] = weight
        assert abs((sides[0] - sides[1]) / (2 * step) - slope[at]) < 1e-4, name


def test_chunks_hold_every_byte():
    texts = [b"", b"ab", bytes(range(256)) * 3]
    rows, owner = chunks(texts)
    assert [bytes(rows[owner == i][rows[owner == i] >= 0].astype(np.uint8)) for i in range(3)] == texts


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, made_up(lang, i), lang) for i in range(400) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "no label", None)], "doc_id long, text string, lang string")
    network = fit(docs)
    assert network.languages == ["de", "en"]
    held_out = [(1000 + i, made_up(lang, 1000 + i, 1 + i * 3), 0.5) for i in range(40) for lang in [("en", "de")[i % 2]]]
    odd = [(1, None, 0.5), (2, "", 0.5), (3, " 12 _!?", 0.5), (4, made_up("de", 1, 30_000), 0.5)]
    asked = spark.createDataFrame(held_out + odd, "doc_id long, text string, score double")
    found = {r.doc_id: r for r in identify(asked, network).collect()}
    right = [found[i].lang_pred == ("en", "de")[i % 2] for i in range(1000, 1040)]
    assert sum(right) >= 38
    assert [(found[i].lang_pred, found[i].score) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4].lang_pred == "de" and 0.9 < found[4].score <= 1
    nothing = fit(docs.limit(0))
    assert {r.lang_pred for r in identify(asked, nothing).collect()} == {"und"}
