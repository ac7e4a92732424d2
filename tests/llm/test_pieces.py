import os
import random

import pytest
import sentencepiece

from framelabels.llm.pieces import MODEL, SPACE, Vocabulary, decode, encode


def best_by_trying(vocabulary, word):
    """The highest total score over every way to cut ``word`` into pieces or single characters."""
    unknown = min(s for _, s in vocabulary.pieces.values()) - 10
    best = [0.0]
    for end in range(1, len(word) + 1):
        ways = [best[end - 1] + unknown]
        ways += [best[a] + vocabulary.pieces[word[a:end]][1] for a in range(end) if word[a:end] in vocabulary.pieces]
        best.append(max(ways))
    return best[-1]


@pytest.fixture(scope="module")
def small():
    source = random.Random(2)
    pieces = {SPACE + "a", SPACE, SPACE * 2, "a", "b", "ab", "aba", "bab", "abab", "é", "éa"}
    return Vocabulary({p: (300 + i, -source.random() * 9) for i, p in enumerate(sorted(pieces))}, list(range(256)))


def test_segmentation_is_the_best_scored(small):
    source, scores = random.Random(1), {i: s for i, s in small.pieces.values()}
    unknown = min(scores.values()) - 10
    for _ in range(500):
        text = "".join(source.choices("aab bé  \nc", k=source.randrange(1, 14)))
        total = sum(scores.get(i, unknown) for i in small.encode(text).tolist())
        assert abs(total - best_by_trying(small, (" " + text).replace(" ", SPACE))) < 1e-9
        assert small.decode(small.encode(text).tolist()) == text


def test_published_model(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    vocabulary, library = Vocabulary.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["Hello world", "  two  spaces ", "línea\n\n\tß 漢字 🙂", f"a {SPACE}{SPACE} b", "x" * 70, "the " * 20_000, " ", "\0"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(98, None, "x"), (99, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = {r.doc_id: r for r in decode(encode(docs, vocabulary), vocabulary).collect()}
    assert [found[i].decoded for i in range(len(texts))] == texts
    assert found[98].piece_ids == found[99].piece_ids == [] and found[98].decoded == ""
    for i in (0, 1, 2):
        assert library.decode(found[i].piece_ids).strip() == texts[i].strip()
