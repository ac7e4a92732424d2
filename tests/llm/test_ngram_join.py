import random

from framelabels.llm import ngram_join
from framelabels.llm.ngram_join import near_copies
from tests.llm.texts import prose


def by_hand(rows):
    """Every pair of distinct n-gram sets compared."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().split()
        n = min(5, len(words))
        sets[i] = frozenset(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else frozenset([i])
    classes = {}
    for i in sorted(sets):
        classes.setdefault(sets[i], i)
    links = {i: {j for s, j in classes.items() if i != j and len(s & own) / len(s | own) >= 0.8} for own, i in classes.items()}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (classes[s], len(links[classes[s]]), group[classes[s]]) for i, s in sets.items()}


def made_up_rows():
    """Chains of edited copies, exact copies, short and odd texts."""
    source, rows = random.Random(4), []
    for family in range(40):
        words = prose(family, source.randrange(20, 300)).split()
        for _ in range(source.randrange(1, 14)):
            rows.append(" ".join(words))
            if source.random() < 0.8:
                words[source.randrange(len(words))] = f"new{source.randrange(999)}"
    rows += [None, None, "", "one two", "one  two", "one two three", "same " * 9, "same " * 30, prose(1, 40_000)]
    source.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


def test_finds_all_links(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(5)
    expected = by_hand(rows)
    for block in (ngram_join.BLOCK, 4):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        found = {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in near_copies(docs).collect()}
        assert found == expected
    assert near_copies(docs.limit(0)).collect() == []


def test_groups_of_other_documents_are_all_compared(spark):
    # The 41-bit hashes of these two pairs of ids have the same sum.
    texts = [prose(k, 300) for k in (1, 2)]
    rows = [(2003, texts[0]), (4374, texts[0] + " more"), (1716, texts[1]), (2592, texts[1] + " more")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_links, r.group_id) for r in found} == {2003: (1, 2003), 4374: (1, 2003), 1716: (1, 1716), 2592: (1, 1716)}
