import random
import re

from framelabels.llm.decontamination import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, size=10):
    """Every window compared at every position of every document."""
    found = {}
    for i, text in docs:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            for a in range(max(1, len(item) - size + 1)) if item else ():
                window = item[a : a + size]
                for b in range(len(words) - len(window) + 1):
                    if words[b : b + len(window)] == window:
                        hit.update(range(b, b + len(window)))
                        names.add(str(name))
        found[i] = (len(words), sorted(hit), sorted(names))
    return found


def test_same_as_comparing_everything(spark):
    source = random.Random(3)

    def made_up(n):
        return [source.choice(["the", "of", "é", "Ärger", "x1", f"w{source.randrange(60)}"]) for _ in range(n)]

    items = [(i, " ".join(made_up(source.randrange(9, 25)))) for i in range(25)]
    items += [(100, "only Three words"), (101, None), (102, " .,"), (103, "the"), (9, "the of " * 8)]
    docs = []
    for i in range(150):
        parts = made_up(source.randrange(30))
        if i % 3:
            item = source.choice(items)[1] or ""
            parts += item.upper().split()[source.randrange(3) :] + made_up(5) + item.split()[:12]
        docs.append((i, source.choice([" ", ", ", "\n"]).join(parts)))
    docs += [(900, None), (901, ""), (902, "the of " * 5000), (903, "ÄRGER"), (904, "only, three - WORDS!")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, word int")
    leaks = find_leaks(frame, spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, count int"))
    found = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in leaks.collect()}
    assert found == by_hand(docs, items)
    assert sum(bool(hit) for _, hit, _ in found.values()) > 50


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert find_leaks(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.hit) for r in find_leaks(docs, items.limit(0)).collect()] == [(2, [])]


def test_changed_passages_are_near_matches(spark):
    item = [f"w{i}" for i in range(40)]
    changed = [f"other{i}" if i % 10 == 4 else word for i, word in enumerate(item)]
    longer = [part for i, word in enumerate(item) for part in ([word, "new"] if i % 8 == 7 else [word])]
    mixed = [word for pair in zip(item, ["x"] * 40, ["y"] * 40, strict=True) for word in pair]
    texts = {1: changed, 2: longer, 3: item, 4: mixed, 5: item[:6], 6: item[::-1]}
    docs = spark.createDataFrame([(i, "start here " + " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    # Without the item itself among the documents, the changed words are used nowhere.
    for kept in (docs, docs.where("doc_id != 3")):
        found = {r.doc_id: (r["items"], r.near_items) for r in find_leaks(kept, spark.createDataFrame([("q", " ".join(item))], "item_id string, text string")).collect()}
        assert found.pop(3, (["q"], [])) == (["q"], [])
        assert found == {1: ([], ["q"]), 2: ([], ["q"]), 4: ([], []), 5: ([], []), 6: ([], [])}


def test_repeated_and_missing_ids(spark):
    leak = "one two three four"
    docs = spark.createDataFrame([(1, leak), (1, leak), (1, "clean"), (None, f"a {leak}"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", leak), ("q", leak), (None, "two three")], "item_id string, text string")
    found = sorted((r.doc_id or 0, r.n_words, len(r.hit), r["items"]) for r in find_leaks(docs, items).collect())
    assert found == [(0, 0, 0, []), (0, 5, 4, ["q"]), (1, 1, 0, []), (1, 4, 4, ["q"]), (1, 4, 4, ["q"])]
