import random

from framelabels.llm import fingerprints
from framelabels.llm.substring_dedup import WINDOW, remove_repeated_passages
from tests.llm.texts import prose


def by_hand(rows):
    """Every window of every text compared with all others, word by word."""
    first = {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - WINDOW + 1):
            key = tuple(w[k : k + WINDOW])
            first[key] = min(i, first.get(key, i))
    found = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - WINDOW + 1):
            if first[tuple(w[k : k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        found[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return found


def made_up_rows():
    """Texts that share passages of 12 to 60 words at random places."""
    source = random.Random(5)
    passages = [prose(100 + k, source.randrange(12, 60)) for k in range(12)]
    rows = []
    for i in range(300):
        parts = [prose(1000 + i, source.randrange(0, 40))]
        for _ in range(source.randrange(0, 4)):
            parts += [source.choice(passages), prose(source.randrange(10**6), source.randrange(0, 9))]
        rows.append((source.randrange(10) * 1000 + i, source.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(90001, None), (90002, ""), (90003, "a b  c"), (90004, "same " * 40), (90005, "same " * 40)]
    return rows + [(90006, prose(7, 30000)), (90007, prose(7, 30000)[5:])]


def test_removes_exactly_the_repeated_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, prints int")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs.repartition(7)).collect()}
    assert found == by_hand(rows)


def test_no_rows_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).collect() == []
    text = prose(1, 20)
    docs = spark.createDataFrame([(None, text), (2**60 + 1, text), (2**60 + 3, text)], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert found == {None: 0, 2**60 + 1: 0, 2**60 + 3: 20}


def asking(slices):
    def ask(rows):
        return fingerprints.ask(slices, rows.column("group")[0].as_py(), fingerprints.word_hashes(rows.column("data").to_pylist())[0])

    return ask


def test_rows_exchanged_depend_on_the_texts_alone(spark, monkeypatch):
    """The same texts are dealt alike whatever the number of shuffle partitions."""
    monkeypatch.setattr(fingerprints, "GROUP_BYTES", 2000)
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 9000)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    setting, counts = "spark.sql.shuffle.partitions", set()
    before = spark.conf.get(setting)
    for partitions in (3, 29):
        spark.conf.set(setting, partitions)
        texts, slices = fingerprints.dealt(docs)
        asked = texts.groupBy("group").applyInArrow(asking(slices), fingerprints.ASKED)
        counts.add(fingerprints.repeated(asked).count())
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()} == by_hand(made_up_rows())
    spark.conf.set(setting, before)
    assert len(counts) == 1


def test_layout_is_kept(spark):
    passage = prose(1, 30)
    docs = spark.createDataFrame([(1, passage), (2, f" a\n\nb {passage}\n\tc \n"), (3, f"{passage}\n"), (4, "x\n y")], "doc_id long, text string")
    found = {r.doc_id: r.kept for r in remove_repeated_passages(docs, keep_layout=True).collect()}
    assert found == {1: passage, 2: " a\n\nb c \n", 3: "", 4: "x\n y"}
