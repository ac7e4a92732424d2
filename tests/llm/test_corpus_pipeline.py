"""Each stage on small made-up documents, with missing texts and ids, repeated rows and no rows at all."""

import pytest

import corpus_pipeline
from tests.llm.test_toxicity import made_up
from tests.llm.texts import prose

KIND = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents with insults made up for the test, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, made_up(i, i % 4 == 0), "en", "web", 1) for i in range(1200)]
    spark.createDataFrame(texts, KIND).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(1200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", prose(77, 40))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def left(spark, folder, stage, texts):
    docs = spark.createDataFrame([(i, t, "en", "web", None) for i, t in texts], KIND)
    found = STAGES[stage](spark, docs, folder)
    if stage != "piece encoding":
        assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


ODD = [(None, None), (None, "no id"), (5, None), (6, ""), (7, "a\n b"), (7, "a\n b")]


@pytest.mark.parametrize("stage", STAGES)
def test_odd_and_no_rows(spark, folder, stage):
    assert left(spark, folder, stage, ODD) == sorted(ODD, key=str)
    assert left(spark, folder, stage, []) == []


def test_what_stages_remove(spark, folder):
    toxic, clean = (9001, made_up(9000, True)), (9002, made_up(9002, False))
    assert left(spark, folder, "toxicity", [toxic, clean]) == [clean]
    text = prose(3, 200)
    assert left(spark, folder, "near copies", [(3, text), (2, text + " more"), clean]) == [(2, text + " more"), clean]
    cut = left(spark, folder, "repeated passages", [(1, text), (2, f"one\ntwo\n{text}\n\nthree\n"), (3, text)])
    assert cut == [(1, text), (2, "one\ntwo\nthree\n")]
    assert left(spark, folder, "benchmark decontamination", [(1, "x " + prose(77, 40)), clean]) == [clean]
