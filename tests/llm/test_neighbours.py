import math

import numpy as np

from framelabels.llm.neighbours import search

KIND = "vec_id long, embedding array<double>, score double"


def exact(rows, queries, count=5):
    """Every query compared with every row."""
    ids, vectors = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for i, v in queries:
        scores = np.round(unit @ (v / np.linalg.norm(v)), 12)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:count]
        found[i] = [int(ids[k]) for k in order]
    return found


def test_recall_against_brute_force(spark):
    source = np.random.default_rng(1)
    centres = source.normal(size=(12, 24))
    rows = [(i, centres[i % 12] + source.normal(size=24)) for i in range(3000)]
    frame = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in rows], KIND)
    found = search(frame, frame.where("vec_id % 50 = 0")).collect()
    truth = exact(rows, rows[::50])
    assert len(found) == 5 * len(truth)
    assert {(r.query_id, r["rank"]) for r in found} == {(q, k) for q in truth for k in range(1, 6)}
    assert sum(r.vec_id in truth[r.query_id] for r in found) >= 0.9 * len(found)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(9)] + [(20, [0.0, 2.0]), (21, [3.0, 3.0])]
    odd = [(30, None), (31, [0.0, 0.0]), (32, [1.0, None]), (33, [math.nan, 1.0]), (34, [math.inf, 1.0]), (35, []), (36, [1.0])]
    frame = spark.createDataFrame([(i, v, 0.0) for i, v in rows + odd], KIND)
    found = search(frame, frame)
    by_query = {i: [r.vec_id for r in found.where(f"query_id = {i}").orderBy("rank").collect()] for i in (0, 8, 21, 30)}
    assert by_query == {0: [1, 2, 3, 4, 5], 8: [0, 1, 2, 3, 4], 21: [0, 1, 2, 3, 4], 30: []}
    few = search(frame.where("vec_id in (20, 21)"), frame.where("vec_id = 20")).collect()
    assert [(r.vec_id, round(r.score, 9)) for r in few] == [(21, round(math.sqrt(0.5), 9))]
    assert search(frame.limit(0), frame).collect() == []
