import hashlib
import math

import numpy as np

from framelabels.llm.vector_codes import Codebooks, coded_embeddings, encode, nearest, reassign


def by_hand(rows):
    """Every part compared with every entry in every round; rows as (id, vector)."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // 4
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(4)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def assign():
        return {
            i: [min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p])) for p, part in enumerate(ps)]
            for i, ps in parts.items()
        }

    for _ in range(4):
        found = assign()
        for p in range(4):
            for k in range(len(books[p])):
                members = [parts[i][p] for i in parts if found[i][p][1] == k]
                if members:
                    books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in assign().items()}, digest


def test_codes_equal_full_rescans(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.02, (700, 8)).astype(np.float32))]
    rows[3], rows[9], rows[11] = (3, None), (9, [None] + [0.1] * 7), (11, [math.nan] * 8)
    rows[20], rows[30] = (20, [math.inf] * 8), (30, rows[31][1])
    labels = {i: None if i % 3 == 0 else i % 4 for i, _ in rows}
    frame = spark.createDataFrame([(i, v, labels[i]) for i, v in rows], "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, digest = by_hand(rows)
    got = coded_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {digest}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_keeping_unmoved_entries_changes_nothing():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-3, 4, (5000, 2)), rng.integers(-3, 4, (40, 2))
    codes, errors = nearest(parts, entries, np.arange(40))
    for _ in range(20):
        new = entries.copy()
        new[rng.integers(0, 40, 5)] = rng.integers(-3, 4, (5, 2))
        moved = Codebooks(entries[None], None).replaced(new[None]).moved[0]
        entries = new
        codes, errors = reassign(parts, codes, errors, entries, moved)
        every = ((parts[:, None] - entries[None]) ** 2).sum(2)
        assert (codes == every.argmin(1)).all() and (errors == every.min(1)).all()


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<double>, code string, error string, note string"
    assert encode(spark.createDataFrame([], kind))[0].collect() == []
    rows = [(5, [0.5] * 4, "x", "y", "a"), (5, [0.5] * 4, "x", "y", "b"), (7, [0.1] * 3, "x", "y", "c"), (9, [], "x", "y", "d"), (None, [0.5] * 4, "x", "y", "e")]
    coded, books = encode(spark.createDataFrame(rows, kind))
    assert books.entries.shape == (4, 2, 1)
    assert sorted(map(tuple, coded.collect())) == [(5, "a", "00000000", 0), (5, "b", "00000000", 0)]
