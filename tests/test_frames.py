"""Deleted-frame parsing, ranges and the skew-safe neighbour helpers."""

import random

import pytest

from framelabels.operators.frames import deleted_frames, expand_range
from framelabels.operators.neighbors import with_neighbor, with_position
from tests.builders import make_tables

DATA = [
    (1, 10, "local", "1, 2,07,{3,4},9,9,12"),
    (2, 5, "local", ""),
    (3, 5, "local", None),
    (4, 100, "local", "0"),
    (5, 100, "local", "5,,x5, 6 ,00"),
    (6, 3, "local", "1,2"),
]


def test_deleted_frames_corrected(spark):
    t = make_tables(spark, data=DATA)
    got = {tuple(r) for r in deleted_frames(t.data).collect()}
    assert got == {
        (1, 1), (1, 2), (1, 7), (1, 9), (1, 12), (4, 0), (5, 5), (5, 6), (5, 0), (6, 1), (6, 2),
    }


def test_deleted_frames_reference(spark):
    t = make_tables(spark, data=DATA)
    got = {tuple(r) for r in deleted_frames(t.data, "reference").collect()}
    assert got == {(1, 1), (1, 9), (1, 12), (4, 0), (5, 5), (6, 1), (6, 2)}


def test_expand_range_guards_and_blocks(spark):
    df = spark.createDataFrame([(1, 3, 9), (2, 5, 4), (3, 0, 0), (4, 6, 30)], "k int, lo int, hi int")
    got = sorted(tuple(r) for r in expand_range(df, "lo", "hi", "f", block=4).select("k", "f").collect())
    want = sorted([(1, f) for f in range(3, 10)] + [(3, 0)] + [(4, f) for f in range(6, 31)])
    assert got == want


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_with_neighbor_matches_brute_force(spark, block):
    rng = random.Random(7)
    rows = []
    for key in range(4):
        frames = sorted(rng.sample(range(60), 15 if key else 1))
        rows += [(key, f, f"v{key}-{f}") for f in frames]
    df = spark.createDataFrame(rows, "k int, f int, v string")
    nxt = with_neighbor(df, ["k"], "f", {"nf": "f", "nv": "v"}, "next", block)
    prv = with_neighbor(df, ["k"], "f", "pf", "previous", block)
    by_key = {}
    for k, f, v in rows:
        by_key.setdefault(k, []).append((f, v))
    want_next, want_prev = {}, {}
    for k, items in by_key.items():
        for i, (f, v) in enumerate(items):
            want_next[(k, f)] = items[i + 1] if i + 1 < len(items) else (None, None)
            want_prev[(k, f)] = items[i - 1][0] if i else None
    assert {(r.k, r.f): (r.nf, r.nv) for r in nxt.collect()} == want_next
    assert {(r.k, r.f): r.pf for r in prv.collect()} == want_prev


@pytest.mark.parametrize("block", [1, 5, 4096])
def test_with_position_matches_brute_force(spark, block):
    rng = random.Random(3)
    rows = [(k, f) for k in range(3) for f in sorted(rng.sample(range(100), 20))]
    got = {(r.k, r.f): r.p for r in with_position(spark.createDataFrame(rows, "k int, f int"), ["k"], "f", "p", block).collect()}
    want = {}
    for k in range(3):
        for i, f in enumerate(sorted(f for kk, f in rows if kk == k)):
            want[(k, f)] = i
    assert got == want


def test_previous_live_frame_bridges_deleted_runs(spark):
    from framelabels.operators.frames import job_live_frames, previous_live_frame
    from tests.builders import TS

    t = make_tables(
        spark,
        project=[(32, "p", TS)],
        task=[(1, 32, 1, "t", "annotation", TS)],
        data=[(1, 10, "local", "2,3,6")],
        segment=[(1, 1, 1, 7)],
        job=[(1, 1, "acceptance", "completed", TS)],
    )
    got = sorted(tuple(r) for r in previous_live_frame(job_live_frames(t)).select(
        "job_id", "frame", "previous_frame").collect())
    assert got == [(1, 1, None), (1, 4, 1), (1, 5, 4), (1, 7, 5)]


@pytest.mark.parametrize("block", [1, 4, 4096])
def test_frames_in_ranges_matches_brute_force(spark, block):
    from framelabels.operators.frames import frames_in_ranges

    rng = random.Random(block)
    ranges = [(j, rng.randint(0, 3), rng.randint(0, 40), rng.randint(-2, 45)) for j in range(25)]
    points = [(k, f) for k in range(4) for f in rng.sample(range(-3, 50), 20)]
    r = spark.createDataFrame(ranges, "job int, key int, lo int, hi int")
    p = spark.createDataFrame(points, "key int, frame int")
    got = sorted(tuple(x) for x in frames_in_ranges(r, p, "key", "lo", "hi", block=block).select("job", "frame").collect())
    want = sorted((j, f) for j, k, lo, hi in ranges for kk, f in points if kk == k and lo <= f <= hi)
    assert got == want
