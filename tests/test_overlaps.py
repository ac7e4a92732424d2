"""Boxes, overlap joins and components against comparing everything by hand, on made-up boxes and links."""

import random

import pytest
from pyspark.sql import functions as F

from framelabels.operators.boxes import box, join_overlapping
from framelabels.operators.components import connected_components
from framelabels.operators.jobs import job_context
from framelabels.operators.overlaps import annotator_agreement, jobs_sharing_frames, stitch_video_tracks
from tests.builders import TS, make_tables, path


def overlap(a, b):
    width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    common = max(0, width) * max(0, height)
    return common / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - common)


def random_box(rng):
    size = 2 ** rng.uniform(-3, 9)
    x, y = rng.uniform(-50, 60), rng.uniform(-50, 60)
    if rng.random() < 0.4:  # sides that are powers of two, which lie on the grid's own borders
        size, x, y = 2 ** rng.randrange(0, 6), rng.randrange(-16, 16), rng.randrange(-16, 16)
    return [float(v) for v in (x, y, x + size * rng.choice([0, 0.5, 1, 1, 1]), y + size * rng.choice([0.5, 1, 1, 1]))]


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_overlapping_boxes_equal_comparing_all(spark, how):
    rng = random.Random(8)
    sides = []
    for n in range(2):
        rows = [(k, rng.randrange(2), random_box(rng)) for k in range(500)]
        if n:  # half of the second side lies close to boxes of the first
            rows[:250] = [(k, key, [v + rng.choice([0, size * rng.uniform(-0.3, 0.3)]) for v in b]) for k, key, b in sides[0][:250] for size in [b[2] - b[0]]]
            rows = [(k, key, b if b[0] <= b[2] and b[1] <= b[3] else None) for k, key, b in rows]
        sides.append(rows)
    frames = [
        spark.createDataFrame([(k, key, b and ",".join(map(repr, b))) for k, key, b in rows], "id long, key long, points string").select("id", "key", box(F.col("points")).alias("box"))
        for rows in sides
    ]
    found = join_overlapping(*frames, ["key"], how).collect()
    solid = [[(k, key, b) for k, key, b in rows if b and b[0] < b[2] and b[1] < b[3]] for rows in sides]
    want = [(i, j) for i, k, a in solid[0] for j, m, b in solid[1] if k == m and overlap(a, b) >= 0.5]
    assert len(want) > 100
    if how == "inner":
        assert sorted((r.id, r.other_id) for r in found) == sorted(want)
    else:
        assert sorted(r.id for r in found) == sorted({i for i, _ in want})


def test_unreadable_points_have_no_box(spark):
    points = [("5,1,2,8,3,3",), ("1,2",), ("1,2,3",), ("a,b",), ("",), (None,), ("1e1, 2 ,-3.5,4",)]
    got = [r.b and tuple(r.b) for r in spark.createDataFrame(points, "p string").select(box(F.col("p")).alias("b")).collect()]
    assert got == [(2, 1, 5, 8), (1, 2, 1, 2), None, None, None, None, (-3.5, 2, 10, 4)]


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    nodes = list(range(0, 4000, 2))
    rng.shuffle(nodes)
    chain, star, ring = nodes[:900], nodes[900:1200], nodes[1200:1300]
    links = [*zip(chain, chain[1:]), *((star[0], n) for n in star[1:]), *zip(ring, [*ring[1:], ring[0]]), (5, 5)]
    links += [(b, a) for a, b in links[::3]] + links[:50]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: min(part) for part in (chain, star, ring) for n in part if n != min(part)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def video(spark, shapes=(), tracks=()):
    """Jobs 1 to 4 cover frames 0-5, 4-9, 8-12 and 20-25 of one video, with frame 4 deleted and no image of frame 9.

    ``tracks`` holds ``(track, job, label, first frame, box, frame where it leaves)``.
    """
    keyframes = [(t, f, "rectangle", False, False, p) for t, _, _, f, p, _ in tracks]
    keyframes += [(t, f, "rectangle", False, True, p) for t, _, _, _, p, f in tracks if f is not None]
    return make_tables(
        spark, project=[(32, "p", TS)], label=[(7, "car", 32, "any"), (8, "van", 32, "any")],
        task=[(1, 32, 1, "t", "interpolation", TS), (2, 32, 1, "t2", "interpolation", TS)], data=[(1, 30, "local", "4")],
        image=[(1, f, path(f), 640, 480) for f in range(30) if f != 9],
        segment=[(1, 1, 0, 5), (2, 1, 4, 9), (3, 2, 8, 12), (4, 1, 20, 25)],
        job=[(j, j, "annotation", "new", TS) for j in (1, 2, 3, 4)],
        shape=[(j, label, f, "rectangle", False, 0, p, "manual") for j, label, f, p in shapes],
        track=[(t, j, label, f, "manual") for t, j, label, f, _, _ in tracks], keyframe=keyframes,
    )


def test_agreement_of_overlapping_jobs(spark):
    shapes = [
        (1, 7, 5, "0,0,10,10"), (1, 7, 5, "0,0,10,10"), (2, 7, 5, "0,0,10,20"),  # overlap of exactly a half, one repeated
        (1, 8, 5, "50,50,60,60"), (2, 7, 5, "50,50,60,60"),  # another class
        (1, 7, 4, "0,0,1,1"), (2, 7, 6, "0,0,10,10"),  # a deleted frame, a frame of one job
        (2, 7, 8, None), (3, 7, 8, "1,2,3"), (3, 7, 8, "5,5,5,9"),  # no box, no area
    ]
    t = video(spark, shapes)
    jobs = job_context(t)
    assert sorted((r.job_a, r.job_b, r.start_frame, r.stop_frame, r.frames) for r in jobs_sharing_frames(t, jobs, block=3).collect()) == [(1, 2, 4, 5, 1), (2, 3, 8, 9, 2)]
    got = sorted(tuple(r) for r in annotator_agreement(t, jobs).collect())
    assert got == [(1, 2, 1, 3, 2, 2, 1, 0.6), (2, 3, 2, 1, 2, 0, 0, 0.0)]
    empty = sorted(tuple(r) for r in annotator_agreement(video(spark), jobs).collect())
    assert empty == [(1, 2, 1, 0, 0, 0, 0, None), (2, 3, 2, 0, 0, 0, 0, None)]


def test_tracks_of_one_object_are_stitched(spark):
    tracks = [
        (11, 1, 7, 0, "0,0,10,10", None), (5, 2, 7, 4, "0,0,10,11", None), (9, 3, 7, 8, "0,0,10,12", 11),  # a chain over three jobs
        (12, 1, 8, 0, "0,0,10,10", None),  # another class
        (13, 1, 7, 0, "30,0,40,10", 5), (14, 2, 7, 4, "30,0,40,10", None),  # left on the only shared frame
        (15, 4, 7, 20, "0,0,10,10", None), (16, 1, 7, 5, "x", None), (17, 4, 7, 26, "0,0,1,1", None),
    ]
    t = video(spark, tracks=tracks)
    got = sorted(tuple(r) for r in stitch_video_tracks(t, job_context(t)).collect())
    assert got == [
        (5, 2, 5, 3, 0, 10), (9, 3, 5, 3, 0, 10), (11, 1, 5, 3, 0, 10), (12, 1, 12, 1, 0, 5),
        (13, 1, 13, 1, 0, 3), (14, 2, 14, 1, 5, 8), (15, 4, 15, 1, 20, 25), (16, 1, 16, 1, 5, 5),
    ]
