"""The original-loop mode against a brute-force statement of its rules on random jobs.

Rules: frames visited are ``start .. stop - start`` of the segment whose id is
the job id (and that a job points to), minus frames written exactly as a token;
the state before the first visited frame comes from the raw keyframes of frame
``start - 1`` (or 0 when the first frames are deleted); a keyframe on a visited
frame with a non-NULL flag replaces the state; carried rows take the path at
list position ``f``; rows are distinct per frame except on frame 0; keyframes on
frames not visited are emitted as stored; shapes are emitted as stored.
"""

import random
from collections import Counter

import pytest

from framelabels.operators.jobs import select_jobs
from framelabels.plans import exports as E
from tests.builders import TS, make_tables

POINTS = ["1,1,2,2", "3,3,4,4"]


def random_tables(spark, seed=5, tasks=30):
    rng = random.Random(seed)
    rows = {k: [] for k in ("project", "label", "task", "data", "image", "segment", "job", "shape", "track", "keyframe")}
    rows["project"].append((32, "p", TS))
    rows["label"] += [(1, "car", 32, "r"), (2, "bus", 32, "r")]
    seg_id, track_id = 0, 0
    for k in range(1, tasks + 1):
        size = rng.randint(2, 25)
        tokens = [rng.choice([str(f), f" {f}", f"0{f}"]) for f in rng.sample(range(size + 2), rng.randint(0, 4))]
        rows["task"].append((k, 32, k, "t", "interpolation", TS))
        rows["data"].append((k, size, "local", rng.choice([None, "", ",".join(tokens)])))
        rows["image"] += [(k, f, f"d{k}/{f}.jpg", 1, 1) for f in range(size) if rng.random() > 0.15]
        bounds = [0, rng.randint(1, size - 1), size - 1]
        for lo, hi in ((bounds[0], bounds[1]), (bounds[1] + 1, bounds[2])):
            if lo > hi:
                continue
            seg_id += 1
            rows["segment"].append((seg_id, k, lo, hi))
            rows["job"].append((seg_id, seg_id, "acceptance", "s", TS))
    # Swap the segments of a few job pairs so that job id and segment id differ.
    jobs = rows["job"]
    for _ in range(4):
        a, b = rng.sample(range(len(jobs)), 2)
        ja, jb = jobs[a], jobs[b]
        jobs[a], jobs[b] = (ja[0], jb[1], *ja[2:]), (jb[0], ja[1], *jb[2:])
    for jid, sid, *_ in jobs:
        seg = next(s for s in rows["segment"] if s[0] == sid)
        size = next(d[1] for d in rows["data"] if d[0] == seg[1])
        for _ in range(rng.randint(0, 3)):
            rows["shape"].append((jid, rng.choice([1, 2, 3]), rng.randint(0, size), "r", False, 0, rng.choice(POINTS), "m"))
        for _ in range(rng.randint(0, 3)):
            track_id += 1
            rows["track"].append((track_id, jid, rng.choice([1, 2, 3]), 0, "m"))
            for _ in range(rng.randint(1, 5)):
                rows["keyframe"].append((track_id, rng.randint(max(0, seg[2] - 2), seg[3] + 2), "r", False,
                                         rng.choice([False, False, True, None]), rng.choice(POINTS)))
    return make_tables(spark, **rows)


def brute_force(t):
    get = lambda df: [r.asDict() for r in df.collect()]
    labels = {r["id"]: r["name"] for r in get(t.label)}
    images = {(r["data_id"], r["frame"]): r["path"] for r in get(t.image)}
    data = {r["id"]: r["deleted_frames"] for r in get(t.data)}
    segments = {r["id"]: r for r in get(t.segment)}
    tasks = {r["id"]: r for r in get(t.task)}
    jobs = get(t.job)
    pointed = {j["segment_id"] for j in jobs}
    out = Counter()
    for jb in jobs:
        seg = segments[jb["segment_id"]]
        data_id = tasks[seg["task_id"]]["data_id"]
        own = segments.get(jb["id"]) if jb["id"] in pointed else None
        ref_data = tasks[segments[jb["id"]]["task_id"]]["data_id"] if jb["id"] in segments else None
        paths = [images[key] for key in sorted(k for k in images if k[0] == ref_data)]
        text = data.get(data_id)
        tokens = text.split(",") if text is not None else []
        visited = []
        if own is not None:
            start, end = own["start_frame"], own["stop_frame"] - own["start_frame"]
            visited = [f for f in range(start, end + 1) if str(f) not in tokens]
        seed = None
        if visited and visited[0] != 0:
            seed = own["start_frame"] - 1 if visited[0] == own["start_frame"] else 0
        for s in get(t.shape):
            if s["job_id"] == jb["id"] and s["label_id"] in labels and (data_id, s["frame"]) in images:
                out[(images[(data_id, s["frame"])], labels[s["label_id"]], s["points"])] += 1
        for tr in get(t.track):
            if tr["job_id"] != jb["id"] or tr["label_id"] not in labels:
                continue
            name = labels[tr["label_id"]]
            kfs = [k for k in get(t.keyframe) if k["track_id"] == tr["id"] and (data_id, k["frame"]) in images]
            for k in kfs:
                if k["frame"] not in visited:
                    out[(images[(data_id, k["frame"])], name, k["points"])] += 1
            effective = {k["frame"] for k in kfs if k["frame"] in visited and k["outside"] is not None}
            if seed is not None and any(k["frame"] == seed for k in kfs):
                effective.add(seed)
            for f in visited:
                earlier = [g for g in effective if g <= f]
                if not earlier:
                    continue
                g = max(earlier)
                if g == f:
                    vis = [k["points"] for k in kfs if k["frame"] == f and k["outside"] is False]
                    for p in (vis if f == 0 else set(vis)):
                        out[(images[(data_id, f)], name, p)] += 1
                    continue
                if g == seed:
                    entries = {(k["points"], k["outside"]) for k in kfs if k["frame"] == seed}
                else:
                    entries = {(k["points"], False) for k in kfs if k["frame"] == g and k["outside"] is False}
                if f < len(paths):
                    for p, _ in entries:
                        out[(paths[f], name, p)] += 1
    return out


@pytest.mark.parametrize("seed", [5, 23])
def test_loop_mode_matches_its_rules(spark, seed):
    t = random_tables(spark, seed)
    jobs = select_jobs(t, stage="acceptance")
    got = Counter(tuple(r) for r in E.export_columns(E.export_rows(t, jobs, "reference")).collect())
    want = brute_force(t)
    assert sum(want.values()) > 100
    assert got == want
