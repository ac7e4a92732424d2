"""The corrected fill against a brute-force statement of its semantics on random jobs."""

import random
import re
from collections import Counter

from framelabels.operators.jobs import select_jobs
from framelabels.plans import exports as E
from tests.builders import TS, make_tables

POINTS = ["1,1,2,2", "3,3,4,4", "5,5,6,6"]


def random_tables(spark, seed=11, jobs=80):
    rng = random.Random(seed)
    project, label, task, data, image, segment, job, shape, track, keyframe = ([] for _ in range(10))
    project.append((32, "p32", TS))
    label += [(1, "car", 32, "rectangle"), (2, "", 32, "rectangle")]
    track_id = 0
    for j in range(1, jobs + 1):
        size = rng.randint(1, 40)
        tokens = [str(rng.randint(0, size + 3)) for _ in range(rng.randint(0, 5))]
        tokens = [rng.choice([t, f" {t}", f"0{t}", f"{{{t}", t]) for t in tokens]
        deleted = rng.choice([None, "", ",".join(tokens)])
        task.append((j, 32, j, f"t{j}", "interpolation", TS))
        data.append((j, size, "local", deleted))
        image += [(j, f, f"d{j}/{f}.jpg", 1, 1) for f in range(size) if rng.random() > 0.1]
        start = rng.randint(0, size - 1)
        stop = rng.randint(start - 1, size + 2)
        segment.append((j, j, start, stop))
        job.append((j, j, rng.choice(["acceptance", "annotation"]), "s", TS))
        for _ in range(rng.randint(0, 6)):
            shape.append((j, rng.choice([1, 2, 3]), rng.randint(0, size), "r", False, 0, rng.choice(POINTS), "m"))
        for _ in range(rng.randint(0, 4)):
            track_id += 1
            track.append((track_id, j, rng.choice([1, 2, 3]), 0, "m"))
            for _ in range(rng.randint(1, 6)):
                keyframe.append((track_id, rng.randint(0, size + 2), "r", False,
                                 rng.choice([False, False, True, None]), rng.choice(POINTS)))
    return make_tables(spark, project=project, label=label, task=task, data=data, image=image,
                       segment=segment, job=job, shape=shape, track=track, keyframe=keyframe)


def brute_force(t, stage=None):
    rows = lambda df: [r.asDict() for r in df.collect()]
    labels = {r["id"]: r["name"] for r in rows(t.label)}
    images = {(r["data_id"], r["frame"]): r["path"] for r in rows(t.image)}
    data = {r["id"]: r["deleted_frames"] for r in rows(t.data)}
    segments = {r["id"]: r for r in rows(t.segment)}
    tasks = {r["id"]: r for r in rows(t.task)}
    keyframes = rows(t.keyframe)
    out = Counter()
    for jb in rows(t.job):
        if stage is not None and jb["stage"] != stage:
            continue
        seg = segments[jb["segment_id"]]
        tk = tasks[seg["task_id"]]
        deleted = set()
        for tok in (data.get(tk["data_id"]) or "").split(","):
            tok = tok.strip()
            if re.fullmatch(r"[0-9]+", tok):
                deleted.add(int(tok))
        live = [f for f in range(seg["start_frame"], seg["stop_frame"] + 1) if f not in deleted]
        for s in rows(t.shape):
            if s["job_id"] == jb["id"] and s["label_id"] in labels and s["frame"] not in deleted:
                path = images.get((tk["data_id"], s["frame"]))
                if path is not None:
                    out[(path, labels[s["label_id"]], s["points"])] += 1
        for tr in rows(t.track):
            if tr["job_id"] != jb["id"] or tr["label_id"] not in labels:
                continue
            mine = [k for k in keyframes if k["track_id"] == tr["id"] and k["outside"] is not None]
            for f in live:
                earlier = [k["frame"] for k in mine if k["frame"] <= f]
                if not earlier or (tk["data_id"], f) not in images:
                    continue
                g = max(earlier)
                for p in {k["points"] for k in mine if k["frame"] == g and k["outside"] is False}:
                    out[(images[(tk["data_id"], f)], labels[tr["label_id"]], p)] += 1
    return out


def test_random_jobs_match_brute_force(spark):
    t = random_tables(spark)
    for stage in ("acceptance", None):
        jobs = select_jobs(t, stage=stage)
        got = Counter(tuple(r) for r in E.export_columns(E.export_rows(t, jobs)).collect())
        assert got == brute_force(t, stage)
