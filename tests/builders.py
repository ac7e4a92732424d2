"""Small hand-built source tables for tests."""

import datetime as dt

from framelabels.schema import TABLE_NAMES, TABLE_SCHEMAS
from framelabels.sources.tables import Tables

TS = dt.datetime(2024, 1, 5, 12, 0, 0)


def make_tables(spark, **rows):
    """Tables from lists of row tuples keyed by short table name (missing: empty)."""
    short = {
        "project": "engine_project", "label": "engine_label", "task": "engine_task",
        "data": "engine_data", "image": "engine_image", "segment": "engine_segment",
        "job": "engine_job", "shape": "engine_labeledshape", "track": "engine_labeledtrack",
        "keyframe": "engine_trackedshape",
    }
    frames = {}
    for key, name in short.items():
        frames[name] = spark.createDataFrame(rows.get(key, []), TABLE_SCHEMAS[name])
    return Tables(*(frames[n] for n in TABLE_NAMES))


def path(frame, data_id=1):
    return f"d{data_id}/frame_{frame:03d}.jpg"


def one_job(
    spark,
    start,
    stop,
    deleted,
    keyframes,
    image_frames=range(10),
    shapes=(),
    job_id=1,
    segment_id=1,
    stage="acceptance",
    extra_segments=(),
    extra_jobs=(),
):
    """One task (project 32, media item 1) with one job and one labelled track per id.

    ``keyframes`` holds ``(track_id, frame, points, outside)``.
    """
    tracks = sorted({k[0] for k in keyframes})
    return make_tables(
        spark,
        project=[(32, "p32", TS)],
        label=[(7, "obj", 32, "rectangle")],
        task=[(1, 32, 1, "t1", "interpolation", TS)],
        data=[(1, 10, "local", deleted)],
        image=[(1, f, path(f), 640, 480) for f in image_frames],
        segment=[(segment_id, 1, start, stop), *extra_segments],
        job=[(job_id, segment_id, stage, "completed", TS), *extra_jobs],
        shape=[(job_id, 7, f, "rectangle", False, 0, p, "manual") for f, p in shapes],
        track=[(tid, job_id, 7, 0, "manual") for tid in tracks],
        keyframe=[(tid, f, "rectangle", False, out, p) for tid, f, p, out in keyframes],
    )
