"""Datasets by image and by day, drift of held boxes, purged images; on small made-up tables."""

import datetime as dt

from framelabels.operators import changes as C
from framelabels.operators.drift import held_box_drift
from framelabels.operators.jobs import job_context, select_jobs
from framelabels.plans.exports import detection_records
from tests.builders import TS, make_tables, one_job, path
from tests.test_changes import PROJECTS, ROWS, changes


def test_one_record_per_image_from_the_job_updated_last(spark):
    later = TS + dt.timedelta(days=1)
    boxes = ["0,0,2,2", "0,0,2,2", "2,0,0,2", "1,1,5,5,3,9", "1,1,1,5", "1,2,3", None]
    t = make_tables(
        spark, project=[(32, "p", TS)], label=[(7, "car", 32, "any"), (8, "Zug", 32, "any")],
        task=[(1, 32, 1, "t", "annotation", TS)], data=[(1, 10, "local", "2")],
        image=[(1, f, path(f), 640, 480 + f) for f in range(6) if f != 3], segment=[(1, 1, 0, 3), (2, 1, 1, 4)],
        job=[(1, 1, "acceptance", "done", TS), (2, 2, "acceptance", "done", later), (3, 2, "validation", "new", later), (4, 1, "acceptance", "done", TS)],
        shape=[(4, 7, 0, "any", False, 0, p, "manual") for p in boxes] + [(4, 8, 0, "any", False, 0, "0,0,1,1", "manual"), (1, 7, 1, "any", False, 0, "0,0,1,1", "manual")],
    )
    got = {r.frame: r for r in detection_records(t, select_jobs(t, stage="acceptance")).collect()}
    assert {f: (r.job_id, r.file_name, r.width, r.height) for f, r in got.items()} == {
        0: (4, path(0), 640, 480), 1: (2, path(1), 640, 481), 4: (2, path(4), 640, 484),
    }
    assert [tuple(o) for o in got[0].objects] == [("Zug", 0, 0, 1, 1), ("car", 0, 0, 2, 2), ("car", 1, 1, 5, 9)]
    assert got[1].objects == got[4].objects == []


def test_days_in_the_accepted_dataset(spark):
    periods = C.dataset_periods(changes(spark, ROWS, PROJECTS))
    got = sorted((r.job_id, r.first_date.day, r.last_date and r.last_date.day) for r in periods.collect())
    assert got == [(1, 2, 4), (1, 6, None), (2, 3, None)]
    held = {day: sorted(r.job_id for r in C.dataset_on(periods, dt.date(2024, 3, day)).collect()) for day in range(1, 8)}
    assert held == {1: [], 2: [1], 3: [1, 2], 4: [1, 2], 5: [2], 6: [1, 2], 7: [1, 2]}


def test_drift_between_clear_keyframes(spark):
    keyframes = [
        (1, 0, "0,0,10,10", False), (1, 4, "4,0,14,10", False), (1, 5, "0,0,10,10", False),  # moves by 4, then none between
        (1, 8, "0,0,10,10", False), (1, 8, "0,0,9,10", False), (1, 9, "0,0,9,10", False),  # two boxes at once
        (2, 0, "0,0,4,4", False), (2, 0, "4,4,0,0", False), (2, 3, "0,0,4,4", None), (2, 6, "0,0,4,4", False), (2, 9, "0,0,4,4", True),
    ]
    t = one_job(spark, 1, 8, "2", keyframes)
    got = {(r.track_id, r.from_frame): r for r in held_box_drift(t, job_context(t)).collect()}
    assert set(got) == {(1, 0), (2, 0)}
    moved = got[1, 0]
    fits = [90 / 110, 70 / 130]
    assert (moved.to_frame, moved.frames) == (4, 2)
    assert abs(moved.mean_overlap - sum(fits) / 2) < 1e-12 and abs(moved.min_overlap - fits[1]) < 1e-12
    still = got[2, 0]
    assert (still.to_frame, still.frames, still.mean_overlap, still.min_overlap) == (6, 4, 1.0, 1.0)
