"""Track reports on hand-built tracks: spans, entering tracks, changes, lengths."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from framelabels.operators import frames as FR
from framelabels.operators import tracks as TR
from framelabels.operators.jobs import job_context, select_jobs
from framelabels.plans import exports as E
from tests.builders import one_job

A, B = "1,1,2,2", "3,3,4,4"


def test_track_spans_end_restart_and_clip(spark):
    # Track 1: visible from frame 1 (stored before the range), hidden at 5, back at 7.
    # Track 2: a NULL flag changes nothing; visible to the end.
    t = one_job(spark, 2, 9, "4", [(1, 1, A, False), (1, 3, B, False), (1, 5, A, True), (1, 7, A, False),
                                   (2, 2, A, False), (2, 6, B, None)])
    ctx = job_context(t)
    got = sorted(tuple(r) for r in TR.track_spans(t, ctx).collect())
    assert got == [(1, 1, 2, 4), (1, 1, 7, 9), (1, 2, 2, 9)]


def test_tracks_entering_segment(spark):
    t = one_job(spark, 3, 9, "", [(1, 1, A, False), (2, 0, A, False), (2, 3, B, False), (3, 2, A, True),
                                  (4, 1, A, False), (4, 2, A, None)])
    got = sorted(tuple(r) for r in TR.tracks_entering_segment(t, job_context(t)).collect())
    assert got == [(1, 1, 1, 3), (1, 4, 1, 3)]


def test_track_changes(spark):
    t = one_job(spark, 0, 5, "3", [(1, 0, A, False), (1, 2, B, False), (1, 4, A, True),
                                   (2, 2, A, False)])
    ctx = job_context(t)
    live = FR.previous_live_frame(FR.job_live_frames(t, ctx))
    got = sorted(tuple(r) for r in TR.track_changes(t, ctx, live).collect())
    assert got == sorted([
        (1, 1, 1, "carried"), (1, 2, 1, "updated"), (1, 2, 2, "new"),
        (1, 4, 1, "ended"), (1, 4, 2, "carried"), (1, 5, 2, "carried"),
    ])


def test_track_length_stats(spark):
    t = one_job(spark, 0, 5, "2", [(1, 0, A, False), (1, 0, A, False), (1, 4, A, True), (2, 9, A, False)])
    got = sorted(tuple(r) for r in TR.track_length_stats(t, job_context(t)).collect())
    assert got == [(1, 1, 3, 3, 0, 3), (1, 2, 1, 0, None, None)]


def test_incremental_is_the_accepted_export_of_the_previous_day(spark, data_root):
    import os

    from framelabels.sources.tables import read_tables

    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    accepted = select_jobs(t, stage="acceptance")
    day = accepted.select(F.to_date("updated_date").alias("d")).orderBy("d").first()["d"]
    run_date = day + dt.timedelta(days=1)
    got = Counter(tuple(r) for r in E.export_columns(E.incremental_rows(t, run_date)).collect())
    jobs = accepted.where(F.to_date("updated_date") == F.lit(day)).select("job_id")
    want = Counter(tuple(r) for r in E.export_columns(E.validated_rows(t).join(jobs, "job_id")).collect())
    assert got == want and sum(got.values()) > 0
