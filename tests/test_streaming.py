"""Streaming jobs: equal to batch results, exactly once across restarts."""

import glob
import json
import os
import random
import shutil
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from framelabels.plans import exports as E
from framelabels.plans import runs
from framelabels.sources.tables import read_tables
from framelabels.streaming import jobs as S


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def arriving_copy(spark, source, parts):
    """A folder with the job table split into ``parts`` arriving files (others copied)."""
    folder = tempfile.mkdtemp(prefix="framelabels-stream-")
    for f in glob.glob(os.path.join(source, "engine_*.parquet")):
        if not f.endswith("engine_job.parquet"):
            shutil.copy(f, folder)
    jobs = spark.read.parquet(os.path.join(source, "engine_job.parquet"))
    staged = os.path.join(tempfile.mkdtemp(prefix="framelabels-stream-parts-"), "jobs")
    jobs.withColumn("_p", F.col("id") % parts).write.partitionBy("_p").parquet(staged)
    files = []
    for p in range(parts):
        part = glob.glob(os.path.join(staged, f"_p={p}", "*.parquet"))[0]
        files.append((part, os.path.join(folder, f"engine_job-{p}.parquet")))
    return folder, files


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_accepted_export_exactly_once_after_restart(spark, source):
    folder, files = arriving_copy(spark, source, 2)
    target = tempfile.mkdtemp(prefix="framelabels-out-")
    checkpoint = tempfile.mkdtemp(prefix="framelabels-cp-")
    shutil.copy(*files[0])
    S.run_accepted_export(spark, folder, target, checkpoint).collect()
    shutil.copy(*files[1])
    # A repeated delivery of the first file's rows under a new name.
    shutil.copy(files[0][0], os.path.join(folder, "engine_job-repeat.parquet"))
    got = S.run_accepted_export(spark, folder, target, checkpoint)
    want = E.validated_rows(read_tables(spark, source))
    cols = ("job_id", "file_name", "class", "points")
    assert bag(got, cols) == bag(want, cols)


FILL = ("job_id", "track_id", "frame", "file_name", "class", "points")


def without(source, name):
    """A folder with links to every table of ``source`` but one."""
    folder = tempfile.mkdtemp(prefix="framelabels-stream-")
    for table in os.listdir(source):
        if table.startswith("engine_") and table != f"{name}.parquet":
            os.symlink(os.path.join(source, table), os.path.join(folder, table))
    return folder


def test_keyframe_fill_stream_equals_the_fill(spark, source):
    assert bag(S.run_keyframe_fill(spark, source), FILL) == bag(runs.fill_tracks(spark, source), FILL)


def test_keyframes_in_any_order_with_repeats_and_a_restart(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    folder = without(source, "engine_trackedshape")
    target, checkpoint = tempfile.mkdtemp(prefix="framelabels-out-"), tempfile.mkdtemp(prefix="framelabels-cp-")
    rows = spark.read.parquet(os.path.join(source, "engine_trackedshape.parquet"))
    for part, dealt in enumerate([rows.where(F.xxhash64("track_id", "frame", "points") % 3 == k) for k in (1, -2, 0, 2, -1)]):
        dealt.unionByName(rows.where(F.xxhash64("points") % 5 == part)).write.parquet(f"{folder}/engine_trackedshape-{part}.parquet")
        if part == 1:
            S.run_keyframe_fill(spark, folder, target, checkpoint, files_per_trigger=1)
    got = S.run_keyframe_fill(spark, folder, target, checkpoint, files_per_trigger=1)
    assert bag(got, FILL) == bag(runs.fill_tracks(spark, source), FILL)


def test_spans_of_a_track_follow_keyframes_in_any_order():
    """Told spans, cut where they were shortened, give the step function of all keyframes seen."""
    rng = random.Random(4)
    for _ in range(300):
        rows = [(rng.randrange(12), rng.choice(["a", "b", None])) for _ in range(rng.randrange(1, 12))]
        known, told, cuts, last = {"frames": {}, "open": []}, [], {}, None
        arrivals = [*rows, *rng.choices(rows, k=3)]
        while arrivals:
            batch = {}
            for frame, points in [arrivals.pop() for _ in range(min(len(arrivals), rng.randrange(1, 5)))]:
                batch.setdefault(frame, set()).update([points] if points else [])
            for key, stop, points in S._follow_track(known, batch):
                if stop is None:
                    last = (key, points)
                elif points:
                    told += [(key, f, p) for f in range(key, stop) for p in points]
                else:
                    cuts[key] = min(stop, cuts.get(key, stop))
            known = json.loads(json.dumps(known))
        got = [(f, p) for key, f, p in told if f < cuts.get(key, 99)] + [(f, p) for f in range(last[0], 15) for p in last[1]]
        states = {f: {p for g, p in rows if g == f and p} for f, _ in rows}
        want = [(f, p) for f in range(15) for g in [max((g for g in states if g <= f), default=None)] if g is not None for p in states[g]]
        assert sorted(got) == sorted(want)


def test_neighbouring_tracks_share_a_group():
    """One group settles the spans of all its tracks and remembers each on its own."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def settle(*rows):
        batch = pd.DataFrame(rows, columns=["track_id", "frame", "outside", "points"])
        return [tuple(span) for out in S._settle_spans((0,), iter([batch]), state) for span in out[["track_id", "key_frame", "visible"]].values]

    state = State()
    assert settle((1, 0, False, "a"), (2, 5, False, "b")) == [(1, 0, ["a"]), (2, 5, ["b"])]
    assert settle((2, 9, True, "b")) == [(2, 5, ["b"]), (2, 9, [])]


def test_accepted_dataset_follows_changes(spark, source):
    """Acceptances arrive before all other changes and partly twice; the second run withdraws jobs."""
    folder = without(source, "engine_jobchange")
    target, checkpoint = tempfile.mkdtemp(prefix="framelabels-out-"), tempfile.mkdtemp(prefix="framelabels-cp-")
    changes = spark.read.parquet(os.path.join(source, "engine_jobchange.parquet"))
    # Made up for the test: a tenth of the jobs is sent back at last.
    back = changes.where("job_id % 10 = 8").groupBy("job_id").agg(F.max("id").alias("id"), F.max("updated_date").alias("updated_date"))
    sent_back = back.selectExpr("id + 1000000 AS id", "job_id", "'validation' AS stage", "'rejected' AS state", "updated_date")
    changes = changes.unionByName(sent_back)
    accepting, half = F.col("stage") == "acceptance", F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    parts = [changes.where(c) for c in (accepting & half, accepting & ~half, ~accepting & half, ~accepting & ~half)]
    cols = ("job_id", "file_name", "class", "points")

    def wanted(seen):
        stages = {}
        for r in seen.collect():
            stages[r.job_id] = max(stages.get(r.job_id, ()), (r.updated_date, r.id, r.stage))
        accepted = {job for job, change in stages.items() if change[2] == "acceptance"}
        return Counter({row: n for row, n in everything.items() if row[0] in accepted}), accepted

    everything = bag(runs.export_with_lineage(spark, source), cols)
    for k in (0, 1):
        parts[k].write.parquet(f"{folder}/engine_jobchange-{k}.parquet")
    first = bag(S.run_accepted_dataset(spark, folder, target, checkpoint, files_per_trigger=1), cols)
    want, before = wanted(parts[0].unionByName(parts[1]))
    assert first == want
    for k in (2, 3):
        parts[k].unionByName(parts[0]).write.parquet(f"{folder}/engine_jobchange-{k}.parquet")
    final = bag(S.run_accepted_dataset(spark, folder, target, checkpoint, files_per_trigger=1), cols)
    want, after = wanted(changes)
    assert final == want and before - after


def test_watermarked_daily_export_is_within_the_accepted_export(spark, source):
    got = S.run_daily_export_watermarked(spark, source)
    want = bag(E.validated_rows(read_tables(spark, source)), ("job_id", "file_name", "class", "points"))
    streamed = bag(got, ("job_id", "file_name", "class", "points"))
    assert not streamed - want
    days = got.join(
        read_tables(spark, source).job.select(F.col("id").alias("job_id"), "updated_date"), "job_id"
    ).where(F.to_date("updated_date") != F.col("day"))
    assert days.count() == 0


def test_watermark_drops_days_closed_before_their_rows_arrive(spark, source):
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="framelabels-stream-")
    for f in glob.glob(os.path.join(source, "engine_*.parquet")):
        if not f.endswith("engine_job.parquet"):
            shutil.copy(f, folder)
    jobs = spark.read.parquet(os.path.join(source, "engine_job.parquet"))
    cut = dt.datetime(2024, 7, 1)
    staged = os.path.join(tempfile.mkdtemp(prefix="framelabels-stream-parts-"), "jobs")
    jobs.withColumn("_late", F.col("updated_date") < F.lit(cut)).write.partitionBy("_late").parquet(staged)
    empty = os.path.join(tempfile.mkdtemp(prefix="framelabels-stream-empty-"), "jobs")
    jobs.limit(0).coalesce(1).write.parquet(empty)
    # Later updates arrive first, then a trigger with no rows, then the earlier updates,
    # which find their days closed (Spark judges late rows by the previous batch's watermark).
    arrivals = [
        glob.glob(os.path.join(staged, "_late=false", "*.parquet"))[0],
        glob.glob(os.path.join(empty, "*.parquet"))[0],
        glob.glob(os.path.join(staged, "_late=true", "*.parquet"))[0],
    ]
    for n, part in enumerate(arrivals):
        target = os.path.join(folder, f"engine_job-{n}.parquet")
        shutil.copy(part, target)
        os.utime(target, (1_700_000_000 + n * 100, 1_700_000_000 + n * 100))
    got = S.run_daily_export_watermarked(spark, folder, files_per_trigger=1)
    accepted = E.validated_rows(read_tables(spark, source)).select("job_id").distinct()
    times = jobs.select(F.col("id").alias("job_id"), "updated_date").join(accepted, "job_id")
    early = {r.job_id for r in times.where(F.col("updated_date") < F.lit(cut)).collect()}
    latest = times.agg(F.max("updated_date")).first()[0]
    closed = {
        r.job_id
        for r in times.where(
            (F.col("updated_date") >= F.lit(cut))
            & (F.to_date("updated_date") <= F.lit((latest - dt.timedelta(days=2)).date()))
        ).collect()
    }
    emitted = {r.job_id for r in got.select("job_id").distinct().collect()}
    assert early and closed
    assert not emitted & early
    assert closed <= emitted


def test_jobs_accepted_after_an_earlier_stage_and_folders(spark, data_root):
    """A job's row in an earlier stage doesn't hide its acceptance; tables may be folders."""
    source = os.path.join(data_root, "sf0.001")
    with tempfile.TemporaryDirectory() as folder:
        for name in os.listdir(source):
            if name.startswith("engine_") and name != "engine_job.parquet":
                os.symlink(os.path.join(source, name), os.path.join(folder, name))
        jobs = spark.read.parquet(os.path.join(source, "engine_job.parquet"))
        jobs.withColumn("stage", F.lit("annotation")).write.parquet(os.path.join(folder, "engine_job.parquet"))
        jobs.write.parquet(os.path.join(folder, "engine_job-1.parquet"))
        got = S.run_accepted_export(spark, folder).count()
    assert got == E.validated_rows(read_tables(spark, source)).count() > 0
