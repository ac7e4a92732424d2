"""Reports from the log of job changes, on small made-up logs."""

import datetime as dt
import os

from framelabels.operators import changes as C
from framelabels.plans import runs
from framelabels.schema import CHANGE_SCHEMA


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def changes(spark, rows, projects):
    log = spark.createDataFrame([(i, j, s, "new", t) for i, j, s, t in rows], CHANGE_SCHEMA)
    return C.changes_of_jobs(log, spark.createDataFrame(projects, "job_id long, project_id long"))


ROWS = [
    (1, 1, "annotation", at(1, 0)), (2, 1, "acceptance", at(1, 6)), (2, 1, "acceptance", at(1, 6)),
    (5, 1, "annotation", at(4, 0)), (4, 1, "acceptance", at(5, 1)),
    (6, 2, "annotation", at(2, 1)), (7, 2, "ACCEPTANCE", at(2, 2)), (8, 2, "acceptance", at(2, 10)),
    (9, 2, "acceptance", at(3, 10)), (10, 3, "validation", at(5, 2)), (11, 9, "acceptance", at(20, 1)),
]
PROJECTS = [(1, 32), (2, 32), (3, None)]


def test_review_turnaround(spark):
    got = {tuple(r) for r in C.review_turnaround(changes(spark, ROWS, PROJECTS)).collect()}
    assert got == {(32, 2, 2, 1, 7.5), (None, 1, 0, 0, None)}


def test_stage_backlog(spark):
    got = {(r.day.day, r.project_id, r.stage, r.jobs, r.entered) for r in C.stage_backlog(changes(spark, ROWS, PROJECTS)).collect()}
    assert got == {
        (1, 32, "acceptance", 1, 1), (2, 32, "acceptance", 2, 1), (3, 32, "acceptance", 2, 0),
        (4, 32, "acceptance", 1, 0), (4, 32, "annotation", 1, 1), (5, 32, "acceptance", 2, 1),
        (5, None, "validation", 1, 1),
    }


def test_dataset_changes(spark):
    got = {(r.day.day, r.job_id, r.action) for r in C.dataset_changes(changes(spark, ROWS, PROJECTS)).collect()}
    assert got == {(1, 1, "add"), (4, 1, "remove"), (5, 1, "add"), (2, 2, "add"), (3, 2, "replace")}


def test_empty_log(spark):
    none = changes(spark, [], PROJECTS)
    assert [f(none).count() for f in (C.review_turnaround, C.stage_backlog, C.dataset_changes)] == [0, 0, 0]


def test_written_dataset_changes(spark, data_root, tmp_path):
    root, target = os.path.join(data_root, "sf0.01"), str(tmp_path)
    got = {(r.day, r.job_id): (r.action, r.rows) for r in runs.daily_dataset_changes(spark, root, target).collect()}
    written = {(r.day, r.job_id): r["count"] for r in spark.read.parquet(f"{target}/rows").groupBy("day", "job_id").count().collect()}
    removed = {(r.day, r.job_id) for r in spark.read.parquet(f"{target}/removed").collect()}
    assert written == {k: n for k, (action, n) in got.items() if action != "remove" and n}
    assert removed == {k for k, (action, _) in got.items() if action == "remove"} and removed
    exported = {r.job_id: r["count"] for r in runs.export_with_lineage(spark, root).groupBy("job_id").count().collect()}
    assert all(n == (0 if action == "remove" else exported.get(job, 0)) for (_, job), (action, n) in got.items())
