"""Job selection and job context.

Work is organised project -> task -> segment -> job.  Every export first picks
a set of jobs (by project, review stage and update time) and resolves each to
its segment's frame range and its task's media item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.functions.dates import as_date, utc_midnight
from framelabels.functions.frames import check_mode
from framelabels.sources.tables import Tables

DEFAULT_PROJECTS = (32, 34)
ACCEPTANCE = "acceptance"
KNOWN_STAGES = ("annotation", "validation", "acceptance")


def day_start(day) -> F.Column:
    """Midnight UTC that opens ``day``."""
    return utc_midnight(day)


def job_context(t: Tables) -> DataFrame:
    """Every job resolved to its segment, task, project, media item and range.

    Jobs whose segment or task is missing are absent.  ``project_id`` is the
    task's and may be NULL or name no project row.
    """
    job = t.job.select(F.col("id").alias("job_id"), "segment_id", "stage", "updated_date")
    seg = t.segment.select(
        F.col("id").alias("segment_id"), "task_id", "start_frame", "stop_frame"
    )
    task = t.task.select(F.col("id").alias("task_id"), "project_id", "data_id")
    return job.join(seg, "segment_id").join(task, "task_id").select(
        "job_id", "segment_id", "task_id", "project_id", "data_id", "start_frame",
        "stop_frame", "stage", "updated_date",
    )


def jobs_in_projects(t: Tables, project_ids: Sequence[int] = DEFAULT_PROJECTS) -> DataFrame:
    """Job context of jobs whose task is in a listed, existing project."""
    ids = [int(p) for p in project_ids]
    projects = t.project.select(F.col("id").alias("project_id")).where(F.col("project_id").isin(ids))
    return job_context(t).where(F.col("project_id").isin(ids)).join(
        projects, "project_id", "left_semi"
    )


def jobs_in_stage(jobs: DataFrame, stage: str = ACCEPTANCE) -> DataFrame:
    """Exact, case- and blank-sensitive stage match; NULL never matches."""
    return jobs.where(F.col("stage") == F.lit(stage))


def jobs_updated_through(jobs: DataFrame, run_date) -> DataFrame:
    """Jobs last updated before the end of the run day (UTC)."""
    end = as_date(run_date) + dt.timedelta(days=1)
    return jobs.where(F.col("updated_date") < day_start(end))


def jobs_updated_between(jobs: DataFrame, first_day, end_day) -> DataFrame:
    """Jobs with ``first_day <= updated_date < end_day`` (half-open, UTC midnights)."""
    return jobs.where(
        (F.col("updated_date") >= day_start(first_day)) & (F.col("updated_date") < day_start(end_day))
    )


def jobs_updated_previous_day(jobs: DataFrame, run_date) -> DataFrame:
    """The incremental pick: jobs updated during the day before ``run_date``."""
    day = as_date(run_date)
    return jobs_updated_between(jobs, day - dt.timedelta(days=1), day)


def select_jobs(
    t: Tables,
    project_ids: Sequence[int] | None = DEFAULT_PROJECTS,
    stage: str | None = None,
    updated_through=None,
    updated_on_day_before=None,
) -> DataFrame:
    """Job context of the jobs an export covers.

    ``project_ids=None`` keeps jobs of every task whatever its project;
    otherwise the project must be listed and have a project row.
    """
    jobs = job_context(t) if project_ids is None else jobs_in_projects(t, project_ids)
    if stage is not None:
        jobs = jobs_in_stage(jobs, stage)
    if updated_through is not None:
        jobs = jobs_updated_through(jobs, updated_through)
    if updated_on_day_before is not None:
        jobs = jobs_updated_previous_day(jobs, updated_on_day_before)
    return jobs


def job_frame_bounds(t: Tables, mode: str = "corrected") -> DataFrame:
    """``(job_id, start_frame, stop_frame)`` of each job.

    ``corrected`` takes the job's own segment (``segment_id``).  ``reference``
    reproduces the original export, which read the segment whose *id equals
    the job id* and that some job points to; jobs without one are absent.
    """
    check_mode(mode)
    seg = t.segment.select(F.col("id").alias("seg_id"), "start_frame", "stop_frame")
    if mode == "corrected":
        return t.job.select(F.col("id").alias("job_id"), F.col("segment_id").alias("seg_id")).join(
            seg, "seg_id"
        ).select("job_id", "start_frame", "stop_frame")
    pointed = t.job.select(F.col("segment_id").alias("seg_id")).distinct()
    return (
        t.job.select(F.col("id").alias("job_id"))
        .join(seg.join(pointed, "seg_id", "left_semi"), F.col("job_id") == F.col("seg_id"))
        .select("job_id", "start_frame", "stop_frame")
    )
