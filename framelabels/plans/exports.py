"""The label exports: one ``(file_name, class, points)`` row per labelled object per image.

An export covers a set of jobs.  Shapes are exported on their own frame;
tracks are filled to every live frame of the job (see
:mod:`framelabels.operators.tracks`).  The result is a bag: repeated shape
rows and jobs whose segments overlap repeat rows, and no step removes them.

``mode='corrected'`` (default) uses each job's own segment, trims the
deleted-frame tokens and never emits a row on a deleted frame.
``mode='reference'`` reproduces the original per-job export loop row for
row, quirks included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.functions.frames import check_mode
from framelabels.operators.annotations import shape_labels, track_keyframes
from framelabels.operators.boxes import area, box
from framelabels.operators.frames import deleted_frames, frames_in_ranges
from framelabels.operators.jobs import ACCEPTANCE, DEFAULT_PROJECTS, select_jobs
from framelabels.operators.tracks import fill_tracks, reference_track_rows
from framelabels.session import materialize
from framelabels.sources.tables import Tables

# The day the exports are run for when none is given.
DEFAULT_RUN_DATE = dt.date(2024, 7, 15)

LINEAGE_COLUMNS = (
    "job_id", "project_id", "stage", "frame", "kind", "track_id", "file_name", "class", "points",
)
EXPORT_COLUMNS = ("file_name", "class", "points")

# Up to so many selected jobs (tens of MB) are sent to every executor, so that the shapes of
# all other jobs are dropped where they are read.
SENT_JOBS = 500_000


def _lineage(df: DataFrame, kind: str) -> DataFrame:
    track = F.col("track_id") if kind == "track" else F.lit(None).cast("long")
    return df.select(
        F.col("job_id").cast("long"),
        F.col("project_id").cast("long"),
        F.col("stage"),
        F.col("frame").cast("int"),
        F.lit(kind).alias("kind"),
        track.cast("long").alias("track_id"),
        F.col("file_name"),
        F.col("class"),
        F.col("points"),
    )


def export_rows(t: Tables, jobs: DataFrame, mode: str = "corrected") -> DataFrame:
    """Export rows of ``jobs`` (a job context) with their lineage columns.

    The job selection (one row per job) feeds every branch, so it is written
    once to the shared folder and read back: it is computed once, and every
    branch sees the same jobs even when the source is a live database.
    """
    check_mode(mode)
    jobs = materialize(jobs, "export-jobs")
    shapes = shape_labels(t, F.broadcast(jobs) if jobs.count() <= SENT_JOBS else jobs)
    if mode == "corrected":
        deleted = deleted_frames(t.data)
        shapes = shapes.join(deleted, ["data_id", "frame"], "left_anti")
        tracks = fill_tracks(t, jobs, deleted, selective=True)
    else:
        tracks = reference_track_rows(t, jobs)
    return _lineage(shapes, "shape").unionByName(_lineage(tracks, "track"))


def export_columns(rows: DataFrame) -> DataFrame:
    """Project export rows to the published ``file_name, class, points``."""
    return rows.select(*EXPORT_COLUMNS)


def validated_rows(
    t: Tables, project_ids: Sequence[int] = DEFAULT_PROJECTS, mode: str = "corrected"
) -> DataFrame:
    """Lineage rows of accepted jobs in the listed projects."""
    return export_rows(t, select_jobs(t, project_ids, stage=ACCEPTANCE), mode)


def all_stage_rows(
    t: Tables, project_ids: Sequence[int] = DEFAULT_PROJECTS, mode: str = "corrected"
) -> DataFrame:
    """Lineage rows of jobs in every stage of the listed projects."""
    return export_rows(t, select_jobs(t, project_ids), mode)


def incremental_rows(
    t: Tables, run_date, project_ids: Sequence[int] = DEFAULT_PROJECTS, mode: str = "corrected"
) -> DataFrame:
    """Lineage rows of accepted jobs updated during the day before ``run_date``."""
    jobs = select_jobs(t, project_ids, stage=ACCEPTANCE, updated_on_day_before=run_date)
    return export_rows(t, jobs, mode)


def raw_rows(t: Tables, run_date) -> DataFrame:
    """Preview rows: shapes and stored keyframes, unfilled, of accepted jobs of any project.

    Jobs are accepted and updated before the end of ``run_date``.  Keyframes
    appear as stored, outside ones included; deleted frames and segment
    bounds are ignored.
    """
    jobs = select_jobs(t, None, stage=ACCEPTANCE, updated_through=run_date)
    shapes = _lineage(shape_labels(t, jobs), "shape")
    keyframes = _lineage(track_keyframes(t, jobs), "track")
    return shapes.unionByName(keyframes)


def reference_corrected_diff(t: Tables, project_ids: Sequence[int] = DEFAULT_PROJECTS) -> DataFrame:
    """Bag difference per job between the original loop's rows and the corrected rows.

    Covers jobs of every stage in the listed projects.  One row per job and
    distinct ``(file_name, class, points)`` whose multiplicity differs:
    ``reference_rows`` and ``corrected_rows`` are the two counts and
    ``side`` says which export has the extra copies.
    """
    jobs = select_jobs(t, project_ids)
    key = ["job_id", "file_name", "class", "points"]

    ref = export_rows(t, jobs, "reference").select(
        *key, F.lit(1).alias("r"), F.lit(0).alias("c")
    )
    cor = export_rows(t, jobs, "corrected").select(
        *key, F.lit(0).alias("r"), F.lit(1).alias("c")
    )
    both = ref.unionByName(cor).groupBy(*key).agg(
        F.sum("r").cast("long").alias("reference_rows"),
        F.sum("c").cast("long").alias("corrected_rows"),
    )
    return both.where(F.col("reference_rows") != F.col("corrected_rows")).withColumn(
        "side",
        F.when(F.col("reference_rows") > F.col("corrected_rows"), F.lit("reference")).otherwise(
            F.lit("corrected")
        ),
    )


def detection_records(t: Tables, jobs: DataFrame) -> DataFrame:
    """One record per image of the ``jobs``, with its size and its distinct objects.

    Covers images on live frames, labelled or not.  Where several jobs share a
    frame, the one updated last counts (then the greatest id), even without
    objects.  ``objects`` holds class and box, sorted; rows whose points give no
    box with area are left out.
    """
    jobs = materialize(jobs, "dataset-jobs")
    live = t.image.select("data_id", "frame", F.col("path").alias("file_name"), "width", "height").join(
        deleted_frames(t.data), ["data_id", "frame"], "left_anti"
    )
    ranges = jobs.select("job_id", "data_id", "start_frame", "stop_frame", "updated_date")
    covering = frames_in_ranges(ranges, live, "data_id", "start_frame", "stop_frame")
    records = covering.groupBy("data_id", "frame").agg(
        F.max_by("job_id", F.struct("updated_date", "job_id")).alias("job_id"),
        *(F.first(c).alias(c) for c in ("file_name", "width", "height")),
    )
    found = export_rows(t, jobs).select("job_id", "frame", "class", box(F.col("points")).alias("box"))
    sides = [F.col("box")[s].alias(s) for s in ("x_min", "y_min", "x_max", "y_max")]
    objects = found.where(area(F.col("box")) > 0).groupBy("job_id", "frame").agg(
        F.array_sort(F.collect_set(F.struct("class", *sides))).alias("objects")
    )
    none = F.array().cast(objects.schema["objects"].dataType)
    return records.join(objects, ["job_id", "frame"], "left").select(
        "data_id", "frame", "job_id", "file_name", "width", "height", F.coalesce("objects", none).alias("objects")
    )
