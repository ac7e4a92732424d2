"""Runnable jobs over a folder of source-table snapshots.

Every function here takes a ``SparkSession`` and the folder holding the ten
``engine_*`` Parquet snapshots, runs one job end to end over the whole tables
and returns its result as a DataFrame.  Jobs that publish files write them
under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels.functions.dates import utc_day
from framelabels.operators import changes as C
from framelabels.operators import drift as D
from framelabels.operators import frames as FR
from framelabels.operators import overlaps as O
from framelabels.operators import quality as Q
from framelabels.operators import stats as S
from framelabels.operators import tracks as TR
from framelabels.operators.annotations import shape_labels as _shape_labels
from framelabels.operators.annotations import track_keyframes as _track_keyframes
from framelabels.operators.geometry import geometry_check
from framelabels.operators.jobs import (
    ACCEPTANCE,
    DEFAULT_PROJECTS,
    as_date,
    job_context as _job_context,
    job_frame_bounds as _job_frame_bounds,
    jobs_in_stage,
    jobs_updated_previous_day as _previous_day,
    jobs_updated_through as _through,
    select_jobs,
)
from framelabels.plans import exports as E
from framelabels.session import configure, materialize, new_run_dir, shared_dir
from framelabels.sources import exports_io as IO
from framelabels.sources.tables import Tables, read_job_changes, read_tables, snapshot_tables, tables_size

DEFAULT_RUN_DATE = E.DEFAULT_RUN_DATE


def open_tables(spark: SparkSession, root: str) -> Tables:
    """Apply the package's session settings and read the snapshots under ``root``."""
    configure(spark, tables_size(spark, root))
    return read_tables(spark, root)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back (see ``session.materialize``)."""
    return materialize(df, purpose)


def _catalog_location(spark: SparkSession) -> str:
    """Folder of the export catalog database under the shared folder."""
    return f"{shared_dir(spark)}/catalog/{IO.EXPORT_DATABASE}.db"


# --- exports -----------------------------------------------------------------


def export_validated(
    spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, publish_root: str | None = None,
    project_ids=DEFAULT_PROJECTS,
) -> DataFrame:
    """Daily dataset of accepted jobs: written as ``validated_YYYYMMDD.csv`` beside
    earlier days (an existing day is never overwritten), registered as table
    ``labels``; returns the rows."""
    t = open_tables(spark, root)
    indexed = IO.with_row_index(E.validated_rows(t, project_ids))
    publish_root = publish_root or new_run_dir(spark, "published")
    IO.write_dated_csv(indexed, publish_root, run_date)
    IO.register_table(spark, "labels", publish_root, True, database_location=_catalog_location(spark))
    return E.export_columns(indexed)


def export_all(
    spark: SparkSession, root: str, snapshot_path: str | None = None, project_ids=DEFAULT_PROJECTS
) -> DataFrame:
    """Snapshot dataset of jobs in every stage: replaces ``all_labels.csv``
    (headerless, indexed), registered as table ``unvalid``; returns the rows."""
    t = open_tables(spark, root)
    indexed = IO.with_row_index(E.all_stage_rows(t, project_ids))
    snapshot_path = snapshot_path or f"{new_run_dir(spark, 'snapshot')}/all_labels.csv"
    IO.write_snapshot_csv(indexed, snapshot_path)
    IO.register_table(spark, "unvalid", snapshot_path, False, database_location=_catalog_location(spark))
    return E.export_columns(indexed)


def export_raw(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Preview: shapes and stored keyframes of accepted jobs updated up to the run day."""
    return E.export_columns(E.raw_rows(open_tables(spark, root), run_date))


def export_validated_reference_compat(spark: SparkSession, root: str) -> DataFrame:
    """The accepted export reproducing the original loop row for row."""
    t = open_tables(spark, root)
    return E.export_columns(E.validated_rows(t, mode="reference"))


def export_all_reference_compat(spark: SparkSession, root: str) -> DataFrame:
    """The all-stage export reproducing the original loop row for row."""
    t = open_tables(spark, root)
    return E.export_columns(E.all_stage_rows(t, mode="reference"))


def export_validated_incremental(
    spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, publish_root: str | None = None
) -> DataFrame:
    """Accepted jobs updated on the day before ``run_date``, written as that day's file."""
    t = open_tables(spark, root)
    indexed = IO.with_row_index(E.incremental_rows(t, run_date))
    publish_root = publish_root or new_run_dir(spark, "incremental")
    IO.write_dated_csv(indexed, publish_root, run_date, replace=True)
    return E.export_columns(indexed)


def export_with_lineage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All-stage export rows with job, project, stage, frame, kind and track,
    published partitioned by ``project_id``."""
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "lineage")
    E.all_stage_rows(t).write.mode("overwrite").partitionBy("project_id").parquet(target)
    back = spark.read.parquet(target)
    return back.select(
        F.col("job_id").cast("long"), F.col("project_id").cast("long"), "stage",
        F.col("frame").cast("int"), "kind", F.col("track_id").cast("long"), "file_name", "class",
        "points",
    )


def detection_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The accepted dataset as one record per image with its objects' boxes, written as a table."""
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "detection-dataset")
    E.detection_records(t, select_jobs(t, DEFAULT_PROJECTS, stage=ACCEPTANCE)).write.parquet(target)
    return spark.read.parquet(target)


def export_row_index(spark: SparkSession, root: str) -> DataFrame:
    """All-stage export rows numbered 0..n-1 in the published order."""
    t = open_tables(spark, root)
    return IO.with_row_index(E.all_stage_rows(t))


def write_dated_csv(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the accepted export as the day's file and read it back with its header."""
    t = open_tables(spark, root)
    target = IO.write_dated_csv(
        IO.with_row_index(E.validated_rows(t)), new_run_dir(spark, "dated"), run_date
    )
    return IO.read_dated_csv(spark, target)


def write_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the all-stage export as the headerless snapshot and read it back."""
    t = open_tables(spark, root)
    target = IO.write_snapshot_csv(
        IO.with_row_index(E.all_stage_rows(t)), f"{new_run_dir(spark, 'snapshot')}/all_labels.csv"
    )
    return IO.read_snapshot_csv(spark, target)


def reference_corrected_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per-job bag difference between the original loop's rows and the corrected rows."""
    return E.reference_corrected_diff(open_tables(spark, root))


# --- daily runs ----------------------------------------------------------------


def run_daily(
    spark: SparkSession, t: Tables, run_date, publish_root: str, snapshot_path: str
) -> DataFrame:
    """One daily run: the dated accepted file (replacing the same day) and the
    all-stage snapshot, both registered.  Returns ``(output, rows)``."""
    indexed = IO.with_row_index(E.all_stage_rows(t), staged=True, part=F.col("stage") == ACCEPTANCE)
    validated = indexed.where(F.col("part_index").isNotNull()).select(
        F.col("part_index").alias("row_index"), *E.EXPORT_COLUMNS
    )
    all_rows = indexed.drop("part_index")
    IO.write_dated_csv(validated, publish_root, run_date, replace=True)
    IO.write_snapshot_csv(all_rows, snapshot_path)
    loc = _catalog_location(spark)
    IO.register_table(spark, "labels", publish_root, True, database_location=loc)
    IO.register_table(spark, "unvalid", snapshot_path, False, database_location=loc)

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )

    return counted(validated, "validated").unionByName(counted(all_rows, "all"))


def daily_export_run(
    spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, publish_root: str | None = None,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Run the day's accepted and all-stage exports, publish and register them."""
    t = open_tables(spark, root)
    publish_root = publish_root or new_run_dir(spark, "published")
    snapshot_path = snapshot_path or f"{new_run_dir(spark, 'snapshot')}/all_labels.csv"
    return run_daily(spark, t, run_date, publish_root, snapshot_path)


def register_export_tables(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish the day's exports, register ``labels`` and ``unvalid`` and read both by name."""
    daily_export_run(spark, root, run_date).collect()
    db = IO.EXPORT_DATABASE
    labels = spark.table(f"{db}.labels").select(F.lit("labels").alias("table_name"), "*")
    unvalid = spark.table(f"{db}.unvalid").select(F.lit("unvalid").alias("table_name"), "*")
    return labels.unionByName(unvalid)


def backfill_rows(t: Tables, first_run_date=None, last_run_date=None) -> DataFrame:
    """Incremental exports of a range of run dates in one pass.

    A job updated on day ``d`` belongs to run date ``d + 1``; all jobs of the
    range are exported together and each row carries its ``run_date``.
    Without bounds the range covers every day with an update.
    """
    jobs = select_jobs(t, DEFAULT_PROJECTS, stage=ACCEPTANCE).withColumn(
        "run_date", F.date_add(utc_day(F.col("updated_date")), 1)
    ).where(F.col("run_date").isNotNull())
    if first_run_date is not None:
        jobs = jobs.where(F.col("run_date") >= F.lit(as_date(first_run_date)))
    if last_run_date is not None:
        jobs = jobs.where(F.col("run_date") <= F.lit(as_date(last_run_date)))
    rows = E.export_rows(t, jobs)
    return rows.join(jobs.select("job_id", "run_date"), "job_id")


def daily_export_backfill(
    spark: SparkSession, root: str, first_run_date=None, last_run_date=None,
    target: str | None = None,
) -> DataFrame:
    """Catch-up of missed days: one date partition per run date, each replaced alone."""
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "backfill")
    IO.replace_dates(
        backfill_rows(t, first_run_date, last_run_date).select("run_date", *E.EXPORT_COLUMNS),
        target,
        between=tuple(None if d is None else as_date(d) for d in (first_run_date, last_run_date)),
    )
    return IO.read_dates(spark, target).select("run_date", *E.EXPORT_COLUMNS)


def snapshot_source_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the ten tables into typed Parquet snapshots; rows per table."""
    t = open_tables(spark, root)
    return snapshot_tables(t, target or new_run_dir(spark, "source-snapshot"))


# --- jobs and frames ---------------------------------------------------------------


def jobs_in_projects(spark: SparkSession, root: str, project_ids=DEFAULT_PROJECTS) -> DataFrame:
    """Jobs whose task is in a listed project that has a project row, with that project."""
    return select_jobs(open_tables(spark, root), project_ids).select("job_id", "project_id")


def accepted_jobs(spark: SparkSession, root: str, stage: str = ACCEPTANCE) -> DataFrame:
    """Jobs whose stage equals ``stage`` exactly (case, blanks and Unicode form count)."""
    t = open_tables(spark, root)
    jobs = t.job.select(F.col("id").alias("job_id"), "stage", "updated_date")
    return jobs_in_stage(jobs, stage).select("job_id", "updated_date")


def jobs_updated_through(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Jobs last updated before the end of the run day (UTC); NULL times never qualify."""
    t = open_tables(spark, root)
    jobs = t.job.select(F.col("id").alias("job_id"), "stage", "updated_date")
    return _through(jobs, run_date)


def jobs_updated_previous_day(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Jobs updated during the UTC day before ``run_date`` (half-open), the incremental pick."""
    t = open_tables(spark, root)
    jobs = t.job.select(F.col("id").alias("job_id"), "stage", "updated_date")
    return _previous_day(jobs, run_date)


def job_context(spark: SparkSession, root: str) -> DataFrame:
    """Every resolvable job with its segment, task, project, media item and frame range."""
    return _job_context(open_tables(spark, root)).select(
        "job_id", "segment_id", "task_id", "project_id", "data_id", "start_frame", "stop_frame"
    )


def deleted_frames(spark: SparkSession, root: str) -> DataFrame:
    """Distinct frames each media item marks as deleted (tokens trimmed, decimal integers only)."""
    return FR.deleted_frames(open_tables(spark, root).data)


def job_frame_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The inclusive frame range of each job, from its own segment."""
    return _job_frame_bounds(open_tables(spark, root))


def job_live_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each job's segment frames minus its media item's deleted frames."""
    return FR.job_live_frames(open_tables(spark, root))


def previous_live_frame(spark: SparkSession, root: str) -> DataFrame:
    """For each live frame, the job's previous live frame, bridging deleted runs."""
    return FR.previous_live_frame(job_live_frames(spark, root))


def job_frame_paths(spark: SparkSession, root: str) -> DataFrame:
    """The image path of every frame in each job's segment range that has an image."""
    return FR.job_frame_paths(open_tables(spark, root))


# --- annotations and tracks ----------------------------------------------------------


def shape_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every shape of a resolvable job with its image path and class name."""
    t = open_tables(spark, root)
    return _shape_labels(t, _job_context(t)).select("job_id", "frame", "file_name", "class", "points")


def track_keyframes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored keyframe with its image path, the track's class and its outside flag."""
    t = open_tables(spark, root)
    return _track_keyframes(t, _job_context(t)).select(
        "job_id", "track_id", "frame", "file_name", "class", "points", "outside"
    )


def fill_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track rows of every resolvable job: each live frame where a track is visible, with its points."""
    t = open_tables(spark, root)
    return TR.fill_tracks(t, _job_context(t)).select(
        "job_id", "track_id", "frame", "file_name", "class", "points"
    )


def track_spans(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of segment frames in which each track is visible (deleted frames ignored)."""
    t = open_tables(spark, root)
    return TR.track_spans(t, _job_context_by_segment(t))


def _job_context_by_segment(t: Tables) -> DataFrame:
    """Jobs with a segment (the task is not needed), for range-only track reports."""
    return (
        t.job.select(F.col("id").alias("job_id"), "segment_id")
        .join(t.segment.select(F.col("id").alias("segment_id"), "start_frame", "stop_frame"), "segment_id")
        .select("job_id", "start_frame", "stop_frame")
    )


def tracks_entering_segment(spark: SparkSession, root: str) -> DataFrame:
    """Tracks visible at their job's first frame because of a keyframe stored before it."""
    t = open_tables(spark, root)
    return TR.tracks_entering_segment(t, _job_context_by_segment(t))


def keyframes_off_live_frames(spark: SparkSession, root: str) -> DataFrame:
    """Keyframes on frames their job never exports: before, after or deleted."""
    return Q.keyframes_off_live_frames(open_tables(spark, root))


def track_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per live frame, tracks that appear, move, carry over or end, matched by track id."""
    t = open_tables(spark, root)
    ctx = _job_context(t)
    live = FR.previous_live_frame(FR.job_live_frames(t, ctx))
    return TR.track_changes(t, ctx, live)


def keyframes_by_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per job and frame, the sorted track ids of the keyframe rows stored there."""
    return Q.keyframes_by_frame(open_tables(spark, root))


def track_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per track: stored keyframes, visible live frames, first and last of them."""
    t = open_tables(spark, root)
    return TR.track_length_stats(t, _job_context(t))


def stitch_video_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One identity per object across the overlapping jobs of a video, for every exported track."""
    t = open_tables(spark, root)
    return O.stitch_video_tracks(t, _job_context(t))


def held_box_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where exported boxes lag behind moving objects, to find tracks that need more keyframes."""
    t = open_tables(spark, root)
    return D.held_box_drift(t, _job_context(t))


# --- data checks -------------------------------------------------------------------


def link_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling references per table and link, to vet a snapshot before export."""
    return Q.link_integrity_report(open_tables(spark, root))


def quarantine_unresolvable_annotations(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Unresolvable shapes and keyframes, written to their own table and read back."""
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "quarantine")
    Q.quarantine_unresolvable(t).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def annotation_geometry_check(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Shapes and keyframes with impossible coordinates, written to their own table and read back."""
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "bad-geometry")
    geometry_check(t).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far two exported jobs that label the same frames agree on the objects there."""
    t = open_tables(spark, root)
    return O.annotator_agreement(t, select_jobs(t, DEFAULT_PROJECTS))


def annotations_on_deleted_frames(spark: SparkSession, root: str) -> DataFrame:
    """Shapes and keyframes stored on frames their media item marks as deleted."""
    return Q.annotations_on_deleted_frames(open_tables(spark, root))


def shapes_outside_segment(spark: SparkSession, root: str) -> DataFrame:
    """Shapes whose frame lies outside their job's segment range."""
    return Q.shapes_outside_segment(open_tables(spark, root))


def repeated_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shape rows stored more than once, with their number of copies."""
    return Q.repeated_shapes(open_tables(spark, root))


def conflicting_keyframes(spark: SparkSession, root: str) -> DataFrame:
    """Track frames holding several keyframe rows: repeats versus conflicting geometry."""
    return Q.conflicting_keyframes(open_tables(spark, root))


def malformed_deleted_frames(spark: SparkSession, root: str) -> DataFrame:
    """Media items whose deleted-frame text holds unclean or repeated tokens."""
    return Q.malformed_deleted_frames(open_tables(spark, root))


def job_segment_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose id differs from their segment id, and what segment carries the job's id."""
    return Q.job_segment_id_mismatch(open_tables(spark, root))


def label_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Class names equal after Unicode compatibility form, case folding and blank cleanup."""
    return Q.label_name_variants(open_tables(spark, root))


def unknown_stage_values(spark: SparkSession, root: str) -> DataFrame:
    """Stage values other than annotation, validation and acceptance, with job counts."""
    return Q.unknown_stage_values(open_tables(spark, root))


# --- statistics ----------------------------------------------------------------------


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct images per project, class and kind of the all-stage export."""
    return S.class_counts(E.all_stage_rows(open_tables(spark, root)))


def images_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Distinct images and rows per class of the accepted export."""
    return S.images_per_class(E.validated_rows(open_tables(spark, root)))


def approx_images_per_class(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct images per class of the all-stage export."""
    return S.approx_images_per_class(E.all_stage_rows(open_tables(spark, root)))


def approx_objects_per_image_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles and exact maximum of rows per image, per project."""
    return S.approx_objects_per_image_quantiles(E.all_stage_rows(open_tables(spark, root)))


def job_progress_summary(spark: SparkSession, root: str) -> DataFrame:
    """Jobs, live frames, shapes and tracks per project and stage, to monitor progress."""
    t = open_tables(spark, root)
    return S.job_progress_summary(t, _job_context(t))


def job_export_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and images per job of the accepted export, to spot jobs whose output changed."""
    return S.job_export_counts(E.validated_rows(open_tables(spark, root)))


def objects_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Shape and track rows on each image of the accepted export, per job."""
    return S.objects_per_image(E.validated_rows(open_tables(spark, root)))


def job_frame_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per job of the all-stage export: live frames, labelled live frames and their share."""
    t = open_tables(spark, root)
    jobs = select_jobs(t, DEFAULT_PROJECTS)
    return S.job_frame_coverage(t, jobs, E.export_rows(t, jobs))


def unlabeled_live_frames(spark: SparkSession, root: str) -> DataFrame:
    """Live frames with an image but no exported object in accepted jobs (negative examples)."""
    t = open_tables(spark, root)
    jobs = select_jobs(t, DEFAULT_PROJECTS, stage=ACCEPTANCE)
    return S.unlabeled_live_frames(t, jobs, E.export_rows(t, jobs))


def daily_job_updates(spark: SparkSession, root: str) -> DataFrame:
    """Jobs updated per UTC day and verbatim stage."""
    return S.daily_job_updates(open_tables(spark, root).job)


# --- reports from the log of job changes ---------------------------------------------


def review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per project, how long jobs take to be accepted and how many are sent back."""
    t = open_tables(spark, root)
    return C.review_turnaround(C.changes_of_jobs(read_job_changes(spark, root), _job_context(t)))


def daily_stage_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Jobs standing in each stage at the end of every day, per project."""
    t = open_tables(spark, root)
    return C.stage_backlog(C.changes_of_jobs(read_job_changes(spark, root), _job_context(t)))


def daily_dataset_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Jobs that entered, left or were revised in the accepted dataset, per day, with their row counts.

    Writes each day's rows of added and replaced jobs to ``rows`` and its
    withdrawn job ids to ``removed`` under ``target``, partitioned by day.
    """
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "dataset-changes")
    jobs = select_jobs(t, DEFAULT_PROJECTS)
    found = materialize(C.dataset_changes(C.changes_of_jobs(read_job_changes(spark, root), jobs)), "dataset-actions")
    current = found.where("action != 'remove'")
    rows = materialize(E.export_rows(t, jobs.join(current, "job_id", "left_semi")), "dataset-rows")
    current.select("day", "job_id").join(rows, "job_id").write.mode("overwrite").partitionBy("day").parquet(f"{target}/rows")
    found.where("action = 'remove'").select("day", "job_id").write.mode("overwrite").partitionBy("day").parquet(f"{target}/removed")
    counts = rows.groupBy("job_id").agg(F.count("*").alias("rows"))
    present = F.when(F.col("action") == "remove", 0).otherwise(F.coalesce("rows", F.lit(0)))
    return found.join(counts, "job_id", "left").select("day", "job_id", "action", present.cast("long").alias("rows"))


def dataset_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every row that the accepted dataset held, with its first and last day there, written as one table.

    ``changes.dataset_on`` reads the dataset of any day from it.
    """
    t = open_tables(spark, root)
    target = target or new_run_dir(spark, "dataset-history")
    jobs = select_jobs(t, DEFAULT_PROJECTS)
    periods = materialize(C.dataset_periods(C.changes_of_jobs(read_job_changes(spark, root), jobs)), "dataset-periods")
    rows = E.export_rows(t, jobs.join(periods, "job_id", "left_semi")).select("job_id", *E.EXPORT_COLUMNS)
    rows.join(periods, "job_id").write.parquet(target)
    return spark.read.parquet(target)
