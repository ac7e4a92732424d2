"""Streaming jobs over the job table and the keyframe table.

Each job reads a table folder as a file stream (new files are new rows),
checkpoints its progress and state under the shared folder, and writes each
micro-batch to its own ``batch_id=N`` folder with ``overwrite``: a batch
replayed after a restart rewrites the same folder, so output is exactly
once.  ``run_*`` helpers drain the available input (``availableNow``) and
return the result read back from the sink.
"""

from __future__ import annotations

import hashlib
import json
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark import cloudpickle

from framelabels.functions.dates import utc_day
from framelabels.operators.annotations import job_tracks
from framelabels.operators.jobs import ACCEPTANCE, DEFAULT_PROJECTS, job_context, select_jobs
from framelabels.operators.tracks import fill_states
from framelabels.plans.exports import export_rows
from framelabels.schema import CHANGE_SCHEMA, TABLE_SCHEMAS
from framelabels.session import configure, materialize, new_run_dir, staging
from framelabels.sources.tables import Tables, read_table, read_tables

# Python workers may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``<name>.parquet`` and ``<name>-*.parquet`` in ``root``.

    Each may be a file or a folder of files.  New rows arrive as new
    ``<name>-<n>.parquet``; a trigger takes all that have arrived, or
    ``files_per_trigger`` of them in arrival order.
    """
    stream = spark.readStream.schema(CHANGE_SCHEMA if name == "engine_jobchange" else TABLE_SCHEMAS[name])
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet("%s/{%s.parquet,%s-*.parquet}" % (root.rstrip("/"), name, name))


def static_tables(spark: SparkSession, root: str, streamed: str) -> Tables:
    """The source tables under ``root`` except ``streamed``, which is left empty."""
    frames = {
        name: spark.createDataFrame([], schema) if name == streamed else read_table(spark, root, name)
        for name, schema in TABLE_SCHEMAS.items()
    }
    return Tables(*frames.values())


def _batch_writer(target: str, build=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch) if build else batch
        out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def _drain(stream: DataFrame, mode: str, target: str, checkpoint: str, build=None) -> None:
    _drain_into(_batch_writer(target, build), stream, mode, checkpoint)


def _drain_into(write: Callable[[DataFrame, int], None], stream: DataFrame, mode: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema.add("batch_id", T.IntegerType()))


# --- running counts ------------------------------------------------------------------

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("stage", T.StringType()),
        T.StructField("jobs", T.LongType()),
    ]
)


def job_updates_daily(jobs: DataFrame) -> DataFrame:
    """Running count of job rows per UTC day and stage (no watermark: late rows count)."""
    return (
        jobs.where(F.col("updated_date").isNotNull())
        .groupBy(utc_day(F.col("updated_date")).alias("day"), "stage")
        .agg(F.count(F.lit(1)).cast("long").alias("jobs"))
    )


def run_job_updates_daily(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Drain the job stream into running daily counts; the latest count per key."""
    configure(spark)
    target = target or new_run_dir(spark, "stream-daily-counts")
    checkpoint = checkpoint or new_run_dir(spark, "stream-daily-counts-checkpoint")
    _drain(job_updates_daily(table_stream(spark, root, "engine_job")), "update", target, checkpoint)
    batches = _read_batches(spark, target, DAILY_SCHEMA)
    return batches.groupBy("day", "stage").agg(
        F.max_by("jobs", "batch_id").cast("long").alias("jobs")
    )


# --- export per arriving job ----------------------------------------------------------

STREAM_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("points", T.StringType()),
    ]
)


def _export_jobs(t: Tables, job_rows: DataFrame, project_ids=DEFAULT_PROJECTS) -> DataFrame:
    """Export rows of the accepted jobs among ``job_rows`` (source columns of engine_job).

    The id range of the batch's jobs (two numbers) is pushed into the shape
    and track scans, so clustered snapshots are read only where those jobs
    lie; the joins below do the exact selection.
    """
    tb = t.replace(job=job_rows.select(*TABLE_SCHEMAS["engine_job"].names))
    jobs = select_jobs(tb, project_ids, stage=ACCEPTANCE)
    return export_rows(_near_jobs(tb, jobs), jobs)


def _near_jobs(t: Tables, jobs: DataFrame) -> Tables:
    """``t`` with shapes and tracks limited to the range of the jobs' ids."""
    lo, hi = jobs.agg(F.min("job_id"), F.max("job_id")).first()
    if lo is None:
        return t
    between = F.col("job_id").between(lo, hi)
    return t.replace(shape=t.shape.where(between), track=t.track.where(between))


def run_accepted_export(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Export each accepted job of projects 32/34 as its row arrives in the job stream.

    Job rows are de-duplicated by id in the stream state, so a row delivered
    again after a restart adds nothing.
    """
    configure(spark)
    t = static_tables(spark, root, "engine_job")
    target = target or new_run_dir(spark, "stream-export")
    checkpoint = checkpoint or new_run_dir(spark, "stream-export-checkpoint")
    # A job may arrive in earlier stages first, so only accepted rows count as deliveries.
    jobs = table_stream(spark, root, "engine_job").where(F.col("stage") == ACCEPTANCE).dropDuplicates(["id"])

    def build(batch: DataFrame) -> DataFrame:
        return _export_jobs(t, batch).select("job_id", "file_name", "class", "points")

    _drain(jobs, "append", target, checkpoint, build)
    return _read_batches(spark, target, STREAM_EXPORT_SCHEMA).select(*STREAM_EXPORT_SCHEMA.names)


# --- daily export closed by a watermark ----------------------------------------------------

DAILY_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("points", T.StringType()),
    ]
)


def closed_day_jobs(jobs: DataFrame, delay: str = "1 day") -> DataFrame:
    """Job rows per UTC day, released once event time passes the day by ``delay``.

    Rows arriving after their day closed are dropped by the watermark.  Spark
    judges late rows against the previous micro-batch's watermark, so rows in
    the very batch that follows the watermark's advance may still be released;
    from the next batch on they are dropped.
    """
    keys = [c for c in TABLE_SCHEMAS["engine_job"].names if c != "updated_date"]
    return (
        jobs.withWatermark("updated_date", delay)
        .groupBy(F.window("updated_date", "1 day").alias("day_window"), *keys)
        .agg(F.max("updated_date").alias("updated_date"))
        .select(utc_day(F.col("day_window.start")).alias("day"), *TABLE_SCHEMAS["engine_job"].names)
    )


def run_daily_export_watermarked(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per closed UTC day, the export rows of accepted jobs updated that day."""
    configure(spark)
    t = static_tables(spark, root, "engine_job")
    target = target or new_run_dir(spark, "stream-daily-export")
    checkpoint = checkpoint or new_run_dir(spark, "stream-daily-export-checkpoint")

    def build(batch: DataFrame) -> DataFrame:
        rows = _export_jobs(t, batch)
        days = batch.select(F.col("id").alias("job_id"), "day")
        return rows.join(days, "job_id").select(*DAILY_EXPORT_SCHEMA.names)

    stream = closed_day_jobs(table_stream(spark, root, "engine_job", files_per_trigger))
    _drain(stream, "append", target, checkpoint, build)
    return _read_batches(spark, target, DAILY_EXPORT_SCHEMA).select(*DAILY_EXPORT_SCHEMA.names)


# --- accepted dataset that follows the log of job changes ----------------------------------


def latest_stages(changes: DataFrame) -> DataFrame:
    """Each job's stage after its latest change (by time, then id), however late that arrives."""
    return changes.groupBy("job_id").agg(F.max_by("stage", F.struct("updated_date", "id")).alias("stage"))


def read_accepted_dataset(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the jobs that stand accepted now, of a dataset kept by :func:`run_accepted_dataset`.

    A job's rows count if its latest decision accepted it and wrote them, so a
    batch shows as a whole once its decisions are written.
    """
    decisions = _read_batches(spark, f"{target}/jobs", DECISION_SCHEMA)
    current = decisions.groupBy("job_id").agg(F.max("batch_id").alias("batch_id"), F.max_by("accepted", "batch_id").alias("accepted"))
    rows = _read_batches(spark, f"{target}/rows", STREAM_EXPORT_SCHEMA)
    return rows.join(current.where("accepted"), ["job_id", "batch_id"], "left_semi").select(*STREAM_EXPORT_SCHEMA.names)


DECISION_SCHEMA = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("accepted", T.BooleanType())])


def run_accepted_dataset(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the dataset of accepted jobs current while job changes arrive.

    A job that becomes accepted is exported; one sent back is withdrawn; one
    changed while accepted is exported anew.  The stream's state is one stage
    per job.  Returns the dataset as it stands after all changes so far.
    """
    configure(spark)
    t = read_tables(spark, root)
    target = target or new_run_dir(spark, "stream-dataset")
    checkpoint = checkpoint or new_run_dir(spark, "stream-dataset-checkpoint")

    def publish(batch: DataFrame, batch_id: int) -> None:
        with staging(spark):
            decided = materialize(batch.select("job_id", F.coalesce(F.col("stage") == ACCEPTANCE, F.lit(False)).alias("accepted")), "decisions")
            jobs = select_jobs(t, DEFAULT_PROJECTS).join(decided.where("accepted"), "job_id", "left_semi")
            rows = export_rows(_near_jobs(t, jobs), jobs).select(*STREAM_EXPORT_SCHEMA.names)
            rows.write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")
            decided.write.mode("overwrite").parquet(f"{target}/jobs/batch_id={batch_id}")

    changes = table_stream(spark, root, "engine_jobchange", files_per_trigger)
    _drain_into(publish, latest_stages(changes), "update", checkpoint)
    return read_accepted_dataset(spark, target)


# --- keyframe fill as keyframes arrive ------------------------------------------------------

SPAN_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("key_frame", T.IntegerType()),
        T.StructField("next_frame", T.IntegerType()),
        T.StructField("visible", T.ArrayType(T.StringType())),
    ]
)
SPAN_STATE = T.StructType([T.StructField("known", T.StringType())])


def _mark(points: str) -> str:
    return hashlib.blake2b(points.encode(), digest_size=16).hexdigest()


def _follow_track(known: dict, arrived: dict[int, set[str]]) -> list[tuple]:
    """Spans ``(key_frame, next_frame, visible)`` that a track's new keyframes settle, shorten or open.

    ``known`` is updated: ``frames`` maps each keyframe seen to marks of its
    visible points, ``open`` holds the points of the last one.
    """
    frames = {int(f): set(marks) for f, marks in known["frames"].items()}
    last, held = max(frames, default=None), known["open"]
    new = {f: {p for p in points if _mark(p) not in frames.get(f, ())} for f, points in arrived.items()}
    order = sorted({*frames, *arrived})
    following = dict(zip(order, order[1:]))
    if last is not None:
        new[last] = new.get(last, set()) | set(held)
    out = []
    for frame, points in new.items():
        if frame in following and points:
            out.append((frame, following[frame], sorted(points)))
        before = bisect_left(order, frame) - 1
        # A keyframe between known ones ends the span before it, which was told to last longer.
        if frame not in frames and before >= 0 and order[before] in frames and order[before] != last:
            out.append((order[before], frame, []))
    end = order[-1]
    if end != last or new[end] != set(held):
        out.append((end, None, sorted(new[end])))
    for frame, points in arrived.items():
        frames.setdefault(frame, set()).update(map(_mark, points))
    known["frames"], known["open"] = {f: sorted(marks) for f, marks in frames.items()}, sorted(new[end])
    return out


#: Tracks with neighbouring ids that share a group and its state, as each group costs far more than a track.
TRACKS_TOGETHER = 64


def _settle_spans(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    arrived: dict[int, dict[int, set[str]]] = {}
    for rows in batches:
        for track, frame, outside, points in zip(rows["track_id"], rows["frame"], rows["outside"], rows["points"]):
            if outside is None or pd.isna(outside):
                continue
            entry = arrived.setdefault(int(track), {}).setdefault(int(frame), set())
            if not bool(outside) and points is not None:
                entry.add(points)
    spans = []
    if arrived:
        tracks = json.loads(state.get[0]) if state.exists else {}
        for track, frames in arrived.items():
            known = tracks.setdefault(str(track), {"frames": {}, "open": []})
            spans += [(track, *span) for span in _follow_track(known, frames)]
        state.update((json.dumps(tracks),))
    if spans:
        yield pd.DataFrame(spans, columns=SPAN_SCHEMA.names).astype({"next_frame": "Int32"})


def settled_spans(keyframes: DataFrame) -> DataFrame:
    """Stream of what new keyframes tell about their tracks' spans.

    ``visible`` points hold from ``key_frame`` until before ``next_frame``.  A
    row without points shortens spans of this keyframe told before.  A row
    without ``next_frame`` holds the points of the track's last keyframe so far.
    The state holds the tracks' keyframe numbers with short marks of their points.
    """
    together = F.floor(F.col("track_id") / TRACKS_TOGETHER).alias("tracks")
    return keyframes.where("track_id is not null").select(together, "track_id", "frame", "outside", "points").groupBy(
        "tracks"
    ).applyInPandasWithState(
        _settle_spans, SPAN_SCHEMA, SPAN_STATE, "append", GroupStateTimeout.NoTimeout
    )


FILL_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("frame", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("points", T.StringType()),
    ]
)


def fill_spans(t: Tables, spans: DataFrame) -> DataFrame:
    """Expand spans to the live frames (with images) of each track's job; ``key_frame`` is kept."""
    ctx = job_context(t).select("job_id", "data_id", "start_frame", "stop_frame")
    states = spans.withColumn("frame", F.col("key_frame")).join(job_tracks(t, ctx), "track_id")
    return fill_states(t, states).select(*FILL_SCHEMA.names, "key_frame")


def read_keyframe_fill(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """All frames of all tracks as far as the keyframes tell by now, of a fill kept by :func:`run_keyframe_fill`.

    Frames written too far because a keyframe came late are left out, and each
    track's last keyframe holds until its job's segment ends.
    """
    spans = _read_batches(spark, f"{target}/spans", SPAN_SCHEMA)
    frames = _read_batches(spark, f"{target}/frames", T.StructType([*FILL_SCHEMA.fields, SPAN_SCHEMA["key_frame"]]))
    shortened = spans.where("next_frame is not null and size(visible) = 0")
    ends = shortened.groupBy("track_id", "key_frame").agg(F.min("next_frame").alias("until"))
    settled = frames.join(ends, ["track_id", "key_frame"], "left").where("until is null or frame < until")
    last = spans.where("next_frame is null").groupBy("track_id").agg(F.max_by(F.struct("key_frame", "next_frame", "visible"), "batch_id").alias("span"))
    held = fill_spans(t, last.select("track_id", "span.*"))
    return settled.select(*FILL_SCHEMA.names).unionByName(held.select(*FILL_SCHEMA.names))


def run_keyframe_fill(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Fill tracks while keyframes stream in; a track's frames are written once its next keyframe is known.

    Keyframes may arrive in any order and repeatedly.  Returns the fill as it
    stands after all keyframes so far, equal to ``fill_tracks`` over them.
    """
    configure(spark)
    t = static_tables(spark, root, "engine_trackedshape")
    target = target or new_run_dir(spark, "stream-fill")
    checkpoint = checkpoint or new_run_dir(spark, "stream-fill-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written first and read back, so that the stream's state is advanced once a batch.
        batch.write.mode("overwrite").parquet(f"{target}/spans/batch_id={batch_id}")
        spans = spark.read.schema(SPAN_SCHEMA).parquet(f"{target}/spans/batch_id={batch_id}")
        settled = fill_spans(t, spans.where("next_frame is not null and size(visible) > 0"))
        settled.write.mode("overwrite").parquet(f"{target}/frames/batch_id={batch_id}")

    _drain_into(write, settled_spans(table_stream(spark, root, "engine_trackedshape", files_per_trigger)), "append", checkpoint)
    return read_keyframe_fill(spark, t, target)
