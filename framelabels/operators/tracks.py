"""Tracks: keyframe states, the step fill, visible spans and frame-to-frame changes.

A track is stored as sparse keyframes.  A keyframe whose ``outside`` flag is
non-NULL is *effective*; the state of a track at frame ``f`` is the set of
effective keyframes on the latest frame ``g <= f`` that has any, and the
track is visible at ``f`` when that set holds an ``outside = false`` row.
The fill holds each state's points until the track's next effective
keyframe -- a step function, not an interpolation.

Plan shape: keyframes are shuffled once by ``(track_id, frame block)``,
collapsed to one row per ``(track, frame)``, given the next effective frame
by a block-stitched ``lead`` (no single task ever holds a whole track), and
only then expanded to frames.  Ranges meet the live images of their media item
by ``(data_id, frame block)``, which spreads one long video over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.operators.annotations import images, job_tracks, track_keyframes
from framelabels.operators.frames import deleted_frames, expand_range, frames_in_ranges
from framelabels.operators.jobs import job_frame_bounds
from framelabels.operators.neighbors import DEFAULT_BLOCK, block_of, with_neighbor, with_position
from framelabels.session import materialize
from framelabels.sources.tables import Tables

def effective_keyframes(keyframes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per ``(track_id, frame)`` holding an effective keyframe.

    Columns: ``track_id, frame, visible`` (sorted distinct points of the
    ``outside = false`` rows; empty when all are outside) and ``next_frame``
    (the track's next effective frame, NULL for the last).
    """
    kf = (
        keyframes.where(F.col("outside").isNotNull())
        .select("track_id", "frame", "outside", "points")
        .withColumn("_blk", block_of("frame", block))
        .repartition("track_id", "_blk")
    )
    eff = kf.groupBy("track_id", "_blk", "frame").agg(
        F.array_sort(F.collect_set(F.when(~F.col("outside"), F.col("points")))).alias("visible")
    )
    return with_neighbor(
        eff, ["track_id"], "frame", "next_frame", "next", block, block_col="_blk"
    ).drop("_blk")


# Frames of a block in which visible ranges meet images; near the usual length of a range, so
# that a short one meets few images beyond its own.
FILL_BLOCK = 64


def track_states(
    t: Tables,
    ctx: DataFrame,
    block: int = DEFAULT_BLOCK,
    selective: bool = False,
    require_label: bool = True,
) -> DataFrame:
    """Effective keyframe states of the tracks of ``ctx``'s jobs.

    Tracks need an existing label.  ``selective`` says ``ctx`` holds a small
    part of all jobs (an export's selection), worth filtering keyframes for
    before their shuffle.  ``require_label=False`` keeps tracks whose label is
    missing.  Columns: the ``ctx`` columns, ``track_id, class, frame,
    visible, next_frame``.
    """
    tracks = job_tracks(t, ctx, require_label)
    keyframes = t.keyframe
    if selective:
        keyframes = keyframes.join(tracks.select("track_id"), "track_id", "left_semi")
    return effective_keyframes(keyframes, block).join(tracks, "track_id")


def visible_ranges(states: DataFrame) -> DataFrame:
    """Frame ranges ``[lo, hi]`` of visible states clipped to the job's segment."""
    hi = F.least(
        F.coalesce(F.col("next_frame") - 1, F.col("stop_frame")), F.col("stop_frame")
    )
    return (
        states.where(F.size("visible") > 0)
        .withColumn("lo", F.greatest(F.col("frame"), F.col("start_frame")))
        .withColumn("hi", hi)
        .where(F.col("lo") <= F.col("hi"))
    )


def visible_frames(
    t: Tables, ctx: DataFrame, deleted: DataFrame | None = None, require_label: bool = True
) -> DataFrame:
    """One row per track and live frame where it is visible (no image needed).

    Columns: ``ctx`` columns, ``track_id, class, frame`` (the live frame),
    ``key_frame`` (the state's keyframe frame) and ``visible``.
    """
    deleted = deleted_frames(t.data) if deleted is None else deleted
    ranges = visible_ranges(track_states(t, ctx, require_label=require_label)).withColumnRenamed(
        "frame", "key_frame"
    )
    frames = expand_range(ranges, "lo", "hi", "frame").drop("lo", "hi", "next_frame")
    return frames.join(deleted, ["data_id", "frame"], "left_anti")


def fill_tracks(
    t: Tables, ctx: DataFrame, deleted: DataFrame | None = None, selective: bool = False
) -> DataFrame:
    """Track rows of an export: one per track, live frame and visible point set.

    A row needs the frame's image; its ``file_name`` is that image's path.
    Live images are joined to the visible ranges before these are expanded, so
    points cross the network once per range and block, not once per frame.
    Columns: ``ctx`` columns, ``track_id, frame, file_name, class, points``.
    """
    return fill_states(t, track_states(t, ctx, selective=selective), deleted)


def fill_states(t: Tables, states: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Expand track states (see :func:`track_states`) to the live frames they hold on.

    Columns: those of ``states`` without ``visible`` and ``next_frame``, with
    ``frame`` the live frame, and ``file_name`` and ``points`` added.
    """
    deleted = deleted_frames(t.data) if deleted is None else deleted
    live = images(t).join(deleted, ["data_id", "frame"], "left_anti")
    ranges = visible_ranges(states).drop("frame", "next_frame")
    return (
        frames_in_ranges(ranges, live, "data_id", "lo", "hi", block=FILL_BLOCK)
        .withColumn("points", F.explode("visible"))
        .drop("visible", "lo", "hi")
    )


def track_spans(t: Tables, ctx: DataFrame, require_label: bool = False) -> DataFrame:
    """Maximal runs of frames of the segment range in which a track is visible.

    Deleted frames are ignored.  A run starts at a visible state whose
    preceding effective keyframe is not visible (or absent) and ends before
    the next invisible state (or at the segment end).
    """
    states = track_states(t, ctx, require_label=require_label).withColumn(
        "is_visible", F.size("visible") > 0
    )
    states = with_neighbor(
        states, ["track_id"], "frame", {"prev_visible": "is_visible"}, "previous"
    )
    starts = states.where(
        F.col("is_visible") & ~F.coalesce(F.col("prev_visible"), F.lit(False))
    ).withColumn("kind", F.lit("start"))
    stops = states.where(~F.col("is_visible")).withColumn("kind", F.lit("stop"))
    marks = starts.unionByName(stops).drop("next_frame")
    marks = with_neighbor(marks, ["track_id"], "frame", "next_mark", "next")
    hi = F.least(F.coalesce(F.col("next_mark") - 1, F.col("stop_frame")), F.col("stop_frame"))
    return (
        marks.where(F.col("kind") == "start")
        .select(
            "job_id",
            "track_id",
            F.greatest(F.col("frame"), F.col("start_frame")).alias("span_start"),
            hi.alias("span_end"),
        )
        .where(F.col("span_start") <= F.col("span_end"))
    )


def tracks_entering_segment(t: Tables, ctx: DataFrame, require_label: bool = False) -> DataFrame:
    """Tracks visible at their job's first frame thanks to a keyframe stored before it."""
    states = track_states(t, ctx, require_label=require_label)
    return states.where(
        (F.col("frame") < F.col("start_frame"))
        & (F.col("next_frame").isNull() | (F.col("next_frame") > F.col("start_frame")))
        & (F.size("visible") > 0)
    ).select("job_id", "track_id", F.col("frame").alias("seed_frame"), "start_frame")


def track_changes(t: Tables, ctx: DataFrame, live: DataFrame) -> DataFrame:
    """Frame-to-frame matching of tracks by id over each job's live frames.

    ``live`` holds ``(job_id, frame, previous_frame)``.  For each live frame
    with a previous one, a track visible at either gets ``new``, ``ended``,
    ``updated`` (keyframe on the frame) or ``carried``.

    The visible frames are computed once: each visible ``(track, f)`` speaks
    for frame ``f`` (if ``f`` has a previous live frame) and for the next
    live frame after ``f``; one aggregation per ``(job, track, frame)`` then
    sees both sides, which is the full outer match without a self-join.
    """
    following = live.where(F.col("previous_frame").isNotNull()).select(
        "job_id", F.col("previous_frame").alias("frame"), F.col("frame").alias("next_frame")
    )
    frames = live.select(
        "job_id", "frame", F.col("previous_frame").isNotNull().alias("has_previous")
    ).join(following, ["job_id", "frame"], "left")
    vis = visible_frames(t, ctx, require_label=False).select("job_id", "track_id", "frame", "key_frame")
    roles = vis.join(frames, ["job_id", "frame"]).select(
        "job_id",
        "track_id",
        F.explode(
            F.array(
                F.struct(
                    F.when(F.col("has_previous"), F.col("frame")).alias("at"),
                    F.lit("current").alias("role"),
                    (F.col("key_frame") == F.col("frame")).alias("keyed"),
                ),
                F.struct(
                    F.col("next_frame").alias("at"),
                    F.lit("previous").alias("role"),
                    F.lit(False).alias("keyed"),
                ),
            )
        ).alias("r"),
    ).where(F.col("r.at").isNotNull())
    sides = roles.groupBy("job_id", "track_id", F.col("r.at").alias("frame")).agg(
        F.max(F.col("r.role") == "previous").alias("before"),
        F.max(F.col("r.role") == "current").alias("now"),
        F.max("r.keyed").alias("keyed"),
    )
    change = (
        F.when(~F.col("before"), F.lit("new"))
        .when(~F.col("now"), F.lit("ended"))
        .when(F.col("keyed"), F.lit("updated"))
        .otherwise(F.lit("carried"))
    )
    return sides.select("job_id", "frame", "track_id", change.alias("change"))


def track_length_stats(t: Tables, ctx: DataFrame) -> DataFrame:
    """Per track: stored keyframes, visible live frames, first and last of them."""
    tracks = job_tracks(t, ctx).select("job_id", "track_id")
    stored = t.keyframe.groupBy("track_id").agg(F.count(F.lit(1)).alias("keyframes"))
    vis = visible_frames(t, ctx).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("visible_frames"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
    )
    return (
        tracks.join(stored, "track_id", "left")
        .join(vis, "track_id", "left")
        .select(
            "job_id",
            "track_id",
            F.coalesce("keyframes", F.lit(0)).cast("long").alias("keyframes"),
            F.coalesce("visible_frames", F.lit(0)).cast("long").alias("visible_frames"),
            "first_frame",
            "last_frame",
        )
    )


def reference_track_rows(t: Tables, ctx: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Track rows exactly as the original per-job loop produced them.

    Reproduced behaviours:

    * frames visited run from ``start`` to ``stop - start`` of the segment
      whose id equals the job id, minus frames whose exact text is a token of
      the deleted list;
    * before the first visited frame (unless it is 0) the track state is
      seeded from the raw keyframes of frame ``start - 1`` (or frame 0 when
      the first frames are deleted), whatever their flags;
    * keyframes on visited frames with a non-NULL flag replace the state;
      a carried row takes the path of the image at *list position* ``f`` of
      the task's frames (rows past the list are dropped);
    * rows are distinct per frame except on frame 0;
    * every keyframe on a frame that is not visited is emitted as stored.

    Keyframes count only when they have an image row and a labelled track.
    Jobs without bounds visit nothing.  Visited frames are never listed per
    job: the first one comes from a handful of candidates (the range start
    and the frames after deleted ones), and only carried spans are expanded.
    Columns: ``ctx`` columns, ``track_id, frame, file_name, class, points``.
    """
    bounds = job_frame_bounds(t, "reference")
    ref_task = (
        t.job.select(F.col("id").alias("job_id"))
        .join(t.segment.select(F.col("id").alias("job_id"), "task_id"), "job_id")
        .join(t.task.select(F.col("id").alias("task_id"), F.col("data_id").alias("ref_data_id")), "task_id")
        .select("job_id", "ref_data_id")
    )
    jobs = (
        ctx.drop("start_frame", "stop_frame")
        .join(bounds, "job_id", "left")
        .join(ref_task, "job_id", "left")
        .withColumn("end_frame", F.col("stop_frame") - F.col("start_frame"))
    )
    deleted = deleted_frames(t.data, "reference")
    ranges = jobs.select("job_id", "data_id", "start_frame", "end_frame")
    deleted_in = frames_in_ranges(ranges, deleted, "data_id", "start_frame", "end_frame").select(
        "job_id", "frame", "end_frame"
    )
    candidates = ranges.where(F.col("start_frame") <= F.col("end_frame")).select(
        "job_id", F.col("start_frame").alias("frame")
    ).unionByName(
        deleted_in.where(F.col("frame") < F.col("end_frame")).select(
            "job_id", (F.col("frame") + 1).alias("frame")
        )
    )
    first = (
        candidates.join(deleted_in.select("job_id", "frame"), ["job_id", "frame"], "left_anti")
        .groupBy("job_id")
        .agg(F.min("frame").alias("first_visited"))
    )
    seed = (
        F.when(F.col("first_visited").isNull() | (F.col("first_visited") == 0), F.lit(None))
        .when(F.col("first_visited") == F.col("start_frame"), F.col("start_frame") - 1)
        .otherwise(F.lit(0))
        .cast("int")
    )
    # One row per job, read by every branch below: written once to the shared folder.
    jobs = materialize(jobs.join(first, "job_id", "left").withColumn("seed_frame", seed), "loop-jobs")

    flagged = deleted.withColumn("ref_deleted", F.lit(True))
    kf = track_keyframes(t, jobs).join(flagged, ["data_id", "frame"], "left")
    visited = (
        F.col("first_visited").isNotNull()
        & F.col("frame").between(F.col("start_frame"), F.col("end_frame"))
        & F.col("ref_deleted").isNull()
    )
    per_frame = kf.groupBy("job_id", "track_id", "frame").agg(
        F.first(visited).alias("in_visited"),
        F.first("seed_frame").alias("seed_frame"),
        F.first("file_name").alias("own_path"),
        F.first("class").alias("class"),
        F.collect_list("points").alias("stored"),
        F.collect_list(F.when(~F.col("outside"), F.col("points"))).alias("own_all"),
        F.max(F.col("outside").isNotNull()).alias("effective"),
        F.array_sort(F.collect_set(F.struct("points", "outside"))).alias("entries"),
    )
    out_cols = list(ctx.columns) + ["track_id", "frame", "file_name", "class", "points"]
    job_cols = jobs.drop("seed_frame")

    passthrough = (
        per_frame.where(~F.col("in_visited"))
        .select("job_id", "track_id", "frame", F.col("own_path").alias("file_name"), "class",
                F.explode("stored").alias("points"))
        .join(job_cols, "job_id")
        .select(*out_cols)
    )

    is_seed = F.col("frame") == F.col("seed_frame")
    states = per_frame.where((F.col("in_visited") & F.col("effective")) | is_seed).select(
        "job_id",
        "track_id",
        "frame",
        "class",
        "own_path",
        F.when(is_seed, F.lit(None))
        .when(F.col("frame") == 0, F.col("own_all"))
        .otherwise(F.array_distinct("own_all"))
        .alias("own"),
        F.when(is_seed, F.col("entries"))
        .otherwise(
            F.transform(
                F.array_distinct("own_all"),
                lambda p: F.struct(p.alias("points"), F.lit(False).alias("outside")),
            )
        )
        .alias("carry"),
    )
    states = with_neighbor(states, ["job_id", "track_id"], "frame", "next_frame", "next", block)
    states = states.join(job_cols, "job_id")

    own_rows = states.where(F.col("own").isNotNull()).select(
        *ctx.columns,
        "track_id",
        "frame",
        F.col("own_path").alias("file_name"),
        "class",
        F.explode("own").alias("points"),
    )
    carried = (
        states.withColumn("lo", F.greatest(F.col("frame") + 1, F.col("start_frame")))
        .withColumn(
            "hi",
            F.least(F.coalesce(F.col("next_frame") - 1, F.col("end_frame")), F.col("end_frame")),
        )
        .drop("frame")
    )
    carried = expand_range(carried, "lo", "hi", "frame").join(deleted, ["data_id", "frame"], "left_anti")
    ref_images = (
        t.image.select(F.col("data_id").alias("ref_data_id"), "frame", "path")
        .join(jobs.select("ref_data_id").distinct(), "ref_data_id", "left_semi")
        .dropDuplicates(["ref_data_id", "frame"])
    )
    positions = with_position(ref_images, ["ref_data_id"], "frame", "pos", block).select(
        "ref_data_id", F.col("pos").cast("int").alias("frame"), F.col("path").alias("file_name")
    )
    carried_rows = (
        carried.join(positions, ["ref_data_id", "frame"])
        .withColumn("entry", F.explode("carry"))
        .select(*out_cols[:-1], F.col("entry.points").alias("points"))
    )
    return own_rows.unionByName(carried_rows).unionByName(passthrough)
