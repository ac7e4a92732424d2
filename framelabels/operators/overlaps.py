"""Jobs that label the same frames: how far they agree, and which of their tracks show one object.

Segments of a video overlap, and several tasks can use one media item.  Only the
frames that two jobs share are looked at, so the work grows with the overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.operators.annotations import shape_labels
from framelabels.operators.boxes import box, join_overlapping
from framelabels.operators.components import connected_components
from framelabels.operators.frames import deleted_frames, frames_in_ranges
from framelabels.operators.neighbors import DEFAULT_BLOCK
from framelabels.operators.tracks import fill_tracks
from framelabels.session import materialize
from framelabels.sources.tables import Tables


def jobs_sharing_frames(t: Tables, jobs: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every two ``jobs`` of one media item that share a live frame, once, with ``job_a < job_b``.

    Columns: ``job_a, job_b, data_id``, the shared range ``start_frame,
    stop_frame`` and ``frames``, how many of its frames aren't deleted.  Frames
    are counted, not listed.
    """
    ranges = jobs.where("start_frame <= stop_frame").select("job_id", "data_id", "start_frame", "stop_frame")
    blocks = F.sequence(F.floor(F.col("start_frame") / block), F.floor(F.col("stop_frame") / block))
    placed = ranges.withColumn("_block", F.explode(blocks))
    a, b = placed.alias("a"), placed.alias("b")
    start = F.greatest("a.start_frame", "b.start_frame")
    stop = F.least("a.stop_frame", "b.stop_frame")
    met = (F.col("a.data_id") == F.col("b.data_id")) & (F.col("a._block") == F.col("b._block"))
    # Two ranges meet in every block that they share; the one where their overlap starts counts.
    pairs = a.join(b, met & (F.col("a.job_id") < F.col("b.job_id")) & (start <= stop)).where(
        F.floor(start / block) == F.col("a._block")
    ).select(
        F.col("a.job_id").alias("job_a"), F.col("b.job_id").alias("job_b"), "a.data_id",
        start.alias("start_frame"), stop.alias("stop_frame"),
    )
    gone = frames_in_ranges(pairs, deleted_frames(t.data), "data_id", "start_frame", "stop_frame", block=block)
    gone = gone.groupBy("job_a", "job_b").agg(F.count("*").alias("gone"))
    frames = F.col("stop_frame") - F.col("start_frame") + 1 - F.coalesce("gone", F.lit(0))
    return pairs.join(gone, ["job_a", "job_b"], "left").withColumn("frames", frames.cast("long")).drop("gone").where("frames > 0")


def _sides(pairs: DataFrame) -> DataFrame:
    """Each pair twice, as the job context of either job limited to the shared range."""
    first = pairs.withColumns({"job_id": F.col("job_a"), "is_a": F.lit(True)})
    second = pairs.withColumns({"job_id": F.col("job_b"), "is_a": F.lit(False)})
    return first.unionByName(second).drop("frames")


def annotator_agreement(t: Tables, jobs: DataFrame) -> DataFrame:
    """How many objects on shared frames have a counterpart in the other job.

    A counterpart has the same class on the same frame and a box overlapping by
    half or more.  Repeated rows count each time; rows without a readable box
    count as objects but match nothing.  One row per two jobs that share a live
    frame; ``agreement`` is null if neither has an object there.
    """
    pairs = materialize(jobs_sharing_frames(t, jobs), "job-pairs")
    sides, deleted = _sides(pairs), deleted_frames(t.data)
    columns = ["job_a", "job_b", "is_a", "frame", "class", "points"]
    shapes = shape_labels(t, sides).where(F.col("frame").between(F.col("start_frame"), F.col("stop_frame")))
    shapes = shapes.join(deleted, ["data_id", "frame"], "left_anti").select(columns)
    rows = shapes.unionByName(fill_tracks(t, sides, deleted, selective=True).select(columns))
    boxes = rows.groupBy(*columns[:-1], box(F.col("points")).alias("box")).agg(F.count("*").alias("n"))
    boxes = materialize(boxes, "boxes-on-shared-frames")

    first, second, keys = boxes.where("is_a"), boxes.where("not is_a"), ["job_a", "job_b", "frame", "class"]
    matched = join_overlapping(first, second, keys, "left_semi").unionByName(join_overlapping(second, first, keys, "left_semi"))

    def totals(frame: DataFrame, name: str) -> DataFrame:
        side = F.when(F.col("is_a"), F.col("n"))
        other = F.when(~F.col("is_a"), F.col("n"))
        return frame.groupBy("job_a", "job_b").agg(F.sum(side).alias(f"{name}_a"), F.sum(other).alias(f"{name}_b"))

    names = ["objects_a", "objects_b", "matched_a", "matched_b"]
    counted = (
        pairs.join(totals(boxes, "objects"), ["job_a", "job_b"], "left")
        .join(totals(matched, "matched"), ["job_a", "job_b"], "left")
        .select("job_a", "job_b", "frames", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names))
    )
    objects = F.col("objects_a") + F.col("objects_b")
    return counted.withColumn("agreement", F.when(objects > 0, (F.col("matched_a") + F.col("matched_b")) / objects))


def stitch_video_tracks(t: Tables, ctx: DataFrame) -> DataFrame:
    """One identity for the tracks of one object that several jobs of a video track.

    Tracks of two jobs show one object if they have the same class and, on a
    shared frame, boxes overlapping by half or more; chains of such tracks are
    one object too.  One row per track that :func:`fill_tracks` shows:
    ``track_id, job_id, object_id`` (the object's smallest track), ``tracks``
    (how many it has), ``first_frame`` and ``last_frame`` of the object.
    """
    sides = _sides(materialize(jobs_sharing_frames(t, ctx), "job-pairs"))
    shown = fill_tracks(t, sides, selective=True).select(
        "job_a", "job_b", "is_a", "frame", "class", "track_id", box(F.col("points")).alias("box")
    )
    shown = materialize(shown, "boxes-on-shared-frames")
    keys = ["job_a", "job_b", "frame", "class"]
    links = join_overlapping(shown.where("is_a"), shown.where("not is_a"), keys)
    objects = connected_components(links.select(F.col("track_id").alias("a"), F.col("other_track_id").alias("b")))

    spans = fill_tracks(t, ctx).groupBy("track_id", "job_id").agg(F.min("frame").alias("first"), F.max("frame").alias("last"))
    tracks = spans.join(objects.withColumnRenamed("node", "track_id"), "track_id", "left").select(
        "track_id", "job_id", "first", "last", F.coalesce("root", "track_id").alias("object_id")
    )
    tracks = materialize(tracks, "stitched-tracks")
    whole = tracks.groupBy("object_id").agg(
        F.count("*").alias("tracks"), F.min("first").alias("first_frame"), F.max("last").alias("last_frame")
    )
    return tracks.join(whole, "object_id").select("track_id", "job_id", "object_id", "tracks", "first_frame", "last_frame")
