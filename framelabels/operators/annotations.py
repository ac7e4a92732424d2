"""Shapes and track keyframes joined to their image path and class name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.sources.tables import Tables


def labels(t: Tables) -> DataFrame:
    return t.label.select(F.col("id").alias("label_id"), F.col("name").alias("class"))


def images(t: Tables) -> DataFrame:
    return t.image.select("data_id", "frame", F.col("path").alias("file_name"))


def shape_labels(t: Tables, ctx: DataFrame) -> DataFrame:
    """Every shape of the jobs in ``ctx`` with its image path and class.

    Shapes need an existing label and an image row for their
    ``(data_id, frame)``; repeated rows stay.  Segment bounds and deleted
    frames are not applied here.  Carries every ``ctx`` column.
    """
    shapes = t.shape.select("job_id", "label_id", "frame", "points")
    return (
        shapes.join(ctx, "job_id")
        .join(labels(t), "label_id")
        .join(images(t), ["data_id", "frame"])
        .drop("label_id")
    )


def job_tracks(t: Tables, ctx: DataFrame, require_label: bool = True) -> DataFrame:
    """Tracks of the jobs in ``ctx`` with the class name.

    By default a track needs an existing label; with ``require_label=False``
    every track is kept and ``class`` is NULL when its label is missing.
    """
    tracks = t.track.select(F.col("id").alias("track_id"), "job_id", "label_id")
    how = "inner" if require_label else "left"
    return tracks.join(ctx, "job_id").join(labels(t), "label_id", how).drop("label_id")


def track_keyframes(t: Tables, ctx: DataFrame) -> DataFrame:
    """Every stored keyframe of the jobs' tracks with path, the track's class and flag.

    Keyframes need their track, the track's label and an image row for their
    ``(data_id, frame)``.  Repeats stay; outside keyframes are included.
    """
    kf = t.keyframe.select("track_id", "frame", "points", "outside")
    return kf.join(job_tracks(t, ctx), "track_id").join(images(t), ["data_id", "frame"])
