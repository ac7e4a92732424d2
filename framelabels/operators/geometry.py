"""Checks of stored coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelabels.sources.tables import Tables

#: A coordinate: digits with an optional sign, fraction and exponent, and blanks around it.
NUMBER = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"


def coordinates(points: Column) -> Column:
    """The numbers of ``x1,y1,x2,y2,...``; null unless there is an even count of nothing but numbers."""
    parts = F.split(points, ",")
    readable = (F.size(parts) % 2 == 0) & F.forall(parts, lambda p: p.rlike(NUMBER))
    return F.when(readable, F.transform(parts, lambda p: F.trim(p).try_cast("double")))


def geometry_check(t: Tables) -> DataFrame:
    """Shapes and keyframes whose coordinates can't be right, with the first check they fail.

    ``missing``, ``unreadable``, ``wrong_count`` (of points for the type),
    ``off_image`` (skipped without an image row) and ``no_area``.  Coordinates
    are reduced to their bounds first, so no join carries them.
    """
    none = F.lit(None).cast("long")
    shapes = t.shape.select(F.lit("shape").alias("kind"), "job_id", none.alias("track_id"), "frame", "type", "points")
    keyframes = t.keyframe.select(F.lit("keyframe").alias("kind"), none.alias("job_id"), "track_id", "frame", "type", "points")
    rows = shapes.unionByName(keyframes).withColumn("numbers", coordinates(F.col("points")))
    points = F.size("numbers") / 2
    early = (
        F.when(F.col("points").isNull() | F.col("points").rlike(r"^\s*$"), "missing")
        .when(F.col("numbers").isNull(), "unreadable")
        .when((F.col("type") == "rectangle") & (points != 2), "wrong_count")
        .when((F.col("type") == "polygon") & (points < 3), "wrong_count")
        .when((F.col("type") == "polyline") & (points < 2), "wrong_count")
    )
    xs = F.filter("numbers", lambda _, place: place % 2 == 0)
    ys = F.filter("numbers", lambda _, place: place % 2 == 1)
    bounds = rows.select(
        "kind", "job_id", "track_id", "frame", "type", early.alias("early"),
        F.array_min(xs).alias("left"), F.array_max(xs).alias("right"),
        F.array_min(ys).alias("top"), F.array_max(ys).alias("bottom"),
    )

    tracks = t.track.select(F.col("id").alias("track_id"), F.col("job_id").alias("track_job"))
    task = t.segment.select(F.col("id").alias("segment_id"), "task_id").join(
        t.task.select(F.col("id").alias("task_id"), "data_id"), "task_id"
    )
    media = t.job.select(F.col("id").alias("job_id"), "segment_id").join(task, "segment_id").select("job_id", "data_id")
    placed = (
        bounds.join(tracks, "track_id", "left")
        .withColumn("job_id", F.coalesce("job_id", "track_job"))
        .join(media, "job_id", "left")
        .join(t.image.select("data_id", "frame", "width", "height"), ["data_id", "frame"], "left")
    )
    off_image = (F.least("left", "top") < 0) | (F.col("right") > F.col("width")) | (F.col("bottom") > F.col("height"))
    flat = (F.col("left") == F.col("right")) | (F.col("top") == F.col("bottom"))
    reason = (
        F.when(F.col("early").isNotNull(), F.col("early"))
        .when(F.col("width").isNotNull() & off_image, "off_image")
        .when(F.col("type").isin("rectangle", "polygon") & flat, "no_area")
    )
    return placed.select("kind", "job_id", "track_id", "frame", "type", reason.alias("reason")).where("reason is not null")
