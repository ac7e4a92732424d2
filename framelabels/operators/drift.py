"""How far held track boxes lag behind moving objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.operators.annotations import images, job_tracks
from framelabels.operators.boxes import area, box, overlap
from framelabels.operators.frames import deleted_frames, frames_in_ranges
from framelabels.operators.neighbors import with_neighbor
from framelabels.operators.tracks import FILL_BLOCK
from framelabels.sources.tables import Tables


def held_box_drift(t: Tables, ctx: DataFrame) -> DataFrame:
    """Per two successive keyframes of a track, how well the first one's box fits until the second.

    The export holds a keyframe's box until the next; the object is taken to
    move evenly between both.  Only pairs count whose keyframes each show one
    readable box and nothing else, and that have exported frames in between.
    Columns: ``job_id, track_id, from_frame, to_frame, frames`` (exported frames
    in between), ``mean_overlap`` and ``min_overlap`` of held and moved box.
    """
    rows = t.keyframe.where("outside is not null").select("track_id", "frame", "outside", box(F.col("points")).alias("box"))
    keyframes = rows.groupBy("track_id", "frame").agg(
        (F.max("outside") | (F.count("box") < F.count("*"))).alias("unclear"), F.min("box").alias("box"), F.max("box").alias("other")
    )
    clear = ~F.col("unclear") & (F.col("box") == F.col("other")) & (area(F.col("box")) > 0)
    keyframes = keyframes.select("track_id", F.col("frame").alias("from_frame"), F.when(clear, F.col("box")).alias("held"))
    pairs = with_neighbor(keyframes, ["track_id"], "from_frame", {"to_frame": "from_frame", "next_held": "held"}, "next")
    pairs = pairs.where("held is not null and next_held is not null and to_frame > from_frame + 1")

    ranges = pairs.join(job_tracks(t, ctx.select("job_id", "data_id", "start_frame", "stop_frame")), "track_id").select(
        "job_id", "track_id", "data_id", "from_frame", "to_frame", "held", "next_held",
        F.greatest(F.col("from_frame") + 1, F.col("start_frame")).alias("lo"),
        F.least(F.col("to_frame") - 1, F.col("stop_frame")).alias("hi"),
    )
    live = images(t).select("data_id", "frame").join(deleted_frames(t.data), ["data_id", "frame"], "left_anti")
    between = frames_in_ranges(ranges, live, "data_id", "lo", "hi", block=FILL_BLOCK)
    way = (F.col("frame") - F.col("from_frame")) / (F.col("to_frame") - F.col("from_frame"))
    held, following = F.col("held"), F.col("next_held")
    moved = F.struct(*((held[s] + (following[s] - held[s]) * way).alias(s) for s in ("x_min", "y_min", "x_max", "y_max")))
    return (
        between.select("job_id", "track_id", "from_frame", "to_frame", overlap(held, moved).alias("fit"))
        .groupBy("job_id", "track_id", "from_frame", "to_frame")
        .agg(F.count("*").alias("frames"), F.avg("fit").alias("mean_overlap"), F.min("fit").alias("min_overlap"))
    )
