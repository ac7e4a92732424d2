"""Frames of jobs: deleted frames, live frames, previous live frame, image paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelabels.functions.frames import check_mode, deleted_tokens, token_frame
from framelabels.operators.neighbors import DEFAULT_BLOCK, with_neighbor
from framelabels.sources.tables import Tables


def deleted_frames(data: DataFrame, mode: str = "corrected") -> DataFrame:
    """``(data_id, frame)``: distinct frames each media item marks as deleted.

    ``corrected`` trims tokens and reads decimal integers (``'07'`` is 7);
    ``reference`` only honours tokens written exactly as the frame number.
    Other tokens are ignored; NULL and ``''`` delete nothing.  Numbers past
    the item's size are kept.
    """
    check_mode(mode)
    return (
        data.select(
            F.col("id").alias("data_id"),
            F.explode(deleted_tokens(F.col("deleted_frames"))).alias("token"),
        )
        .select("data_id", token_frame(F.col("token"), mode).alias("frame"))
        .where(F.col("frame").isNotNull())
        .distinct()
    )


def expand_range(df: DataFrame, lo: str, hi: str, out: str = "frame", block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per integer in ``[lo, hi]`` (none when ``lo > hi``).

    Long ranges are first cut into blocks so that no generated array holds
    more than ``block`` values.
    """
    blo = F.floor(F.col(lo) / block).cast("long")
    bhi = F.floor(F.col(hi) / block).cast("long")
    x = df.where(F.col(lo) <= F.col(hi)).withColumn(
        "_xr_b", F.explode(F.sequence(blo, bhi))
    )
    start = F.greatest(F.col(lo), (F.col("_xr_b") * block).cast("int"))
    stop = F.least(F.col(hi), (F.col("_xr_b") * block + (block - 1)).cast("int"))
    return x.withColumn(out, F.explode(F.sequence(start, stop))).drop("_xr_b")


def frames_in_ranges(
    ranges: DataFrame,
    frames: DataFrame,
    key: str,
    lo: str,
    hi: str,
    frame: str = "frame",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Band join: each range row with every ``frames`` row of its ``key`` in ``[lo, hi]``.

    Ranges are spread over the frame blocks they touch and frames land in one
    block, so the join is an equi-join on ``(key, block)``: many ranges over
    one long media item never meet all of its frames, only those of the
    blocks they cover.
    """
    b = "_band_block"
    r = ranges.where(F.col(lo) <= F.col(hi)).withColumn(
        b,
        F.explode(
            F.sequence(F.floor(F.col(lo) / block).cast("long"), F.floor(F.col(hi) / block).cast("long"))
        ),
    )
    f = frames.withColumn(b, F.floor(F.col(frame) / block).cast("long"))
    return r.join(f, [key, b]).where(F.col(frame).between(F.col(lo), F.col(hi))).drop(b)


def live_frames(ctx: DataFrame, deleted: DataFrame) -> DataFrame:
    """Each job's segment frames minus its media item's deleted frames.

    ``ctx`` needs ``job_id, data_id, start_frame, stop_frame``; other columns
    are carried along.
    """
    frames = expand_range(ctx, "start_frame", "stop_frame", "frame")
    return frames.join(deleted, ["data_id", "frame"], "left_anti")


def job_live_frames(t: Tables, ctx: DataFrame | None = None) -> DataFrame:
    """``(job_id, frame)`` of every resolvable job's live frames."""
    from framelabels.operators.jobs import job_context

    ctx = job_context(t) if ctx is None else ctx
    return live_frames(
        ctx.select("job_id", "data_id", "start_frame", "stop_frame"), deleted_frames(t.data)
    ).select("job_id", "frame")


def previous_live_frame(live: DataFrame) -> DataFrame:
    """Add ``previous_frame``: the job's largest live frame below ``frame``."""
    return with_neighbor(live, ["job_id"], "frame", "previous_frame", "previous")


def job_frame_paths(t: Tables, ctx: DataFrame | None = None) -> DataFrame:
    """``(job_id, frame, file_name)`` for every image in each job's segment range."""
    from framelabels.operators.jobs import job_context

    ctx = job_context(t) if ctx is None else ctx
    ranges = ctx.select("job_id", "data_id", "start_frame", "stop_frame")
    images = t.image.select("data_id", "frame", F.col("path").alias("file_name"))
    return frames_in_ranges(ranges, images, "data_id", "start_frame", "stop_frame").select(
        "job_id", "frame", "file_name"
    )
