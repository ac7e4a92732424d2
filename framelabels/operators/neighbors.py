"""Skew-safe neighbour lookups and dense numbering.

A window partitioned by a single key (a job, a track, a media item) puts the
whole key in one task; one long video or one busy job would then stall a
stage.  These helpers split each key into fixed-width blocks of the ordering
value, run the window per ``(key, block)``, and stitch block edges together
with a small per-block table, so a hot key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def block_of(order: str, block: int = DEFAULT_BLOCK):
    """The block number of an ordering value."""
    return F.floor(F.col(order) / F.lit(block)).cast("long")


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str | Mapping[str, str],
    direction: str = "next",
    block: int = DEFAULT_BLOCK,
    block_col: str | None = None,
) -> DataFrame:
    """Add columns taken from the next (or previous) row within ``keys``.

    Rows must be distinct on ``keys + [order]``.  ``out`` is either one output
    name, which receives the neighbour's ``order`` value, or a mapping from
    output names to the neighbour's source columns.  Missing neighbours give
    NULL.  ``block_col`` names an existing block column (``block_of``) when
    the caller already partitioned the data by ``keys + [block_col]``.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    outs = {out: order} if isinstance(out, str) else dict(out)
    keys = list(keys)
    b = block_col or "_nb_block"
    x = df if block_col else df.withColumn(b, block_of(order, block))
    w = Window.partitionBy(*keys, b).orderBy(order)
    step = F.lead if direction == "next" else F.lag
    srcs = list(dict.fromkeys([order, *outs.values()]))
    x = x.withColumn("_nb_has", step(F.col(order)).over(w).isNotNull())
    for name, src in outs.items():
        x = x.withColumn(f"_nb_in_{name}", step(F.col(src)).over(w))

    pick = F.min if direction == "next" else F.max
    if srcs == [order]:
        # Spark hashes groups to find an extreme number, but sorts all rows to find an extreme struct.
        row = F.struct(pick(order).alias(order))
    else:
        row = pick(F.struct(*[F.col(c).alias(c) for c in srcs]))
    edges = x.groupBy(*keys, b).agg(row.alias("_nb_row"))
    wb = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(*keys, b, step(F.col("_nb_row")).over(wb).alias("_nb_edge"))
    x = x.join(edges, [*keys, b], "left")
    for name, src in outs.items():
        x = x.withColumn(
            name,
            F.when(F.col("_nb_has"), F.col(f"_nb_in_{name}")).otherwise(F.col("_nb_edge")[src]),
        ).drop(f"_nb_in_{name}")
    x = x.drop("_nb_has", "_nb_edge")
    return x if block_col else x.drop(b)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the 0-based rank of ``order`` within ``keys``.

    Rows must be distinct on ``keys + [order]``.  Computed as a row number
    within each ``(key, block)`` plus the row count of all earlier blocks of
    the key, so no task holds a whole key.
    """
    keys = list(keys)
    b = "_pos_block"
    x = df.withColumn(b, block_of(order, block))
    w = Window.partitionBy(*keys, b).orderBy(order)
    x = x.withColumn("_pos_in", F.row_number().over(w) - 1)
    counts = x.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_pos_n"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *keys, b, F.coalesce(F.sum("_pos_n").over(wb), F.lit(0)).alias("_pos_before")
    )
    return (
        x.join(counts, [*keys, b], "left")
        .withColumn(out, (F.col("_pos_before") + F.col("_pos_in")).cast("long"))
        .drop(b, "_pos_in", "_pos_before")
    )
