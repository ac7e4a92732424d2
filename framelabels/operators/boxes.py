"""Boxes around annotations, and a join of boxes that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelabels.operators.geometry import coordinates

#: Two boxes show the same object if they share at least this part of the area they cover together.
#: The grid of :func:`join_overlapping` relies on a half or more.
LEAST_OVERLAP = 0.5


def box(points: Column) -> Column:
    """The smallest upright rectangle around ``x1,y1,x2,y2,...``; null unless that is an even count of numbers."""
    numbers = coordinates(points)
    xs, ys = F.filter(numbers, lambda _, k: k % 2 == 0), F.filter(numbers, lambda _, k: k % 2 == 1)
    sides = F.struct(
        F.array_min(xs).alias("x_min"), F.array_min(ys).alias("y_min"),
        F.array_max(xs).alias("x_max"), F.array_max(ys).alias("y_max"),
    )
    return F.when(numbers.isNotNull(), sides)


def area(b: Column) -> Column:
    return (b["x_max"] - b["x_min"]) * (b["y_max"] - b["y_min"])


def overlap(a: Column, b: Column) -> Column:
    """The common area of two boxes, divided by the area they cover together (one of them needs area)."""
    width = F.least(a["x_max"], b["x_max"]) - F.greatest(a["x_min"], b["x_min"])
    height = F.least(a["y_max"], b["y_max"]) - F.greatest(a["y_min"], b["y_min"])
    common = F.greatest(width, F.lit(0.0)) * F.greatest(height, F.lit(0.0))
    return common / (area(a) + area(b) - common)


def _size(b: Column) -> Column:
    return F.greatest(b["x_max"] - b["x_min"], b["y_max"] - b["y_min"])


def _middle(b: Column, axis: str) -> Column:
    return (b[f"{axis}_min"] + b[f"{axis}_max"]) / 2


def _cell(level: Column, x: Column, y: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), x.cast("long").alias("x"), y.cast("long").alias("y"))


def own_cell(b: Column) -> Column:
    """The grid cell of a box's middle, in a grid whose cells are one to two times as long as its longer side."""
    level = F.floor(F.log2(_size(b)))
    step = F.pow(F.lit(2.0), level + 1)
    return _cell(level, F.floor(_middle(b, "x") / step), F.floor(_middle(b, "y") / step))


def cells_in_reach(b: Column) -> Column:
    """Every :func:`own_cell` that a box overlapping ``b`` by half or more can have.

    Such a box has sides of half to twice the length, and a middle that is at
    most half the longer of both sides away.
    """
    size = _size(b)
    # A little slack keeps rounding from hiding a box that overlaps by exactly half.
    levels = F.sequence(F.floor(F.log2(size / 2.001)), F.floor(F.log2(size * 2.001)))

    def on_level(level: Column) -> Column:
        step = F.pow(F.lit(2.0), level + 1)
        reach = F.greatest(size, F.least(step, 2 * size)) * 0.5001

        def places(axis: str) -> Column:
            middle = _middle(b, axis)
            return F.sequence(F.floor((middle - reach) / step), F.floor((middle + reach) / step))

        return F.flatten(F.transform(places("x"), lambda x: F.transform(places("y"), lambda y: _cell(level, x, y))))

    return F.flatten(F.transform(levels, on_level))


def join_overlapping(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Rows of both sides with equal ``keys`` whose ``box`` overlaps by :data:`LEAST_OVERLAP` or more.

    Boxes meet in grid cells, so a crowded image isn't compared all against
    all.  Boxes that are null or have no area match nothing.  ``how`` is
    ``inner``, which adds the right side's columns as ``other_...``, or
    ``left_semi``, which stops at a row's first match.
    """
    near = left.where(area(F.col("box")) > 0).withColumn("_cell", own_cell(F.col("box")))
    others = right.where(area(F.col("box")) > 0).withColumn("_cell", F.explode(cells_in_reach(F.col("box"))))
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in others.columns))
    same = [F.col(k) == F.col(f"other_{k}") for k in [*keys, "_cell"]]
    found = near.join(others, [*same, overlap(F.col("box"), F.col("other_box")) >= LEAST_OVERLAP], how)
    return found.drop("_cell", "other__cell", *(f"other_{k}" for k in keys))
