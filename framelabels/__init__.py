"""framelabels: flat per-image label datasets from annotation tables, built on Spark.

The package reads the ten tables of an image/video labelling tool (projects,
tasks, segments, jobs, media items, images, labels, shapes, tracks and track
keyframes), selects annotation jobs, expands sparse track keyframes to every
live frame and publishes ``(file_name, class, points)`` datasets.

Layout:

* ``sources``    -- typed table readers (Parquet snapshots, JDBC) and writers
                    (CSV exports, publishing, catalog tables).
* ``functions``  -- column expressions (deleted-frame parsing, dates, names).
* ``operators``  -- DataFrame -> DataFrame building blocks (job selection,
                    frames, annotations, the track fill, data checks, stats).
* ``plans``      -- end-to-end jobs (exports, daily runs, backfills, reports).
* ``streaming``  -- Structured Streaming variants of the exports.
"""

from framelabels.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
