"""Writing, publishing, replacing and registering exports."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from framelabels.plans import runs
from framelabels.session import shared_dir
from tests.builders import one_job

SCHEMA = "job_id long, kind string, frame int, track_id long, file_name string, class string, points string"
# Made-up export rows, including quotes, commas, empty strings and NULLs.
ROWS = [
    (2, "track", 3, 9, "b.jpg", "car", "1,2,3,4"),
    (1, "shape", 5, None, 'q"uote.jpg', "", None),
    (1, "shape", 0, None, "a.jpg", "car", "1,2,3,4"),
    (1, "track", 0, 4, "a.jpg", "person", "5,6,7,8"),
    (1, "shape", 0, None, "a.jpg", "car", "1,2,3,4"),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def fresh():
    return tempfile.mkdtemp(prefix="framelabels-sink-")


def test_daily_run_stages_its_rows_once(spark):
    t = one_job(spark, 0, 3, None, [(1, 0, "1,2,3,4", False)], shapes=[(0, "5,6,7,8")])
    folder = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    counts = runs.run_daily(spark, t, "2024-01-06", f"{fresh()}/published", f"{fresh()}/all_labels.csv")
    assert {tuple(r) for r in counts.collect()} == {("validated", 5), ("all", 5)}
    staged = {name.rpartition("-")[0] for name in set(os.listdir(folder)) - before}
    assert staged - {"export-jobs", ""} == {"row-index"}
    assert len([name for name in set(os.listdir(folder)) - before if name.startswith("row-index")]) == 1
