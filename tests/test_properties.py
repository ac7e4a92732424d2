"""Properties of the exports over the real snapshots."""

import os
from collections import Counter

import pytest

from framelabels.operators.jobs import select_jobs
from framelabels.operators.tracks import effective_keyframes
from framelabels.plans import exports as E
from framelabels.sources.tables import read_tables
from tests.builders import one_job


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.01"))


def bag(df, cols=E.EXPORT_COLUMNS):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_validated_is_a_sub_bag_of_all(tables):
    validated = bag(E.validated_rows(tables))
    everything = bag(E.all_stage_rows(tables))
    assert not validated - everything
    assert sum(validated.values()) > 0


def test_no_corrected_row_on_a_deleted_frame(spark, tables):
    from framelabels.operators.frames import deleted_frames

    rows = E.all_stage_rows(tables).join(
        select_jobs(tables).select("job_id", "data_id"), "job_id"
    )
    assert rows.join(deleted_frames(tables.data), ["data_id", "frame"]).count() == 0


def test_result_does_not_depend_on_partitioning(spark, tables):
    before = bag(E.validated_rows(tables))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = bag(E.validated_rows(tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_block_size_does_not_change_states(tables):
    cols = ("track_id", "frame", "visible", "next_frame")
    small = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                    for r in effective_keyframes(tables.keyframe, block=3).collect())
    large = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols))
                    for r in effective_keyframes(tables.keyframe).collect())
    assert small == large


def test_modes_agree_on_clean_input(spark):
    a, b = "1,1,2,2", "3,3,4,4"
    t = one_job(spark, 0, 9, "4,5", [(1, 0, a, False), (1, 3, b, False), (2, 2, a, False), (2, 7, b, True)],
                shapes=[(1, a), (8, b)])
    jobs = select_jobs(t, stage="acceptance")
    assert bag(E.export_rows(t, jobs, "reference")) == bag(E.export_rows(t, jobs, "corrected"))


def test_export_raw_keeps_outside_keyframes_and_repeats(spark):
    a = "1,1,2,2"
    t = one_job(spark, 0, 4, "1", [(1, 0, a, False), (1, 0, a, False), (1, 1, a, True)], shapes=[(1, a)])
    got = bag(E.raw_rows(t, "2024-01-05"), ("frame", "kind"))
    assert got == Counter({(0, "track"): 2, (1, "track"): 1, (1, "shape"): 1})
    assert E.raw_rows(t, "2024-01-04").count() == 0
