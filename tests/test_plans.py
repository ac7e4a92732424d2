"""Physical plans of the main jobs: no cartesian products, nested loops or Python rows."""

import os

import pytest

from framelabels.plans import exports as E
from framelabels.plans import runs
from framelabels.sources.tables import read_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mode", ["corrected", "reference"])
def test_exports_stay_in_the_jvm(spark, data_root, mode):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(E.all_stage_rows(t, mode=mode))
    assert not [word for word in FORBIDDEN if word in plan]


@pytest.mark.parametrize("name", ["track_changes", "track_spans", "job_frame_coverage", "class_counts"])
def test_reports_stay_in_the_jvm(spark, data_root, name):
    plan = executed_plan(getattr(runs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = executed_plan(E.validated_rows(t))
    shape_scans = [line for line in plan.splitlines() if "engine_labeledshape" in line and "FileScan" in line]
    assert shape_scans
    for line in shape_scans:
        assert "occluded" not in line and "z_order" not in line and "source" not in line


def test_shapes_of_other_jobs_are_dropped_before_any_shuffle(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    t = read_tables(session, os.path.join(data_root, "sf0.001"))
    assert "BroadcastHashJoin [job_id" in executed_plan(E.all_stage_rows(t))


def test_neighbours_are_found_without_sorting_rows_to_aggregate_them(spark, data_root):
    plan = executed_plan(runs.previous_live_frame(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
