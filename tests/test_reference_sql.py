"""Every job that has reference SQL returns the same bag of rows as DuckDB does."""

import os

import pytest

from framelabels.plans import runs
from framelabels.plans.sql import ORACLE_SQL
from framelabels.streaming import jobs as streams
from tests.compare import duck_bag, duck_connection, spark_bag

JOBS = {
    "stream_job_updates_daily": streams.run_job_updates_daily,
    "stream_accepted_export": streams.run_accepted_export,
    "stream_accepted_dataset": streams.run_accepted_dataset,
    "stream_keyframe_fill": streams.run_keyframe_fill,
}


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    job = JOBS.get(name) or getattr(runs, name)
    cols, got = spark_bag(job(spark, sf001))
    assert got == duck_bag(con, ORACLE_SQL[name], cols)
