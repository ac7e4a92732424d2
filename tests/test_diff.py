"""The per-job difference between the original-loop rows and the corrected rows."""

from collections import Counter

from framelabels.operators.jobs import select_jobs
from framelabels.plans import exports as E
from tests.test_loop_random import random_tables

KEY = ("job_id", "file_name", "class", "points")


def test_diff_is_exactly_the_bag_difference(spark):
    t = random_tables(spark, 9)
    jobs = select_jobs(t)
    ref = Counter(tuple(r[c] for c in KEY) for r in E.export_rows(t, jobs, "reference").collect())
    cor = Counter(tuple(r[c] for c in KEY) for r in E.export_rows(t, jobs, "corrected").collect())
    diff = {tuple(r[c] for c in KEY): r for r in E.reference_corrected_diff(t).collect()}
    assert diff
    for key in set(ref) | set(cor):
        if ref[key] == cor[key]:
            assert key not in diff
        else:
            row = diff[key]
            assert (row.reference_rows, row.corrected_rows) == (ref[key], cor[key])
            assert row.side == ("reference" if ref[key] > cor[key] else "corrected")
    assert set(diff) <= set(ref) | set(cor)
