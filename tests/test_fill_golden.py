"""Hand-traced track fill cases, in corrected and reference mode.

Each case has one job over images 0-9 and one label.  Keyframes are
``(track, frame, points, outside)``; expected rows are ``(frame, points)``
pairs whose file name is the frame's image, compared as bags.
"""

from collections import Counter

import pytest

from framelabels.operators.jobs import select_jobs
from framelabels.plans.exports import export_rows
from tests.builders import one_job, path

A, B, C = "1,1,2,2", "3,3,4,4", "5,5,6,6"

# (start, stop, deleted, keyframes, reference rows, corrected rows)
CASES = {
    "step fill": (0, 4, "", [(1, 0, A, False), (1, 3, B, False)],
                  "0A 1A 2A 3B 4B", "0A 1A 2A 3B 4B"),
    "end and re-entry": (0, 5, "", [(1, 0, A, False), (1, 2, B, True), (1, 4, C, False)],
                         "0A 1A 4C 5C", "0A 1A 4C 5C"),
    "bridge deleted frames": (0, 4, "2,3", [(1, 0, A, False)], "0A 1A 4A", "0A 1A 4A"),
    "keyframe on deleted frame, visible": (0, 4, "2", [(1, 0, A, False), (1, 2, B, False)],
                                           "0A 1A 2B 3A 4A", "0A 1A 3B 4B"),
    "keyframe on deleted frame, outside": (0, 4, "2", [(1, 0, A, False), (1, 2, B, True)],
                                           "0A 1A 2B 3A 4A", "0A 1A"),
    "outside seed on deleted first frame": (0, 2, "0", [(1, 0, A, True)], "0A 1A 2A", ""),
    "early stop of the visited range": (2, 7, "", [(1, 2, A, False), (1, 7, B, True)],
                                        "2A 3A 4A 5A 7B", "2A 3A 4A 5A 6A"),
    "empty visited range": (5, 9, "", [(1, 5, A, False), (1, 8, B, False)],
                            "5A 8B", "5A 6A 7A 8B 9B"),
    "repeated keyframe on frame 0": (0, 2, "", [(1, 0, A, False), (1, 0, A, False)],
                                     "0A 0A 1A 2A", "0A 1A 2A"),
    "equal tracks both stay": (0, 1, "", [(1, 0, A, False), (2, 0, A, False)],
                               "0A 0A 1A 1A", "0A 0A 1A 1A"),
    "null flag": (0, 2, "", [(1, 0, A, False), (1, 1, B, None)], "0A 1A 2A", "0A 1A 2A"),
    "blank after comma": (0, 3, "1, 2", [(1, 0, A, False)], "0A 2A 3A", "0A 3A"),
    "seed before start": (2, 6, "", [(1, 1, A, False)], "1A 2A 3A 4A", "2A 3A 4A 5A 6A"),
    "tied keyframes": (0, 2, "", [(1, 1, A, False), (1, 1, B, False)],
                       "1A 1B 2A 2B", "1A 1B 2A 2B"),
}

LETTERS = {"A": A, "B": B, "C": C}


def expected(spec):
    return Counter((path(int(tok[:-1])), LETTERS[tok[-1]]) for tok in spec.split())


def exported(spark, case, mode):
    start, stop, deleted, keyframes, _, _ = CASES[case]
    t = one_job(spark, start, stop, deleted, keyframes)
    rows = export_rows(t, select_jobs(t, stage="acceptance"), mode).collect()
    return Counter((r["file_name"], r["points"]) for r in rows)


@pytest.mark.parametrize("case", sorted(CASES))
def test_corrected(spark, case):
    assert exported(spark, case, "corrected") == expected(CASES[case][5])


@pytest.mark.parametrize("case", sorted(CASES))
def test_reference(spark, case):
    assert exported(spark, case, "reference") == expected(CASES[case][4])


def test_segment_of_job_id(spark):
    # Job 1 works on segment 2 (frames 0-4); job 2 on segment 1 (frames 0-1).
    t = one_job(
        spark, 0, 4, "", [(1, 0, A, False)], job_id=1, segment_id=2,
        extra_segments=[(1, 1, 0, 1)],
        extra_jobs=[(2, 1, "annotation", "completed", None)],
    )
    jobs = select_jobs(t, stage="acceptance")
    ref = Counter((r["file_name"], r["points"]) for r in export_rows(t, jobs, "reference").collect())
    cor = Counter((r["file_name"], r["points"]) for r in export_rows(t, jobs, "corrected").collect())
    assert ref == expected("0A 1A")
    assert cor == expected("0A 1A 2A 3A 4A")


def test_path_by_position(spark):
    # Images exist on frames 0, 2 and 3 only.
    t = one_job(spark, 0, 2, "", [(1, 0, A, False)], image_frames=[0, 2, 3])
    jobs = select_jobs(t, stage="acceptance")
    ref = Counter(r["file_name"] for r in export_rows(t, jobs, "reference").collect())
    cor = Counter(r["file_name"] for r in export_rows(t, jobs, "corrected").collect())
    assert ref == Counter([path(0), path(2), path(3)])
    assert cor == Counter([path(0), path(2)])


def test_shape_on_deleted_frame(spark):
    t = one_job(spark, 0, 4, "2", [], shapes=[(2, A), (1, B)])
    jobs = select_jobs(t, stage="acceptance")
    ref = Counter((r["file_name"], r["points"]) for r in export_rows(t, jobs, "reference").collect())
    cor = Counter((r["file_name"], r["points"]) for r in export_rows(t, jobs, "corrected").collect())
    assert ref == expected("2A 1B")
    assert cor == expected("1B")


def test_null_or_missing_deleted_list(spark):
    for deleted in (None, ""):
        t = one_job(spark, 0, 2, deleted, [(1, 0, A, False)])
        jobs = select_jobs(t, stage="acceptance")
        for mode in ("reference", "corrected"):
            got = Counter((r["file_name"], r["points"]) for r in export_rows(t, jobs, mode).collect())
            assert got == expected("0A 1A 2A")
