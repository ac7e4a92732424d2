"""Coordinates that can't be right, on made-up shapes and keyframes."""

from framelabels.operators.geometry import geometry_check
from tests.builders import TS, make_tables


def test_first_failing_check(spark):
    cases = [
        ("rectangle", "1,1,5,5", None), ("rectangle", None, "missing"), ("points", " ", "missing"),
        ("rectangle", "1,1,5", "unreadable"), ("points", "1,x", "unreadable"), ("points", "NaN,1", "unreadable"),
        ("points", " 3e-05, +7.5 ", None), ("rectangle", "1,1,5,5,6,6", "wrong_count"), ("polygon", "1,1,2,2", "wrong_count"),
        ("polyline", "1,1", "wrong_count"), ("rectangle", "-0.5,1,5,5", "off_image"), ("points", "1,481", "off_image"),
        ("rectangle", "1,1,1,5", "no_area"), ("polygon", "1,2,3,2,5,2", "no_area"), ("polyline", "1,1,1,5", None),
    ]
    shapes = [(1, 7, 0, kind, False, i, points, "manual") for i, (kind, points, _) in enumerate(cases)]
    t = make_tables(
        spark,
        task=[(1, 32, 1, "t", "annotation", TS)], segment=[(1, 1, 0, 9)], job=[(1, 1, "annotation", "new", TS)],
        image=[(1, 0, "a.jpg", 640, 480)], track=[(5, 1, 7, 0, "manual")],
        # Frame 3 has no image, so only its area can fail; track 6 doesn't exist.
        shape=[*shapes, (1, 7, 3, "points", False, 0, "9999,1", "manual")],
        keyframe=[(5, 0, "rectangle", False, False, "1,1,700,5"), (6, 0, "rectangle", False, False, "1,1,1,5")],
    )
    got = {tuple(r) for r in geometry_check(t).where("kind = 'keyframe'").collect()}
    assert got == {("keyframe", 1, 5, 0, "rectangle", "off_image"), ("keyframe", None, 6, 0, "rectangle", "no_area")}
    found = sorted((r.type, r.reason) for r in geometry_check(t).where("kind = 'shape'").collect())
    assert found == sorted((kind, reason) for kind, _, reason in cases if reason)
