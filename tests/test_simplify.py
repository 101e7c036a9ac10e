"""Simplified outlines keep their shape, and neighbours their common border."""

from __future__ import annotations

import math
import struct

import pytest

from lakegrid.functions.geometry import decode_polygons
from lakegrid.operators.simplify import arc_weights, simplify


def polygon(*rings):
    """WKB of a polygon made up for the test."""
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(
        struct.pack("<I", len(r)) + b"".join(struct.pack("<dd", *p) for p in r) for r in rings)


def circle(n, radius=1.0, start=0):
    at = [(start + i) * 2 * math.pi / n for i in range(n)]
    ring = [(round(radius * math.cos(a), 12), round(radius * math.sin(a), 12)) for a in at]
    return ring + ring[:1]


def area(ring):
    return abs(sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:], strict=False))) / 2


def simplified(spark, units, *shares):
    got = simplify(spark.createDataFrame(units, "unit_code long, geometry binary"), shares).collect()
    return {(r.unit_code, r.pct): decode_polygons(r.geometry) for r in got}


def test_a_circle_thins_out_evenly(spark):
    found = simplified(spark, [(1, polygon(circle(4000)))], 20.0, 1.0, 0.01)
    ring = found[1, 20.0][0][0]
    assert len(ring) == pytest.approx(801, rel=0.03)
    assert area(ring) > 0.999 * math.pi
    assert len(found[1, 1.0][0][0]) == pytest.approx(41, abs=3)
    assert area(found[1, 1.0][0][0]) > 0.98 * math.pi
    assert len(found[1, 0.01][0][0]) in (4, 5)


def test_an_enclave_fits_its_hole(spark):
    inner = circle(1000, 0.5)
    hole = (circle(1000, 0.5, start=300))[::-1]  # the same vertices from another start, the other way round
    found = simplified(spark, [(1, polygon(circle(600), hole)), (2, polygon(inner))], 10.0)
    points = lambda ring: {(p["x"], p["y"]) for p in ring}
    assert points(found[1, 10.0][0][1]) == points(found[2, 10.0][0][0])


def test_halves_of_a_disc_share_their_border(spark):
    wave = [(0.3 * math.sin(7 * y), y) for y in (1 - k / 500 for k in range(1, 1000))]
    left = [(0.0, 1.0)] + [(-math.sqrt(1 - y * y), y) for y in (1 - k / 200 for k in range(1, 400))] + [(0.0, -1.0)]
    right = [(-x, y) for x, y in left]
    units = [(1, polygon([*left, *wave[::-1], left[0]])), (2, polygon([*right, *wave[::-1], right[0]]))]
    found = simplified(spark, units, 10.0, 0.01)
    border = {p for p in wave}
    for share in (10.0, 0.01):
        one, other = ({(p["x"], p["y"]) for p in found[u, share][0][0]} for u in (1, 2))
        assert one & border == other & border
        assert min(len(one), len(other)) >= 3
    total = area(found[1, 10.0][0][0]) + area(found[2, 10.0][0][0])
    assert total == pytest.approx(math.pi, rel=0.01)


def test_removal_scores_neighbours_anew():
    # Made-up staircase: by first scores alone, all steps would go.
    weights = arc_weights([(0, 0), (1, 0.1), (2, 0), (3, 0.1), (4, 0), (9, 5), (14, 0)], False)
    assert weights[0] == weights[-1] == math.inf
    assert sorted(weights[1:-1])[-1] == weights[5]
    assert len(set(weights[1:-1])) == 5
