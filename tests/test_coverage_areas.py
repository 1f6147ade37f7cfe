"""Outlines of coverage areas and the check of outlet assignments, on cells made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from towerlens.operators.geo import EARTH_RADIUS, regular_polygon
from towerlens.plans.coverage import outlet_assignment_check, site_shapes

FAR, NEAR = regular_polygon(0.0, 0.0, 5000.0), regular_polygon(0.0, 0.0, 1000.0)
square = lambda a, b, c, d: np.array([[a, b], [c, b], [c, d], [a, d]], dtype=float)
either = lambda *inside: np.logical_or.reduce(inside)


def degrees(x, y):
    return math.degrees(x / EARTH_RADIUS), math.degrees(2 * math.atan(math.exp(y / EARTH_RADIUS)) - math.pi / 2)


def wkt(*parts):
    text = lambda ring: "(" + ", ".join("%.9f %.9f" % degrees(*v) for v in [*ring, ring[0]]) + ")"
    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(map(text, part)) + ")" for part in parts) + ")"


CELLS = {   # site: (centre, parts)
    "a": ((10000, 10000), [[square(7000, 7000, 13000, 13000), square(8000, 8000, 9500, 9500)]]),
    "b": ((16000, 10000), [[square(13000, 7000, 19000, 13000)]]),
    "c": ((13000, 16000), [[square(7000, 13000, 12000, 19000)], [square(14000, 13000, 19000, 19000)]]),
    "far": ((40000, 40000), [[square(60000, 60000, 61000, 61000)]]),
}


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(s, *degrees(*at), wkt(*parts)) for s, (at, parts) in CELLS.items()] + [("broken", *degrees(10000, 10000), "POLYGON ((1 1")]
    return site_shapes(spark.createDataFrame(rows * 2, "site_id string, lon double, lat double, wkt string"))


def in_rings(x, y, rings):
    crossed = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, [*ring[1:], ring[0]]):
            crossed += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return crossed % 2 == 1


def areas_at(site, x, y):
    """(in core, in extended) by the definition of the areas."""
    (cx, cy), parts = CELLS[site]
    core = in_rings(x - cx, y - cy, [FAR]) and in_rings(x, y, [r for part in parts for r in part])
    return core, core or in_rings(x - cx, y - cy, [NEAR])


def rings_of(text):
    """All rings of a WKT, in metres."""
    points = lambda ring: [tuple(map(float, v.split())) for v in ring.split(",")]
    return [[(math.radians(x) * EARTH_RADIUS, EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))) for x, y in points(r)][:-1]
            for r in re.findall(r"\(([^()]+)\)", text)]


def test_assignments_match_brute_force(spark, shapes):
    draw = random.Random(3)
    outlets = [(f"p{i}", draw.choice(["a", "b", "c", "far", "broken", "none"]), draw.uniform(5000, 21000), draw.uniform(5000, 21000)) for i in range(400)]
    rows = [(p, "OUTLET", s, *degrees(x, y)) for p, s, x, y in outlets] * 2
    rows += [("lost", "OUTLET", "a", None, 1.0), ("zero", "OUTLET", "a", 0.0, 1.0), ("free", "OUTLET", None, *degrees(10500, 10500)),
             ("mart", "MINIMART", "a", *degrees(10500, 10500)), ("moved", "OUTLET", "a", *degrees(90000, 90000)), ("moved", "OUTLET", "b", *degrees(10500, 10500))]
    points = spark.createDataFrame(rows, "point_id string, kind string, site_id string, lon double, lat double")
    found = {(r.point_id, r.site_id): (r.status, r.covering_sites, r.suggested_site) for r in outlet_assignment_check(shapes, points).collect()}
    want = {("lost", "a"): ("no position", 0, None), ("zero", "a"): ("no position", 0, None),
            ("moved", "a"): ("core", 1, None), ("moved", "b"): ("outside", 1, "a")}
    for p, s, x, y in outlets:
        at = {site: areas_at(site, x, y) for site in CELLS}
        status = "no area" if s not in CELLS else "core" if at[s][0] else "extended" if at[s][1] else "outside"
        cores = [site for site, (core, _) in at.items() if core]
        want[p, s] = (status, sum(e for _, e in at.values()), min(cores, default=None) if status in ("no area", "outside") else None)
    assert found == want
    assert {s for s, _, _ in found.values()} == {"no position", "no area", "core", "extended", "outside"}
