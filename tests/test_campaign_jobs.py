"""Expansion plan, lapse campaign and coverage cells."""

import math
import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from towerlens.operators.geo import EARTH_RADIUS, regular_polygon
from towerlens.plans.campaign import INPUTS, LEARNED, fit_lapse, lapse_campaign
from towerlens.plans.coverage import coverage_cells, site_shapes
from towerlens.plans.expansion import outlet_expansion_plan, silent_outlets
from towerlens.plans.lapse_panel import subscriber_lapse_panel
from towerlens.sources import read_table


def test_expansion_plan(spark):
    dec, nov, aug = date(2026, 12, 3), date(2026, 11, 3), date(2026, 8, 31)
    points = spark.createDataFrame([(p, "OUTLET", s) for p, s in [("p1", "a"), ("p1", "a"), ("p2", "a"), ("p3", "a"), ("p4", "a"), ("p5", "b"), ("p4", "c")]]
                                   + [("m", "MINIMART", "a")], "point_id string, kind string, site_id string")
    sales = [("p1", dec, 9), ("p1", dec, 9), ("p2", dec, 9), ("p2", nov, 50), ("p3", nov, 20), ("p3", nov, 30), ("p4", nov, 70), ("p4", aug, 999)]
    txns = spark.createDataFrame([(p, day, "REGULAR", None, n) for p, day, n in sales],
                                 "outlet_id string, event_date date, channel string, reseller_token string, amount long")
    silent = silent_outlets(points, txns, spark.createDataFrame([], "token string"))
    assert {tuple(r) for r in silent.collect()} == {("a", "p2", 50), ("a", "p3", 50), ("a", "p4", 70), ("b", "p5", 0), ("c", "p4", 70)}
    sites = [("a", "x", 2, "Non Optimum Outlet"), ("b", "x", 3, "Non Optimum Outlet"), ("c", "x", -1, "Optimum Outlet"), ("d", "x", 1, "Non Optimum Outlet")]
    categorized = spark.createDataFrame(sites, "site_id string, city string, delta_to_optimum_outlet long, outlet_category string")
    scores = spark.createDataFrame([("a", 0.5), ("b", 0.5 + 1e-12), ("d", 0.7)], "site_id string, matrix_scoring double")
    found = {r.site_id: (r.priority, r.reactivate, r.new_outlets) for r in outlet_expansion_plan(categorized, silent, scores).collect()}
    assert found == {"d": (1, [], 1), "a": (2, ["p4", "p2"], 0), "b": (3, ["p5"], 2)}


def auc(pairs):
    ranked = sorted(s for _, s in pairs)
    pos = [s for y, s in pairs if y]
    below = np.searchsorted(ranked, pos, "left") + np.searchsorted(ranked, pos, "right")
    return (below.sum() / 2 - len(pos) ** 2 / 2) / (len(pos) * (len(pairs) - len(pos)))


def test_lapse_campaign_law_and_hidden_december(spark, small_dir):
    tables = [read_table(spark, small_dir, n) for n in ("package_buys", "topups", "locations", "cell_ref")]
    offers = spark.createDataFrame([("202612", "nowhere", "p", 1)], "period string, site_id string, package_id string, rank int")
    found = lapse_campaign(*tables, offers).collect()
    assert auc([(r.lapse, r.lapse_prob) for r in found if r.period == "202611"]) >= 0.70
    assert all(r.lapse is None for r in found if r.period == "202612") and len({(r.period, r.subscriber_id) for r in found}) == len(found)
    splits = [[t.toDebugString.split("\n", 1)[1] for t in fit_lapse(subscriber_lapse_panel(*some, LEARNED)).trees]
              for some in (tables, [t.where(F.col(c) < "2026-12-01") for t, c in zip(tables, ("trx_date", "trx_date", "event_date", "event_date"))])]
    assert splits[0] == splits[1] and INPUTS[0] == "m0_pkg_rev"


def test_coverage_cells_hold_the_nearest_points(spark):
    draw = random.Random(6)
    at = {f"s{i:02d}": (draw.uniform(0, 40000), draw.uniform(0, 40000)) for i in range(60)}
    at |= {"twin": at["s00"], "lonely": (90000.0, 90000.0)}
    lonlat = lambda x, y: (math.degrees(x / EARTH_RADIUS), math.degrees(2 * math.atan(math.exp(y / EARTH_RADIUS)) - math.pi / 2))
    box = lambda x, y: "POLYGON ((" + ", ".join("%.10f %.10f" % lonlat(x + a, y + b) for a, b in [(0, -9000), (9000, -9000), (9000, 9000), (0, 9000), (0, -9000)]) + "))"
    rows = [(s, *lonlat(*p), "broken" if s == "s01" else box(*p)) for s, p in at.items()]
    sites = spark.createDataFrame(rows * 2, "site_id string, lon double, lat double, wkt string")
    found = {r.site_id: r for r in coverage_cells(sites, site_shapes(sites)).collect()}
    assert len(found) == len(at) and found["twin"].cell_km2 == pytest.approx(found["s00"].cell_km2)
    disc = regular_polygon(0.0, 0.0, 5000.0)
    convex = lambda ring, x, y: all((b[0] - a[0]) * (y - a[1]) >= (b[1] - a[1]) * (x - a[0]) for a, b in zip(ring, [*ring[1:], ring[0]]))
    assert found["lonely"].shared_km2 == pytest.approx(found["lonely"].cell_km2 / 2) and found["s01"].shared_km2 is None
    for s, r in found.items():
        ring = [(math.radians(x) * EARTH_RADIUS, EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(y) / 2)))
                for x, y in (map(float, v.split()) for v in re.search(r"\(\((.*)\)\)", r.cell_wkt)[1].split(", "))][:-1]
        for _ in range(40):
            x, y = at[s][0] + draw.uniform(-5000, 5000), at[s][1] + draw.uniform(-5000, 5000)
            own = math.dist((x, y), at[s])
            nearest = all(own <= math.dist((x, y), p) + 1e-6 for p in at.values())
            assert convex(ring, x, y) == (nearest and convex(disc, x - at[s][0], y - at[s][1]))
        assert r.shared_km2 is None or 0 <= r.shared_km2 <= r.cell_km2
