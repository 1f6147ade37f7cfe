"""Planar geometry for site coverage, written as Spark column expressions.

Polygons are ``array<array<array<array<double>>>>``: parts, rings, vertices,
(x, y). WKT is parsed JVM-side (regular expressions and ``from_json``);
coordinates are projected to Web Mercator (EPSG:3857) with
``x = R*lon``, ``y = R*ln(tan(pi/4 + lat/2))``. Projected metres are not
ground metres (they stretch by 1/cos(latitude)); no correction is applied.

Point membership is an even-odd ray-casting count over every ring (so
holes and multi-part cells work) evaluated with higher-order functions;
spatial joins bucket points and site discs into a square grid and join on
the grid cell, so no point is tested against a far site. Areas of a cell
clipped to a convex regular polygon come from a vectorised NumPy
Sutherland-Hodgman clip in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from towerlens.operators.overlay import overlay

EARTH_RADIUS = 6378137.0
SIDES = 64
POLYGONS = "array<array<array<array<double>>>>"
_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"
_RING = r"\([^()]*\)"
_POLYGON = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)"
_SHAPE = rf"^(?:POLYGON\s*{_POLYGON}|MULTIPOLYGON\s*\(\s*{_POLYGON}(?:\s*,\s*{_POLYGON})*\s*\))$"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_wkt(col: str | Column) -> Column:
    """POLYGON or MULTIPOLYGON WKT to nested coordinate arrays; NULL when the text does not parse."""
    text = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    # JSON wants digits on both sides of the point
    text = F.regexp_replace(F.regexp_replace(text, r"(?<![0-9])\.(?=[0-9])", "0."), r"(?<=[0-9])\.(?![0-9])", "")

    def parse(c: Column) -> Column:
        body = F.regexp_replace(c, r"^(MULTIPOLYGON|POLYGON)\s*", "")
        pairs = F.regexp_replace(body, rf"({_NUMBER})\s+({_NUMBER})", "[$1,$2]")
        json = F.translate(F.regexp_replace(pairs, r"\s+", ""), "()", "[]")
        # One polygon is a list of one
        json = F.when(c.startswith("MULTI"), json).otherwise(F.concat(F.lit("["), json, F.lit("]")))
        return F.when(c.rlike(_SHAPE), F.from_json(json, POLYGONS))

    def well_formed(parsed: Column) -> Column:
        vertices = F.flatten(F.flatten(parsed))
        pairs = F.forall(vertices, lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull())
        return F.when(F.coalesce(pairs, F.lit(False)) & (F.size(vertices) >= 3), parsed)
    return bind(bind(text, parse), well_formed)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def mercator_x(lon: Column) -> Column:
    return F.radians(lon) * EARTH_RADIUS


def mercator_y(lat: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * EARTH_RADIUS


def unproject(points: np.ndarray) -> np.ndarray:
    """(n, 2) Web Mercator metres to degrees."""
    return np.degrees(np.column_stack([points[:, 0] / EARTH_RADIUS, 2 * np.arctan(np.exp(points[:, 1] / EARTH_RADIUS)) - np.pi / 2]))


def project(polygons: Column) -> Column:
    """Every vertex of nested polygons to Web Mercator metres."""
    return F.transform(polygons, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.array(mercator_x(v[0]), mercator_y(v[1])))))


def in_polygons(px: Column, py: Column, polygons: Column) -> Column:
    """Even-odd ray casting over all rings of all parts."""
    rings = F.flatten(polygons)

    def crossings(ring):
        n = F.size(ring)

        def step(acc, i):
            a = ring[i]
            b = ring[(i + 1) % n]
            straddles = (a[1] > py) != (b[1] > py)
            x_cross = (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0]
            return acc + F.when(straddles & (px < x_cross), 1).otherwise(0)
        return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step)

    total = F.aggregate(F.transform(rings, crossings), F.lit(0), lambda acc, x: acc + x)
    return (total % 2) == 1


def in_regular_polygon(px: Column, py: Column, cx: Column, cy: Column, radius: float, sides: int = SIDES) -> Column:
    """Inside or on a regular ``sides``-gon of circumradius ``radius`` with a vertex due east of (cx, cy)."""
    dx, dy = px - cx, py - cy
    theta = F.atan2(dy, dx)
    wedge = 2 * math.pi / sides
    middle = (F.floor(theta / wedge) + 0.5) * wedge
    reach = F.sqrt(dx * dx + dy * dy) * F.cos(theta - middle)
    return reach <= radius * math.cos(math.pi / sides) + 1e-9


def grid_cells(cx: Column, cy: Column, radius: float, size: float) -> Column:
    """Grid cells (gx, gy) of side ``size`` touching the square of half-width ``radius`` around (cx, cy)."""
    x0, x1 = F.floor((cx - radius) / size), F.floor((cx + radius) / size)
    y0, y1 = F.floor((cy - radius) / size), F.floor((cy + radius) / size)
    return F.flatten(F.transform(F.sequence(x0, x1), lambda gx: F.transform(
        F.sequence(y0, y1), lambda gy: F.struct(gx.alias("gx"), gy.alias("gy")))))


def grid_cell(x: Column, y: Column, size: float) -> Column:
    return F.struct(F.floor(x / size).alias("gx"), F.floor(y / size).alias("gy"))


def regular_polygon(cx: float, cy: float, radius: float, sides: int = SIDES) -> np.ndarray:
    k = np.arange(sides)
    return np.column_stack([cx + radius * np.cos(2 * np.pi * k / sides), cy + radius * np.sin(2 * np.pi * k / sides)])


def clip_convex(ring: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Sutherland-Hodgman: the part of ``ring`` inside the counter-clockwise convex polygon ``clip``.

    Each clip edge is applied to all vertices at once: vertex j contributes
    the crossing point of edge (j-1, j) when it crosses the clip line, then
    itself when it is inside.
    """
    out = ring
    centre = clip.mean(axis=0)
    edges, to_centre = np.roll(clip, -1, axis=0) - clip, centre - clip
    cross = edges[:, 0] * to_centre[:, 1] - edges[:, 1] * to_centre[:, 0]
    inscribed = np.min(np.abs(cross) / np.linalg.norm(edges, axis=1))
    if len(out) and np.max(np.hypot(out[:, 0] - centre[0], out[:, 1] - centre[1])) <= inscribed:
        return out
    for i in range(len(clip)):
        if len(out) == 0:
            break
        a, b = clip[i], clip[(i + 1) % len(clip)]
        edge = b - a
        side = edge[0] * (out[:, 1] - a[1]) - edge[1] * (out[:, 0] - a[0])
        prev = np.roll(out, 1, axis=0)
        prev_side = np.roll(side, 1)
        cur_in, prev_in = side >= 0, prev_side >= 0
        if cur_in.all():
            continue
        crossing = cur_in != prev_in
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(crossing, prev_side / np.where(crossing, prev_side - side, 1.0), 0.0)
        cross_pts = prev + t[:, None] * (out - prev)
        pts = np.stack([cross_pts, out], axis=1).reshape(-1, 2)
        keep = np.stack([crossing, cur_in], axis=1).reshape(-1)
        out = pts[keep]
    return out


def convex_ccw(ring: np.ndarray) -> np.ndarray | None:
    """The ring as a counter-clockwise convex polygon, or None when it is not convex."""
    if len(ring) < 3:
        return None
    e = np.roll(ring, -1, axis=0) - ring
    turns = e[:, 0] * np.roll(e, -1, axis=0)[:, 1] - e[:, 1] * np.roll(e, -1, axis=0)[:, 0]
    turns = turns[np.abs(turns) > 1e-9 * max(1.0, float(np.abs(turns).max()))]
    if len(turns) == 0 or not ((turns > 0).all() or (turns < 0).all()):
        return None
    return ring if turns[0] > 0 else ring[::-1]


def ring_area(ring: np.ndarray) -> float:
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * abs(float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)))


def clipped_area(polygons, clip: np.ndarray, origin=(0.0, 0.0)) -> float:
    """Area of multipolygon ∩ convex ``clip``: outer rings minus holes.

    Vertices are shifted by ``-origin`` first; working near the origin keeps
    the shoelace products small and the areas precise.
    """
    total = 0.0
    shift = np.asarray(origin, dtype=float)
    for part in polygons:
        for r, ring in enumerate(part):
            pts = np.asarray([np.asarray(v, dtype=float) for v in ring]) - shift
            if len(pts) > 1 and np.allclose(pts[0], pts[-1]):
                pts = pts[:-1]
            convex = convex_ccw(pts)
            # Both convex: clip the (many-sided) disc by the (few-sided) ring instead; same intersection.
            a = ring_area(clip_convex(clip, convex) if convex is not None and len(convex) < len(clip)
                          else clip_convex(pts, clip))
            total += a if r == 0 else -a
    return total


def to_wkt(pieces: list[list[np.ndarray]]) -> str:
    """MULTIPOLYGON of pieces, each its outer ring and its holes, in degrees; ten digits are well below a millimetre."""
    if not pieces:
        return "MULTIPOLYGON EMPTY"
    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(map(ring_wkt, piece)) + ")" for piece in pieces) + ")"


def ring_wkt(ring: np.ndarray) -> str:
    return "(" + ", ".join(f"{x:.10f} {y:.10f}" for x, y in [*ring, ring[0]]) + ")"


def nearest_area(others: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The part of the convex polygon ``reach`` around the origin that is no nearer to any point of ``others``.

    Points are taken from near to far until the rest is too far to matter.
    """
    far = np.hypot(*others.T)
    for i in np.argsort(far):
        if far[i] / 2 >= np.hypot(*reach.T).max():
            break
        if far[i] == 0:
            continue
        # Beyond the middle between both points lies the other's area.
        over = reach @ others[i] - far[i] ** 2 / 2
        after, over_after = np.roll(reach, -1, axis=0), np.roll(over, -1)
        crossing = (over > 0) != (over_after > 0)
        share = np.where(crossing, over / np.where(crossing, over - over_after, 1.0), 0.0)
        both = np.stack([reach, reach + share[:, None] * (after - reach)], axis=1).reshape(-1, 2)
        reach = both[np.column_stack([over <= 0, crossing]).ravel()]
    return reach


COVERAGE_TYPE = StructType([StructField("core_km2", DoubleType()), StructField("extended_km2", DoubleType())])


@F.pandas_udf(COVERAGE_TYPE)
def coverage_areas(polygons: pd.Series, cx: pd.Series, cy: pd.Series) -> pd.DataFrame:
    """Core area (cell ∩ 5-km 64-gon) and extended area (core ∪ 1-km 64-gon) in km², per site."""
    core, ext = [], []
    for poly, x, y in zip(polygons, cx, cy):
        big, small = regular_polygon(0.0, 0.0, 5000.0), regular_polygon(0.0, 0.0, 1000.0)
        a5 = clipped_area(poly, big, (x, y))
        a1 = clipped_area(poly, small, (x, y))
        core.append(a5 / 1e6)
        ext.append((a5 + ring_area(small) - a1) / 1e6)
    return pd.DataFrame({"core_km2": core, "extended_km2": ext})


OUTLINE_TYPE = StructType([StructField("core_wkt", StringType()), StructField("extended_wkt", StringType())])


@F.pandas_udf(OUTLINE_TYPE)
def coverage_outlines(cells: pd.Series, cx: pd.Series, cy: pd.Series) -> pd.DataFrame:
    """Core area (cell within 5 km) and extended area (core and 1 km around the site) as WKT, per site.

    Both come from one arrangement of the same edges, so the core lies within the extended area.
    """
    discs = [[regular_polygon(0.0, 0.0, r)] for r in (5000.0, 1000.0)]
    found = []
    for cell, *centre in zip(cells, cx, cy):
        rings = [np.array([list(v) for v in ring]) - centre for part in cell for ring in part]
        shapes = [rings, *discs]
        core = overlay(shapes, lambda cell, far, near: cell & far)
        extended = overlay(shapes, lambda cell, far, near: (cell & far) | near)
        found.append([to_wkt([[unproject(r + centre) for r in piece] for piece in area]) for area in (core, extended)])
    return pd.DataFrame(found, columns=["core_wkt", "extended_wkt"])


def cells_of_square(sites: pd.DataFrame) -> pd.DataFrame:
    """Cell of each site that is marked as the square's ``own``, from the positions of all ``sites`` that can touch it."""
    positions = sites[["cx", "cy"]].drop_duplicates().to_numpy()
    rows = []
    for site in sites[sites["own"]].itertuples():
        centre = np.array([site.cx, site.cy])
        cell = nearest_area(positions - centre, regular_polygon(0.0, 0.0, 5000.0))
        shared = None if site.cell is None else max(0.0, clipped_area(site.cell, cell, centre)) / 1e6
        rows.append((site.site_id, f"POLYGON ({ring_wkt(unproject(cell + centre))})", ring_area(cell) / 1e6, shared))
    return pd.DataFrame(rows, columns=["site_id", "cell_wkt", "cell_km2", "shared_km2"])
