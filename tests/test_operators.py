import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from towerlens.operators import pairwise
from towerlens.operators.clean import fences, remove_outliers
from towerlens.operators.models import classification_report, roc_auc, roc_curve
from towerlens.operators.pairwise import cosine_best, nearest_neighbours, silhouettes
from towerlens.operators.relational import argmax_per_group
from towerlens.operators.sampling import oversample, sample_exact, smallest_by_hash, split_exact
from towerlens.operators.stats import box_stats, density, describe, exact_quantiles, histogram


def test_quantile_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = fences(df, ["x"], 0.25, 0.90).first()
    assert row["x_qlo"] == pytest.approx(1.75) and row["x_qhi"] == pytest.approx(3.7)


def test_outliers_removed_with_nulls_kept(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    kept = sorted((r[0] is None, r[0]) for r in remove_outliers(df, ["x"]).collect())
    assert [v for _, v in kept] == [1.0, 2.0, 3.0, 4.0, None]


def test_argmax_ties(spark):
    df = spark.createDataFrame([("a", 2, 5.0), ("a", 3, 5.0), ("a", 1, 4.0)], "g string, n int, v double")
    assert argmax_per_group(df, ["g"], "v", "n").first()["n"] == 2
    assert sorted(r["n"] for r in argmax_per_group(df, ["g"], "v", "n", ties="all").collect()) == [2, 3]


def test_exact_samples_ignore_partitioning(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "row_id")
    a = {r[0] for r in sample_exact(df, 0.1, ["row_id"], 42).collect()}
    b = {r[0] for r in sample_exact(df.repartition(7).orderBy(F.rand(1)), 0.1, ["row_id"], 42).collect()}
    assert len(a) == 500 and a == b
    assert smallest_by_hash(df, 0, ["row_id"], 1).count() == 0


def test_split_and_oversample_sizes(spark):
    df = spark.range(0, 101).select(F.col("id").alias("row_id"), (F.col("id") % 5 == 0).cast("int").alias("y"))
    split = split_exact(df, 0.2, ["row_id"], 3)
    assert split.where("split = 'test'").count() == math.ceil(0.2 * 101)
    over = oversample(df, "y", ["row_id"], 42)
    counts = {r["y"]: r["count"] for r in over.groupBy("y").count().collect()}
    assert counts[0] == counts[1] == 80


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    curve = sorted(roc_curve(df, "y", "s").collect(), key=lambda r: -r["threshold"])
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(0.875)


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 3000)
    s = np.round(rng.random(3000) + y * 0.3, 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double")
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(brute)


def test_auc_computes_each_score_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        computed.add(1)
        return float(i % 7)

    rows = spark.range(100).select((F.col("id") % 2).alias("y"), score("id").alias("p"))
    assert 0 <= roc_auc(rows, "y", "p").first()["auc"] <= 1
    assert computed.value == 100


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "y int, p int")
    rows = {r["label"]: r for r in classification_report(df, "y", "p").collect()}
    assert rows["1"]["precision"] == 1.0 and rows["1"]["recall"] == 0.5 and rows["0"]["support"] == 2
    assert rows["weighted avg"]["support"] == 4


def test_cosine_best_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vecs = rng.integers(0, 4, size=(60, 5)).astype(float)
    vecs[3] = 0.0
    vecs[7] = vecs[8] * 2
    ids = [f"s{i:03d}" for i in range(60)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vecs)], "id string, vec array<double>")
    got = {r["id"]: (r["other"], r["score"]) for r in cosine_best(df, "id", "vec", block_rows=16).collect()}
    norms = np.linalg.norm(vecs, axis=1)
    for i in range(60):
        sims = [(0.0 if norms[i] == 0 or norms[j] == 0 else float(vecs[i] @ vecs[j] / (norms[i] * norms[j])), ids[j])
                for j in range(60) if j != i]
        best = max(round(s, 12) for s, _ in sims)
        expected = min(o for s, o in sims if round(s, 12) == best)
        assert got[ids[i]][0] == expected and got[ids[i]][1] == pytest.approx(best)
    assert got["s007"] == ("s008", pytest.approx(1.0))


def test_neighbours_and_silhouette_match_brute_force(spark):
    rng = np.random.default_rng(2)
    pts = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(6, 1, (30, 2))])
    labels = [0] * 30 + [1] * 30
    df = spark.createDataFrame([(i, p.tolist(), labels[i]) for i, p in enumerate(pts)], "id long, vec array<double>, c int")
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    nn = nearest_neighbours(df, "id", "vec", 3, block_rows=16).where("id = 5").orderBy("rank").collect()
    order = [j for j in np.argsort(d[5], kind="stable") if j != 5][:3]
    assert [r["neighbour"] for r in nn] == order
    lab = np.array(labels)
    s = []
    for i in range(60):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    both = df.withColumn("one", F.lit(1))
    got = {r["clustering"]: r["silhouette"] for r in silhouettes(both, "id", "vec", ["c", "one"], block_rows=16).collect()}
    assert got == {"c": pytest.approx(float(np.mean(s))), "one": None}


def test_silhouettes_hold_few_distances_at_a_time(spark, monkeypatch):
    found = pairwise._distances

    def few(a, b):
        assert len(a) * len(b) <= 2_000_000
        return found(a, b)

    monkeypatch.setattr(pairwise, "_distances", few)
    df = spark.range(2000).select("id", F.array((F.col("id") % 2 * 10 + F.col("id") / 1e6).cast("double")).alias("vec"),
                                  (F.col("id") % 2).cast("int").alias("c"))
    assert silhouettes(df, "id", "vec", ["c"]).first()["silhouette"] > 0.99


def test_neighbours_across_cells_match_brute_force(spark):
    rng = np.random.default_rng(6)
    pts = np.vstack([rng.normal(c, 1, (100, 3)) for c in (0, 5, 20)])
    pts[7] = pts[150] = pts[3]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id long, vec array<double>")
    found = {}
    for r in nearest_neighbours(df, "id", "vec", 4, block_rows=32, cell_rows=20).collect():
        found.setdefault(r["id"], {})[r["rank"]] = r["distance"]
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(len(pts)):
        assert [found[i][r] for r in (1, 2, 3, 4)] == pytest.approx(np.sort(d[i])[:4])


def test_neighbour_search_sends_no_row_to_every_cell(spark, monkeypatch):
    pts = np.random.default_rng(8).normal(0, 1, (600, 12))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id long, vec array<double>")
    sent, pairs = [], pairwise.blocked_pairs
    monkeypatch.setattr(pairwise, "blocked_pairs", lambda rows, *args, **kw: sent.append(rows.count()) or pairs(rows, *args, **kw))
    assert nearest_neighbours(df, "id", "vec", 5, cell_rows=20).count() == 3000
    assert sum(sent) == 600


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {"wide": rng.normal(0, 1e6, 4001), "tied": rng.integers(0, 3, 3000).astype(float), None: np.array([2.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double").repartition(5)
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["g"], probs, accuracy=50).collect()}
    assert found == {g: (len(vs), pytest.approx(np.quantile(vs, probs))) for g, vs in groups.items()}


def test_describe_of_missing_values(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (4.0, None)], "a double, b double")
    rows = {r["measure"]: r for r in describe(df, ["a", "b"]).collect()}
    assert (rows["a"]["count"], rows["a"]["p25"], rows["a"]["p50"], rows["a"]["max"]) == (2, 1.75, 2.5, 4.0)
    assert (rows["b"]["count"], rows["b"]["p50"], rows["b"]["std"]) == (0, None, None)


def test_histogram_and_box_stats(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100]], "x double")
    bins = {r["bin"]: r["count"] for r in histogram(df, "x").collect()}
    assert len(bins) == 10 and bins[1] == 10 and bins[2] == 1 and bins[10] == 1
    b = box_stats(df, ["x"]).first()
    assert b["whisker_hi"] == 10.0 and b["outliers"] == 1 and b["n"] == 12


def test_density_integrates_to_about_one(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(0, 1, 500)], "x double")
    rows = sorted(density(df, "x", 200).collect(), key=lambda r: r["point"])
    xs = np.array([r["x"] for r in rows])
    ys = np.array([r["density"] for r in rows])
    assert len(rows) == 200 and 0.9 < np.trapezoid(ys, xs) <= 1.0


def test_correlation_matches_pandas_pairwise(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=200)
    b = a * 2 + rng.normal(size=200)
    c = np.full(200, 3.0)
    b[::7] = np.nan
    rows = [(float(x), None if np.isnan(y) else float(y), float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    from towerlens.operators.stats import correlation_matrix
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    import pandas as pd
    expected = pd.DataFrame({"a": a, "b": b}).corr()
    assert got[("a", "b")] == pytest.approx(expected.loc["a", "b"]) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None


def test_clip_and_areas():
    from towerlens.operators.geo import clip_convex, regular_polygon, ring_area
    square = np.array([[-1.0, -1.0], [1.0, -1.0], [1.0, 1.0], [-1.0, 1.0]])
    disc = regular_polygon(0.0, 0.0, 1000.0)
    assert ring_area(clip_convex(square, disc)) == pytest.approx(4.0)
    assert ring_area(clip_convex(disc, regular_polygon(0.0, 0.0, 5000.0))) / 1e6 == pytest.approx(32 * math.sin(math.pi / 32))
    half = np.array([[0.0, -2000.0], [3000.0, -2000.0], [3000.0, 2000.0], [0.0, 2000.0]])
    assert ring_area(clip_convex(half, disc)) == pytest.approx(ring_area(disc) / 2)


def test_spatial_join_matches_brute_force(spark):
    from towerlens.plans.coverage import points_in_coverage, site_shapes
    rng = np.random.default_rng(5)
    sites, pts = [], []
    for i in range(12):
        lon, lat = 106.0 + 0.02 * (i % 4), -7.0 - 0.03 * (i // 4)
        w = 0.004 if i % 2 else 0.06
        ring = [(lon - w, lat - w), (lon + w, lat - w), (lon + w, lat + w), (lon - w, lat + w), (lon - w, lat - w)]
        wkt = "POLYGON ((" + ", ".join(f"{x:.6f} {y:.6f}" for x, y in ring) + "))"
        sites.append((f"S{i:02d}", lon, lat, wkt))
    for j in range(400):
        pts.append((f"P{j:03d}", float(106.0 + rng.uniform(-0.1, 0.16)), float(-7.0 + rng.uniform(-0.15, 0.08))))
    sdf = spark.createDataFrame(sites, "site_id string, lon double, lat double, wkt string")
    pdf = spark.createDataFrame(pts, "point_id string, lon double, lat double")
    got = {(r["site_id"], r["point_id"]): r["in_core"] for r in points_in_coverage(site_shapes(sdf), pdf).collect()}
    R = 6378137.0
    merc = lambda lon, lat: (math.radians(lon) * R, math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) * R)

    def in_ngon(dx, dy, r):
        th = math.atan2(dy, dx)
        wedge = 2 * math.pi / 64
        mid = (math.floor(th / wedge) + 0.5) * wedge
        return math.hypot(dx, dy) * math.cos(th - mid) <= r * math.cos(math.pi / 64) + 1e-9

    expected = {}
    for sid, lon, lat, _ in sites:
        cx, cy = merc(lon, lat)
        w = 0.004 if int(sid[1:]) % 2 else 0.06
        x0, y0 = merc(lon - w, lat - w)
        x1, y1 = merc(lon + w, lat + w)
        for pid, plon, plat in pts:
            px, py = merc(plon, plat)
            core = in_ngon(px - cx, py - cy, 5000) and x0 <= px <= x1 and y0 <= py <= y1
            if core or in_ngon(px - cx, py - cy, 1000):
                expected[(sid, pid)] = core
    assert got == expected
