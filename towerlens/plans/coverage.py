"""Site coverage and outlet planning by site tier.

Each site's coverage cell is clipped to 5 km around the site (the core
area) and widened by a 1 km disc (the extended area). Outlets and chain
minimarts are matched to those areas, joined with recharge and outlet
revenue into a site master table, sites are tiered by site index, and a
decision matrix scores each site for outlet expansion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.operators import geo
from towerlens.operators.clean import fill_missing, remove_outliers, valid_coordinates
from towerlens.operators.models import kmeans_labels
from towerlens.operators.pairwise import silhouettes
from towerlens.operators.relational import argmax_per_group, with_constants
from towerlens.operators.stats import box_stats, correlation_matrix, density, describe
from towerlens.plans import outlets as outlet_plans
from towerlens.plans import recharge as recharge_plans
from towerlens.session import cut_lineage
from towerlens.sources import read_table

CORE_RADIUS, EXTENDED_RADIUS = 5000.0, 1000.0
GRID = 5000.0
ATTRIBUTES = ("site_id", "region", "city", "archetype", "pop", "penetration", "market_share", "revenue_total",
              "demand_forecast", "site_index")
MASTER_COUNTS = ("total_rech", "rech_traditional", "rech_outlet", "rech_chain_a", "rech_chain_b", "total_outlet",
                 "out_managed", "out_active", "total_rev_out", "rev_out_managed", "count_chain_a", "count_chain_b")
BOX_MEASURES = ("out_active", "total_rev_out", "revenue_total", "demand_forecast", "total_rech", "pop")
CHAIN_A, CHAIN_B = "SUMMITMART", "DAILYMART"


def site_shapes(sites: DataFrame) -> DataFrame:
    """Distinct sites whose coverage cell parses, with projected centre (cx, cy) and cell polygons.

    The result is stored, so that the cells are parsed once for all that uses them.
    """
    rows = sites.dropDuplicates(["site_id"])
    parsed = rows.select("site_id", geo.mercator_x(F.col("lon")).alias("cx"), geo.mercator_y(F.col("lat")).alias("cy"),
                         geo.project(geo.parse_wkt("wkt")).alias("cell"))
    return cut_lineage(parsed).where(F.col("cell").isNotNull())


def unparsed_cells(sites: DataFrame) -> DataFrame:
    """Sites whose coverage WKT does not parse (left out of every coverage result)."""
    return sites.dropDuplicates(["site_id"]).where(geo.parse_wkt("wkt").isNull()).select("site_id", "wkt")


def _spread(shapes: DataFrame) -> DataFrame:
    """NumPy geometry in all tasks; the site table is often a single file."""
    return shapes.repartition(shapes.sparkSession.sparkContext.defaultParallelism, "site_id")


def site_coverage(shapes: DataFrame) -> DataFrame:
    """Core and extended area in km² of every site of :func:`site_shapes`."""
    shapes = _spread(shapes)
    areas = geo.coverage_areas(F.col("cell"), F.col("cx"), F.col("cy"))
    return shapes.select("site_id", areas.alias("a")).select("site_id", "a.core_km2", "a.extended_km2")


def coverage_polygons(shapes: DataFrame) -> DataFrame:
    """Core and extended area of every site of :func:`site_shapes`, as polygons and in km²."""
    at = [F.col(c) for c in ("cell", "cx", "cy")]
    rows = _spread(shapes).select("site_id", geo.coverage_outlines(*at).alias("outline"), geo.coverage_areas(*at).alias("area"))
    return rows.select("site_id", "outline.*", "area.*")


def coverage_cells(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """The coverage cell of every site from the positions of all sites, and how much of it the delivered cell covers.

    A cell holds what is within 5 km and not nearer to another site. Sites are
    dealt out by squares of 10 km and also sent to the squares around their own,
    so that each square knows all sites that can touch its cells.
    """
    side = 2 * CORE_RADIUS
    placed = sites.dropDuplicates(["site_id"]).select(
        "site_id", geo.mercator_x(F.col("lon")).alias("cx"), geo.mercator_y(F.col("lat")).alias("cy"))
    placed = placed.join(shapes.select("site_id", "cell"), "site_id", "left")
    around = F.explode(geo.grid_cells(F.col("cx"), F.col("cy"), side, side)).alias("g")
    dealt = placed.select("*", around).withColumn("own", F.col("g") == geo.grid_cell(F.col("cx"), F.col("cy"), side))
    # Only a site's own square needs its delivered cell.
    dealt = dealt.withColumn("cell", F.when(F.col("own"), F.col("cell")))
    return dealt.groupBy("g").applyInPandas(geo.cells_of_square, "site_id string, cell_wkt string, cell_km2 double, shared_km2 double")


def points_in_coverage(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """(site_id, point_id, in_core, in_extended) for points within any site's extended area.

    ``shapes`` is from :func:`site_shapes`. Sites are exploded to the grid cells their 5 km disc touches (at most
    nine), each point falls in one grid cell, and only same-cell pairs are
    tested exactly.
    """
    site_cells = shapes.select("*", F.explode(geo.grid_cells(F.col("cx"), F.col("cy"), CORE_RADIUS, GRID)).alias("g"))
    pts = points.select("point_id", geo.mercator_x(F.col("lon")).alias("px"), geo.mercator_y(F.col("lat")).alias("py"))
    pts = pts.withColumn("g", geo.grid_cell(F.col("px"), F.col("py"), GRID))
    pairs = site_cells.join(pts, "g")
    px, py, cx, cy = F.col("px"), F.col("py"), F.col("cx"), F.col("cy")
    in_big = geo.in_regular_polygon(px, py, cx, cy, CORE_RADIUS)
    in_small = geo.in_regular_polygon(px, py, cx, cy, EXTENDED_RADIUS)
    core = in_big & geo.in_polygons(px, py, F.col("cell"))
    return (pairs.withColumns({"in_core": core, "in_extended": core | in_small})
            .where("in_extended").groupBy("site_id", "point_id")
            .agg(F.max("in_core").alias("in_core"), F.max("in_extended").alias("in_extended")))


def outlets_in_coverage(shapes: DataFrame, points: DataFrame) -> DataFrame:
    outlets = valid_coordinates(points.where(F.col("kind") == "OUTLET")).select("point_id", "lon", "lat").distinct()
    return points_in_coverage(shapes, outlets).select("site_id", "point_id", "in_core")


def outlet_assignment_check(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """Whether each outlet lies in the coverage area of the site that it is assigned to, and which site covers it if not.

    An outlet with several positions counts as covered where any of them is.
    ``status`` is the first that applies of 'no position', 'no area' (the site
    has no readable coverage cell), 'core', 'extended' and 'outside'.
    """
    outlets = points.where((F.col("kind") == "OUTLET") & F.col("site_id").isNotNull())
    placed = valid_coordinates(points.where(F.col("kind") == "OUTLET")).select("point_id").distinct().withColumn("__placed", F.lit(True))
    covering = outlets_in_coverage(shapes, points)
    around = covering.groupBy("point_id").agg(F.count(F.lit(1)).alias("__sites"),
                                              F.min(F.when(F.col("in_core"), F.col("site_id"))).alias("__core_site"))
    known = shapes.select("site_id", F.lit(True).alias("__known"))
    rows = (outlets.select("point_id", "site_id").distinct().join(placed, "point_id", "left").join(known, "site_id", "left")
            .join(covering, ["site_id", "point_id"], "left").join(around, "point_id", "left"))
    status = (F.when(F.col("__placed").isNull(), "no position").when(F.col("__known").isNull(), "no area")
              .when(F.col("in_core"), "core").when(F.col("in_core").isNotNull(), "extended").otherwise("outside"))
    return rows.withColumn("status", status).select(
        "point_id", "site_id", "status", F.coalesce("__sites", F.lit(0)).cast("long").alias("covering_sites"),
        F.when(F.col("status").isin("outside", "no area"), F.col("__core_site")).alias("suggested_site"))


def minimarts_in_coverage(shapes: DataFrame, points: DataFrame) -> DataFrame:
    marts = valid_coordinates(points.where(F.col("kind") == "MINIMART")).select("point_id", "chain", "lon", "lat").distinct()
    found = points_in_coverage(shapes, marts.select("point_id", "lon", "lat").distinct())
    return found.join(marts.select("point_id", "chain").distinct(), "point_id").select("site_id", "point_id", "chain")


def site_master(sites: DataFrame, mix: DataFrame, outlet_pairs: DataFrame, outlet_revenue: DataFrame,
                minimarts: DataFrame, area: str = "core") -> DataFrame:
    """One planning row per site: attributes, recharge mix, outlet counts and revenue, chain minimarts."""
    attrs = fill_missing(sites.select(*ATTRIBUTES).distinct(), 0, "0")
    pairs = outlet_pairs.where(F.col("in_core")) if area == "core" else outlet_pairs
    cls = F.col("outlet_class")
    classed = cls.isin("MANAGED", "UNMANAGED")
    managed = cls == "MANAGED"
    outlets = (pairs.join(outlet_revenue, F.col("point_id") == F.col("outlet_id"), "left").groupBy("site_id").agg(
        F.count_if(classed).alias("total_outlet"), F.count_if(managed).alias("out_managed"),
        F.count_if(F.col("rev_outlet") > 0).alias("out_active"),
        F.sum(F.when(classed, F.col("rev_outlet"))).alias("total_rev_out"),
        F.sum(F.when(managed, F.col("rev_outlet"))).alias("rev_out_managed")))
    chains = minimarts.groupBy("site_id").agg(F.count_if(F.col("chain") == CHAIN_A).alias("count_chain_a"),
                                              F.count_if(F.col("chain") == CHAIN_B).alias("count_chain_b"))
    out = attrs.join(mix, "site_id", "left").join(outlets, "site_id", "left").join(chains, "site_id", "left")
    return out.select(*ATTRIBUTES, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MASTER_COUNTS])


def site_index_clusters(sites: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Sites in ``k`` tiers of site index by k-means, tier 1 having the lowest centre."""
    rows = sites.dropDuplicates(["site_id"]).select("site_id", "site_index")
    labelled, _, _ = kmeans_labels(rows, ["site_index"], k, seed, order="first")
    return labelled.select("site_id", "site_index",
                           F.concat(F.lit("site_index "), F.col("cluster").cast("string")).alias("site_index_group"))


def optimum_by_segment(master: DataFrame, tiers: DataFrame, decimals: int = 6) -> DataFrame:
    """Best active-outlet count per (archetype, city, tier), from sites without outliers, for every site."""
    rows = master.join(tiers.select("site_id", "site_index_group"), "site_id", "left")
    modelled = remove_outliers(rows, BOX_MEASURES, 0.25, 0.75, 1.5).where(F.col("out_active") > 0)
    means = (modelled.withColumn("avg_rev_out", F.col("total_rev_out") / F.col("out_active"))
             .groupBy("archetype", "city", "site_index_group", "out_active")
             .agg(F.round(F.avg("avg_rev_out"), decimals).alias("mean_rev")))
    best = argmax_per_group(means, ["archetype", "city", "site_index_group"], "mean_rev", "out_active")
    joined = rows.join(best.withColumnRenamed("out_active", "optimum_outlet"),
                       ["archetype", "city", "site_index_group"], "left")
    return joined.select("site_id", "site_index_group",
                         F.coalesce(F.col("optimum_outlet"), F.lit(0)).cast("long").alias("optimum_outlet"))


def quartile_score(col: str, q, descending: bool = False) -> F.Column:
    """1..4 by ``<=`` against the three quartiles (reversed when descending); NULL takes the last branch."""
    x = F.col(col)
    values = (4, 3, 2, 1) if descending else (1, 2, 3, 4)
    return (F.when(x <= q[0], values[0]).when(x <= q[1], values[1]).when(x <= q[2], values[2])
            .otherwise(values[3]))


def decision_matrix(master: DataFrame, optimum: DataFrame, people_per_outlet: float = 500.0) -> DataFrame:
    """Expansion score per site in [6/22, 1] from demand, site index, population, share and minimarts."""
    rows = master.join(optimum.select("site_id", "optimum_outlet"), "site_id", "left").withColumns({
        "count_minimart": F.col("count_chain_a") + F.col("count_chain_b"),
        "rech_traditional_prop": F.try_divide(F.col("rech_traditional").cast("double"), F.nullif("total_rech", F.lit(0))),
        "rech_outlet_prop": F.try_divide(F.col("rech_outlet").cast("double"), F.nullif("total_rech", F.lit(0))),
        "rech_minimart_prop": F.try_divide((F.col("rech_chain_a") + F.col("rech_chain_b")).cast("double"),
                                           F.nullif("total_rech", F.lit(0))),
        "outlet_universe": F.bround(F.col("pop") / people_per_outlet, 0).cast("double")})
    up = ("demand_forecast", "site_index", "pop")
    down = ("market_share", "rech_traditional_prop")
    qs = rows.agg(*[F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c)
                    for c in (*up, *down)])
    rows, q = with_constants(rows, qs, "__quartiles"), F.col("__quartiles")
    score = None
    for c in up:
        s = quartile_score(c, [q[c][0], q[c][1], q[c][2]])
        score = s if score is None else score + s
    for c in down:
        score = score + quartile_score(c, [q[c][0], q[c][1], q[c][2]], descending=True)
    minimart = F.when(F.col("count_minimart") == 0, 2).otherwise(1)
    return rows.select("site_id", F.coalesce(F.col("optimum_outlet"), F.lit(0)).cast("long").alias("optimum_outlet"),
                       F.col("count_minimart").cast("long"), "rech_traditional_prop", "rech_outlet_prop",
                       "rech_minimart_prop", "outlet_universe", ((score + minimart) / 22.0).alias("matrix_scoring"))


def cluster_sweep(rows: DataFrame, cols, ks_inertia, ks_silhouette, seed: int = 42,
                  sample: DataFrame | None = None, id_col: str = "row_id") -> DataFrame:
    """Inertia of a seeded k-means per k (k = 1 exactly: n times the total population variance) and
    the mean Euclidean silhouette of its labels over ``sample`` (all rows by default).

    Distances between rows are computed once for all clusterings.
    """
    spark = rows.sparkSession
    cols = list(cols)
    base = rows.agg(*[(F.var_pop(c) * F.count(F.lit(1))).alias(c) for c in cols]).first()
    costs, labelled = {1: float(sum(base[c] or 0.0 for c in cols))}, rows
    ks = sorted(set(ks_inertia) | set(ks_silhouette))
    for k in ks:
        if k > 1:
            labelled, _, costs[k] = kmeans_labels(labelled, cols, k, seed)
            labelled = labelled.withColumnRenamed("cluster", f"__k{k}")
    if sample is not None:
        labelled = labelled.join(sample.select(id_col), id_col, "left_semi")
    clusterings = [f"__k{k}" for k in ks_silhouette if k > 1]
    vectors = labelled.select(id_col, F.array(*[F.col(c).cast("double") for c in cols]).alias("vec"), *clusterings)
    scores = {r["clustering"]: r["silhouette"]
              for r in silhouettes(cut_lineage(vectors), id_col, "vec", clusterings).collect()}
    # One row per k: the sweep's summary, computed by the jobs above.
    return spark.createDataFrame([(k, costs[k] if k in ks_inertia else None, scores.get(f"__k{k}")) for k in ks],
                                 "k int, inertia double, silhouette double")


def _sites(spark, data_dir):
    return read_table(spark, data_dir, "site_ref")


def _shapes(spark, data_dir):
    return site_shapes(_sites(spark, data_dir))


def _master(spark, data_dir, area="core"):
    t = {n: read_table(spark, data_dir, n) for n in
         ("site_ref", "topups", "channel_ref", "locations", "cell_ref", "pos_points", "outlet_txns")}
    mix = recharge_plans.site_recharge_mix(recharge_plans.recharge_composition(
        t["topups"], t["channel_ref"], t["locations"], t["cell_ref"]))
    shapes = site_shapes(t["site_ref"])
    pairs = outlets_in_coverage(shapes, t["pos_points"])
    revenue = outlet_plans.outlet_revenue_by_channel(t["pos_points"], t["outlet_txns"])
    marts = minimarts_in_coverage(shapes, t["pos_points"])
    return cut_lineage(site_master(t["site_ref"], mix, pairs, revenue, marts, area))


def run_unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparsed_cells(read_table(spark, data_dir, "site_ref"))


def run_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_coverage(_shapes(spark, data_dir))


def run_coverage_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_polygons(_shapes(spark, data_dir))


def run_coverage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = _sites(spark, data_dir)
    return coverage_cells(sites, site_shapes(sites))


def run_outlet_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_assignment_check(_shapes(spark, data_dir), read_table(spark, data_dir, "pos_points"))


def run_outlets_in_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlets_in_coverage(_shapes(spark, data_dir), read_table(spark, data_dir, "pos_points"))


def run_minimarts_in_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return minimarts_in_coverage(_shapes(spark, data_dir), read_table(spark, data_dir, "pos_points"))


def run_site_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _master(spark, data_dir)


def run_site_index_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_index_clusters(_sites(spark, data_dir))


def run_optimum_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return optimum_by_segment(_master(spark, data_dir), site_index_clusters(_sites(spark, data_dir)))


def run_decision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return decision_matrix(master, optimum_by_segment(master, site_index_clusters(_sites(spark, data_dir))))


def run_site_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _sites(spark, data_dir).dropDuplicates(["site_id"]).select(F.col("site_id").alias("row_id"), "site_index")
    return cluster_sweep(cut_lineage(rows), ["site_index"], range(1, 15), range(2, 11))


def run_site_index_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density(_sites(spark, data_dir).dropDuplicates(["site_id"]), "site_index", 200)


def run_site_feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = box_stats(_master(spark, data_dir), BOX_MEASURES)
    return stats.select(F.col("feature").alias("measure"), "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                        "outliers")


def _numeric_master_columns(master):
    return [c for c, t in master.dtypes if t in ("double", "bigint", "int")]


def run_site_describe_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    tiers = site_index_clusters(_sites(spark, data_dir)).select("site_id", "site_index_group")
    return describe(master.join(tiers, "site_id"), _numeric_master_columns(master), by=["site_index_group"])


def run_site_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return correlation_matrix(master, _numeric_master_columns(master))


def site_list_repeats(sites: DataFrame) -> DataFrame:
    """Sites listed in two or more rows, with their rows and distinct complete rows (NULL equal to NULL)."""
    per_row = sites.groupBy(*sites.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("site_id").agg(F.sum("__n").cast("long").alias("rows"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def run_site_list_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_list_repeats(_sites(spark, data_dir))
