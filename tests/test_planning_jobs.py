"""Outlet planning, site scores, panel cleaning and site similarity on small tables with known results."""

import numpy as np
import pytest

from towerlens.operators.pairwise import cosine_best
from towerlens.plans.coverage import decision_matrix
from towerlens.plans.outlets import categorize_sites, optimum_outlets
from towerlens.plans.packages import assortment_slices, similar_sites_approx
from towerlens.plans.panel import clean_subscribers
from towerlens.sources import read_table


@pytest.fixture(scope="module")
def optimum(spark):
    """City c has equal means for 2 and 3 outlets and one outlier; city d has four sizes of sites."""
    sites = [("s0", "A", 0, 0, "c"), ("s1", "A", 2, 200, "c"), ("s2", "A", 2, 400, "c"), ("s3", "A", 3, 450, "c"),
             ("far", "A", 9, 90000, "c"), ("none", None, 2, 300, "c"), ("zero", "0", 2, 300, "c")]
    sites += [(f"d{i}", "A", 1 + i % 4, (1 + i % 4) * (60 + 10 * i), "d") for i in range(20)]
    return optimum_outlets(spark.createDataFrame(
        [("202612", s, a, 4, n, 10, rev, city, "r", "a") for s, a, n, rev, city in sites],
        "period string, site_id string, archetype string, outlet_num long, active_outlet_num long, active_trx long, "
        "active_revenue long, city string, region string, area string"))


def test_optimum_outlets(optimum):
    found = {r.site_id: (r.avg_rev, r.optimum_outlet) for r in optimum.collect()}
    assert "zero" not in found and found["none"] == (150.0, 0)
    assert found["s0"] == (0.0, 2) and found["s3"] == (150.0, 2) and found["far"] == (10000.0, 2)
    assert {best for site, (_, best) in found.items() if site.startswith("d")} == {4}


def test_site_categories(optimum):
    found = {r.site_id: r for r in categorize_sites(optimum).collect()}
    assert "none" not in found and found["s1"].avg_rev_city_arch == 18210.0
    assert (found["s0"].delta_to_optimum_outlet, found["s0"].outlet_sub_category) == (2, "Non Optimum Outlet Rev Below Avg")
    assert (found["far"].delta_to_optimum_outlet, found["far"].outlet_sub_category) == (-7, "Optimum Outlet Rev Above Avg")


def test_decision_matrix(spark):
    sites = [("a", 1.0, 500.0, 1, 10, 0), ("b", 2.0, 1250.0, 2, 10, 1), ("c", 3.0, 1750.0, 3, 10, 1),
             ("d", 4.0, 2000.0, 4, 10, 1), ("e", 5.0, 2500.0, 5, 0, 1)]
    master = spark.createDataFrame(
        [(s, x, x, pop, x, trad, total, 0, 0, 0, marts, 0) for s, x, pop, trad, total, marts in sites],
        "site_id string, demand_forecast double, site_index double, pop double, market_share double, rech_traditional long, "
        "total_rech long, rech_outlet long, rech_chain_a long, rech_chain_b long, count_chain_a long, count_chain_b long")
    best = spark.createDataFrame([("a", 3)], "site_id string, optimum_outlet long")
    found = {r.site_id: r for r in decision_matrix(master, best).collect()}
    assert {s: round(r.matrix_scoring * 22) for s, r in found.items()} == {"a": 13, "b": 11, "c": 12, "d": 13, "e": 15}
    assert [found[s].outlet_universe for s in "abcde"] == [1, 2, 4, 4, 5]
    assert found["e"].rech_traditional_prop is None and (found["a"].optimum_outlet, found["b"].optimum_outlet) == (3, 0)


def test_cleaning_rules(spark, data_root):
    schema = read_table(spark, f"{data_root}/sf0.001", "subscriber_panel").schema
    usual = {f.name: 1.0 if f.dataType.simpleString() == "double" else "x" for f in schema} | {"id": 1, "lapse": 0, "tenure": 100.0}
    changes = [{}, {}, {"city": None}, {"tenure": 9320.0}, {"m1_arpu_digital": -1.0}, {"arpu_30d_after": 0.0},
               {"lapse": 1, "m0_app_rev": float("nan")}, {"tenure": 0.0, "m1_arpu_all": 0.0},
               {"tenure": 0.0, "m1_arpu_all": 0.0, "m2_arpu_all": 0.0}, {"lapse": 1, "region": None, "m0_rev_sms": None}]
    rows = [usual | change | {"row_id": i} for i, change in enumerate(changes)]
    found = {r.row_id: r for r in clean_subscribers(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {0, 8, 9} and (found[9].region, found[9].m0_rev_sms) == ("0", 0.0)


def test_approximate_similarity_compares_few_sites(spark):
    rng = np.random.default_rng(8)
    vectors = 100 + rng.normal(0, 1, (600, 6)) * (30, 10, 5, 5, 1, 1)  # all point nearly the same way
    ids = [f"s{i:03d}" for i in range(600)]
    sites = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "site_id string, vec array<double>")
    sizes = [r["count"] for r in assortment_slices(sites, slice_rows=30).groupBy("bucket").count().collect()]
    assert sum(sizes) == 6 * 600 and sum(n * n for n in sizes) < 0.4 * 600 ** 2
    long = spark.createDataFrame([(i, f"f{k}", float(x)) for i, v in zip(ids, vectors) for k, x in enumerate(v)],
                                 "site_id string, feature string, value double")
    best = {r["id"]: r["score"] for r in cosine_best(sites, "site_id", "vec").collect()}
    found = {r["site_id"]: r["similarity_score"] for r in similar_sites_approx(long, slice_rows=30).collect()}
    assert found.keys() == best.keys() and all(found[i] <= best[i] + 1e-12 for i in ids)
    assert np.mean([1 - found[i] <= 2 * (1 - best[i]) for i in ids]) > 0.9
