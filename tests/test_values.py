"""Site master, segment optimum, lapse features, segments and the lapse model, with values worked out by hand or by law."""

import numpy as np
import pytest
from towerlens.plans.coverage import ATTRIBUTES, MASTER_COUNTS, optimum_by_segment, site_master
from towerlens.plans.panel import SCALED_MEASURES, STANDARDIZED_MEASURES, lapse_features
from towerlens.sources import read_table


def test_site_master(spark):
    sites = spark.createDataFrame([("a", "r", None, "T", None, 0.5, 0.5, 9.0, 1.0, 2.0)] * 2 + [("b", "r", "c", "T", 5.0, 0.5, 0.5, 9.0, 1.0, 2.0)],
                                  ", ".join(f"{c} {'string' if i < 4 else 'double'}" for i, c in enumerate(ATTRIBUTES)))
    mix = spark.createDataFrame([("a", 10, 4, 3, 2, 1)], "site_id string, total_rech long, rech_traditional long, rech_outlet long, rech_chain_a long, rech_chain_b long")
    pairs = spark.createDataFrame([("a", "p", True), ("a", "q", True), ("a", "r", False), ("a", "s", True)], "site_id string, point_id string, in_core boolean")
    revenue = spark.createDataFrame([("p", "MANAGED", 100), ("q", "UNMANAGED", 0), ("r", "MANAGED", 50), ("s", None, 70)],
                                    "outlet_id string, outlet_class string, rev_outlet long")
    marts = spark.createDataFrame([("a", "m", "SUMMITMART"), ("a", "n", "DAILYMART"), ("a", "o", "DAILYMART"), ("a", "x", "OTHER")], "site_id string, point_id string, chain string")
    found = {r.site_id: r for r in site_master(sites, mix, pairs, revenue, marts).collect()}
    assert tuple(found["a"][c] for c in MASTER_COUNTS) == (10, 4, 3, 2, 1, 2, 1, 2, 100, 100, 1, 2)
    assert (found["a"].city, found["a"]["pop"]) == ("0", 0.0) and all(found["b"][c] == 0 for c in MASTER_COUNTS)
    extended = {r.site_id: r for r in site_master(sites, mix, pairs, revenue, marts, "extended").collect()}
    assert (extended["a"].total_outlet, extended["a"].rev_out_managed) == (3, 150)


def test_optimum_by_segment(spark):
    # (site, tier, active outlets, revenue): 2 and 3 outlets tie at 50 each in tier 1; the outlier and the idle site don't count.
    rows = [("a", 1, 2, 100), ("b", 1, 3, 150), ("c", 1, 3, 150), ("d", 2, 4, 120), ("e", 2, 3, 120), ("idle", 1, 0, 0), ("far", 1, 3, 90000), ("alone", 3, 0, 0)]
    master = spark.createDataFrame([(s, "T", "c", n, rev, 1.0, 1.0, 1, 1.0) for s, _, n, rev in rows],
                                   "site_id string, archetype string, city string, out_active long, total_rev_out long, revenue_total double,"
                                   " demand_forecast double, total_rech long, pop double")
    tiers = spark.createDataFrame([(s, f"site_index {t}") for s, t, _, _ in rows], "site_id string, site_index_group string")
    found = {r.site_id: r.optimum_outlet for r in optimum_by_segment(master, tiers).collect()}
    assert found == {"a": 2, "b": 2, "c": 2, "idle": 2, "far": 2, "d": 3, "e": 3, "alone": 0}


def test_lapse_features(spark, data_root):
    schema = read_table(spark, f"{data_root}/sf0.001", "subscriber_panel").schema
    numbers = {f.name: float(i) for i, f in enumerate(schema) if f.dataType.simpleString() == "double"}
    rows = [numbers | {"row_id": i, "id": i, "lapse": int(i == 1), "city": c, "region": "r", "area": "a"} for i, c in enumerate("xxxy")]
    found = {r.row_id: r for r in lapse_features(spark.createDataFrame([[row[f.name] for f in schema] for row in rows], schema)).collect()}
    n = numbers
    assert found[0].city_lapse_rate == pytest.approx(1 / 3) and found[3].city_lapse_rate == 0
    assert found[0].m0_rev_others == n["m0_arpu_all"] - n["m0_arpu_digital"] - n["m0_app_rev"] - n["m0_rev_sms"] - n["m0_rev_voice"]
    assert found[0].m2_rev_others == n["m2_arpu_all"] - n["m2_arpu_digital"] - n["m2_rev_sms"] - n["m2_rev_voice"]
    assert found[0].d10_app_trx == n["m1_app_trx"] - n["m0_app_trx"] and found[0].d21_dur_voice == n["m2_dur_voice"] - n["m1_dur_voice"]


@pytest.fixture(scope="module")
def lapsers(spark):
    """Four kinds of subscribers made up for the tests, well apart."""
    draw = np.random.default_rng(3)
    cols = sorted({*SCALED_MEASURES, *STANDARDIZED_MEASURES})
    rows = [(k * 30 + i, *(float(v) for v in draw.normal(100 * k, 1, len(cols)))) for k in range(4) for i in range(30)]
    return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} double" for c in cols)).persist()
