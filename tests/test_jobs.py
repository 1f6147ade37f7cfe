"""Jobs on small hand-made tables with results worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from towerlens.operators import geo
from towerlens.operators.stats import correlation_matrix, density
from towerlens.plans.packages import TEST_MONTH, TEST_PERIOD, site_package_features
from towerlens.plans.recharge import recharge_composition
from towerlens.session import data_version, export_dir
from towerlens.sources import read_table
from towerlens.streaming.recharge_stream import append_batches, read_composition

DAY = dt.date(2026, 12, 5)


@pytest.fixture(scope="module")
def network(spark):
    """Two cells; the first belongs to two sites."""
    cells = spark.createDataFrame([(DAY, "1", "1", "S1", "c", "r", "a"), (DAY, "1", "1", "S2", "c", "r", "a"), (DAY, "2", "2", "S3", "c", "r", "a")],
                                  "event_date date, lac string, ci string, site_id string, city string, region string, area string")
    where = spark.createDataFrame([("u1", DAY, "1", "1", "PRE"), ("u2", DAY, "2", "2", "PRE")],
                                  "subscriber_id string, event_date date, lac string, ci string, paytype string")
    return where, cells


def test_package_totals_count_a_purchase_once(spark, network):
    buys = [("u1", 3), ("u2", 1), ("u9", 1)]
    buys = spark.createDataFrame([(DAY, u, "E. 12+ months", "P", "01. Data", "02. Big", "x", 5000, n, n * 5000) for u, n in buys],
                                 "trx_date date, subscriber_id string, tenure_segment string, package_id string, package_group string, "
                                 "package_subgroup string, category string, price long, trx long, revenue long")
    found = {r.site_id: r for r in site_package_features(buys, *network).collect()}
    assert {s: r.site_prod_trx for s, r in found.items()} == {"S1": 3, "S2": 3, "S3": 1}
    assert {(r.prod_trx, r.num_purchasers) for r in found.values()} == {(5, 3)}


def test_purchases_are_located_without_sorting(spark, network, monkeypatch):
    bought = spark.createDataFrame([(DAY, "u1", "E. 12+ months", "P1", "03. Social", "03. Monthly", 5000, 1)],
                                   "trx_date date, subscriber_id string, tenure_segment string, package_id string, "
                                   "package_group string, package_subgroup string, price long, trx long")
    stored = []
    monkeypatch.setattr("towerlens.plans.packages.cut_lineage", lambda df: stored.append(df) or df)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert site_package_features(bought, *network).count() == 2
        plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_parts_of_package_features_stay_small(spark, network, monkeypatch):
    monkeypatch.setattr("towerlens.session.ROWS_PER_TASK", 10)
    buys = spark.range(400).select(
        F.lit(DAY).alias("trx_date"), F.concat(F.lit("u"), F.col("id") % 3).alias("subscriber_id"), F.lit("E. 12+ months").alias("tenure_segment"),
        F.concat(F.lit("P"), F.col("id")).alias("package_id"), F.lit("01. Data").alias("package_group"), F.lit("02. Big").alias("package_subgroup"),
        F.lit("x").alias("category"), F.lit(5000).cast("long").alias("price"), F.lit(1).cast("long").alias("trx"), F.lit(1).cast("long").alias("revenue"))
    features = site_package_features(buys, *network)
    assert features.rdd.getNumPartitions() == 40
    sold = {r.site_id: r for r in features.where("rn = 1").collect()}
    assert {s: (r.num_package_purchased, r.site_trx) for s, r in sold.items()} == {"S1": (133, 133), "S2": (133, 133), "S3": (133, 133)}


def test_a_month_does_not_depend_on_others(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", n) for n in ("package_buys", "locations", "cell_ref")]
    alone = site_package_features(*tables, *TEST_MONTH)
    among = site_package_features(*tables).where(f"period = '{TEST_PERIOD}'")
    assert alone.count() > 0 and alone.exceptAll(among).count() == 0 and among.exceptAll(alone).count() == 0


def test_correlation_of_small_and_large_measures(spark):
    rows = spark.createDataFrame([(i * 1e-3, 1e9 * (i + i % 3), 0.1) for i in range(50)], "a double, b double, c double")
    found = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found["a", "b"] == pytest.approx(rows.corr("a", "b")) and found["a", "a"] == 1
    assert found["a", "c"] is None and found["c", "c"] is None


def test_density_of_equal_values_is_empty(spark):
    assert density(spark.createDataFrame([(2.0,)] * 3, "v double"), "v").count() == 0


def test_polygon_texts(spark):
    texts = ["POLYGON ((0 0, .5 0, 1. 1, 0 0))", "POLYGON ((0 0, 1 0, 1 1, 0 0)) tail", "POLYGON ((0 0, 1 0, 1 1, 0 0)), ((1 1))",
             "multipolygon (((0 0, 1 0, 1 1, 0 0)), ((0 0, 1 0, 1 -.5e1, 0 0)))", "POLYGON EMPTY", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, wkt string")
    found = {r.i: r.p for r in rows.select("i", geo.parse_wkt("wkt").alias("p")).collect()}
    assert found[0] == [[[[0, 0], [0.5, 0], [1, 1], [0, 0]]]] and found[3][1][0][2] == [1, -5]
    assert [found[i] for i in (1, 2, 4, 5)] == [None] * 4


def test_outputs_and_models_belong_to_their_run(spark, tmp_path):
    assert export_dir(spark, "a") != export_dir(spark, "a")
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = data_version(spark.read.parquet(path))
    assert data_version(spark.read.parquet(path)) == before
    spark.range(3).write.mode("append").parquet(path)
    assert data_version(spark.read.parquet(path)) != before


def test_replayed_batch_counts_once(spark, network, tmp_path):
    channels = spark.createDataFrame([], "id string, event_date date, source_type string, channel_group string, channel_category string, "
                                     "channel_name string, merchant string, report_type string, report_group string")
    topups = spark.createDataFrame([(DAY, DAY, "u1", "RT", "x", 5000, 1, 5000), (DAY, DAY, "u2", "RT", "x", 5000, 2, 9000)],
                                   "event_date date, trx_date date, subscriber_id string, flag string, upstream string, denom long, trx long, amount long")
    append = append_batches(channels, *network, str(tmp_path / "out"))
    append(topups.where("subscriber_id = 'u1'"), 0)  # the stop came after a part of the batch
    append(topups, 0)
    append(topups, 1)
    found = {r.site_id: r.total_amount for r in read_composition(spark, str(tmp_path / "out")).collect()}
    assert found == {"S1": 10000, "S2": 10000, "S3": 18000}


def shuffles(df, column):
    """Number of times that rows are dealt out by a key with ``column``."""
    return len(re.findall(rf"Exchange hashpartitioning\([^)]*\b{column}#", df._jdf.queryExecution().executedPlan().toString()))


def test_composition_moves_rows_once(spark, network, tmp_path):
    channels = spark.createDataFrame([], "id string, event_date date, source_type string, channel_group string, channel_category string, "
                                     "channel_name string, merchant string, report_type string, report_group string")
    topups = spark.createDataFrame([(DAY, DAY, "u1", "RT", "x", 5000, 1, 5000)],
                                   "event_date date, trx_date date, subscriber_id string, flag string, upstream string, denom long, trx long, amount long")
    append_batches(channels, *network, str(tmp_path / "out"))(topups, 0)
    assert shuffles(read_composition(spark, str(tmp_path / "out")), "report_group") == 1
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # once for top-ups and once for locations
        assert shuffles(recharge_composition(topups, channels, *network), "subscriber_id") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
