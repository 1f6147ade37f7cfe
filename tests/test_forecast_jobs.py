"""Boosting that continues, the reorder forecast and what is built from purchases."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from towerlens.operators.boosting import BoostedTrees, grow_while_better
from towerlens.plans.lapse_panel import subscriber_lapse_panel
from towerlens.plans.next_month import fit_next_month, next_month_reorders, with_next_month
from towerlens.plans.outlet_history import outlet_category_history
from towerlens.plans.packages import MODEL_INPUTS, early_stopping, package_features, packages_to_add, reorder_training_set, train_reorder_model


@pytest.fixture(scope="module")
def points(spark):
    """Rows made up for the tests: the label depends on two of three inputs, with noise; some inputs are missing."""
    draw = random.Random(1)
    rows = []
    for i in range(600):
        a, b, c = (draw.random() for _ in range(3))
        rows.append((i, a, None if i % 50 == 0 else b, c, int(a + b * b + draw.gauss(0, 0.2) > 0.8)))
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y int").persist()


def auc(pairs):
    pos, neg = [s for y, s in pairs if y], [s for y, s in pairs if not y]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_growing_further_keeps_earlier_trees(points):
    model = BoostedTrees(["a", "b", "c"], depth=3)
    rows = model.start(points)
    for _ in range(2):
        rows = model.grow(rows, "y")
    trees, before = [t.toDebugString for t in model.trees], {r.id: r.prob for r in model.predict(points).collect()}
    rows = model.grow(rows, "y")
    assert [t.toDebugString for t in model.trees[:2]] == trees
    assert {r.id: r.prob for r in model.predict(points, rounds=2).collect()} == before
    assert model.predict(points).columns == [*points.columns, "prob"]
    # the running score is what the trees add up to
    scores = {r.id: 1 / (1 + math.exp(-r["__score"])) for r in rows.collect()}
    assert all(r.prob == pytest.approx(scores[r.id]) for r in model.predict(points).collect())


def test_growth_ends_with_patience(points):
    train, held_out = points.where("id % 3 != 0"), points.where("id % 3 = 0")
    model = BoostedTrees(["a", "b", "c"], depth=3)
    aucs = grow_while_better(model, train, held_out, "y", max_rounds=30, patience=4)
    best = aucs.index(max(aucs))
    assert len(model.trees) == best + 1 and len(aucs) == min(30, best + 1 + 4)
    for rounds in (1, best + 1):
        scored = model.predict(held_out, rounds=rounds).collect()
        assert aucs[rounds - 1] == pytest.approx(auc([(r.y, r.prob) for r in scored]))
    assert aucs[best] > 0.85
    assert grow_while_better(BoostedTrees(["a"]), train, held_out.where("y = 1"), "y", 3, 2) == [None] * 3


def test_drawn_columns_and_rows(points):
    model = BoostedTrees(["a", "b", "c"], depth=3, row_share=0.5, column_share=0.3)
    rows = model.start(points)
    for _ in range(6):
        rows = model.grow(rows, "y")
    used = [{i for i, gain in enumerate(t.featureImportances.toArray()) if gain} for t in model.trees]
    assert all(len(u) == 1 for u in used) and len(set.union(*used)) > 1


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return package_features(spark, small_dir)


def test_reorder_model_law(spark, features):
    model, aucs = train_reorder_model(reorder_training_set(features), features.where("period = '202612'"))
    rounds = early_stopping(spark, aucs, len(model.trees)).collect()
    best = [r for r in rounds if r.best]
    assert len(best) == 1 and best[0].test_auc == max(aucs) >= 0.80
    assert len(rounds) == min(100, best[0].round + 10) and all(r.kept == (r.round <= best[0].round) for r in rounds)


def test_next_month_label_and_hidden_december(spark, features):
    by_key = {(r.period, r.site_id, r.package_id, r.category, r.price): r.reordered for r in features.collect()}
    following = {"202609": "202610", "202610": "202611", "202611": "202612"}
    for r in with_next_month(features).collect():
        key = (following.get(r.period), r.site_id, r.package_id, r.category, r.price)
        assert r.reordered_next == (by_key.get(key) == 1)
    model = fit_next_month(features)
    december = features.withColumn("reordered", F.when(F.col("period") == "202612", 1 - F.col("reordered")).otherwise(F.col("reordered")))
    december = december.withColumn("site_trx", F.when(F.col("period") == "202612", 0).otherwise(F.col("site_trx")).cast("long"))
    splits = lambda m: [t.toDebugString.split("\n", 1)[1] for t in m.trees]
    assert splits(fit_next_month(december)) == splits(model)
    found = next_month_reorders(features, model).collect()
    assert len(found) == features.where("period >= '202611'").count()
    assert auc([(r.reordered_next, r.reorder_prob) for r in found if r.period == "202611"]) >= 0.60
    assert all(r.reordered_next is None for r in found if r.period == "202612")


def test_packages_to_add(spark):
    rows = [("202612", s, p, n) for s, p, n in [("a", "p", 1), ("a", "q", 1), ("b", "p", 5), ("b", "r", 2), ("b", "r", 3), ("b", "s", 5), ("b", "t", 9)]]
    features = spark.createDataFrame([*rows, ("202611", "a", "t", 9)], "period string, site_id string, package_id string, site_prod_trx long")
    similar = spark.createDataFrame([("a", "b"), ("b", "a")], "site_id string, most_similar_site string")
    assert sorted(tuple(r) for r in packages_to_add(features, similar).collect()) == [
        ("a", 1, "t", "b", 9), ("a", 2, "r", "b", 5), ("a", 3, "s", "b", 5), ("b", 1, "q", "a", 1)]


def test_months_short_of_outlets(spark):
    short, fine = "Non Optimum Outlet", "Optimum Outlet"
    months = {"a": {"202610": short, "202611": short, "202612": short}, "b": {"202611": short, "202612": fine, "202701": short},
              "c": {"202611": short, "202701": short}, "d": {"202612": None, "202701": short}}
    exports = spark.createDataFrame([(m, s, "x", 1, 2, c) for s, own in months.items() for m, c in own.items()],
                                    "period string, site_id string, city string, active_outlet_num long, optimum_outlet long, outlet_category string")
    found = {(r.site_id, r.period): (r.previous_category, r.months_short) for r in outlet_category_history(exports).collect()}
    assert found == {
        ("a", "202610"): (None, 1), ("a", "202611"): (short, 2), ("a", "202612"): (short, 3),
        ("b", "202611"): (None, 1), ("b", "202612"): (short, 0), ("b", "202701"): (fine, 1),
        ("c", "202611"): (None, 1), ("c", "202701"): (None, 1), ("d", "202612"): (None, 0), ("d", "202701"): (None, 1)}


def test_panel_of_a_tie_and_a_bulk_number(spark):
    nov, dec, sep, day = date(2026, 11, 5), date(2026, 12, 5), date(2026, 9, 30), date(2026, 11, 30)
    buys = [("u", nov, 10, 1), ("u", nov, 10, 1), ("u", sep, 7, 2), ("bulk", nov, 5, 1), ("bulk", dec, 5, 1), ("gone", nov, 5, 0), ("late", dec, 5, 1)]
    loads = [("bulk", dec, nov, 100, 1)] * 2000 + [("u", nov, nov, None, 1), ("u", nov, dec, 5, 1)]
    seen = [("u", nov, "1", "1"), ("u", nov, "1", "1"), ("u", day, "2", "2"), ("u", day, "2", "2"), ("bulk", nov, "3", None)]
    cells = [(day, "1", "1", "Zed"), (day, "1", "1", None), (day, "2", "2", "Ämt"), (day, "2", "2", "Zed"), (day, "2", "2", "Zed"), (dec, "1", "1", "Abc")]
    panel = subscriber_lapse_panel(
        spark.createDataFrame(buys, "subscriber_id string, trx_date date, revenue long, trx long"),
        spark.createDataFrame(loads, "subscriber_id string, event_date date, trx_date date, amount long, trx long"),
        spark.createDataFrame(seen, "subscriber_id string, event_date date, lac string, ci string"),
        spark.createDataFrame(cells, "event_date date, lac string, ci string, city string"))
    assert {r.subscriber_id: tuple(r)[1:] for r in panel.collect()} == {
        "u": (1, "Zed", 20, 2, 0, 1, 0, 0, 0, 0, 7, 2, 0, 0), "bulk": (0, None, 5, 1, 200000, 2000, 0, 0, 0, 0, 0, 0, 0, 0)}
    # one vote each: the first in code-point order wins
    tie = [("u", day, "2", "2")]
    panel = subscriber_lapse_panel(
        spark.createDataFrame(buys[:1], "subscriber_id string, trx_date date, revenue long, trx long"),
        spark.createDataFrame([], "subscriber_id string, event_date date, trx_date date, amount long, trx long"),
        spark.createDataFrame(tie, "subscriber_id string, event_date date, lac string, ci string"),
        spark.createDataFrame(cells, "event_date date, lac string, ci string, city string"))
    assert panel.first().city == "Zed"


def test_rounds_work_on_merged_rows(spark):
    rows = spark.range(6000).selectExpr("id % 1500 AS a", "CAST(id % 1500 >= 700 AS INT) AS y")
    model = BoostedTrees(["a"], depth=2)
    merged = model.start(rows, ["y"])
    assert merged.count() <= 33
    assert merged.agg({"__copies": "sum"}).first()[0] == 6000
    assert grow_while_better(model, rows, rows, "y", max_rounds=3, patience=2)[0] > 0.99
