"""Package recommendation: site x package features, the reorder model, site assortments and similar sites.

Purchases are placed at the subscriber's serving cell of the day and so at
a site. Per month, site x package measures get a ``reordered`` label (the
package was bought again at that site); a boosted-tree model learns it from
three months and ranks each site's packages in the fourth. Sites are also
described by their assortment to find the most similar site.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions import category_label, cell_key, is_valid_key, period, price_band, repeat_count, strip_spaces
from towerlens.operators.boosting import BoostedTrees, grow_while_better
from towerlens.operators.models import confusion_counts, roc_auc, roc_curve
from towerlens.operators.pairwise import cosine_best
from towerlens.operators.relational import top_k_per_group
from towerlens.operators.sampling import oversample
from towerlens.session import cut_lineage, data_version, job_dir, tasks_for
from towerlens.sources import read_table, save_months, scan_dates, write_monthly

HISTORY_START, HISTORY_END = "2026-09-01", "2026-12-31"
TRAIN_PERIODS = ("202609", "202610", "202611")
TEST_PERIOD = "202612"
TEST_MONTH = "2026-12-01", "2026-12-31"
# Tenure segments too young to show repeat behaviour, and the acquisition package group.
EXCLUDED_TENURE = ("A. 0-1 month", "B. 1-3 months")
EXCLUDED_GROUP = "02. Starter"
MIN_PRICE = 1000
MODEL_INPUTS = ("site_prod_trx", "num_package_purchased", "site_trx", "site_reorder_trx", "num_purchasers",
                "prod_trx", "prod_reorder_trx")
FEATURE_COLUMNS = ("period", "site_id", "package_id", "category", "price", "site_prod_trx", "site_prod_reorder_trx",
                   "num_package_purchased", "site_trx", "site_reorder_trx", "num_purchasers", "prod_trx",
                   "prod_reorder_trx", "reordered", "rn")
PACKAGE_KEYS = ("package_id", "category", "price")


def site_package_features(purchases: DataFrame, locations: DataFrame, cells: DataFrame,
                          start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Monthly site x package measures with the ``reordered`` label and the rank ``rn`` in the site.

    All months are computed in one plan keyed by ``period``. Repeat
    purchases are counted per (cell, subscriber, package) so that buying at
    two cells is not a reorder. Package totals include unlocated purchases;
    rows with no site or a price up to 1000 are dropped only at the end.
    """
    bought, seen = scan_dates(purchases, "trx_date", start, end), scan_dates(locations, "event_date", start, end)
    # Rows are dealt out in parts that stay small however large the tables are.
    parts = max(tasks_for(bought), tasks_for(seen))
    buys = (bought.where(F.col("tenure_segment").isNotNull() & F.col("package_group").isNotNull()
                          & ~F.col("tenure_segment").isin(*EXCLUDED_TENURE) & (F.col("package_group") != EXCLUDED_GROUP))
            .select(period("trx_date").alias("period"), "trx_date", "subscriber_id", "tenure_segment", "package_id",
                    category_label("package_group", "package_subgroup").alias("category"), "price", "trx"))
    day = ["subscriber_id", "trx_date"]
    located = (seen.select("subscriber_id", F.col("event_date").alias("trx_date"), cell_key().alias("cell_key"))
               .repartition(parts, *day).groupBy(*day, "cell_key").agg(F.count(F.lit(1)).alias("copies")))
    buyer = ["period", *PACKAGE_KEYS, "subscriber_id"]
    # The parts of the locations are small enough for a hash table each, which spares sorting both sides.
    grain = (buys.repartition(parts, *day).join(located.hint("shuffle_hash"), day, "left").repartition(parts, *buyer)
             .groupBy(*buyer, "cell_key", "tenure_segment")
             .agg(F.sum(F.col("trx") * F.coalesce(F.col("copies"), F.lit(1))).alias("trx"))
             .withColumn("reorders", repeat_count("trx"))
             # A subscriber who buys in several cells is counted in one of them.
             .withColumn("buyers", (F.row_number().over(Window.partitionBy(*buyer).orderBy("cell_key")) == 1).cast("int")))
    # Stored without subscribers. Package totals come from here, before sites join, so that a cell with several sites counts once.
    in_cell = cut_lineage(grain.repartition(parts, "period", "cell_key", *PACKAGE_KEYS).groupBy("period", "cell_key", *PACKAGE_KEYS)
                          .agg(*[F.sum(c).alias(c) for c in ("trx", "reorders", "buyers")]))
    pairs = (scan_dates(cells, "event_date", start, end)
             .select(period("event_date").alias("period"), cell_key().alias("cell_key"), "site_id")
             .where(is_valid_key("cell_key") & is_valid_key("site_id")).distinct())
    site = Window.partitionBy("period", "site_id")
    # A package with several categories or prices counts once for the site.
    another = ~F.col("package_id").eqNullSafe(F.lag("package_id").over(site.orderBy("package_id"))) & F.col("package_id").isNotNull()
    ranked = site.orderBy(F.col("site_prod_trx").desc(), *[F.col(c).asc_nulls_last() for c in PACKAGE_KEYS])
    site_pkg = (in_cell.join(pairs, ["period", "cell_key"]).repartition(parts, "period", "site_id")
                .groupBy("period", "site_id", *PACKAGE_KEYS)
                .agg(F.sum("trx").alias("site_prod_trx"), F.sum("reorders").alias("site_prod_reorder_trx"))
                .withColumn("another", another.cast("int"))
                .withColumns({"num_package_purchased": F.sum("another").over(site), "site_trx": F.sum("site_prod_trx").over(site),
                              "site_reorder_trx": F.sum("site_prod_reorder_trx").over(site)})
                .where(F.col("price") > MIN_PRICE)
                .withColumn("reordered", (F.col("site_prod_reorder_trx") > 0).cast("int"))
                .withColumn("rn", F.row_number().over(ranked)))
    package = (in_cell.groupBy("period", *PACKAGE_KEYS)
               .agg(F.sum("buyers").alias("num_purchasers"), F.sum("trx").alias("prod_trx"),
                    F.sum("reorders").alias("prod_reorder_trx")))
    # Packages without a category or price have no totals.
    total = ["period", *PACKAGE_KEYS]
    out = site_pkg.repartition(parts, *total).join(package.repartition(parts, *total), total, "left")
    return out.select(*[F.col(c).cast("long") if c in MODEL_INPUTS or c in ("site_prod_reorder_trx", "price")
                        else F.col(c) for c in FEATURE_COLUMNS])


def package_price_bands(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("package_id", "price").agg(F.count(F.lit(1)).alias("rows"))
            .select("package_id", "price", price_band("price").alias("price_band"), "rows"))


def reorder_training_set(features: DataFrame, periods=TRAIN_PERIODS, top: int = 50, seed: int = 42) -> DataFrame:
    """Top ``top`` packages per site of the training months, the minority class redrawn with replacement."""
    rows = features.where(F.col("period").isin(*periods) & (F.col("rn") <= top)).select(
        "period", "site_id", *PACKAGE_KEYS, *MODEL_INPUTS, "reordered")
    return oversample(rows, "reordered", ["period", "site_id", *PACKAGE_KEYS], seed)


def train_reorder_model(training: DataFrame, held_out: DataFrame, max_rounds: int = 100, patience: int = 10,
                        **settings) -> tuple[BoostedTrees, list[float | None]]:
    """Boosted trees up to the round with the best AUC on ``held_out``, and the AUC after every round grown."""
    model = BoostedTrees(MODEL_INPUTS, **settings)
    return model, grow_while_better(model, training, held_out, "reordered", max_rounds, patience)


def early_stopping(spark: SparkSession, aucs: list[float | None], kept: int) -> DataFrame:
    """One row per round grown: its AUC, whether it is the best, and whether the model keeps it."""
    return spark.createDataFrame([(r, auc, r == kept, r <= kept) for r, auc in enumerate(aucs, 1)],
                                 "round int, test_auc double, best boolean, kept boolean")


def score_period(model: BoostedTrees, features: DataFrame, test_period: str = TEST_PERIOD) -> DataFrame:
    """Every row of the test month with its reorder probability ``reorder_prob``."""
    return model.predict(features.where(F.col("period") == test_period), "reorder_prob")


def recommend(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most likely packages per site (ties by package, category, price)."""
    order = [F.col("reorder_prob").desc(), *[F.col(c).asc_nulls_last() for c in PACKAGE_KEYS]]
    return top_k_per_group(scored, ["site_id"], order, k).select(
        "site_id", F.col("rank").cast("int"), *PACKAGE_KEYS, "reorder_prob")


def reorder_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """n, confusion counts, accuracy and exact AUC of the scored rows (one row)."""
    pred = scored.withColumn("__pred", (F.col("reorder_prob") >= threshold).cast("int"))
    c = confusion_counts(pred, "reordered", "__pred")
    auc = roc_auc(scored, "reordered", "reorder_prob").select("auc").scalar()
    return c.select("n", "tp", "fp", "tn", "fn",
                    ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"), auc.alias("auc"))


SITE_FEATURE_PREFIXES = ("cat_", "band_")


def site_vectors(features: DataFrame, test_period: str = TEST_PERIOD) -> DataFrame:
    """Long-form assortment description per site, zero-filled over every feature name seen."""
    rows = features.where(F.col("period") == test_period)
    cat = F.concat(F.lit("cat_"), F.coalesce(strip_spaces("category"), F.lit("null")))
    band = F.concat(F.lit("band_"), price_band("price"))
    parts = (rows.groupBy("site_id").agg(F.count_distinct("package_id").cast("double").alias("packages"),
                                          F.sum("site_prod_trx").cast("double").alias("total_trx"))
             .unpivot("site_id", ["packages", "total_trx"], "feature", "value")
             .unionByName(rows.groupBy("site_id", cat.alias("feature"))
                          .agg(F.sum("site_prod_trx").cast("double").alias("value")))
             .unionByName(rows.groupBy("site_id", band.alias("feature"))
                          .agg(F.sum("site_prod_trx").cast("double").alias("value"))))
    names = sorted(r["feature"] for r in parts.select("feature").distinct().collect())
    # Feature names are bounded by the category and band lists, not by the data size.
    wide = parts.groupBy("site_id").pivot("feature", names).agg(F.first("value")).fillna(0.0)
    return wide.unpivot("site_id", names, "feature", "value")


def vectors_wide(vectors: DataFrame) -> DataFrame:
    """(site_id, vec) with values in ascending feature-name order."""
    return vectors.groupBy("site_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("feature", "value"))), lambda s: s["value"]).alias("vec"))


def similar_sites(vectors: DataFrame) -> DataFrame:
    """Most similar other site by cosine similarity of the assortment vectors (ties: smallest id)."""
    best = cosine_best(vectors_wide(vectors), "site_id", "vec")
    return best.select(F.col("id").alias("site_id"), F.col("other").alias("most_similar_site"),
                       F.col("score").alias("similarity_score"))


def packages_to_add(features: DataFrame, similar: DataFrame, test_period: str = TEST_PERIOD) -> DataFrame:
    """Packages that a site's most similar site sells and the site doesn't, the similar site's best sellers first."""
    sold = (features.where(F.col("period") == test_period).groupBy("site_id", "package_id")
            .agg(F.sum("site_prod_trx").cast("long").alias("similar_trx")))
    offered = similar.select("site_id", "most_similar_site").join(
        sold.withColumnRenamed("site_id", "most_similar_site"), "most_similar_site")
    missing = offered.join(sold.select("site_id", "package_id"), ["site_id", "package_id"], "left_anti")
    order = Window.partitionBy("site_id").orderBy(F.col("similar_trx").desc(), "package_id")
    return missing.select("site_id", F.row_number().over(order).alias("rank"), "package_id", "most_similar_site", "similar_trx")


def assortment_slices(sites: DataFrame, tables: int = 6, slice_rows: int = 256, seed: int = 7) -> DataFrame:
    """``sites`` (site_id, vec) once per hash table, with the ``bucket`` they fall in.

    Each table projects the vectors, scaled to length 1, on a random direction
    and cuts the projections into slices of about ``slice_rows`` sites. Similar
    vectors have similar projections, and slices stay even also where all
    vectors point nearly the same way.
    """
    n = sites.count()
    slices = max(1, n // slice_rows)
    tables = tables if slices > 1 else 1
    size = sites.select(F.size("vec")).first()[0] if n else 1
    directions = np.random.default_rng(seed).standard_normal((size, tables))

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        x = np.reshape(vectors.tolist(), (-1, size)).astype(float)
        length = np.linalg.norm(x, axis=1, keepdims=True)
        return pd.Series(list(x @ directions / np.where(length > 0, length, 1.0)))

    placed = cut_lineage(sites.select("site_id", "vec", project("vec").alias("at")))
    edges = [i / slices for i in range(1, slices)]
    cuts = [[]] * tables
    if edges:
        cuts = placed.agg(*[F.percentile_approx(F.col("at")[t], edges, 10_000) for t in range(tables)]).first()

    @F.pandas_udf("array<string>")
    def buckets(at: pd.Series) -> pd.Series:
        x = np.reshape(at.tolist(), (-1, tables))
        found = [np.searchsorted(np.array(c, dtype=float), x[:, t]) for t, c in enumerate(cuts)]
        return pd.Series([[f"{t}:{i}" for t, i in enumerate(row)] for row in zip(*found)])

    return placed.select("site_id", "vec", F.explode(buckets("at")).alias("bucket"))


def similar_sites_approx(vectors: DataFrame, tables: int = 6, slice_rows: int = 256, seed: int = 7) -> DataFrame:
    """Approximate most similar site, searched only among sites of the same :func:`assortment_slices`.

    Sites that met no other site in any table are compared with all sites.
    Scores are exact for the neighbour that is reported.
    """
    sites = cut_lineage(vectors_wide(vectors))
    met = cosine_best(assortment_slices(sites, tables, slice_rows, seed), "site_id", "vec", group_col="bucket")
    met = cut_lineage(met)
    alone = sites.join(met.select(F.col("id").alias("site_id")), "site_id", "left_anti")
    return met.unionByName(cosine_best(alone, "site_id", "vec", right=sites)).select(
        F.col("id").alias("site_id"), F.col("other").alias("most_similar_site"), F.col("score").alias("similarity_score"))


def package_features(spark, data_dir, start=HISTORY_START, end=HISTORY_END):
    return cut_lineage(site_package_features(*[read_table(spark, data_dir, n)
                                               for n in ("package_buys", "locations", "cell_ref")], start, end))


def _test_month_features(spark, data_dir):
    """Months do not depend on each other, so a job that needs one reads only that."""
    return package_features(spark, data_dir, *TEST_MONTH)


_MODELS: dict = {}


def _model_and_scores(spark, data_dir):
    """(model, AUC per round, scored test month), fitted once for the files that the tables consist of."""
    key = tuple(data_version(read_table(spark, data_dir, n)) for n in ("package_buys", "locations", "cell_ref"))
    if key not in _MODELS:
        features = package_features(spark, data_dir)
        training = cut_lineage(reorder_training_set(features))
        model, aucs = train_reorder_model(training, features.where(F.col("period") == TEST_PERIOD))
        _MODELS[key] = (model, aucs, cut_lineage(score_period(model, features)))
    return _MODELS[key]


def run_site_package_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = package_features(spark, data_dir)
    save_months(features, job_dir(spark, data_dir, "site_package_features"))
    return features


def run_package_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return package_price_bands(read_table(spark, data_dir, "package_buys"))


def run_reorder_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_training_set(package_features(spark, data_dir))


def run_recommend_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    *_, scored = _model_and_scores(spark, data_dir)
    recs = cut_lineage(recommend(scored))
    write_monthly(recs, job_dir(spark, data_dir, "recommend_packages"), "package_recommendation", TEST_PERIOD)
    return recs


def run_reorder_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    *_, scored = _model_and_scores(spark, data_dir)
    return reorder_metrics(scored)


def run_reorder_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-month AUC of the reorder model after every round, and the rounds that it keeps."""
    model, aucs, _ = _model_and_scores(spark, data_dir)
    return early_stopping(spark, aucs, len(model.trees))


def run_reorder_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    *_, scored = _model_and_scores(spark, data_dir)
    return roc_curve(scored, "reordered", "reorder_prob")


def run_site_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_vectors(_test_month_features(spark, data_dir))


def run_similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_sites(site_vectors(_test_month_features(spark, data_dir)))


def run_packages_to_add(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _test_month_features(spark, data_dir)
    return packages_to_add(features, similar_sites(site_vectors(features)))


def run_similar_sites_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_sites_approx(site_vectors(_test_month_features(spark, data_dir)))


def reorder_grid_search(training: DataFrame, folds: int = 2, seed: int = 42, rates=(0.02, 0.05, 0.1), depths=(2, 3, 5),
                        rounds=(20, 40, 60), parallelism: int = 4) -> DataFrame:
    """Mean AUC over ``folds`` of every combination of learning rate, depth and number of rounds.

    Each tree sees half of the rows and a quarter of the columns. A model of
    more rounds continues the one of fewer. Folds come from a seeded hash of
    the row key, so that copies of a row share a fold.
    """
    keys = ["period", "site_id", *PACKAGE_KEYS]
    fold = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(folds))
    data = cut_lineage(training.select(*MODEL_INPUTS, "reordered", fold.alias("__fold")))

    def judge(job: tuple[float, int, int]) -> list[tuple[float, int, int, float | None]]:
        rate, depth, held_out = job
        model = BoostedTrees(MODEL_INPUTS, rate, depth, row_share=0.5, column_share=0.25, seed=seed)
        rows = cut_lineage(model.start(data.where(F.col("__fold") != held_out), ["reordered"]))
        judged = cut_lineage(model.start(data.where(F.col("__fold") == held_out), ["reordered"]))
        found = []
        for last in sorted(rounds):
            first = len(model.trees)
            while len(model.trees) < last:
                rows = model.grow(rows, "reordered")
            judged = cut_lineage(model.add(judged, model.trees[first:]))
            found.append((rate, depth, last, roc_auc(judged, "reordered", "__score", copies="__copies").first()["auc"]))
        return found

    jobs = list(product(rates, depths, range(folds)))
    with ThreadPool(parallelism) as pool:
        found = [row for rows in pool.map(inheritable_thread_target(judge), jobs) for row in rows]
    # One row per combination: the search summary. A fold with one class only has no AUC.
    scores = {c: float(np.mean([auc for *point, auc in found if tuple(point) == c and auc is not None] or [0.0]))
              for c in product(rates, depths, rounds)}
    best = max(scores, key=scores.get)
    return training.sparkSession.createDataFrame(
        [(*c, auc, c == best) for c, auc in scores.items()],
        "learning_rate double, max_depth int, rounds int, mean_auc double, best boolean")


def run_reorder_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_grid_search(reorder_training_set(package_features(spark, data_dir)))
