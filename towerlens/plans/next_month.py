"""Forecast of the packages that will be bought again in the coming month.

The label of a row comes from the next calendar month and the inputs from its
own, so the model can be used for a month whose successor isn't known yet. It
learns from months whose successor is over before the forecast month begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.operators.boosting import BoostedTrees, grow_while_better
from towerlens.operators.models import roc_auc
from towerlens.plans.packages import MODEL_INPUTS, PACKAGE_KEYS, package_features
from towerlens.session import cut_lineage, job_dir
from towerlens.sources import write_monthly

LEARNED = ("202609", "202610")
HOLD_OUT, FORECAST, COMING = "202611", "202612", "202701"
ROW_KEYS = ("period", "site_id", *PACKAGE_KEYS)


def with_next_month(features: DataFrame) -> DataFrame:
    """``features`` with ``reordered_next``: 1 if the site's subscribers buy the package again in the next calendar month.

    Category and price must be the same too, null being a value.
    """
    month_before = F.date_format(F.add_months(F.to_date("period", "yyyyMM"), -1), "yyyyMM")
    again = features.where("reordered = 1").select(month_before.alias("period"), *ROW_KEYS[1:])
    again = again.select(*[F.col(c).alias(f"__{c}") for c in ROW_KEYS], F.lit(1).alias("__again"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in ROW_KEYS]
    return features.join(again, same, "left").select(*features.columns, F.coalesce("__again", F.lit(0)).alias("reordered_next"))


def fit_next_month(features: DataFrame, periods=LEARNED, seed: int = 42) -> BoostedTrees:
    """Boosted trees for ``reordered_next`` of ``periods``; every fifth site, by hash, decides when to stop growing.

    Nothing later than the month after the last period is looked at.
    """
    known = with_next_month(features.where(F.col("period") <= F.date_format(F.add_months(
        F.to_date(F.lit(max(periods)), "yyyyMM"), 1), "yyyyMM"))).where(F.col("period").isin(*periods))
    judge = F.pmod(F.xxhash64(F.lit(seed), F.col("site_id")), F.lit(5)) == 0
    rows = cut_lineage(known.select(*MODEL_INPUTS, "reordered_next", judge.alias("__judge")))
    model = BoostedTrees(MODEL_INPUTS, rate=0.1, depth=4, seed=seed)
    grow_while_better(model, rows.where("not __judge"), rows.where("__judge"), "reordered_next", max_rounds=60)
    return model


def next_month_reorders(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Rows of the hold-out and the forecast month with their probability, ranked within their site.

    The label of the forecast month is not known yet and null.
    """
    rows = with_next_month(features.where(F.col("period").isin(HOLD_OUT, FORECAST)))
    order = [F.col("reorder_prob").desc(), *[F.col(c).asc_nulls_first() for c in PACKAGE_KEYS]]
    return model.predict(rows, "reorder_prob").select(
        *ROW_KEYS, F.when(F.col("period") == HOLD_OUT, F.col("reordered_next")).alias("reordered_next"), "reorder_prob",
        F.row_number().over(Window.partitionBy("period", "site_id").orderBy(*order)).alias("rank"))


def run_next_month_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the coming month and export it, with the AUC that the model reaches on the hold-out month."""
    features = package_features(spark, data_dir)
    forecast = cut_lineage(next_month_reorders(features, fit_next_month(features)))
    folder = job_dir(spark, data_dir, "next_month_reorders")
    write_monthly(forecast.where(F.col("period") == FORECAST).drop("reordered_next"), folder, "reorder_forecast", COMING)
    write_monthly(roc_auc(forecast.where(F.col("period") == HOLD_OUT), "reordered_next", "reorder_prob"), folder, "hold_out_auc", HOLD_OUT)
    return forecast
