"""Expansion plan: how sites short of outlets reach their optimum count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions import month_window
from towerlens.plans import coverage, outlets
from towerlens.plans.outlet_history import SHORT
from towerlens.sources import read_table


def silent_outlets(points: DataFrame, txns: DataFrame, allowed_tokens: DataFrame, as_of=outlets.DEFAULT_AS_OF) -> DataFrame:
    """(site_id, point_id, revenue) of outlets that weren't active in the month before ``as_of``, with the three months' revenue before it."""
    start, end = month_window(as_of, 1)
    now = outlets.outlet_month_totals(txns, allowed_tokens, start, end).select(F.col("outlet_id").alias("point_id"), "trx")
    before = outlets.outlet_month_totals(txns, allowed_tokens, *month_window(as_of, 2, 3)).select(F.col("outlet_id").alias("point_id"), "revenue")
    listed = points.where((F.col("kind") == "OUTLET") & F.col("site_id").isNotNull()).select("site_id", "point_id").distinct()
    return (listed.join(now, "point_id", "left").where(F.coalesce("trx", F.lit(0)) < outlets.ACTIVE_MIN_TRX)
            .join(before, "point_id", "left").select("site_id", "point_id", F.coalesce("revenue", F.lit(0)).alias("revenue")))


def outlet_expansion_plan(categorized: DataFrame, silent: DataFrame, scores: DataFrame) -> DataFrame:
    """Per site short of outlets: the silent outlets to win back, best sellers first, and how many new ones to open.

    ``scores`` (site_id, matrix_scoring) orders the sites of a city; scores
    that differ by rounding only are tied and go by site.
    """
    short = categorized.where(F.col("outlet_category") == SHORT).select(
        "site_id", "city", F.col("delta_to_optimum_outlet").alias("shortfall"))
    best = Window.partitionBy("site_id").orderBy(F.col("revenue").desc(), "point_id")
    won = (silent.join(short.select("site_id", "shortfall"), "site_id").withColumn("place", F.row_number().over(best))
           .where("place <= shortfall").groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("place", "point_id"))).alias("won")))
    rows = short.join(won, "site_id", "left").join(scores, "site_id", "left").withColumn(
        "reactivate", F.coalesce(F.col("won.point_id"), F.array().cast("array<string>")))
    first = Window.partitionBy("city").orderBy(F.round("matrix_scoring", 9).desc(), "site_id")
    return rows.select("site_id", "city", F.row_number().over(first).alias("priority"), "matrix_scoring", "shortfall", "reactivate",
                       (F.col("shortfall") - F.size("reactivate")).alias("new_outlets"))


def run_outlet_expansion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    points, txns, tokens, dealers = (read_table(spark, data_dir, n) for n in ("pos_points", "outlet_txns", "reseller_tokens", "dealer_numbers"))
    silent = silent_outlets(points, txns, outlets.allowed_voucher_tokens(tokens, dealers))
    scores = coverage.run_decision_matrix(spark, data_dir).select("site_id", "matrix_scoring")
    return outlet_expansion_plan(outlets.run_categorize_sites(spark, data_dir), silent, scores)
