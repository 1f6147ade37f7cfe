"""Outlet planning: monthly outlet activity per site, the best outlet count and site categories.

Question answered: how many active outlets should each site have, and
which sites fall short of it?
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions import month_window, normalize_phone
from towerlens.operators.clean import fences, remove_outliers
from towerlens.operators.relational import argmax_per_group, with_constants
from towerlens.plans.common import site_profile
from towerlens.session import cut_lineage, job_dir
from towerlens.sources import latest_snapshot, read_table, scan_dates, write_monthly

# The four outlet sales channels counted towards activity.
CHANNELS = ("REGULAR", "STARTER", "PACKAGE", "VOUCHER")
DEFAULT_AS_OF = "2027-01-05"
ACTIVE_MIN_TRX = 2
ACTIVITY_MEASURES = ("outlet_num", "active_outlet_num", "active_trx", "active_revenue", "avg_rev")
ACTIVITY_COLUMNS = ("period", "site_id", "archetype", "outlet_num", "active_outlet_num", "active_trx",
                    "active_revenue", "city", "region", "area")


def latest_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct (token, number) pairs of the token cache at its newest snapshot date."""
    return latest_snapshot(tokens).select("token", "number").distinct()


def allowed_voucher_tokens(tokens: DataFrame, dealers: DataFrame) -> DataFrame:
    """Current token pairs whose number is not a listed dealer (a NULL number is never excluded)."""
    blocked = dealers.select("number").distinct()
    return latest_tokens(tokens).join(blocked, "number", "left_anti").select("token")


def outlet_month_totals(txns: DataFrame, allowed_tokens: DataFrame, start, end) -> DataFrame:
    """Per outlet: transactions ``trx`` and revenue ``revenue`` over the four channels in [start, end].

    Voucher sales count once per current, non-dealer token pair they
    resolve to. Sales are summed per (outlet, token) before the token join,
    so a busy outlet or reseller reaches the join as a single row.
    """
    month = scan_dates(txns, "event_date", start, end).where(F.col("channel").isin(*CHANNELS))
    direct = (month.where(F.col("channel") != "VOUCHER").groupBy("outlet_id")
              .agg(F.count(F.lit(1)).alias("trx"), F.sum("amount").alias("revenue")))
    vouchers = (month.where(F.col("channel") == "VOUCHER").groupBy("outlet_id", "reseller_token")
                .agg(F.count(F.lit(1)).alias("trx"), F.sum("amount").alias("revenue"))
                .join(allowed_tokens, F.col("reseller_token") == F.col("token"))
                .select("outlet_id", "trx", "revenue"))
    return (direct.unionByName(vouchers).groupBy("outlet_id")
            .agg(F.sum("trx").alias("trx"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))


def site_outlet_activity(sites: DataFrame, points: DataFrame, txns: DataFrame, tokens: DataFrame,
                         dealers: DataFrame, cells: DataFrame, as_of=DEFAULT_AS_OF,
                         active_min_trx: int = ACTIVE_MIN_TRX) -> DataFrame:
    """Per site for the month before ``as_of``: outlets, active outlets and their transactions and revenue.

    An outlet is active with at least ``active_min_trx`` transactions. The
    city, region and area come from the site profile of the two months
    before ``as_of``.
    """
    start, end = month_window(as_of, 1, 1)
    profile_start, _ = month_window(as_of, 1, 2)
    return _activity(sites, points, txns, allowed_voucher_tokens(tokens, dealers), cells,
                     start, end, profile_start, active_min_trx)


def _activity(sites, points, txns, allowed, cells, start, end, profile_start, active_min_trx):
    totals = outlet_month_totals(txns, allowed, start, end)
    outlets = (points.where(F.col("kind") == "OUTLET").select("site_id", "point_id").distinct()
               .join(totals, F.col("point_id") == F.col("outlet_id"), "left"))
    active = F.coalesce(F.col("trx"), F.lit(0)) >= active_min_trx
    per_site = outlets.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("outlet_num"),
        F.count_if(active).alias("active_outlet_num"),
        F.sum(F.when(active, F.col("trx"))).alias("active_trx"),
        F.sum(F.when(active, F.col("revenue"))).alias("active_revenue"))
    spine = sites.select("site_id", "archetype").distinct()
    profile = site_profile(cells, profile_start, end)
    label = start.strftime("%Y%m")
    return (spine.join(per_site, "site_id", "left").join(profile, "site_id", "left")
            .select(F.lit(label).alias("period"), "site_id", "archetype",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("outlet_num", "active_outlet_num", "active_trx", "active_revenue")],
                    "city", "region", "area"))


def site_outlet_activity_history(sites, points, txns, tokens, dealers, cells,
                                 as_of_dates=("2026-10-05", "2026-11-05", "2026-12-05", "2027-01-05"),
                                 active_min_trx: int = ACTIVE_MIN_TRX) -> DataFrame:
    """Activity for several months in one plan (one token snapshot, the newest, for all months).

    Each month keeps its own transaction window and two-month profile
    window; the token and dealer tables are resolved once and reused.
    """
    allowed = allowed_voucher_tokens(tokens, dealers)
    out = None
    for as_of in as_of_dates:
        start, end = month_window(as_of, 1, 1)
        profile_start, _ = month_window(as_of, 1, 2)
        month = _activity(sites, points, txns, allowed, cells, start, end, profile_start, active_min_trx)
        out = month if out is None else out.unionByName(month)
    return out


def with_avg_rev(activity: DataFrame) -> DataFrame:
    """Sites with an archetype other than '0' (NULL kept) and their revenue per active outlet."""
    rows = activity.where(~F.coalesce(F.col("archetype") == "0", F.lit(False)))
    return rows.withColumn("avg_rev", F.coalesce(
        F.try_divide(F.col("active_revenue").cast("double"), F.col("active_outlet_num")), F.lit(0.0)))


def modelled_rows(activity_avg: DataFrame) -> DataFrame:
    return activity_avg.where(F.col("active_outlet_num") > 0)


def activity_outlier_fences(activity: DataFrame, lo: float = 0.25, hi: float = 0.90,
                            k: float = 1.5) -> DataFrame:
    """Fences of each activity measure over the modelled rows, with the number of rows outside."""
    rows = modelled_rows(with_avg_rev(activity))
    b = F.col("b")
    fenced = with_constants(rows, fences(rows, ACTIVITY_MEASURES, lo, hi, k), "b")
    counts = fenced.agg(F.first("b").alias("b"),
                        *[F.count_if((F.col(m) < b[f"{m}_lower"]) | (F.col(m) > b[f"{m}_upper"])).alias(m)
                          for m in ACTIVITY_MEASURES])
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), b[f"{m}_qlo"].alias("q_lo"),
                                 b[f"{m}_qhi"].alias("q_hi"), b[f"{m}_lower"].alias("lower"),
                                 b[f"{m}_upper"].alias("upper"), F.col(m).cast("long").alias("outliers"))
                        for m in ACTIVITY_MEASURES])
    return counts.select(F.inline(entries))


def optimum_outlets(activity: DataFrame, lo: float = 0.25, hi: float = 0.90, k: float = 1.5,
                    decimals: int = 6) -> DataFrame:
    """Attach to every site the best active-outlet count of its (city, archetype).

    The best count is the one with the highest mean revenue per active
    outlet among modelled sites (active outlets, no outliers), means
    rounded to ``decimals`` so that ties are exact; ties go to the smaller
    count. Sites of groups without a modelled site get 0.
    """
    rows = with_avg_rev(activity)
    modelled = remove_outliers(modelled_rows(rows), ACTIVITY_MEASURES, lo, hi, k)
    means = (modelled.where(F.col("city").isNotNull() & F.col("archetype").isNotNull())
             .groupBy("city", "archetype", "active_outlet_num")
             .agg(F.round(F.avg("avg_rev"), decimals).alias("mean_rev")))
    best = (argmax_per_group(means, ["city", "archetype"], "mean_rev", "active_outlet_num")
            .withColumnRenamed("active_outlet_num", "optimum_outlet"))
    return (rows.join(best, ["city", "archetype"], "left")
            .select(*ACTIVITY_COLUMNS, "avg_rev",
                    F.coalesce(F.col("optimum_outlet"), F.lit(0)).cast("long").alias("optimum_outlet")))


def categorize_sites(optimum: DataFrame) -> DataFrame:
    """Label sites as at or short of their optimum count, and above or below their group's mean revenue."""
    from pyspark.sql import Window
    rows = optimum.where(F.col("city").isNotNull() & F.col("archetype").isNotNull())
    mean = F.avg("active_revenue").over(Window.partitionBy("city", "archetype"))
    rows = rows.withColumns({
        "delta_to_optimum_outlet": (F.col("optimum_outlet") - F.col("active_outlet_num")).cast("long"),
        "avg_rev_city_arch": mean.cast("double")})
    above = F.col("active_revenue") > F.col("avg_rev_city_arch")
    short = F.col("delta_to_optimum_outlet") > 0
    sub = (F.when(short & above, "Non Optimum Outlet Rev Above Avg")
           .when(short, "Non Optimum Outlet Rev Below Avg")
           .when(above, "Optimum Outlet Rev Above Avg")
           .otherwise("Optimum Outlet Rev Below Avg"))
    return rows.withColumn("outlet_sub_category", sub).withColumn(
        "outlet_category", F.when(short, "Non Optimum Outlet").otherwise("Optimum Outlet"))


def monthly_outlet_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Scheduled run for the month before ``as_of``.

    Writes ``site_activity_<yyyyMM>.csv.gz`` and ``site_category_<yyyyMM>.csv.gz``
    under ``out_dir`` (replacing a rerun of the same month) and returns the
    categorized sites.
    """
    t = {n: read_table(spark, data_dir, n) for n in
         ("site_ref", "pos_points", "outlet_txns", "reseller_tokens", "dealer_numbers", "cell_ref")}
    activity = cut_lineage(site_outlet_activity(t["site_ref"], t["pos_points"], t["outlet_txns"],
                                                t["reseller_tokens"], t["dealer_numbers"], t["cell_ref"], as_of))
    label = month_window(as_of, 1, 1)[0].strftime("%Y%m")
    out_dir = out_dir or job_dir(spark, data_dir, "optimum_outlet")
    write_monthly(activity, out_dir, "site_activity", label)
    categorized = cut_lineage(categorize_sites(optimum_outlets(activity)))
    write_monthly(categorized, out_dir, "site_category", label)
    return categorized


def _tables(spark, data_dir):
    return [read_table(spark, data_dir, n) for n in
            ("site_ref", "pos_points", "outlet_txns", "reseller_tokens", "dealer_numbers", "cell_ref")]


def _activity_table(spark, data_dir):
    """Activity per site, computed once for the jobs that use it several times."""
    return cut_lineage(site_outlet_activity(*_tables(spark, data_dir)))


def run_site_outlet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = _activity_table(spark, data_dir)
    label = month_window(DEFAULT_AS_OF, 1, 1)[0].strftime("%Y%m")
    write_monthly(activity, job_dir(spark, data_dir, "site_activity"), "site_activity", label)
    return activity


def run_site_outlet_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_outlet_activity_history(*_tables(spark, data_dir))


def run_optimum_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return optimum_outlets(_activity_table(spark, data_dir))


def run_activity_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_outlier_fences(_activity_table(spark, data_dir))


def run_categorize_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize_sites(optimum_outlets(_activity_table(spark, data_dir)))


def run_optimum_outlet_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_outlet_job(spark, data_dir, DEFAULT_AS_OF)


def run_latest_token_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_tokens(read_table(spark, data_dir, "reseller_tokens"))


def normalized_reseller_numbers(tokens: DataFrame, dealers: DataFrame, country: str = "62") -> DataFrame:
    """Every distinct reseller number of the token cache and the dealer list in international form."""
    numbers = tokens.select("number").unionByName(dealers.select("number")).where(
        F.col("number").isNotNull()).distinct()
    return numbers.select("number", normalize_phone("number", country).alias("normalized"))


def run_normalized_reseller_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_reseller_numbers(read_table(spark, data_dir, "reseller_tokens"),
                                       read_table(spark, data_dir, "dealer_numbers"))


def outlet_revenue_by_channel(points: DataFrame, txns: DataFrame, start="2026-12-01",
                              end="2026-12-31") -> DataFrame:
    """Per outlet with sales in [start, end]: its class and revenue per channel (every sale counts)."""
    outlets = (points.where(F.col("kind") == "OUTLET").groupBy("point_id")
               .agg(F.min("outlet_class").alias("outlet_class")))
    sums = (scan_dates(txns, "event_date", start, end).groupBy("outlet_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("channel") == ch, F.col("amount"))), F.lit(0)).alias(
            f"rev_{ch.lower()}") for ch in CHANNELS]))
    return (sums.join(outlets, F.col("outlet_id") == F.col("point_id"))
            .select("outlet_id", "outlet_class", "rev_regular", "rev_starter", "rev_package", "rev_voucher",
                    (F.col("rev_regular") + F.col("rev_starter") + F.col("rev_package")
                     + F.col("rev_voucher")).alias("rev_outlet")))


def run_outlet_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_revenue_by_channel(read_table(spark, data_dir, "pos_points"),
                                     read_table(spark, data_dir, "outlet_txns"))


def outlet_assignment_repeats(points: DataFrame) -> DataFrame:
    """Outlets listed in two or more rows: rows, distinct sites and exact repeated rows."""
    outlets = points.where(F.col("kind") == "OUTLET")
    per_row = outlets.groupBy(*outlets.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("point_id").agg(
        F.sum("__n").alias("rows"), F.count_distinct("site_id").alias("sites"),
        F.sum(F.col("__n") - 1).alias("exact_repeats"))
        .where(F.col("rows") >= 2)
        .select("point_id", F.col("rows").cast("long"), F.col("sites").cast("long"),
                F.col("exact_repeats").cast("long")))


def run_outlet_assignment_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_assignment_repeats(read_table(spark, data_dir, "pos_points"))
