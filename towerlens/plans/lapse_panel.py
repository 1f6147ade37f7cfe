"""The subscriber panel for lapse modelling, built from purchases, top-ups and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions import cell_key, month_window, period
from towerlens.sources import read_table, scan_dates

# The month after the panel's, which tells who lapsed.
NEXT_MONTH = "2026-12-01"
MONTHS = 3
MEASURES = ("pkg_rev", "pkg_trx", "recharge", "recharge_trx")


def usual_place(locations: DataFrame, places: DataFrame, place: str, start, end) -> DataFrame:
    """(subscriber_id, ``place``): the place with most location rows in [start, end], ties to the first in code-point order.

    A row votes once for each place that ``places`` (cell_key, ``place``) gives
    its cell. Rows are counted by cell before places join, so a busy cell or
    subscriber is one row by then.
    """
    seen = scan_dates(locations, "event_date", start, end).groupBy("subscriber_id", cell_key().alias("cell_key")).agg(
        F.count(F.lit(1)).alias("rows"))
    votes = seen.join(places, "cell_key").groupBy("subscriber_id", place).agg(F.sum("rows").alias("votes"))
    return votes.groupBy("subscriber_id").agg(F.min(F.struct(-F.col("votes"), place))[place].alias(place))


def cell_cities(cells: DataFrame, start, end) -> DataFrame:
    """Distinct (cell_key, city) of the cell dimension in [start, end], both present."""
    return (scan_dates(cells, "event_date", start, end).select(cell_key().alias("cell_key"), "city")
            .where("cell_key is not null and city is not null").distinct())


def subscriber_lapse_panel(purchases: DataFrame, topups: DataFrame, locations: DataFrame, cells: DataFrame,
                           next_month: str = NEXT_MONTH) -> DataFrame:
    """One row per subscriber who bought in m0, the month before ``next_month``; ``lapse`` is 1 if they don't buy in that one.

    Sums of purchases and top-ups are given for m0 and the two months before,
    by the day of the purchase or top-up whatever the load day. Both facts are
    summed in one pass: each task adds up its own rows first, so a bulk number
    with a tenth of all top-ups is no more work than any other.
    """
    buys = purchases.where("trx > 0").select(
        "subscriber_id", "trx_date", F.col("revenue").alias("pkg_rev"), F.col("trx").alias("pkg_trx"),
        *[F.lit(None).cast("long").alias(c) for c in MEASURES[2:]])
    loads = topups.select("subscriber_id", "trx_date", *[F.lit(None).cast("long").alias(c) for c in MEASURES[:2]],
                          F.col("amount").alias("recharge"), F.col("trx").alias("recharge_trx"))
    first, last = month_window(next_month, 0, MONTHS + 1)
    month = lambda back: month_window(next_month, back)[0].strftime("%Y%m")
    facts = scan_dates(buys.unionByName(loads), "trx_date", first, last).withColumn("__month", period("trx_date"))
    in_month = lambda c, back: F.when(F.col("__month") == month(back), F.col(c))
    totals = facts.groupBy("subscriber_id").agg(
        F.count(in_month("pkg_trx", 1)).alias("__bought"), F.count(in_month("pkg_trx", 0)).alias("__again"),
        *[F.coalesce(F.sum(in_month(c, m + 1)), F.lit(0)).cast("long").alias(f"m{m}_{c}") for m in range(MONTHS) for c in MEASURES])
    buyers = totals.where("__bought > 0").withColumn("lapse", (F.col("__again") == 0).cast("int"))
    m0 = month_window(next_month, 1)
    city = usual_place(locations, cell_cities(cells, *m0), "city", *m0)
    return buyers.join(city, "subscriber_id", "left").select(
        "subscriber_id", "lapse", "city", *[f"m{m}_{c}" for m in range(MONTHS) for c in MEASURES])


def run_subscriber_lapse_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_lapse_panel(*[read_table(spark, data_dir, n) for n in ("package_buys", "topups", "locations", "cell_ref")])
