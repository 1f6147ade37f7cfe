"""Outlet categories through time, from the monthly exports of the outlet job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerlens.functions import month_window
from towerlens.plans.outlets import monthly_outlet_job
from towerlens.session import cut_lineage, job_dir
from towerlens.sources import read_monthly

SHORT = "Non Optimum Outlet"
RUN_DATES = ("2026-10-05", "2026-11-05", "2026-12-05", "2027-01-05")


def outlet_category_history(exports: DataFrame) -> DataFrame:
    """Per month and site: the category, that of the calendar month before, and for how long the site has been short.

    ``exports`` has one row per ``period`` (yyyyMM) and site. A month without a
    row ends a run of months and leaves the next one without a previous category.
    """
    month = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int")
    short = F.coalesce(F.col("outlet_category") == SHORT, F.lit(False))
    rows = exports.withColumns({"__month": month, "__short": short})
    of_site = Window.partitionBy("site_id").orderBy("__month")
    previous = F.when(F.lag("__month").over(of_site) == F.col("__month") - 1, F.lag("outlet_category").over(of_site))
    # Consecutive short months have the same distance to their number in the site's row of short months.
    number = F.row_number().over(Window.partitionBy("site_id", "__short").orderBy("__month"))
    run = Window.partitionBy("site_id", "__short", "__run").orderBy("__month")
    return (rows.withColumns({"previous_category": previous, "__run": F.col("__month") - number})
            .withColumn("months_short", F.when(F.col("__short"), F.row_number().over(run)).otherwise(0))
            .select("period", "site_id", "city", "active_outlet_num", "optimum_outlet", "outlet_category",
                    "previous_category", "months_short"))


def run_outlet_category_history(spark: SparkSession, data_dir: str, run_dates: Sequence[str] = RUN_DATES) -> DataFrame:
    """Run the monthly outlet job for each date, then follow the categories through the files that it exported."""
    folder = job_dir(spark, data_dir, "optimum_outlet")
    schema = [monthly_outlet_job(spark, data_dir, date, folder).schema for date in run_dates][-1]
    months = [month_window(date)[0].strftime("%Y%m") for date in run_dates]
    return cut_lineage(outlet_category_history(read_monthly(spark, folder, "site_category", months, schema)))
