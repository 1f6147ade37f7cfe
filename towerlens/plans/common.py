"""Pieces shared by several jobs: cell-to-site pairs, location matches and the site profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.functions import cell_key, is_valid_key
from towerlens.operators.relational import dominant_attributes
from towerlens.sources import scan_dates


def cell_site_pairs(cells: DataFrame, start, end) -> DataFrame:
    """Distinct (cell_key, site_id) of the cell dimension in [start, end], both keys valid.

    A key may map to several sites (moved cells, colliding keys); every pair
    is kept and later joins fan out over them.
    """
    return (scan_dates(cells, "event_date", start, end)
            .select(cell_key().alias("cell_key"), "site_id")
            .where(is_valid_key("cell_key") & is_valid_key("site_id"))
            .distinct())


def located_days(locations: DataFrame, start, end) -> DataFrame:
    """(subscriber_id, event_date, cell_key, copies) of the location table in [start, end].

    Repeated location rows are counted rather than kept, so a fact joined to
    them is multiplied by ``copies`` instead of being copied row by row. Rows
    are dealt out by subscriber and day, so a join on both moves them no more.
    """
    return (scan_dates(locations, "event_date", start, end)
            .select("subscriber_id", "event_date", "lac", "ci").repartition("subscriber_id", "event_date")
            .groupBy("subscriber_id", "event_date", cell_key().alias("cell_key"))
            .agg(F.count(F.lit(1)).alias("copies")))


def site_profile(cells: DataFrame, start, end) -> DataFrame:
    """Most frequent (city, region, area) per valid site over the dimension rows in [start, end]."""
    rows = scan_dates(cells, "event_date", start, end).where(is_valid_key("site_id"))
    return dominant_attributes(rows, "site_id", ["city", "region", "area"])
