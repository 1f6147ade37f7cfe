"""Table access.

Each warehouse table is one Parquet dataset ``<data_dir>/<name>.parquet``
(a file, or a folder of files partitioned by its date column at scale).
Reads are lazy; date-range filters written with :func:`scan_dates` reach
the Parquet scan as pushed filters, and prune partitions when the data is
laid out by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from towerlens.sources.sinks import CSV_FORMAT

# Required columns per table; reads fail early if one is missing.
TABLES: dict[str, tuple[str, ...]] = {
    "topups": ("event_date", "trx_date", "subscriber_id", "flag", "upstream", "denom", "trx", "amount"),
    "channel_ref": ("id", "event_date", "source_type", "channel_group", "channel_category",
                    "channel_name", "merchant", "report_type", "report_group"),
    "locations": ("subscriber_id", "event_date", "lac", "ci", "paytype"),
    "cell_ref": ("event_date", "lac", "ci", "site_id", "city", "region", "area"),
    "site_ref": ("site_id", "archetype", "region", "city", "lon", "lat", "wkt", "pop", "penetration",
                 "market_share", "revenue_total", "demand_forecast", "site_index"),
    "package_buys": ("trx_date", "subscriber_id", "tenure_segment", "package_id", "package_group",
                     "package_subgroup", "category", "price", "trx", "revenue"),
    "pilot_members": ("subscriber_id",),
    "pos_points": ("point_id", "kind", "site_id", "chain", "outlet_class", "lon", "lat"),
    "outlet_txns": ("outlet_id", "event_date", "channel", "reseller_token", "amount"),
    "reseller_tokens": ("event_date", "token", "number"),
    "dealer_numbers": ("number",),
    "subscriber_panel": ("row_id", "id", "lapse", "tenure", "city"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy read of one table, checking that its required columns exist."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    missing = [c for c in TABLES.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df


def as_date_value(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def as_date(value: str | dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(as_date_value(value))


def scan_dates(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose ``col`` lies in the inclusive range [start, end]."""
    return df.where(F.col(col).between(as_date(start), as_date(end)))


def latest_snapshot(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """All rows at the table's greatest ``date_col``.

    The maximum is a one-row aggregate, so joining it back as a broadcast
    semi join is bounded whatever the size of the table.
    """
    newest = df.agg(F.max(date_col).alias("__newest"))
    return df.join(F.broadcast(newest), F.col(date_col) == F.col("__newest"), "left_semi")


# How a reader tells null, an empty field without quotes, from empty text: it gets a name of its own that no text has.
UNQUOTED_EMPTY = {"nullValue": "\0null\0", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str | list[str], schema: str | StructType) -> DataFrame:
    """CSV files as written by ``write_csv``.

    The declared types keep ids and months as text with their leading zeros;
    null, empty texts, quotes, commas and line breaks come back as they were.
    """
    return spark.read.options(**CSV_FORMAT | UNQUOTED_EMPTY, multiLine=True, mode="FAILFAST").schema(schema).csv(path)


def read_monthly(spark: SparkSession, folder: str, name: str, periods: Iterable[str], schema: str | StructType) -> DataFrame:
    """The exports of ``write_monthly`` for ``periods`` as one frame; all months must exist.

    ``schema`` declares the columns of a file, which hold the month themselves if the export had it.
    """
    return read_csv(spark, [f"{folder.rstrip('/')}/{name}_{p}.csv.gz" for p in periods], schema)
