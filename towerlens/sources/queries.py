"""SQL with bound tables and values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from towerlens.session import unique_suffix


def run_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame], **values: str | int | float | dt.date | None) -> DataFrame:
    """Result of ``sql``, in which ``IDENTIFIER(:name)`` stands for a table and ``:name`` for a value.

    Values are bound, never pasted into the text, so no value can change the
    query. The tables are views only while the query is analysed.
    """
    views = {name: f"{name}_{unique_suffix().replace('-', '_')}" for name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(views[name])
        return spark.sql(sql, args={**values, **views})
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
