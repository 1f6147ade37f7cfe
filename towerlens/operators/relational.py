"""Keyed reductions, top-k, argmax and duplicate reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, key: Sequence[str] | str, date_col: str,
                   tie_cols: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key; ties on the date go to the row that sorts first by ``tie_cols``.

    ``tie_cols`` defaults to every other column, ascending with NULLs last,
    so the choice never depends on partitioning.
    """
    key = [key] if isinstance(key, str) else list(key)
    if tie_cols is None:
        tie_cols = [c for c in df.columns if c not in key and c != date_col]
    w = Window.partitionBy(*key).orderBy(F.col(date_col).desc_nulls_last(), *_asc(tie_cols))
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def dominant_attributes(df: DataFrame, key: Sequence[str] | str, attrs: Sequence[str]) -> DataFrame:
    """Most frequent attribute tuple per key (ties: smallest tuple, NULLs last).

    Counting first shrinks the data to one row per (key, tuple) before the
    window, and the count is combined map-side.
    """
    key = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*key, *attrs).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*key).orderBy(F.col("__n").desc(), *_asc(attrs))
    return (counted.withColumn("__rn", F.row_number().over(w))
            .where("__rn = 1").select(*key, *attrs))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per group by ``order`` (a total order), numbered from 1.

    Spark plans ``row_number() <= k`` as a per-partition group limit before
    the shuffle, so only k rows per group and partition move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def argmax_per_group(df: DataFrame, keys: Sequence[str], value: str, candidate: str,
                     ties: str = "smallest") -> DataFrame:
    """Per group, the ``candidate`` whose ``value`` is highest.

    ``ties="smallest"`` keeps the smallest candidate among equal maxima,
    ``ties="all"`` keeps every tied candidate.
    """
    if ties == "all":
        w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
        return df.withColumn("__r", F.rank().over(w)).where("__r = 1").drop("__r")
    best = F.max_by(F.col(candidate), F.struct(F.col(value), -F.col(candidate)))
    return df.groupBy(*keys).agg(best.alias(candidate))


def dedupe(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row (by ``order``) of every group of rows equal in ``cols``.

    Written as a grouped ``min`` over a struct led by the order columns, so
    repeated rows collapse in the map-side partial aggregation.
    """
    rest = [c for c in df.columns if c not in cols]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order]))
    out = df.groupBy(*cols).agg(first.alias("__first"))
    return out.select(*[F.col(f"__first.{c}").alias(c) if c in rest else F.col(c) for c in df.columns])


def with_constants(df: DataFrame, constants: DataFrame, name: str) -> DataFrame:
    """``df`` with the one row of ``constants`` as the struct column ``name`` of every row."""
    return df.join(F.broadcast(constants.select(F.struct(*constants.columns).alias(name))), F.lit(True))
