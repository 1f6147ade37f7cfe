"""Cleaning operators: missing values, sentinels, rule filters and outlier fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from towerlens.operators.relational import with_constants


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL so that every later step sees one kind of missing value."""
    cols = double_columns(df) if cols is None else cols
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def fill_missing(df: DataFrame, number=0, text: str = "0") -> DataFrame:
    """Replace missing numbers by ``number`` and missing strings by ``text``."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill(number, subset=numeric).na.fill(text, subset=strings)


def drop_matching(df: DataFrame, rule: Column) -> DataFrame:
    """Remove rows where ``rule`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(rule, F.lit(False)))


def valid_coordinates(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Drop rows whose longitude or latitude is missing or exactly 0."""
    return df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()
                    & (F.col(lon) != 0) & (F.col(lat) != 0))


def fences(df: DataFrame, cols: Sequence[str], lo: float = 0.25, hi: float = 0.75,
           k: float = 1.5) -> DataFrame:
    """One-row frame with ``<col>_qlo, <col>_qhi, <col>_lower, <col>_upper`` per column.

    Quantiles are exact with linear interpolation (``percentile``); the
    frame is a single global aggregate.
    """
    aggs = [F.percentile(F.col(c).cast("double"), F.array(F.lit(lo), F.lit(hi))).alias(c) for c in cols]
    q = df.agg(*aggs)
    out = []
    for c in cols:
        qlo, qhi = F.col(c)[0], F.col(c)[1]
        iqr = qhi - qlo
        out += [qlo.alias(f"{c}_qlo"), qhi.alias(f"{c}_qhi"),
                (qlo - k * iqr).alias(f"{c}_lower"), (qhi + k * iqr).alias(f"{c}_upper")]
    return q.select(*out)


def remove_outliers(df: DataFrame, cols: Sequence[str], lo: float = 0.25, hi: float = 0.75,
                    k: float = 1.5) -> DataFrame:
    """Drop a row if any column lies strictly outside its fences ``[q_lo - k*IQR, q_hi + k*IQR]``.

    The fences are one broadcast row, so the whole step stays one lazy plan;
    a missing value is never an outlier.
    """
    outside = None
    for c in cols:
        cond = (F.col(c) < F.col(f"__fences.{c}_lower")) | (F.col(c) > F.col(f"__fences.{c}_upper"))
        outside = cond if outside is None else outside | cond
    return drop_matching(with_constants(df, fences(df, cols, lo, hi, k), "__fences"), outside).drop("__fences")
