"""Scalar column functions shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key values that mean "no value" in the warehouse dimensions.
SENTINELS = ("null", "UNKNOWN")

# Top-up denomination bands: exact face values get their own band and the
# open ranges between them get the bands in between.
DENOMINATION_POINTS = (5000, 10000, 20000, 25000, 50000, 100000)
DENOMINATION_LABELS = (
    "01. <5k", "02. 5k", "03. 6-9k", "04. 10k", "05. 11-19k", "06. 20k", "07. 21-24k",
    "08. 25k", "09. 26-49k", "10. 50k", "11. 51-99k", "12. 100k", "13. >100k",
)

# Package price band edges; bands are right-closed (lo, hi], the first one
# also includes its lower edge 1000, and prices above the last edge overflow.
PRICE_EDGES = (
    1000, 2500, 5000, 7500, 10000, 12500, 15000, 20000, 25000, 30000, 35000, 40000,
    45000, 50000, 75000, 100000, 125000, 150000, 175000, 200000, 300000,
)
PRICE_OVERFLOW = "deno_abv_300000"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cell_key(lac: str | Column = "lac", ci: str | Column = "ci") -> Column:
    """``lac`` and ``ci`` concatenated without separator; NULL if either is NULL."""
    return F.concat(_c(lac), _c(ci))


def is_valid_key(col: str | Column, sentinels: Iterable[str] = SENTINELS) -> Column:
    """True when the key is present and not a sentinel text such as 'null'."""
    c = _c(col)
    return c.isNotNull() & ~c.isin(*sentinels)


def denomination_band(col: str | Column = "denom") -> Column:
    """One of 13 bands around the standard face values; NULL stays NULL."""
    c = _c(col)
    expr = None
    labels = iter(DENOMINATION_LABELS)
    for point in DENOMINATION_POINTS:
        below = next(labels)
        exact = next(labels)
        expr = (F.when(c < point, below) if expr is None else expr.when(c < point, below)).when(
            c == point, exact)
    return expr.when(c > DENOMINATION_POINTS[-1], next(labels))


def price_band(col: str | Column = "price") -> Column:
    """Right-closed price band name ``deno_<lo>_<hi>``; NULL below 1000 or when missing."""
    c = _c(col)
    expr = F.when(c.isNull() | (c < PRICE_EDGES[0]), F.lit(None).cast("string"))
    for lo, hi in zip(PRICE_EDGES, PRICE_EDGES[1:]):
        expr = expr.when(c <= hi, f"deno_{lo}_{hi}")
    return expr.otherwise(PRICE_OVERFLOW)


def normalize_phone(col: str | Column, country: str = "62") -> Column:
    """International form: leading '0' becomes the country code, a leading '8' gains it."""
    c = _c(col)
    return (F.when(c.startswith("0"), F.concat(F.lit(country), F.substring(c, 2, 1 << 30)))
            .when(c.startswith("8"), F.concat(F.lit(country), c))
            .otherwise(c))


def category_label(group: str | Column, subgroup: str | Column, sep: str = ". ",
                   joiner: str = " _ ") -> Column:
    """Second piece of each value split on ``sep``, joined by ``joiner``; NULL if either lacks it."""
    def piece(c: Column) -> Column:
        return F.get(F.split(_c(c), sep.replace(".", r"\."), -1), 1)
    return F.concat(piece(group), F.lit(joiner), piece(subgroup))


def period(col: str | Column, style: str = "yyyyMM") -> Column:
    """Month label of a date: 'yyyy-MM', 'yyyyMM' or 'unpadded' (year then month without zero)."""
    c = _c(col)
    if style == "unpadded":
        return F.concat(F.year(c).cast("string"), F.month(c).cast("string"))
    return F.date_format(c, style)


def month_window(as_of: str | dt.date, months_back: int = 1, months: int = 1) -> tuple[dt.date, dt.date]:
    """First and last day of the ``months`` calendar months ending ``months_back`` months before ``as_of``.

    ``month_window('2024-03-31')`` is February 2024, 1 to 29.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    last_month_index = as_of.year * 12 + as_of.month - 1 - months_back
    first_month_index = last_month_index - months + 1
    start = dt.date(first_month_index // 12, first_month_index % 12 + 1, 1)
    after = last_month_index + 1
    end = dt.date(after // 12, after % 12 + 1, 1) - dt.timedelta(days=1)
    return start, end


def ratio(num: str | Column, den: str | Column, default=None) -> Column:
    """``num / den`` with ``default`` when the denominator is 0 or missing."""
    out = F.try_divide(_c(num), _c(den))
    return out if default is None else F.coalesce(out, F.lit(default))


def repeat_count(trx: str | Column = "trx") -> Column:
    """Repeat purchases in a purchase count: ``trx - 1``, or 0 when ``trx`` is 0."""
    c = _c(trx)
    return F.when(c == 0, F.lit(0)).otherwise(c - 1)


def row_sum(cols: Iterable[str | Column], null_as_zero: bool = True) -> Column:
    """Sum across columns; NULLs count as 0 unless ``null_as_zero`` is False."""
    parts = [F.coalesce(_c(c), F.lit(0)) if null_as_zero else _c(c) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean across columns over the values that are neither NULL nor NaN; NULL if none."""
    cols = [_c(c) for c in cols]
    present = [F.when(c.isNotNull() & ~F.isnan(c), c) for c in cols]
    total = row_sum(present)
    count = row_sum([p.isNotNull().cast("int") for p in present])
    return F.when(count > 0, total / count)


def strip_spaces(col: str | Column) -> Column:
    return F.replace(_c(col), F.lit(" "), F.lit(""))


def recode(col: str | Column, mapping: Mapping) -> Column:
    """Replace listed values and pass the others through."""
    c = _c(col)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return c if expr is None else expr.otherwise(c)
