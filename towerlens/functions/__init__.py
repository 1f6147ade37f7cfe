"""Column expressions: each function returns a ``Column`` evaluated JVM-side."""

from towerlens.functions.scalars import (
    category_label,
    cell_key,
    denomination_band,
    is_valid_key,
    month_window,
    normalize_phone,
    period,
    price_band,
    ratio,
    recode,
    repeat_count,
    row_mean,
    row_sum,
    strip_spaces,
)

__all__ = [
    "category_label",
    "cell_key",
    "denomination_band",
    "is_valid_key",
    "month_window",
    "normalize_phone",
    "period",
    "price_band",
    "ratio",
    "recode",
    "repeat_count",
    "row_mean",
    "row_sum",
    "strip_spaces",
]
