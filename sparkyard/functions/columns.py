"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def symbol_date_key(symbol: Column | str = "symbol", date: Column | str = "date") -> Column:
    """``AAPL_2024-01-02``: symbol, an underscore and the ISO date. NULL in, NULL out."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(s, F.lit("_"), F.date_format(d, "yyyy-MM-dd"))


def strip_quotes(col: Column | str) -> Column:
    """Remove every double quote from a text value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit('"'), F.lit(""))


def text_preview(col: Column | str, n: int = 50) -> Column:
    """First ``n`` characters (code points, not bytes); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def clamp(col: Column, low: float, high: float) -> Column:
    """Limit to ``[low, high]``; NULL stays NULL (least/greatest skip NULL)."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(high), F.greatest(F.lit(low), col)))


def empty_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def approx_equal(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """True when ``a`` and ``b`` differ by at most ``rel`` of the larger magnitude."""
    return F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
