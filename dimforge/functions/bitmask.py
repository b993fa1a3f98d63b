"""Packing date lists into bitmasks with array folds (no per-day row expansion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def recency_mask(dates: str | Column, as_of: str | Column, days: int = 32) -> Column:
    """Trailing window of ``days`` days ending at ``as_of``: age 0 is bit ``days - 1``."""
    top = days - 1
    d, ref = _c(dates), _c(as_of)
    in_window = F.filter(d, lambda x: (F.datediff(ref, x) >= 0) & (F.datediff(ref, x) <= top))
    return F.aggregate(in_window, F.lit(0).cast("long"),
                       lambda acc, x: acc.bitwiseOR(_bit(F.lit(top) - F.datediff(ref, x))))


def calendar_mask(dates: str | Column, month_start: str | Column) -> Column:
    """One calendar month: day 1 in bit 0; days of other months are ignored."""
    d, start = _c(dates), _c(month_start)
    in_month = F.filter(d, lambda x: F.trunc(x, "month") == start)
    return F.aggregate(in_month, F.lit(0).cast("long"),
                       lambda acc, x: acc.bitwiseOR(_bit(F.dayofmonth(x) - F.lit(1))))


def bits_string(mask: str | Column, width: int = 32) -> Column:
    """The mask as ``width`` binary digits, most significant first."""
    return F.lpad(F.bin(_c(mask)), width, "0")


def is_set(mask: str | Column, bit: int) -> Column:
    return _c(mask).bitwiseAND(F.lit(1 << bit).cast("long")) != 0
