"""Element-wise vector transforms on array columns, all native higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional exponent, as text (after trimming spaces).
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_double(v: str | Column) -> Column:
    return _c(v).cast("array<double>")


def scale(v: str | Column, k: float) -> Column:
    return F.transform(_c(v), lambda x: x * F.lit(float(k)))


def add(a: str | Column, b: str | Column) -> Column:
    """Position-wise sum; NULL when the lengths differ."""
    a, b = _c(a), _c(b)
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y))


def power(v: str | Column, k: float) -> Column:
    return F.transform(_c(v), lambda x: F.pow(x, F.lit(float(k))))


def sqrt(v: str | Column) -> Column:
    """Square root, NaN for negative elements."""
    return F.transform(_c(v), lambda x: F.when(x < 0, F.lit(float("nan"))).otherwise(F.sqrt(x)))


def exp(v: str | Column) -> Column:
    return F.transform(_c(v), lambda x: F.exp(x))


def maximum(a: str | Column, b: str | Column) -> Column:
    """Position-wise maximum; a NULL element of ``a`` stays NULL."""
    a, b = _c(a), _c(b)
    return F.when(F.size(a) == F.size(b),
                  F.zip_with(a, b, lambda x, y: F.when(x.isNull() | y.isNull(), None)
                             .otherwise(F.greatest(x, y))))


def _fraction(x: Column) -> Column:
    """What is left of a number without its integral part; an infinity has none left, NaN stays NaN."""
    return F.when(F.abs(x) == float("inf"), F.lit(0.0)).otherwise(x.cast("double") % F.lit(1.0))


def integral_part(v: str | Column) -> Column:
    """Integral part with the element's sign (-2.6 gives -2.0)."""
    return F.transform(_c(v), lambda x: x - _fraction(x))


def fractional_part(v: str | Column) -> Column:
    """Fractional part with the element's sign (-2.6 gives -0.6)."""
    return F.transform(_c(v), _fraction)


def greater(a: str | Column, b: str | Column) -> Column:
    a, b = _c(a), _c(b)
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x > y))


def clamp_min(v: str | Column, lo: float = 0.0) -> Column:
    return F.transform(_c(v), lambda x: F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(x))


def truncate_to_int(v: str | Column) -> Column:
    """Truncation toward zero, as casting a double to an int does."""
    return F.transform(_c(v), lambda x: x.try_cast("int"))


def parse_numbers(v: str | Column) -> Column:
    """Numeric text (spaces trimmed, exponents allowed) to double; other text to NULL."""
    return F.transform(_c(v), lambda x: F.when(F.trim(x).rlike(NUMBER_TEXT), F.trim(x).try_cast("double")))


def slice_from(v: str | Column, start: int) -> Column:
    """Elements from 1-based ``start`` to the end; empty when the array is shorter."""
    c = _c(v)
    return F.slice(c, F.lit(start), F.greatest(F.size(c) - F.lit(start - 1), F.lit(0)))


def element(v: str | Column, position: str | Column | int) -> Column:
    """1-based element, negative counting from the end; NULL when out of range."""
    pos = F.lit(position) if isinstance(position, int) else _c(position)
    return F.try_element_at(_c(v), pos)


def sum_of_even_squares(v: str | Column) -> Column:
    return fold(v, lambda x: x.cast("long") * x.cast("long"), lambda x: x % 2 == 0, F.lit(0).cast("long"),
                lambda acc, x: acc + x)


def count_even(v: str | Column) -> Column:
    return F.size(F.filter(_c(v), lambda x: x % 2 == 0))


def fold(v: str | Column, map_fn, predicate, zero: Column, merge) -> Column:
    """Map, filter and reduce an array in one expression, e.g. the sum of even squares:
    ``fold(v, lambda x: x * x, lambda x: x % 2 == 0, F.lit(0), lambda a, x: a + x)``.
    The predicate applies to the original elements."""
    kept = F.filter(_c(v), predicate)
    return F.aggregate(F.transform(kept, map_fn), zero, merge)


def reshape(v: str | Column, width: int) -> Column:
    """A flat array as rows of ``width`` elements (NULL unless the length divides evenly)."""
    c = _c(v)
    rows = F.sequence(F.lit(0), (F.size(c) / F.lit(width)).cast("int") - 1)
    body = F.transform(rows, lambda r: F.slice(c, r * width + 1, F.lit(width)))
    return F.when((F.size(c) % width == 0) & (F.size(c) > 0), body)


def swap_axes(m: str | Column) -> Column:
    """Transpose a row's rectangular matrix (array of equal-length arrays)."""
    c = _c(m)
    width = F.size(F.element_at(c, 1))
    return F.transform(F.sequence(F.lit(1), width), lambda j: F.transform(c, lambda row: F.element_at(row, j)))
