"""Text column functions: normalisation, regex extraction and character entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalise_line(col: str | Column) -> Column:
    """Upper-case (full Unicode rules, so 'ß' becomes 'SS') with edge white space removed."""
    return F.regexp_replace(F.upper(_c(col)), "(?U)" + _EDGE_SPACE, "")


def contains_ignore_case(norm: str | Column, needle: str) -> Column:
    return _c(norm).contains(needle.upper())


def first_match(col: str | Column, pattern: str) -> Column:
    """Leftmost match of a Java regex; NULL when there is none.

    ``(?U)`` makes ``\\w`` and ``\\b`` Unicode-aware, as in Python's ``re``.
    """
    c = _c(col)
    found = F.regexp_extract(c, "(?U)(" + pattern + ")", 1)
    return F.when(c.rlike("(?U)" + pattern), found)


def code_points(col: str | Column) -> Column:
    """The text as an array of single code points (supplementary characters stay whole)."""
    return F.regexp_extract_all(_c(col), F.lit("(?s)."), 0)


def array_entropy_bits(arr: str | Column) -> Column:
    """Entropy in bits of the element distribution of an array; 0 for an empty array.

    Sorts the array and folds over runs of equal elements, so it needs no shuffle:
    ``H = log2(N) - sum(n * log2 n) / N``.  The fold counts N too, so the array is built once.
    """
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("long").alias("run"),
                    F.lit(0.0).alias("acc"), F.lit(0).cast("long").alias("n"))

    def nlogn(run: Column) -> Column:
        return F.when(run > 0, run * F.log2(run)).otherwise(F.lit(0.0))

    def step(state: Column, x: Column) -> Column:
        same = state["prev"].eqNullSafe(x.cast("string")) & (state["run"] > 0)
        return F.struct(x.cast("string").alias("prev"),
                        F.when(same, state["run"] + 1).otherwise(F.lit(1).cast("long")).alias("run"),
                        F.when(same, state["acc"]).otherwise(state["acc"] + nlogn(state["run"])).alias("acc"),
                        (state["n"] + 1).alias("n"))

    def entropy(s: Column) -> Column:
        return F.when(s["n"] > 0, F.greatest(F.log2(s["n"]) - (s["acc"] + nlogn(s["run"])) / s["n"], F.lit(0.0))).otherwise(F.lit(0.0))

    return F.coalesce(F.aggregate(F.sort_array(_c(arr)), init, step, entropy), F.lit(0.0))
