"""Threshold tiers: the first strict ``>`` comparison that holds wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grade of points per game: > 25 A, > 20 B, > 15 C, > 10 D, > 5 E, else F.
GRADE_CUTS = ((25, "A"), (20, "B"), (15, "C"), (10, "D"), (5, "E"))
GRADE_DEFAULT = "F"
# Scoring class of points per game: > 20 star, > 15 good, > 10 average, else bad.
SCORING_CUTS = ((20, "star"), (15, "good"), (10, "average"))
# Quality class of an average film rating: > 8 star, > 7 good, > 6 average, else bad.
QUALITY_CUTS = ((8, "star"), (7, "good"), (6, "average"))
CLASS_DEFAULT = "bad"


def tier(col: str | Column, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first ``(threshold, label)`` with ``col > threshold``; NULL gets ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for threshold, label in cuts:
        cond = c > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def grade(col: str | Column) -> Column:
    return tier(col, GRADE_CUTS, GRADE_DEFAULT)


def scoring_class(col: str | Column) -> Column:
    return tier(col, SCORING_CUTS, CLASS_DEFAULT)


def quality_class(col: str | Column) -> Column:
    return tier(col, QUALITY_CUTS, CLASS_DEFAULT)
