"""Fact-table helpers: grouped flag counts and leaderboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_counts(fact: DataFrame, group: Sequence[str], flags: Mapping[str, str]) -> DataFrame:
    """Rows per group and, per flag column, the rows where it is true."""
    return fact.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(src)).cast("long").alias(out) for out, src in flags.items()])


def leaderboard(fact: DataFrame, group: Sequence[str], measure: str, name_col: str | None = None) -> DataFrame:
    """Sum of the non-NULL measure per group with the row count."""
    aggs = [F.sum(measure).cast("long").alias("total"), F.count(F.lit(1)).alias("n_games")]
    if name_col:
        aggs.append(F.max(name_col).alias(name_col))
    return fact.where(F.col(measure).isNotNull()).groupBy(*group).agg(*aggs)
