"""Data-quality checks and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised by writers when a declared key holds NULLs or repeats."""


def key_counts(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """Rows and distinct rows per key, for keys seen at least ``min_count`` times.

    Exact repeats are found with a second, partially aggregated count over whole
    rows, so no key's rows are ever collected into one task.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).count()
    return (per_row.groupBy(*keys)
            .agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") >= min_count))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the smallest under a total order.

    The order compares ``order`` (default: every column in table order) ascending
    with NULLs first, the same as comparing the rows as structs.  A grouped ``min``
    is partially aggregated before the shuffle, so a hot key costs one row per
    map task rather than all of its rows in one reducer.
    """
    cols = df.columns
    order = list(order) if order is not None else cols
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` itself, whose plan fails when a key is NULL or repeated.

    The rows are grouped by the key, which the join that usually follows needs anyway.
    """
    keys, rest = list(keys), [c for c in df.columns if c not in keys]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    kept = F.any_value(F.struct(*rest)) if rest else F.lit(None)
    named = F.concat(F.lit(f"key {keys} is NULL or repeated: "), F.to_json(F.struct(*keys)))
    # The count stands first, so that the check is part of every row that is used.
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), kept.alias("_row"))
    fine = F.when((F.col("_n") > 1) | any_null, F.raise_error(named).cast("boolean")).otherwise(F.lit(True))
    return rows.where(fine).select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of key statistics: rows, distinct keys, NULL-key rows, repeated-key rows
    and keys carrying more than one distinct row."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (per_row.groupBy(*keys)
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
               .withColumn("_null", any_null))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count_if(~F.col("_null")).cast("long").alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("long")
        .alias("repeated_key_rows"),
        F.count_if(F.col("_variants") > 1).cast("long").alias("conflicting_keys"),
    )


def encode_enum(col: str | Column, members: Sequence[str]) -> tuple[Column, Column]:
    """Ordinal (1-based, declared order) and domain flag of a label.

    The flag is NULL for a NULL label and false for labels outside the domain.
    """
    c = F.col(col) if isinstance(col, str) else col
    domain = F.array(*[F.lit(m) for m in members])
    pos = F.array_position(domain, c).cast("int")
    ordinal = F.when(pos > 0, pos)
    in_domain = F.when(c.isNotNull(), pos > 0)
    return ordinal, in_domain


def decode_enum(ordinal: str | Column, members: Sequence[str]) -> Column:
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.try_element_at(F.array(*[F.lit(m) for m in members]), o)


def strict_enum(col: str | Column, members: Sequence[str]) -> Column:
    """The label itself, failing the job on a value outside the domain."""
    c = F.col(col) if isinstance(col, str) else col
    _, in_domain = encode_enum(c, members)
    return F.when(in_domain | c.isNull(), c).otherwise(
        F.raise_error(F.concat(F.lit("value outside the domain: "), c)))


def bounds(df: DataFrame, col: str | Column) -> DataFrame:
    """Earliest and latest non-NULL value, and the NULL count."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                  F.count_if(c.isNull()).cast("long").alias("n_null"))


def length_profile(df: DataFrame, col: str) -> DataFrame:
    """Histogram of array lengths; a NULL array forms its own bucket."""
    n = F.when(F.col(col).isNotNull(), F.size(col)).cast("int")
    return df.groupBy(n.alias("n_elements")).agg(F.count(F.lit(1)).alias("n_rows"))
