"""Vector jobs over ``num_arrays``: element-wise arithmetic and functions, masks,
casts, slices, gathers, a long-form transpose, and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import vectors as V
from dimforge.operators.quality import length_profile
from dimforge.sources.tables import read_table

# Tags kept by the row-selection job.
SELECTED_TAGS = ["Arlo", "Cato"]


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "num_arrays")


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """vals * 2, vals + ints, vals ^ 2 per row."""
    a = _arrays(spark, data_dir)
    return a.select("row_id", V.scale("vals", 2).alias("scaled"), V.add("vals", V.as_double("ints")).alias("summed"),
                    V.power("vals", 2).alias("squared"))


def vector_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root, exponential, maximum with ints, and signed fractional / integral parts."""
    a = _arrays(spark, data_dir)
    return a.select("row_id", V.sqrt("vals").alias("sqrt_v"), V.exp("vals").alias("exp_v"),
                    V.maximum("vals", V.as_double("ints")).alias("max_v"),
                    V.fractional_part("vals").alias("frac_v"), V.integral_part("vals").alias("int_v"))


def vector_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vals exceed ints, and vals with negatives replaced by 0."""
    a = _arrays(spark, data_dir)
    return a.select("row_id", V.greater("vals", V.as_double("ints")).alias("greater"),
                    V.clamp_min("vals", 0.0).alias("clamped"))


def vector_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ints as doubles, vals truncated to int, numeric text parsed to double."""
    a = _arrays(spark, data_dir)
    return a.select("row_id", V.as_double("ints").alias("ints_as_double"),
                    V.truncate_to_int("vals").alias("vals_truncated"),
                    V.parse_numbers("texts").alias("texts_as_double"))


def vector_mask_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows tagged Arlo or Cato with vals from position 3 on."""
    a = _arrays(spark, data_dir)
    return a.where(F.col("tag").isin(*SELECTED_TAGS)).select("row_id", "tag", V.slice_from("vals", 3).alias("head"))


def vector_gather(spark: SparkSession, data_dir: str, positions: tuple[int, ...] = (1, -1)) -> DataFrame:
    """Requested (row, position) cells of vals; negative positions count from the end.

    The request list is a handful of positions applied to every row, so it becomes
    an inline array exploded per row rather than a join.
    """
    a = _arrays(spark, data_dir)
    req = F.array(*[F.lit(p) for p in positions])
    return (a.select("row_id", "vals", F.explode(req).alias("position"))
            .select("row_id", F.col("position").cast("int").alias("position"),
                    V.element("vals", F.col("position")).alias("value")))


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form transpose: (j, row_id, vals[j]) for every element, NULL elements included."""
    a = _arrays(spark, data_dir).where(F.col("vals").isNotNull())
    cells = a.select("row_id", F.posexplode("vals").alias("pos", "value"))
    return cells.select((F.col("pos") + 1).cast("int").alias("out_row"), F.col("row_id").alias("out_col"), "value")


def array_map_filter_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the squares of the even elements of ints, and their count."""
    a = _arrays(spark, data_dir)
    return a.select("row_id", V.count_even("ints").cast("int").alias("n_even"),
                    V.sum_of_even_squares("ints").alias("even_square_sum"))


def array_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of vals lengths."""
    return length_profile(_arrays(spark, data_dir), "vals")


LENGTH_PROFILE_SQL = """
SELECT CAST(len(vals) AS INTEGER) AS n_elements, count(*) AS n_rows FROM num_arrays GROUP BY 1
"""

EVEN_SQUARES_SQL = """
SELECT row_id,
       CAST(len(list_filter(ints, lambda x: x % 2 = 0)) AS INTEGER) AS n_even,
       CAST(coalesce(list_sum(list_transform(list_filter(ints, lambda x: x % 2 = 0), lambda x: CAST(x AS BIGINT) * x)), 0)
            AS BIGINT) AS even_square_sum
FROM num_arrays
"""

TRANSPOSE_SQL = """
SELECT CAST(u.pos AS INTEGER) AS out_row, row_id AS out_col, vals[u.pos] AS value
FROM num_arrays, LATERAL (SELECT unnest(range(1, len(vals) + 1)) AS pos) u
WHERE vals IS NOT NULL
"""
GATHER_SQL = """
SELECT row_id, 1 AS position, vals[1] AS value FROM num_arrays
UNION ALL SELECT row_id, -1, vals[-1] FROM num_arrays
"""
MASK_SLICE_SQL = """
SELECT row_id, tag, CASE WHEN len(vals) >= 3 THEN vals[3:] ELSE CAST([] AS DOUBLE[]) END AS head
FROM num_arrays WHERE tag IN ('Arlo', 'Cato') AND vals IS NOT NULL
UNION ALL SELECT row_id, tag, NULL FROM num_arrays WHERE tag IN ('Arlo', 'Cato') AND vals IS NULL
"""
THRESHOLD_SQL = """
SELECT row_id, CASE WHEN vals IS NOT NULL THEN list_transform(list_zip(vals, ints), lambda p: p[1] > p[2]) END
       AS greater,
       list_transform(vals, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS clamped
FROM num_arrays
"""
CAST_SQL = r"""
SELECT row_id, CAST(ints AS DOUBLE[]) AS ints_as_double,
       list_transform(vals, lambda x: CAST(trunc(x) AS INTEGER)) AS vals_truncated,
       list_transform(texts, lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                       THEN CAST(trim(t) AS DOUBLE) END) AS texts_as_double
FROM num_arrays
"""
ARITHMETIC_SQL = """
SELECT row_id, list_transform(vals, lambda x: x * 2) AS scaled,
       CASE WHEN vals IS NOT NULL THEN list_transform(list_zip(vals, ints), lambda p: p[1] + p[2]) END AS summed,
       list_transform(vals, lambda x: x * x) AS squared
FROM num_arrays
"""
MATH_SQL = """
SELECT row_id,
       list_transform(vals, lambda x: CASE WHEN x < 0 THEN CAST('nan' AS DOUBLE) ELSE sqrt(x) END) AS sqrt_v,
       list_transform(vals, lambda x: exp(x)) AS exp_v,
       CASE WHEN vals IS NOT NULL THEN list_transform(list_zip(vals, ints),
            lambda p: CASE WHEN p[1] IS NULL OR p[2] IS NULL THEN NULL ELSE greatest(p[1], CAST(p[2] AS DOUBLE)) END)
       END AS max_v,
       list_transform(vals, lambda x: x - trunc(x)) AS frac_v,
       list_transform(vals, lambda x: CAST(trunc(x) AS DOUBLE)) AS int_v
FROM num_arrays
"""
