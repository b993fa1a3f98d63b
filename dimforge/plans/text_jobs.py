"""Text jobs over ``text_lines``: case-insensitive line search, first regex match and
character entropy.  All work is per row with native string functions, so no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import array_entropy_bits, code_points, contains_ignore_case, first_match, normalise_line
from dimforge.sources.tables import read_table

# A word boundary, a capital S, then one or more word characters.
S_WORD = r"\bS\w+"


def text_line_search(spark: SparkSession, data_dir: str, needle: str = "error") -> DataFrame:
    """Lines containing ``needle`` in any case, normalised (upper-cased, edges stripped)."""
    lines = read_table(spark, data_dir, "text_lines")
    normed = lines.select("line_id", "file_name", "line_no", normalise_line("line").alias("norm"))
    return normed.where(contains_ignore_case("norm", needle))


def text_first_match(spark: SparkSession, data_dir: str, pattern: str = S_WORD) -> DataFrame:
    """The leftmost match of ``pattern`` per line (Unicode word characters), or NULL."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("line_id", first_match("line", pattern).alias("first_match"))


def text_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character entropy (bits) of each line over its Unicode code points."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("line_id", F.char_length("line").alias("n_chars"),
                        array_entropy_bits(code_points("line")).alias("entropy"))


# DuckDB upper-cases 'ß' to 'ẞ', so the statement spells out the full-case rule first.
LINE_SEARCH_SQL = r"""
SELECT line_id, file_name, line_no, norm FROM (
  SELECT *, regexp_replace(upper(replace(line, 'ß', 'SS')), '^[\s\x{00A0}\x{3000}]+|[\s\x{00A0}\x{3000}]+$', '', 'g')
         AS norm FROM text_lines)
WHERE contains(norm, 'ERROR')
"""
FIRST_MATCH_SQL = r"""
SELECT line_id, nullif(regexp_extract(line, '(^|[^\p{L}\p{N}_])(S[\p{L}\p{N}_]+)', 2), '') AS first_match
FROM text_lines
"""
TEXT_ENTROPY_SQL = """
WITH chars AS (SELECT line_id, unnest(string_split(line, '')) AS ch FROM text_lines WHERE length(line) > 0),
c AS (SELECT line_id, ch, count(*) AS k FROM chars GROUP BY ALL),
t AS (SELECT line_id, sum(k) AS n FROM c GROUP BY line_id),
e AS (SELECT c.line_id, -sum(k * 1.0 / n * log2(k * 1.0 / n)) AS h FROM c JOIN t USING (line_id) GROUP BY c.line_id)
SELECT t.line_id, CAST(length(t.line) AS INTEGER) AS n_chars, greatest(coalesce(e.h, 0.0), 0.0) AS entropy
FROM text_lines t LEFT JOIN e USING (line_id)
"""
