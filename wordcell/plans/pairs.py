"""Named queries over the ``pair_lines`` table (lines meant to hold two integers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pairs as ops
from ..storage import new_path, read_table


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_int_pairs(read_table(spark, tables_dir, "pair_lines").select("line_id", "line"))


def parse_int_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as (line_id, first, second)."""
    return _accepted(spark, tables_dir)


def pair_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines as (line_id, line, reason)."""
    return ops.pair_rejects(read_table(spark, tables_dir, "pair_lines").select("line_id", "line"))


def sorted_values_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first value, its second values ascending, as an array and as text."""
    return ops.sorted_values_by_key(_accepted(spark, tables_dir).select("first", "second"))


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pairs, co-located by first and sorted by first then second in each partition."""
    return ops.secondary_sort(_accepted(spark, tables_dir).select("first", "second"))


def write_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pairs exported to one directory per parity bucket, each file sorted, read back."""
    from ..sources.text import write_routed as write
    out = new_path(spark, "routed")
    write(_accepted(spark, tables_dir).select("first", "second"), out)
    return (spark.read.schema("first INT, second INT, bucket INT").parquet(out)
            .select("bucket", "first", "second"))


# Expected results as DuckDB SQL, over a view named pair_lines.
_CLASSIFY_SQL = r"""
WITH f AS (
  SELECT line_id, line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS parts
  FROM pair_lines),
g AS (
  SELECT line_id, line,
         len(parts) AS n,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS b
  FROM f)
SELECT line_id, line, a, b,
       CASE WHEN n <> 2 THEN 'field_count' WHEN a IS NULL OR b IS NULL THEN 'not_integer' END AS reason
FROM g
"""

PARSED_PAIRS_SQL = f"SELECT line_id, a AS first, b AS second FROM ({_CLASSIFY_SQL}) WHERE reason IS NULL"

PAIR_REJECTS_SQL = f"SELECT line_id, line, reason FROM ({_CLASSIFY_SQL}) WHERE reason IS NOT NULL"

SORTED_VALUES_TEXT_SQL = f"""
SELECT first, string_agg(CAST(second AS VARCHAR) || ',', '' ORDER BY second) AS values_text
FROM ({PARSED_PAIRS_SQL}) GROUP BY first
"""
