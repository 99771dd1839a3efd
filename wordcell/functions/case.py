"""Row-wise case conversion driven by a mode column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def convert_case(text: Column, mode: Column | None = None) -> Column:
    """Lower-case when mode is exactly 'lower', upper-case when exactly 'upper'.

    Any other mode, NULL included, leaves the text alone; NULL text stays NULL.  Without
    a mode the text is lower-cased.  Spark's ``lower``/``upper`` apply Unicode's full,
    locale-independent mappings ('Straße' → 'STRASSE', final sigma handled).
    """
    if mode is None:
        mode = F.lit("lower")
    return (F.when(mode == F.lit("lower"), F.lower(text))
            .when(mode == F.lit("upper"), F.upper(text))
            .otherwise(text))


# SQL function with the same semantics; the one-argument form means mode 'lower'.
CONVERT_CASE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, mode STRING DEFAULT 'lower')
RETURNS STRING
RETURN CASE WHEN mode = 'lower' THEN lower(text)
            WHEN mode = 'upper' THEN upper(text)
            ELSE text END
"""


def register_convert_case(spark, name: str = "convert_case") -> str:
    """Register the case conversion as a session SQL function; returns its name."""
    spark.sql(CONVERT_CASE_FUNCTION_SQL.format(name=name))
    return name
