"""Named queries over ``typed_rows``: typed sums per group and case conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.case import convert_case as case_expr
from ..functions.case import register_convert_case
from ..operators import aggregates
from ..storage import read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "typed_rows")


def sum_integral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, BIGINT sums of the byte, short, int and long columns; overflow raises."""
    return aggregates.sum_integral(_rows(spark, tables_dir), "grp", ("tiny", "small", "num", "big"))


def sum_floating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, DOUBLE sums of the float and double columns."""
    return aggregates.sum_floating(_rows(spark, tables_dir), "grp", ("ratio", "amount"))


def wrapping_sums(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Per ``key``, the two's-complement wrapping BIGINT sum of ``col``."""
    return aggregates.sum_integral(df, key, (col,), prefix="", overflow="wrap").withColumnRenamed(col, out)


def typed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, one typed sum per column: BIGINT for small and big, DOUBLE for ratio and amount."""
    return aggregates.typed_sums(_rows(spark, tables_dir), "grp", ("small", "big", "ratio", "amount"))


def convert_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label lower- or upper-cased by its row's mode."""
    return _rows(spark, tables_dir).select("row_id", case_expr(F.col("label"), F.col("mode")).alias("converted"))


def sql_convert_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case conversion called from SQL with one and with two arguments."""
    fn = register_convert_case(spark)
    view = f"typed_rows_{abs(hash(tables_dir))}"
    _rows(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT row_id, {fn}(label) AS one_arg, {fn}(label, mode) AS two_arg FROM {view}")


# Expected results as DuckDB SQL, over a view named typed_rows.
SUM_INTEGRAL_SQL = """
SELECT grp, CAST(sum(tiny) AS BIGINT) AS sum_tiny, CAST(sum(small) AS BIGINT) AS sum_small,
       CAST(sum(num) AS BIGINT) AS sum_num, CAST(sum(big) AS BIGINT) AS sum_big
FROM typed_rows GROUP BY grp
"""

SUM_FLOATING_SQL = """
SELECT grp, sum(CAST(ratio AS DOUBLE)) AS sum_ratio, sum(amount) AS sum_amount FROM typed_rows GROUP BY grp
"""

TYPED_SUM_SQL = """
SELECT grp, CAST(sum(small) AS BIGINT) AS s_small, CAST(sum(big) AS BIGINT) AS s_big,
       sum(CAST(ratio AS DOUBLE)) AS s_ratio, sum(amount) AS s_amount
FROM typed_rows GROUP BY grp
"""
