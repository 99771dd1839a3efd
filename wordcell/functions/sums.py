"""Typed sums: 64-bit integer sums for integral columns, double sums for floating ones.

Integral sums never wrap by accident: an overflow raises, whatever the session's ANSI
setting.  ``wrapping_sum`` is the explicit two's-complement alternative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

_TWO_63 = 1 << 63
_TWO_64 = 1 << 64


def exact_long_sum(c: Column | str) -> Column:
    """BIGINT sum of non-NULL values; NULL when there are none; raises if the total does not fit.

    Partial sums may pass the 64-bit range, so the outcome does not depend on row order.
    """
    total = F.sum((F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(28, 0)))
    fits = total.isNull() | total.between(F.lit(str(-_TWO_63)).cast(T.DecimalType(38, 0)),
                                          F.lit(str(_TWO_63 - 1)).cast(T.DecimalType(38, 0)))
    return F.when(~fits, F.raise_error(F.lit("BIGINT sum overflow")).cast("bigint")).otherwise(total.try_cast("bigint"))


def double_sum(c: Column | str) -> Column:
    """DOUBLE sum of non-NULL values, each widened to double; NULL when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("double"))


def wrapping_sum(c: Column | str) -> Column:
    """BIGINT sum reduced modulo 2^64 into [-2^63, 2^63): never raises.

    The exact sum is formed as DECIMAL(38,0), which holds any sum of up to ~10^19
    64-bit values, and then wrapped.  Partial aggregation still applies.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(28, 0))
    exact = F.sum(col)
    two_63 = F.lit(str(_TWO_63)).cast(T.DecimalType(38, 0))
    two_64 = F.lit(str(_TWO_64)).cast(T.DecimalType(38, 0))
    return (F.pmod(exact + two_63, two_64) - two_63).cast("bigint")


def typed_sum(df: DataFrame, *columns: str) -> Column:
    """The sum of exactly one column, typed by that column.

    Byte, short, int and long give a BIGINT sum; float and double a DOUBLE sum.  Any
    other type, ``*`` and any other number of arguments are refused here, while the
    plan is built and before any data is read.
    """
    if len(columns) != 1:
        raise TypeError(f"typed_sum takes exactly one column, got {len(columns)}")
    name = columns[0]
    if name == "*" or name.endswith(".*"):
        raise TypeError("typed_sum does not accept '*'")
    field = df.schema[name]
    if isinstance(field.dataType, INTEGRAL_TYPES):
        return exact_long_sum(name)
    if isinstance(field.dataType, FLOATING_TYPES):
        return double_sum(name)
    raise TypeError(
        f"typed_sum accepts byte, short, int, long, float or double; "
        f"{name} is {field.dataType.simpleString()}")
