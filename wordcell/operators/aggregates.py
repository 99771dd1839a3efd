"""Grouped typed sums as DataFrame operations.

Integral columns sum to BIGINT and raise on overflow (or wrap, when asked); floating
columns sum to DOUBLE.  Each helper is one ``groupBy`` with map-side partial sums, and
NULL keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions.sums import double_sum, exact_long_sum, typed_sum, wrapping_sum


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sum_integral(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str], prefix: str = "sum_",
                 overflow: str = "raise") -> DataFrame:
    """Per group, BIGINT sums of byte, short, int or long columns, NULL when a group has no value.

    ``overflow="raise"`` fails on a sum outside the signed 64-bit range; ``"wrap"``
    reduces it modulo 2^64 instead.
    """
    if overflow not in ("raise", "wrap"):
        raise ValueError(f"overflow must be 'raise' or 'wrap', not {overflow!r}")
    agg = exact_long_sum if overflow == "raise" else wrapping_sum
    return df.groupBy(*_keys(keys)).agg(*[agg(c).alias(f"{prefix}{c}") for c in cols])


def sum_floating(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str], prefix: str = "sum_") -> DataFrame:
    """Per group, DOUBLE sums of float or double columns (each value widened first)."""
    return df.groupBy(*_keys(keys)).agg(*[double_sum(c).alias(f"{prefix}{c}") for c in cols])


def typed_sums(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str], prefix: str = "s_") -> DataFrame:
    """Per group, one typed sum per column; other column types are refused before any data is read."""
    return df.groupBy(*_keys(keys)).agg(*[typed_sum(df, c).alias(f"{prefix}{c}") for c in cols])
