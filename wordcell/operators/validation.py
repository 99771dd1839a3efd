"""Validation as ordered rules: each row gets the first rule it breaks, or NULL.

A rule is a (reason, broken) pair where ``broken`` is a boolean Column.  Rules are
checked in order inside one CASE expression, so validation never needs a shuffle
and accepted plus rejected rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first broken rule, or NULL when every rule passes."""
    if not rules:
        return F.lit(None).cast("string")
    reason, broken = rules[0]
    expr = F.when(broken, F.lit(reason))
    for reason, broken in rules[1:]:
        expr = expr.when(broken, F.lit(reason))
    return expr


def rejected_rows(df: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> DataFrame:
    """Rows that break a rule, with the first broken rule's reason."""
    return df.withColumn(reason, first_failure(rules)).where(F.col(reason).isNotNull())


def accepted_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that break no rule."""
    return df.where(first_failure(rules).isNull())


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every named column is present (not NULL); presence only, values unchecked."""
    return accepted_rows(df, [(f"missing_{c}", F.col(c).isNull()) for c in columns])
