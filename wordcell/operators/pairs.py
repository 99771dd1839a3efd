"""Integer pair lines: parsing with reasons for rejects, ordered values per key, routing.

A line splits at every single space, tab, LF, VT, FF or CR, as ``String.split`` does:
a doubled or leading separator makes an empty field and trailing empty fields are
dropped.  Anything but two fields is ``field_count``; a field that is not an optional
sign followed by ASCII digits within the 32-bit range is ``not_integer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .validation import first_failure

# Java regexes: one separator character, trailing separators, and a decimal integer field.
SEPARATOR = r"[ \t\n\x0B\f\r]"
TRAILING_SEPARATORS = r"[ \t\n\x0B\f\r]+\z"
INTEGER_FIELD = r"^[+-]?[0-9]+\z"


def _int_field(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_FIELD), field.try_cast("int"))


def classify_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``first``, ``second`` (INT, NULL when rejected) and ``reason`` (NULL when accepted)."""
    fields = F.split(F.regexp_replace(F.col(line), TRAILING_SEPARATORS, ""), SEPARATOR, -1)
    n = F.size(fields)
    first = _int_field(F.get(fields, 0))
    second = _int_field(F.get(fields, 1))
    reason = first_failure([("field_count", n != 2), ("not_integer", first.isNull() | second.isNull())])
    return (df.withColumn("_reason", reason)
            .withColumn("first", F.when(F.col("_reason").isNull(), first))
            .withColumn("second", F.when(F.col("_reason").isNull(), second))
            .withColumnRenamed("_reason", "reason"))


def parse_int_pairs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
                    strict: bool = False) -> DataFrame:
    """Accepted lines only: the ``keep`` columns, ``first`` and ``second``.

    Lines without two fields are always dropped.  With ``strict``, a line with two
    fields that are not both 32-bit integers fails the job instead of being dropped.
    """
    classified = classify_pairs(df, line)
    if strict:
        failure = F.concat(F.lit("not an integer pair: "), F.col(line))
        classified = classified.withColumn(
            "reason", F.when(F.col("reason") == "not_integer", F.raise_error(failure).cast("string"))
            .otherwise(F.col("reason")))
    return classified.filter(F.col("reason").isNull()).select(*keep, "first", "second")


def pair_rejects(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rejected lines only: the ``keep`` columns, the line unchanged and its reason."""
    return classify_pairs(df, line).filter(F.col("reason").isNotNull()).select(*keep, line, "reason")


def sorted_values_by_key(pairs: DataFrame, key: str = "first", value: str = "second") -> DataFrame:
    """(key, values ARRAY<INT> ascending with duplicates, values_text '9,9,10,').

    Repeated (key, value) pairs are first counted, with map-side combining, so a hot key
    ships one row per distinct value instead of one per line; the array is rebuilt from
    the sorted (value, n) runs in one step.
    """
    runs = pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    grouped = runs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "n"))).alias("runs"))
    values = F.flatten(F.transform("runs", lambda r: F.array_repeat(r[value], r["n"].cast("int"))))
    text = F.array_join(
        F.transform("runs", lambda r: F.repeat(F.concat(r[value].cast("string"), F.lit(",")), r["n"].cast("int"))),
        "")
    return grouped.select(key, values.alias("values"), text.alias("values_text"))


def secondary_sort(pairs: DataFrame, key: str = "first", order: str = "second",
                   partitions: int | None = None) -> DataFrame:
    """All rows of one key in one partition, each partition ascending by key then order."""
    parted = pairs.repartition(partitions, key) if partitions else pairs.repartition(key)
    return parted.sortWithinPartitions(key, order)


def parity_bucket(key: Column | str) -> Column:
    """0 for odd keys (negative ones too), 1 for even keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.pmod(k, F.lit(2)) == 1, F.lit(0)).otherwise(F.lit(1)).cast("int")
