"""Person documents: binding JSON text to (name, age), validation and age counts.

A document is valid when it is one JSON object.  Age may be a number, a string holding a
decimal number (surrounding spaces allowed) or ``{"$numberInt": s}``; it is truncated
toward zero, and NaN, other text or types and results outside the 32-bit range are
unusable.  Everything is a native expression over the fields' source text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import object_fields, string_content, text_of
from .validation import first_failure

# Java regex: a decimal number, optionally signed, with fraction or exponent, spaces around.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Java regex: a JSON string.
STRINGS = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'

REJECT_REASONS = ("malformed", "missing_name", "missing_age", "bad_age")


def with_fields(df: DataFrame, doc: str, names: tuple[str, ...]) -> DataFrame:
    """Add ``_f``: whether the document is valid, and the source text of its fields."""
    return df.select("*", F.explode(F.array(object_fields(F.col(doc), names))).alias("_f"))


def whole_age(source: Column) -> Column:
    """INT age truncated toward zero from a value's JSON text, or NULL when it is unusable."""
    wrapped = F.from_json(source, "`$numberInt` STRING")["$numberInt"]
    text = F.when(source.startswith("{"), wrapped).otherwise(text_of(source))
    number = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    in_range = (number > F.lit(-2147483649.0)) & (number < F.lit(2147483648.0))
    return F.when(in_range, number.try_cast("int"))


def classify_persons(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Adds ``name``, ``age`` (INT) and ``reason`` (NULL for accepted documents).

    A name that is not a string keeps its JSON text.
    """
    valid, name, source = F.col("_f.valid"), text_of(F.col("_f.name")), F.col("_f.age")
    age = whole_age(source)
    reason = first_failure([("malformed", ~valid), ("missing_name", name.isNull()),
                            ("missing_age", text_of(source).isNull()), ("bad_age", age.isNull())])
    return (with_fields(df, doc, ("name", "age")).withColumn("reason", reason)
            .withColumn("name", F.when(valid, name))
            .withColumn("age", F.when(valid, age))
            .drop("_f"))


def project_persons(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Valid JSON objects only: ``keep`` columns, name and whole age (NULL when unusable)."""
    return classify_persons(df, doc).filter(F.col("reason").isNull() | (F.col("reason") != "malformed")) \
        .select(*keep, "name", "age")


def persons_with_age(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Accepted documents: ``keep`` columns, the name as stored and the truncated age."""
    return classify_persons(df, doc).filter(F.col("reason").isNull()).select(*keep, "name", "age")


def person_rejects(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Rejected documents: ``keep`` columns and the first rule broken."""
    return classify_persons(df, doc).filter(F.col("reason").isNotNull()).select(*keep, "reason")


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """(key, count BIGINT) over non-NULL keys."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count()


def approx_quantiles(df: DataFrame, col: str, qs: tuple[float, ...], accuracy: int = 10000) -> DataFrame:
    """(q DOUBLE, <col>) for each requested quantile.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank error is
    about 1/accuracy of the row count, here 0.01%, independent of the data size.
    """
    est = F.percentile_approx(col, list(qs), accuracy)
    return (df.agg(est.alias("_v"))
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                          F.col("_v").alias(col)))))


def bind_documents(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ("oid",)) -> DataFrame:
    """Bind each document to (name, age, city, tags, corrupt) with an explicit schema.

    ``name`` and ``city`` are NULL unless they are strings, and ``tags`` unless it is an
    array of strings.  ``age`` is kept as text: a string's content, or another value's
    exact source text (``17.0``, ``1e20``, ``{"$numberInt":"3"}``).  A document that is
    not a JSON object has ``corrupt`` true and NULL fields.
    """
    source = {name: F.when(F.col("_f.valid"), F.col(f"_f.{name}")) for name in ("name", "age", "city", "tags")}
    items = F.from_json(source["tags"], "ARRAY<STRING>")
    # Outside its strings, an array of strings has nothing but commas.
    strings = F.regexp_replace(source["tags"], STRINGS, "").rlike(r"^\[[,\s]*\]\z") & ~F.exists(items, lambda tag: tag.isNull())
    return (with_fields(df, doc, tuple(source))
            .select(*keep, string_content(source["name"]).alias("name"), text_of(source["age"]).alias("age"),
                    string_content(source["city"]).alias("city"), F.when(strings, items).alias("tags"),
                    (~F.col("_f.valid")).alias("corrupt")))
