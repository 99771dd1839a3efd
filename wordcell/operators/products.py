"""Product records parsed from raw attribute text held in a cell table.

A source row's content is its newest ``f:content`` cell.  Parsing follows
``functions.attributes``: the loader dialect cuts at ( ) { } | " : , and the
table-function dialect keeps parentheses.  Validation checks presence only, first
rule first: ``missing_content``, ``missing_id`` (no p_id key), ``missing_field`` (no
p_name or no price key).  No step needs a shuffle until records are grouped by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.attributes import attribute_map, attribute_tokens, has_key, value_of
from ..functions.json_fields import object_fields, text_of
from .cells import merge_puts, select_column
from .validation import first_failure

# Keys read from the attribute text, and the names they load into.
PRODUCT_KEYS = (("p_id", "id"), ("p_name", "name"), ("price", "price"))
REJECT_REASONS = ("missing_content", "missing_id", "missing_field")


def select_content(cells: DataFrame, family: str = "f", qualifier: str = "content") -> DataFrame:
    """(source_row_key, content): newest content text per source row, NULL when absent."""
    return select_column(cells, family, qualifier).select(
        F.col("row_key").alias("source_row_key"), F.col("value").cast("string").alias("content"))


def classify_products(contents: DataFrame, content: str = "content", dialect: str = "etl") -> DataFrame:
    """Adds ``id``, ``name``, ``price`` and ``reason`` (NULL for valid rows).

    The tokens pass through a generator, which Spark neither copies into later filters
    nor runs twice, so each text is cut up once.
    """
    toks = attribute_tokens(F.col(content), dialect)
    t = F.col("_t")
    reason = first_failure([("missing_content", F.col(content).isNull()), ("missing_id", ~has_key(t, "p_id")),
                            ("missing_field", ~has_key(t, "p_name") | ~has_key(t, "price"))])
    out = contents.select("*", F.explode(F.array(toks)).alias("_t")).withColumn("reason", reason)
    for key, name in PRODUCT_KEYS:
        out = out.withColumn(name, value_of(F.col("_t"), key))
    return out.drop("_t")


def extract_products(contents: DataFrame, content: str = "content", dialect: str = "etl") -> DataFrame:
    """Valid rows as (source_row_key, id, name, price), all text exactly as tokenized."""
    return (classify_products(contents, content, dialect).where(F.col("reason").isNull())
            .select("source_row_key", "id", "name", "price"))


def product_rejects(contents: DataFrame, content: str = "content", dialect: str = "etl") -> DataFrame:
    """Invalid rows as (source_row_key, reason)."""
    return (classify_products(contents, content, dialect).where(F.col("reason").isNotNull())
            .select("source_row_key", "reason"))


def product_fields(content: Column, dialect: str = "udtf") -> list[Column]:
    """id, name and price of one content text, NULL for missing keys; nothing is validated."""
    toks = attribute_tokens(content, dialect)
    return [value_of(toks, key).alias(name) for key, name in PRODUCT_KEYS]


def extract_attributes(contents: DataFrame, content: str = "content", dialect: str = "etl") -> DataFrame:
    """(source_row_key, attrs MAP<STRING,STRING>) for rows that have content.

    Dialects ``etl`` and ``udtf`` cut the text at delimiters; ``json`` reads a real JSON
    object (non-string values keep their JSON text, anything but an object gives NULL).
    """
    present = contents.where(F.col(content).isNotNull())
    if dialect == "json":
        parsed = F.from_json(F.col(content), "MAP<STRING,STRING>")
        attrs = F.when(object_fields(F.col(content), [])["valid"], parsed)
    else:
        attrs = attribute_map(attribute_tokens(F.col(content), dialect))
    return present.select("source_row_key", attrs.alias("attrs"))


def classify_products_json(contents: DataFrame, content: str = "content") -> DataFrame:
    """Like ``classify_products`` but parsing real JSON; non-objects are ``missing_id``.

    Values that are not strings keep their JSON text, so a price of 5.10 stays 5.10.
    """
    value = {name: text_of(F.col(f"_f.{key}")) for key, name in PRODUCT_KEYS}
    reason = first_failure([("missing_content", F.col(content).isNull()),
                            ("missing_id", ~F.col("_f.valid") | value["id"].isNull()),
                            ("missing_field", value["name"].isNull() | value["price"].isNull())])
    fields = object_fields(F.col(content), [key for key, _ in PRODUCT_KEYS])
    return (contents.select("*", F.explode(F.array(fields)).alias("_f")).withColumn("reason", reason)
            .withColumns(value).drop("_f"))


def latest_by_key(records: DataFrame, key: str = "id", order: str = "source_row_key",
                  fields: tuple[str, ...] = ("name", "price")) -> DataFrame:
    """One record per ``key``: the one with the greatest ``order``, taken whole.

    A maximum over a struct led by ``order`` keeps the record together and combines
    map-side, so a product id claimed by a third of all rows ships one partial row
    per task.
    """
    best = F.max(F.struct(order, *fields)).alias("_w")
    return records.groupBy(key).agg(best).select(key, *[F.col(f"_w.{f}").alias(f) for f in fields],
                                                 F.col(f"_w.{order}").alias(order))


def duplicate_ids(records: DataFrame) -> DataFrame:
    """(id, source_rows, variants, winner_row_key) for ids claimed by two or more rows.

    Two aggregations, each combined map-side: rows per (id, name, price), then per id,
    instead of a distinct count over one hot id.
    """
    per_variant = records.groupBy("id", "name", "price").agg(
        F.count(F.lit(1)).alias("n"), F.max("source_row_key").alias("top"))
    return (per_variant.groupBy("id")
            .agg(F.sum("n").alias("source_rows"), F.count(F.lit(1)).alias("variants"),
                 F.max("top").alias("winner_row_key"))
            .where(F.col("source_rows") >= 2))


def product_puts(records: DataFrame, version: int, family: str = "f",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Cells id, name, price at row key = id with the given version, values as UTF-8."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("binary").alias("value"))
                        for q in ("id", "name", "price")])
    return records.select(*keep, F.col("id").alias("row_key"), F.lit(family).alias("family"),
                          F.lit(version).cast("bigint").alias("version"), F.inline(entries))


def load_products(existing: DataFrame, records: DataFrame, version: int) -> DataFrame:
    """The product table after loading one winning record per id over ``existing``."""
    winners = latest_by_key(records)
    return merge_puts(existing, product_puts(winners, version).select(
        "row_key", "family", "qualifier", "version", "value"))


def catalog(table: DataFrame, family: str = "f", fields: tuple[str, ...] = ("id", "name", "price", "stock")) -> DataFrame:
    """One typed row per product row key from its newest family cells."""
    aggs = [F.max(F.when((F.col("family") == family) & (F.col("qualifier") == q),
                         F.struct("version", "value")))["value"].cast("string").alias(q) for q in fields]
    return table.groupBy("row_key").agg(*aggs)


# SQL table function: one (id, name, price) row per content text, table-function dialect.
PRODUCT_ROWS_FUNCTION_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(content STRING)
RETURNS TABLE (id STRING, name STRING, price STRING)
RETURN SELECT
  try_element_at(filter(t, (x, i) -> i % 2 = 1 AND get(t, i - 1) = 'p_id'), -1) AS id,
  try_element_at(filter(t, (x, i) -> i % 2 = 1 AND get(t, i - 1) = 'p_name'), -1) AS name,
  try_element_at(filter(t, (x, i) -> i % 2 = 1 AND get(t, i - 1) = 'price'), -1) AS price
FROM (SELECT regexp_extract_all(content, '[^{{}}|":,]+', 0) AS t)
"""


def register_product_rows(spark: SparkSession, name: str = "product_rows") -> str:
    """Register the product table function for SQL; used as ``LATERAL product_rows(content)``."""
    spark.sql(PRODUCT_ROWS_FUNCTION_SQL.format(name=name))
    return name


# The fixed closing row the product table function can append once per query.
TRAILER_ROW = ("123456789", "close", "123")


def with_trailer(rows: DataFrame) -> DataFrame:
    """``rows`` plus exactly one closing row, whatever the partitioning."""
    spark = rows.sparkSession
    trailer = spark.range(1).select(F.lit(None).cast("string").alias("source_row_key"),
                                    *[F.lit(v).alias(c) for v, c in zip(TRAILER_ROW, ("id", "name", "price"))])
    return rows.unionByName(trailer)
