"""Explicit schemas for every input table; nothing is inferred from data."""

from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

PAIR_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

PERSON_DOCS_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("doc", T.StringType()),
])

USER_ROWS_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("version", T.LongType()),
])

CELL_MUTATIONS_SCHEMA = T.StructType([
    T.StructField("mutation_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("guard_qualifier", T.StringType()),
])

TYPED_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("grp", T.StringType()),
    T.StructField("tiny", T.ByteType()),
    T.StructField("small", T.ShortType()),
    T.StructField("num", T.IntegerType()),
    T.StructField("big", T.LongType()),
    T.StructField("ratio", T.FloatType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("price_dec", T.DecimalType(12, 2)),
    T.StructField("qty_text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("mode", T.StringType()),
])

TABLE_SCHEMAS = {
    "text_lines": TEXT_LINES_SCHEMA,
    "pair_lines": PAIR_LINES_SCHEMA,
    "person_docs": PERSON_DOCS_SCHEMA,
    "product_cells": CELL_SCHEMA,
    "online_product": CELL_SCHEMA,
    "user_cells": CELL_SCHEMA,
    "user_rows": USER_ROWS_SCHEMA,
    "cell_mutations": CELL_MUTATIONS_SCHEMA,
    "typed_rows": TYPED_ROWS_SCHEMA,
}
