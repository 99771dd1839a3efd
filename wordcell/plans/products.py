"""Named queries over the raw product table (``product_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import products as ops
from ..storage import read_table


def contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source_row_key, content) for every source row, NULL content where it has none."""
    return ops.select_content(read_table(spark, tables_dir, "product_cells"))


def select_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest product text of every source row."""
    return contents(spark, tables_dir).select(F.col("source_row_key").alias("row_key"), "content")


def extract_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid source rows as (source_row_key, id, name, price)."""
    return ops.extract_products(contents(spark, tables_dir))


def product_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid source rows with the first rule broken."""
    return ops.product_rejects(contents(spark, tables_dir))


def latest_product_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per product id, from the greatest source row key."""
    return ops.latest_by_key(extract_products(spark, tables_dir)).select("id", "name", "price", "source_row_key")


def sort_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning records ordered by id, name, price in byte order."""
    return latest_product_by_id(spark, tables_dir).select("id", "name", "price").orderBy("id", "name", "price")


def extract_products_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid source rows, parsing the content as real JSON."""
    return (ops.classify_products_json(contents(spark, tables_dir)).where(F.col("reason").isNull())
            .select("source_row_key", "id", "name", "price"))


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids claimed by several valid source rows, with the winning row."""
    return ops.duplicate_ids(extract_products(spark, tables_dir))


def extract_attributes_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute maps in the loader dialect."""
    return ops.extract_attributes(contents(spark, tables_dir), dialect="etl")


def extract_attributes_udtf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute maps in the table-function dialect, which keeps parentheses."""
    return ops.extract_attributes(contents(spark, tables_dir), dialect="udtf")


def product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table function applied in SQL to every source row's content."""
    fn = ops.register_product_rows(spark)
    view = f"product_contents_{abs(hash(tables_dir))}"
    contents(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT c.source_row_key, p.id, p.name, p.price FROM {view} c, LATERAL {fn}(c.content) p")


def product_rows_with_trailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table function's rows plus its one fixed closing row."""
    return ops.with_trailer(product_rows(spark, tables_dir))


# Expected results as DuckDB SQL, over a view named product_cells.
CONTENTS_SQL = """
SELECT r.row_key AS source_row_key, decode(c.value) AS content
FROM (SELECT DISTINCT row_key FROM product_cells) r
LEFT JOIN (SELECT row_key, arg_max(value, version) AS value FROM product_cells
           WHERE family = 'f' AND qualifier = 'content' GROUP BY row_key) c ON r.row_key = c.row_key
"""

SELECT_CONTENT_SQL = f"SELECT source_row_key AS row_key, content FROM ({CONTENTS_SQL})"


def _lookup_sql(key: str) -> str:
    return (f"list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = '{key}')[-1]")


def _classified_sql(pattern: str) -> str:
    return f"""
SELECT source_row_key, content,
       {_lookup_sql('p_id')} AS id, {_lookup_sql('p_name')} AS name, {_lookup_sql('price')} AS price,
       CASE WHEN content IS NULL THEN 'missing_content'
            WHEN len(list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'p_id')) = 0 THEN 'missing_id'
            WHEN len(list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'p_name')) = 0
              OR len(list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'price')) = 0 THEN 'missing_field'
       END AS reason
FROM (SELECT *, regexp_extract_all(content, '{pattern}') AS t FROM ({CONTENTS_SQL}))
"""


_ETL_SQL = _classified_sql('[^(){}|":,]+')
_UDTF_SQL = _classified_sql('[^{}|":,]+')

EXTRACT_PRODUCTS_SQL = f"SELECT source_row_key, id, name, price FROM ({_ETL_SQL}) WHERE reason IS NULL"
PRODUCT_REJECTS_SQL = f"SELECT source_row_key, reason FROM ({_ETL_SQL}) WHERE reason IS NOT NULL"
PRODUCT_ROWS_SQL = f"SELECT source_row_key, id, name, price FROM ({_UDTF_SQL})"
LATEST_PRODUCT_BY_ID_SQL = f"""
SELECT id, arg_max(name, encode(source_row_key)) AS name, arg_max(price, encode(source_row_key)) AS price,
       max(source_row_key) AS source_row_key
FROM ({EXTRACT_PRODUCTS_SQL}) GROUP BY id
"""
DUPLICATE_PRODUCT_IDS_SQL = f"""
SELECT id, count(*) AS source_rows, count(DISTINCT (name, price)) AS variants, max(source_row_key) AS winner_row_key
FROM ({EXTRACT_PRODUCTS_SQL}) GROUP BY id HAVING count(*) >= 2
"""
