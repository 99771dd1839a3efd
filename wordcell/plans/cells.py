"""Named queries over the user cell table (``user_cells``) and its change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as ops
from ..sources.cells import read_cells as read_cell_table
from ..sources.cells import write_cells as write_cell_table
from ..storage import new_path, read_table

# Parameters of the example scans: keys in [row1, row5), id and name columns.
SCAN_START, SCAN_STOP = "row1", "row5"
ID_NAME_PREFIXES = ("id", "name")
# Parameters of the filtered scan.
FILTERED_START, FILTERED_STOP, FILTERED_FAMILY = "row3", "row4", "f"
FILTERED_PREFIXES = ("email", "tag_00")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_cells")


def _mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_mutations")


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest cell of every coordinate."""
    return ops.latest_cells(_users(spark, tables_dir))


def get_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells of the rows named by ``user_rows``."""
    keys = read_table(spark, tables_dir, "user_rows").select("row_key")
    return ops.get_rows(_users(spark, tables_dir), keys)


def scan_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells of rows with keys in [row1, row5)."""
    return ops.scan_cells(_users(spark, tables_dir), SCAN_START, SCAN_STOP)


def filter_qualifier_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells whose qualifier starts with id or name."""
    return ops.scan_cells(_users(spark, tables_dir), filters=[ops.qualifier_prefixes(ID_NAME_PREFIXES)])


def scan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells with keys in [row3, row4), family f and qualifier prefix email or tag_00."""
    return ops.scan_cells(_users(spark, tables_dir), FILTERED_START, FILTERED_STOP,
                          [F.col("family") == FILTERED_FAMILY, ops.qualifier_prefixes(FILTERED_PREFIXES)])


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile rows encoded as cells."""
    return ops.rows_to_cells(read_table(spark, tables_dir, "user_rows"))


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed profile row per row key."""
    return ops.cells_to_rows(_users(spark, tables_dir))


def render_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each newest cell as family:qualifier:value text."""
    return ops.render_cells(_users(spark, tables_dir))


def user_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per age from each row's newest age cell."""
    return ops.count_int_values(_users(spark, tables_dir), "f", "age")


def upsert_cells(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """The user table after the plain puts of ``cell_mutations``.

    Puts that carry no cell are reported at ``rejects``, by default a new folder.
    """
    mutations = _mutations(spark, tables_dir)
    ops.rejected_puts(mutations).write.parquet(rejects or new_path(spark, "rejected-puts"))
    puts, _, _ = ops.split_mutations(mutations)
    return ops.merge_puts(_users(spark, tables_dir), puts)


def put_if_absent(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """The user table after the guarded puts of ``cell_mutations``.

    Rows that carry no cell are reported at ``rejects``, by default a new folder, and
    take no part: neither their version nor their guard counts.
    """
    users, mutations = _users(spark, tables_dir), _mutations(spark, tables_dir)
    ops.rejected_puts(mutations, "put_if_absent").write.parquet(rejects or new_path(spark, "rejected-puts"))
    _, guarded, _ = ops.split_mutations(mutations.where(F.col("value").isNotNull()))
    return ops.merge_puts(users, ops.apply_guarded_puts(users, guarded))


def guarded_put_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each guarded put applied."""
    _, guarded, _ = ops.split_mutations(_mutations(spark, tables_dir))
    return ops.guarded_put_outcomes(_users(spark, tables_dir), guarded)


def delete_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell left after the deletes of ``cell_mutations``, all versions."""
    _, _, deletes = ops.split_mutations(_mutations(spark, tables_dir))
    return ops.delete_cells(_users(spark, tables_dir), deletes)


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product table as cells, every version."""
    return read_cell_table(spark, f"{tables_dir.rstrip('/')}/product_cells.parquet")


def write_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table written to a new location in row-key order, read back."""
    target = write_cell_table(_users(spark, tables_dir), new_path(spark, "user_cells"))
    return read_cell_table(spark, target)


# Expected results as DuckDB SQL, over views user_cells, user_rows and cell_mutations.
LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM user_cells GROUP BY row_key, family, qualifier
"""

SCAN_RANGE_SQL = f"SELECT * FROM ({LATEST_CELLS_SQL}) WHERE row_key >= 'row1' AND row_key < 'row5'"

FILTER_QUALIFIER_PREFIXES_SQL = f"""
SELECT * FROM ({LATEST_CELLS_SQL}) WHERE starts_with(qualifier, 'id') OR starts_with(qualifier, 'name')
"""

SCAN_CELLS_SQL = f"""
SELECT * FROM ({LATEST_CELLS_SQL})
WHERE row_key >= 'row3' AND row_key < 'row4' AND family = 'f'
  AND (starts_with(qualifier, 'email') OR starts_with(qualifier, 'tag_00'))
"""

GET_ROWS_SQL = f"""
SELECT * FROM ({LATEST_CELLS_SQL}) WHERE row_key IN (SELECT row_key FROM user_rows)
"""

_UNSIGNED_SQL = "CAST(('0x' || hex(value)) AS BIGINT)"
_INT32_SQL = f"""(CASE WHEN octet_length(value) = 4 THEN CAST(
  CASE WHEN {_UNSIGNED_SQL} >= 2147483648 THEN {_UNSIGNED_SQL} - 4294967296 ELSE {_UNSIGNED_SQL} END
  AS INTEGER) END)"""

USER_AGE_HISTOGRAM_SQL = f"""
SELECT age, count(*) AS count FROM (
  SELECT {_INT32_SQL} AS age FROM (
    SELECT row_key, arg_max(value, version) AS value FROM user_cells
    WHERE family = 'f' AND qualifier = 'age' GROUP BY row_key))
WHERE age IS NOT NULL GROUP BY age
"""

RENDER_CELLS_SQL = f"""
SELECT row_key, family, qualifier,
       family || ':' || qualifier || ':' ||
       CASE WHEN qualifier = 'age' AND octet_length(value) = 4 THEN CAST({_INT32_SQL} AS VARCHAR)
            ELSE decode(value) END AS text
FROM ({LATEST_CELLS_SQL})
"""

UPSERT_CELLS_SQL = """
WITH c AS (
  SELECT row_key, family, qualifier, version, 0 AS is_put, value FROM user_cells
  UNION ALL
  SELECT DISTINCT row_key, family, qualifier, version, 1 AS is_put, value FROM cell_mutations
  WHERE op = 'put' AND version IS NOT NULL AND value IS NOT NULL)
SELECT row_key, family, qualifier,
       arg_max(version, (version, is_put, value)) AS version,
       arg_max(value, (version, is_put, value)) AS value
FROM c GROUP BY row_key, family, qualifier
"""

DELETE_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, version FROM cell_mutations WHERE op = 'delete'),
t AS (
  SELECT row_key, family, qualifier, version FROM d WHERE version IS NOT NULL
  UNION
  SELECT c.row_key, c.family, c.qualifier, max(c.version) FROM user_cells c
  JOIN d ON c.row_key = d.row_key AND c.family = d.family AND c.qualifier = d.qualifier AND d.version IS NULL
  GROUP BY ALL)
SELECT * FROM user_cells c
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.row_key = c.row_key AND t.family = c.family
                  AND t.qualifier = c.qualifier AND t.version = c.version)
"""


def cell_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table compacted to its newest cell per coordinate, written in row-key order, read back."""
    target = write_cell_table(ops.latest_cells(_users(spark, tables_dir)), new_path(spark, "user_cells_compacted"))
    return read_cell_table(spark, target)


def user_row_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row key: coordinates, stored versions and stored value bytes, to find oversized rows."""
    return ops.row_sizes(_users(spark, tables_dir))


USER_ROW_SIZES_SQL = """
SELECT row_key, CAST(count(DISTINCT (family, qualifier)) AS BIGINT) AS cells,
       CAST(count(*) AS BIGINT) AS versions, CAST(sum(octet_length(value)) AS BIGINT) AS bytes
FROM user_cells GROUP BY row_key
"""
