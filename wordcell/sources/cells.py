"""Cell tables stored as Parquet.

Writes go to a new location only (``errorifexists``), range-partitioned and sorted by
row key, so each file covers a narrow key range and key-range scans skip files and
row groups by their min/max statistics.  Parquet cannot be changed in place; a job
that changes a table writes the new table beside the old one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CELL_SCHEMA


def read_cells(spark: SparkSession, source: str) -> DataFrame:
    """Every cell of a table, every version, read with the cell schema."""
    return spark.read.schema(CELL_SCHEMA).parquet(source)


def write_cells(cells: DataFrame, target: str, partitions: int | None = None) -> str:
    """Write cells to ``target`` in row-key order; fails if ``target`` exists.

    Ranges are cut on the whole cell key, so a row key holding a large share of all
    cells spreads over several files while files stay ordered by row key.
    """
    key = ["row_key", "family", "qualifier", "version"]
    ranged = cells.repartitionByRange(partitions, *key) if partitions else cells.repartitionByRange(*key)
    (ranged.sortWithinPartitions(*key)
           .write.mode("errorifexists").parquet(target))
    return target


def publish_cells(cells: DataFrame, target: str) -> str:
    """Write cells in row-key order and show them at ``target`` only when all are written.

    The table is written beside ``target`` and then renamed, so a killed run leaves
    nothing there, and the next one starts afresh.  A table that is there already stays,
    and the call fails.
    """
    spark = cells.sparkSession
    attempt = write_cells(cells, f"{target.rstrip('/')}.attempt-{uuid.uuid4().hex}")
    source, place = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (attempt, target))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place):
        raise FileExistsError(target)
    if not files.rename(source, place):
        raise OSError(f"cannot rename {attempt} to {target}")
    return target
