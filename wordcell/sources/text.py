"""Text datasets: reading lines, writing key/value and plain lines, appending, listing files.

Line ends are LF, CR or CRLF; directory scans skip names starting with ``_`` or ``.``.
Writers go through Spark's file commit protocol, so a failed job leaves no partial
output in place of the committed one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value STRING"


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """One row per line, column ``line``, from a file or a directory tree of text files."""
    reader = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", str(recursive).lower())
    return reader.text(paths).withColumnRenamed("value", "line")


def read_lines_with_path(spark: SparkSession, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """(path, line): each line tagged with the URI of its file, percent-encoding undone."""
    uri = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    return read_lines(spark, paths, recursive).select(F.url_decode(uri).alias("path"), "line")


def write_key_values(df: DataFrame, key: str, value: str, path: str, mode: str = "overwrite",
                     run_id: str | None = None) -> str:
    """Write ``key TAB value`` lines; returns the directory written.

    ``overwrite`` replaces whatever ``path`` held.  ``new-run`` writes to
    ``path/run_id`` and fails, writing nothing, if that directory already exists.
    """
    lines = df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if mode == "overwrite":
        lines.write.mode("overwrite").text(path)
        return path
    if mode == "new-run":
        if not run_id:
            raise ValueError("mode new-run needs a run_id")
        target = f"{path.rstrip('/')}/{run_id}"
        lines.write.mode("errorifexists").text(target)
        return target
    raise ValueError(f"unknown mode {mode!r}")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) from ``key TAB value`` lines, split at the first tab."""
    raw = read_lines(spark, path).where(F.instr("line", "\t") > 0)
    return raw.select(F.expr("substring(line, 1, instr(line, '\t') - 1)").alias("key"),
                      F.expr("substring(line, instr(line, '\t') + 1)").alias("value"))


def write_lines(df: DataFrame, text: str, path: str, options: Mapping[str, str] | None = None) -> str:
    """Create or replace a text dataset from one column; NULL values are not written.

    ``options`` reach the storage layer (for instance ``dfs.replication``), since
    file-source writer options are applied to the job's Hadoop configuration.
    """
    (df.select(F.col(text).alias("value")).where(F.col("value").isNotNull())
       .write.mode("overwrite").options(**dict(options or {})).text(path))
    return path


def append_lines(df: DataFrame, text: str, path: str) -> str:
    """Append rows as new part files; files already in ``path`` are never touched."""
    (df.select(F.col(text).alias("value")).where(F.col("value").isNotNull())
       .write.mode("append").text(path))
    return path


def file_inventory(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, length, modified) of every non-empty file under ``paths``.

    The binary-file source lists files in parallel and reports plain (not
    percent-encoded) paths; the ``content`` column is never selected, so no file is
    read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths))
    return files.select("path", F.col("length").cast("bigint").alias("length"),
                        F.col("modificationTime").alias("modified")).where(F.col("length") > 0)


def write_routed(pairs: DataFrame, path: str, key: str = "first", order: str = "second") -> str:
    """Write pairs to one directory per parity bucket of ``key``, each file sorted.

    Odd keys go to ``bucket=0`` and even keys to ``bucket=1``.  Sorting within
    partitions by (bucket, key, order) satisfies the writer's own ordering, so each
    task writes one sorted file per bucket without a second sort.
    """
    from ..operators.pairs import parity_bucket
    (pairs.withColumn("bucket", parity_bucket(key))
          .sortWithinPartitions("bucket", key, order)
          .write.partitionBy("bucket").parquet(path))
    return path
