"""Helpers shared by the operators: staged tables, block pairs of large groups, running totals, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcell.storage import new_path, read_table

__all__ = ["block_pairs", "components", "delete_table", "new_path", "read_table", "running_total", "staged", "unit", "written"]


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps survive lost executors."""
    return written(df, new_path(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote to a path of ``new_path`` and that nothing reads any more."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def unit(bits: Column) -> Column:
    """A 64-bit hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def running_total(rows: DataFrame, value: str, within: str, at: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` up to and including each row of its group.

    ``at`` places each row between 0 and 1 and must rise with ``order``.  A group of n
    rows is cut by ``at`` into about sqrt(n) bins; the bins' totals give each bin its
    base, and only the rows of one bin are sorted together, so no task needs a whole
    group.  Pass a staged table: it is read three times.
    """
    bins = rows.groupBy(F.col(within).alias("_group")).agg(F.ceil(F.sqrt(F.count("*"))).alias("_bins"))
    binned = rows.join(bins, F.col(within).eqNullSafe(F.col("_group"))).withColumn(
        "_bin", F.least(F.floor(F.col(at) * F.col("_bins")), F.col("_bins") - 1))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bases = (binned.groupBy(F.col("_group").alias("_g"), F.col("_bin").alias("_b")).agg(F.sum(value).alias("_sum"))
             .select("_g", "_b", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    inside = (Window.partitionBy("_group", "_bin").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = binned.join(bases, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bin") == F.col("_b")))
    return (joined.withColumn(name, F.col("_base") + F.sum(value).over(inside))
            .drop("_group", "_bins", "_bin", "_g", "_b", "_base"))


def block_pairs(rows: DataFrame, count: str, member: str, limit: int) -> DataFrame:
    """Cut groups of more than ``limit`` rows so that any two rows still meet in one part.

    Members are hashed into blocks of about ``limit``; the part (i, j) holds blocks i and
    j.  Adds ``part``; a group within the limit keeps one part.
    """
    blocks = F.ceil(F.col(count) / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), F.col(member)), blocks).cast("int")
    one = F.array(F.lit(0).cast("long"))
    many = F.transform(F.sequence(F.lit(0), blocks - 1),
                       lambda j: F.least(own, j).cast("long") * blocks + F.greatest(own, j))
    return rows.withColumn("part", F.explode(F.when(blocks <= 1, one).otherwise(many)))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that is linked, directly or not, to a smaller one: the smallest.

    ``links`` has two BIGINT columns, a and b.  Alternates between pointing the larger
    neighbours of each node, then its smaller ones, to the smallest node it knows, until
    every component is a star.  Each pass is written to the shared folder.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        ends = links.select(F.col("a").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1)))
        roles = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lower, "a").where("b <> low").select("b", "low").union(lower)
        links = staged(small.toDF("a", "b").distinct(), "links")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
