"""Ranked search over text files, from an inverted index written once and searched often.

The index is two tables: ``postings`` (word, path, tf), in order of word, so that a search
reads only the parts that hold its words, and ``documents`` (path, length).  Files are
ranked by Okapi BM25, which favours files that hold rare query words often for their length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.tokens import TOKEN_PATTERN
from .text import add_parts, part_frequencies, task_count

# How soon further occurrences of a word stop counting, and how much long files are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def write_search_index(lines: DataFrame, folder: str, doc: str = "path", text: str = "line") -> str:
    """Index the words of every document at ``folder``, which must not exist yet.

    Lines of one document may stand anywhere; NULL lines and documents without a token
    are not indexed.
    """
    tasks = task_count(lines)
    # Kept on disk while the index is written, since Spark reads it twice: to choose where to cut, and to cut.
    parts = (part_frequencies(lines, tasks, doc, text).select("word", F.col(doc).alias("path"), "tf")
             .persist(StorageLevel.DISK_ONLY))
    try:
        # Cut by word and path, so that a word in every file spreads over several parts.
        (add_parts(parts.repartitionByRange(tasks, "word", "path")).sortWithinPartitions("word", "path")
         .write.mode("errorifexists").parquet(f"{folder}/postings"))
    finally:
        parts.unpersist()
    (read_postings(lines.sparkSession, folder).groupBy("path").agg(F.sum("tf").alias("length"))
     .write.mode("errorifexists").parquet(f"{folder}/documents"))
    return folder


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word STRING, path STRING, tf BIGINT").parquet(f"{folder}/postings")


def bm25(tf: Column, length: Column, files: Column, total: Column, mean: Column) -> Column:
    """What one word adds to a document's score; ``files`` of ``total`` documents hold it."""
    rarity = F.log(1 + (total - files + 0.5) / (files + 0.5))
    return rarity * (SATURATION + 1) * tf / (tf + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean))


def search_files(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """(query, rank, path, score): the ``k`` documents of an index that match each query best.

    A query's distinct words count once.  Scores have six decimals; documents with equal
    ones follow one another by path.  Documents without a query word never appear.
    """
    words = {query: sorted(set(re.findall(TOKEN_PATTERN, query))) for query in queries}
    asked = spark.createDataFrame([(q, w) for q, own in words.items() for w in own], "query STRING, word STRING")
    documents = spark.read.schema("path STRING, length BIGINT").parquet(f"{folder}/documents")
    total, mean = documents.agg(F.count("*")).scalar(), documents.agg(F.avg("length")).scalar()
    found = read_postings(spark, folder).where(F.col("word").isin(sorted({w for own in words.values() for w in own})))
    files = found.groupBy("word").agg(F.count("*").alias("files"))
    part = bm25(F.col("tf"), F.col("length"), F.col("files"), total, mean)
    scores = (found.join(files, "word").join(documents, "path").select("word", "path", part.alias("part")).join(asked, "word")
              .groupBy("query", "path").agg(F.round(F.sum("part"), 6).alias("score")))
    # Spark keeps each task's best k before the shuffle.
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "path")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "path", "score")
