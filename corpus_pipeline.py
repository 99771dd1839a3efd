"""Turn a table of documents into sharded training data.

Toxic documents go, one of each group of near duplicates stays, documents that hold
benchmark passages go, sources are mixed to their target weights, and the rest is dealt
to shards.  Each stage is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.decontamination import find_passages
from wordcell.llm.mixing import mix_sources
from wordcell.llm.sharding import assign_shards
from wordcell.llm.shingle_join import similar_groups
from wordcell.llm.tables import read_documents, read_table, staged
from wordcell.llm.toxicity import THRESHOLD, fit_tables, score_toxicity

SHARDS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, source) under a key of id and text, for documents whose id is NULL or not unique."""
    return docs.select(_key().alias("doc_id"), "text", "source")


def _key():
    return F.xxhash64("doc_id", "text")


def _rows(docs: DataFrame) -> DataFrame:
    """(row, key): each document as one value, so that its columns may have any names."""
    return docs.select(F.struct("*").alias("row"), _key().alias("key"))


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select(F.col("doc_id").alias("key")), "key", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity is below the threshold; NULL and empty texts stay."""
    scores = score_toxicity(_keyed(docs), fit_tables(spark, sf_dir))
    return _without(_rows(docs), scores.where(F.col("score") >= THRESHOLD)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows with equal id and text.

    Documents without words are in no group; they all stay, save for repeated rows.
    """
    keyed = _keyed(docs)
    groups = similar_groups(keyed)
    kept = _without(_rows(docs), groups.where("doc_id <> component_id"))
    repeated = keyed.groupBy(F.col("doc_id").alias("key")).count().where("count > 1").select("key")
    single, several = kept.join(repeated, "key", "left_anti"), kept.join(repeated, "key", "left_semi")
    return single.union(several.dropDuplicates(["key"])).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark table."""
    return _without(_rows(docs), find_passages(_keyed(docs), read_table(spark, sf_dir, "benchmark"))).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once, or up to three times.

    Documents without words are not taken.
    """
    quality = docs.select("doc_id", _key().alias("_key")).join(read_table(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id")
    mixed = mix_sources(_keyed(docs), quality.select(F.col("_key").alias("doc_id"), "quality"))
    times = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.max((F.col("taken") / F.col("size")).cast("int")).alias("times"))
    return _rows(docs).join(times, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of every document and its place there: (doc_id, size, text_crc32, shard, slot)."""
    return assign_shards(docs, [1.0] * SHARDS).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
