"""Assign records to weighted shards so that few move when the number of shards changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, running_total, staged, unit


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Rendezvous hashing: every shard draws a number for the key, and the best draw gets it.

    A shard's draw depends on the key and the shard alone, so adding a shard moves only
    the keys that the new one wins, and shards fill in proportion to their weights.
    """
    draws = [F.struct((-F.log(unit(F.xxhash64(key, F.lit(j)))) / F.lit(float(w))).alias("draw"), F.lit(j).alias("shard"))
             for j, w in enumerate(weights)]
    if len(draws) == 1:
        return F.lit(0)
    return F.least(*draws)["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: its key, size, text checksum, shard and slot.

    ``size`` is the text's bytes plus 1, ``slot`` counts the rows of a shard from 0 in a
    stable pseudo-random order, and ``grown_shard`` is the shard the record would have if
    one more of weight 1 were added.  Rows with equal keys, NULL included, share a shard;
    a NULL text counts as empty.  Other columns of the input are ignored.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    # Two steps, so the text is checksummed once.
    rows = docs.select(F.col(key), (F.length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = staged(rows.select(
        "*", F.lit("key").alias("law"),
        shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), [*weights, 1.0]).alias("grown_shard"),
        unit(F.xxhash64(F.lit("slot"), F.col(key), F.col("text_crc32"))).alias("_at"),
        F.lit(1).cast("long").alias("_one")), "shards")
    placed = running_total(rows, "_one", "shard", "_at", ["_at", key, "text_crc32"], "_rank")
    return placed.select(key, "size", "text_crc32", "law", "shard", (F.col("_rank") - 1).alias("slot"), "grown_shard")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal weight."""
    return assign_shards(read_documents(spark, tables_dir), [1.0] * 8)
