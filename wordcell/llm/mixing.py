"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_documents, read_table, running_total, staged, unit

MAX_EPOCHS = 3
QUALITY_WEIGHTS = {1: 1.0, 0: 0.25}
UNKNOWN_QUALITY = 0.5


def source_targets(rows: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in ascending order, NULL last, get ``weights`` in turn and share the words of
    the whole corpus by weight.  No source gives more than MAX_EPOCHS times its words;
    what it cannot give is shared among the others by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so the unpartitioned windows are small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(MAX_EPOCHS))
    # The sources that reach their limit come first when ordered by limit per weight.
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - given) / open_weight
    rated = limits.withColumn("rate", rate)
    fits = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.struct(
        (F.col("most") / F.col("weight")).alias("ratio"), F.col("rate").alias("rate")))).over(everything)
    return rated.select("source", "source_size", F.coalesce(
        F.least(F.col("most"), fits["rate"] * F.col("weight")), F.col("most")).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """How many words of each document a mix takes: (doc_id, source, size, source_size, target, taken).

    A source whose target is k times its words and a rest gives every document k times,
    then fills the rest by Efraimidis-Spirakis sampling: documents ordered by an
    exponential draw divided by their quality weight are taken until the budget is
    reached, to within half a document.  ``quality`` has (doc_id, quality) with quality
    0, 1 or NULL; of several rows for a document the best counts.  The draws depend on
    seed, doc_id and text alone, so reruns agree.  Documents without words take 0.  Rows
    with a NULL doc_id or source take part like others.
    """
    known = quality.groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_quality"))
    weight = F.coalesce(*[F.when(F.col("_quality") == q, F.lit(w)) for q, w in QUALITY_WEIGHTS.items()],
                        F.lit(UNKNOWN_QUALITY))
    rows = docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_draw"))
    rows = rows.join(known, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "source", "size", (-F.log(unit(F.col("_draw"))) / weight).alias("_key"))
    lowest = min([*QUALITY_WEIGHTS.values(), UNKNOWN_QUALITY])
    rows = staged(rows.withColumn("_at", 1 - F.exp(-F.col("_key") * lowest)), "draws")
    targets = source_targets(rows, weights).withColumnRenamed("source", "_source")
    filled = running_total(rows, "size", "source", "_at", ["_key", "doc_id", "size"], "_upto")
    filled = filled.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    extra = (F.col("_upto") - F.col("size") / 2 <= rest).cast("long")
    return filled.select("doc_id", "source", "size", "source_size", "target",
                         ((epochs + extra) * F.col("size")).cast("long").alias("taken"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed with labelled quality as sampling weight."""
    mixed = mix_sources(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
