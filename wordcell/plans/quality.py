"""Data-quality report over the validated inputs: how many rows each rule rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pairs as pair_ops
from ..operators import persons as person_ops
from ..operators import products as product_ops
from ..storage import read_table


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, reason, rejected): rejected rows per input and first broken rule.

    Each input is classified and counted on its own, so only one row per
    (source, reason) is shuffled.
    """
    pairs = pair_ops.pair_rejects(read_table(spark, tables_dir, "pair_lines"))
    persons = person_ops.person_rejects(read_table(spark, tables_dir, "person_docs"))
    products = product_ops.product_rejects(product_ops.select_content(read_table(spark, tables_dir, "product_cells")))
    parts = [(name, df) for name, df in (("pair_lines", pairs), ("person_docs", persons),
                                         ("product_cells", products))]
    counted = [df.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected")).select(
        F.lit(name).alias("source"), "reason", "rejected") for name, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out
