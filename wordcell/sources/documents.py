"""Document collections: JSON Lines by default, any Spark source by name.

A deployment with a document-store connector passes its ``format`` and options; the
rest of the job is unchanged.  Reads always take an explicit schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, source: str, schema: StructType | str, fmt: str = "json",
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan a whole collection in parallel, binding each document to ``schema``."""
    return spark.read.format(fmt).schema(schema).options(**dict(options or {})).load(source)


def write_documents(df: DataFrame, target: str, fmt: str = "json",
                    options: Mapping[str, str] | None = None) -> str:
    """Insert one document per row; inserts never replace, so a rerun adds the rows again.

    NULL fields are written as ``null`` rather than dropped, and numbers stay plain
    numbers.
    """
    opts = {"ignoreNullFields": "false"} if fmt == "json" else {}
    opts.update(options or {})
    df.write.format(fmt).mode("append").options(**opts).save(target)
    return target
