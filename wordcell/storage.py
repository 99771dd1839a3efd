"""Where jobs read tables and put what they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: a shared
file system that survives the loss of any executor.  Each run takes a fresh
sub-folder, so a job never writes over its own input and a rerun never sees a
half-written result.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema when it has one."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be configured (``spark.checkpoint.dir``); in local mode,
    where every task shares one disk, a private folder is made when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            current = tempfile.mkdtemp(prefix="wordcell-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), "wordcell", f"{name}-{uuid.uuid4().hex}")
