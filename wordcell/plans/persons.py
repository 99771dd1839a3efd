"""Named queries over the ``person_docs`` collection (one JSON document per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import persons as ops
from ..sources.documents import read_documents as read_docs
from ..sources.documents import write_documents as write_docs
from ..storage import new_path, read_table

AGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_docs")


def project_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid document as (oid, name, age), age NULL when unusable."""
    return ops.project_persons(_docs(spark, tables_dir))


def persons_with_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a name and a usable age."""
    return ops.persons_with_age(_docs(spark, tables_dir))


def person_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents the age histogram cannot use, with the first rule broken."""
    return ops.person_rejects(_docs(spark, tables_dir))


def count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted persons per whole age."""
    return ops.count_by_key(ops.persons_with_age(_docs(spark, tables_dir)), "age")


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.1 … 0.9 of accepted ages within 0.01% rank error."""
    return ops.approx_quantiles(ops.persons_with_age(_docs(spark, tables_dir)), "age", AGE_QUANTILES)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document bound to (oid, name, age, city, tags, corrupt)."""
    return ops.bind_documents(_docs(spark, tables_dir))


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age counts inserted as {age, count} documents into a new collection, read back."""
    target = new_path(spark, "age_counts")
    write_docs(ops.count_by_key(ops.persons_with_age(_docs(spark, tables_dir)), "age"), target)
    return read_docs(spark, target, "age INT, count BIGINT")
