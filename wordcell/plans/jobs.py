"""End-to-end jobs: read a source, transform, write a new output.

Each job takes its input and output locations as arguments.  Outputs that replace a
fixed directory use ``overwrite``; tables derived from other tables go to a new path
(``errorifexists``), so a job never writes over its own input and a rerun after a
failure starts clean.  Spark's commit protocol keeps partial output invisible.

The ``run_*`` functions run a job over a folder of tables, writing under the
session's shared folder, and return what the job wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cells as cell_ops
from ..operators import pairs as pair_ops
from ..operators import prices as price_ops
from ..operators import persons as person_ops
from ..operators import products as product_ops
from ..operators import text as text_ops
from ..schemas import CELL_MUTATIONS_SCHEMA, PAIR_LINES_SCHEMA, PERSON_DOCS_SCHEMA, TEXT_LINES_SCHEMA, USER_ROWS_SCHEMA
from ..sources import row_log
from ..sources.cells import publish_cells, read_cells, write_cells
from ..sources.documents import read_documents, write_documents
from ..sources.text import read_key_values, read_lines, read_lines_with_path, write_key_values, write_lines
from ..storage import new_path

# Version given to every cell written by a product load: 2026-07-01T00:00:00Z in milliseconds.
LOAD_VERSION = 1782864000000


def stage_classified(spark: SparkSession, classified: DataFrame, columns: Sequence[str], name: str) -> str:
    """Write classified rows once, partitioned by ``reason``, and return the path.

    The raw input is scanned and parsed a single time; the quarantine and the accepted
    rows are then read from this compact table (accepted rows sit under the NULL
    partition), which also cuts the lineage back to the raw input.
    """
    stage = new_path(spark, name)
    classified.select(*columns, "reason").write.partitionBy("reason").parquet(stage)
    return stage


def _staged(spark: SparkSession, stage: str, schema: str, rejected: bool) -> DataFrame:
    rows = spark.read.schema(f"{schema}, reason STRING").parquet(stage)
    return rows.where(F.col("reason").isNotNull() if rejected else F.col("reason").isNull())


def _text_input(spark: SparkSession, source: str, fmt: str, with_path: bool) -> DataFrame:
    if fmt == "text":
        return read_lines_with_path(spark, source) if with_path else read_lines(spark, source)
    if fmt == "parquet":
        lines = spark.read.schema(TEXT_LINES_SCHEMA).parquet(source)
        return lines.select("path", "line") if with_path else lines.select("line")
    raise ValueError(f"unknown input format {fmt!r}")


def word_count_job(spark: SparkSession, source: str, output: str, fmt: str = "text") -> str:
    """Count every token of the input lines and write ``word TAB count`` sorted by word.

    ``fmt`` is ``text`` for a directory of text files or ``parquet`` for a table of
    lines.  The output directory is replaced.
    """
    counts = text_ops.word_count(_text_input(spark, source, fmt, False)).orderBy("word")
    return write_key_values(counts, "word", "count", output, mode="overwrite")


def inverted_index_job(spark: SparkSession, source: str, output: str, fmt: str = "text") -> str:
    """Write ``word TAB path:n;path:n`` lines sorted by word; the output is replaced."""
    lines = _text_input(spark, source, fmt, True)
    tasks = text_ops.task_count(lines)
    # Kept on disk while it is written, since sorting reads it twice: to choose where to cut, and to cut.
    index = text_ops.inverted_index(lines, tasks=tasks).select("word", "postings_text").persist(StorageLevel.DISK_ONLY)
    try:
        ordered = index.repartitionByRange(tasks, "word").sortWithinPartitions("word")
        return write_key_values(ordered, "word", "postings_text", output, mode="overwrite")
    finally:
        index.unpersist()


def secondary_sort_job(spark: SparkSession, source: str, output: str, quarantine: str) -> str:
    """Parse pair lines, list each key's values in order, write odd and even keys apart.

    Rejected lines go to ``quarantine`` with line_id, line and reason.  Accepted keys
    are written as ``first TAB values`` under ``bucket=0`` (odd) and ``bucket=1``
    (even), each ordered by first: a global sort by (bucket, first) satisfies the
    writer's ordering, so every bucket's part files ascend in name order.
    """
    classified = pair_ops.classify_pairs(spark.read.schema(PAIR_LINES_SCHEMA).parquet(source))
    compact = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    stage = stage_classified(spark, compact, ["line_id", "line", "first", "second"], "pairs-classified")
    schema = "line_id BIGINT, line STRING, first INT, second INT"
    (_staged(spark, stage, schema, True).select("line_id", "line", "reason")
     .write.mode("overwrite").parquet(quarantine))
    grouped = pair_ops.sorted_values_by_key(_staged(spark, stage, schema, False).select("first", "second"))
    (grouped.withColumn("bucket", pair_ops.parity_bucket("first"))
     .orderBy("bucket", "first")
     .select("bucket", F.concat_ws("\t", F.col("first").cast("string"), "values_text").alias("value"))
     .write.mode("overwrite").partitionBy("bucket").text(output))
    return output


def read_secondary_sort_output(spark: SparkSession, output: str) -> DataFrame:
    # The bucket is taken from the file's folder, since an output without lines has no folders.
    raw = spark.read.schema("value STRING").option("recursiveFileLookup", "true").text(output)
    bucket = F.regexp_extract("_metadata.file_path", r"/bucket=(\d+)/", 1).cast("int")
    return raw.select(bucket.alias("bucket"), F.expr("CAST(substring(value, 1, instr(value, '\t') - 1) AS INT)").alias("first"),
                      F.expr("substring(value, instr(value, '\t') + 1)").alias("values"))


def age_histogram_job(spark: SparkSession, source: str, target: str, quarantine: str) -> str:
    """Count persons per whole age and insert one {age, count} document per age.

    Rejected documents go to ``quarantine`` with oid and reason.  The target is
    appended to, so a rerun inserts its documents again.
    """
    docs = spark.read.schema(PERSON_DOCS_SCHEMA).parquet(source)
    stage = stage_classified(spark, person_ops.classify_persons(docs), ["oid", "age"], "persons-classified")
    schema = "oid STRING, age INT"
    _staged(spark, stage, schema, True).select("oid", "reason").write.mode("overwrite").parquet(quarantine)
    counts = person_ops.count_by_key(_staged(spark, stage, schema, False), "age")
    return write_documents(counts, target)


def _valid_products(spark: SparkSession, source: str, quarantine: str) -> DataFrame:
    contents = product_ops.select_content(read_cells(spark, source))
    classified = product_ops.classify_products(contents)
    stage = stage_classified(spark, classified, ["source_row_key", "id", "name", "price"], "products-classified")
    schema = "source_row_key STRING, id STRING, name STRING, price STRING"
    (_staged(spark, stage, schema, True).select("source_row_key", "reason")
     .write.mode("overwrite").parquet(quarantine))
    return _staged(spark, stage, schema, False).select("source_row_key", "id", "name", "price")


def product_etl_grouped_job(spark: SparkSession, source: str, existing: str, target: str, quarantine: str,
                            version: int = LOAD_VERSION) -> str:
    """Load raw product texts into a new product table.

    Parse and validate each source row's newest content, keep per product id the
    valid row with the greatest source row key, and upsert its id, name and price
    cells over the ``existing`` table.  The result goes to ``target`` in row-key order.

    The table counts once its marker is written: a rerun after a stop replaces what a
    killed run left there, and a finished table is never written over.
    """
    valid = _valid_products(spark, source, quarantine)
    return publish_cells(product_ops.load_products(read_cells(spark, existing), valid, version), target)


def product_etl_direct_job(spark: SparkSession, source: str, target: str, quarantine: str,
                           version: int = LOAD_VERSION) -> str:
    """Turn every valid source row into puts keyed by product id, without grouping.

    The puts keep their ``source_row_key``; resolving them per product id by the
    greatest source row key gives the grouped job's puts.
    """
    valid = _valid_products(spark, source, quarantine)
    puts = product_ops.product_puts(valid, version, keep=("source_row_key",))
    return write_cells(puts, target)


def price_history_job(spark: SparkSession, source: str, target: str, quarantine: str) -> str:
    """Write the periods of each product's price, from all versions of the raw product table.

    Texts without an id, a name or a price go to ``quarantine`` with row key, version and reason.
    """
    columns = ["row_key", "version", "id", "price"]
    stage = stage_classified(spark, price_ops.classify_versions(read_cells(spark, source)), columns, "prices-classified")
    schema = "row_key STRING, version BIGINT, id STRING, price STRING"
    (_staged(spark, stage, schema, True).select("row_key", "version", "reason")
     .write.mode("errorifexists").parquet(quarantine))
    price_ops.price_periods(_staged(spark, stage, schema, False)).write.mode("errorifexists").parquet(target)
    return target


def price_comparison_job(spark: SparkSession, source: str, target: str, quarantine: str) -> str:
    """Write the range of current prices of each product and where it is cheapest.

    Offers whose price cannot be read go to ``quarantine`` with row key and price text.
    """
    cells = read_cells(spark, source)
    valid = product_ops.classify_products_json(product_ops.select_content(cells)).where(F.col("reason").isNull())
    amount = price_ops.price_number(F.col("price"))
    priced = valid.withColumn("amount", amount).withColumn("reason", F.when(F.col("amount").isNull(), "bad_price"))
    stage = stage_classified(spark, priced, ["source_row_key", "id", "price", "amount"], "offers-classified")
    schema = "source_row_key STRING, id STRING, price STRING, amount DECIMAL(18,2)"
    _staged(spark, stage, schema, True).select("source_row_key", "price").write.mode("errorifexists").parquet(quarantine)
    price_ops.compare_prices(_staged(spark, stage, schema, False), cells).write.mode("errorifexists").parquet(target)
    return target


def contact_index_job(spark: SparkSession, cells_source: str, target: str, qualifiers: Sequence[str] = ("phone", "email")) -> str:
    """Write a table that finds users by phone or e-mail, ordered by what is looked up."""
    (cell_ops.value_index(read_cells(spark, cells_source), qualifiers).orderBy("qualifier", "value")
     .write.mode("errorifexists").parquet(target))
    return target


def profile_export_job(spark: SparkSession, cells_source: str, target: str) -> str:
    """Write one typed profile line for every row of the user table."""
    return write_lines(cell_ops.profile_lines(read_cells(spark, cells_source)), "line", target)


def user_table_load_job(spark: SparkSession, rows_source: str, cells_source: str, target: str) -> str:
    """Load typed profile rows into a new user table: named cells replaced, others kept."""
    rows = spark.read.schema(USER_ROWS_SCHEMA).parquet(rows_source)
    merged = cell_ops.merge_puts(read_cells(spark, cells_source), cell_ops.rows_to_cells(rows))
    return write_cells(merged, target)


def cell_mutation_job(spark: SparkSession, mutations_source: str, cells_source: str, target: str,
                      outcomes: str) -> str:
    """Apply puts, guarded puts and deletes in one bulk run to a new table.

    Deletes and guards are judged against the input snapshot; the report of which
    guarded puts applied goes to ``outcomes``.
    """
    mutations = spark.read.schema(CELL_MUTATIONS_SCHEMA).parquet(mutations_source)
    cells = read_cells(spark, cells_source)
    _, guarded, _ = cell_ops.split_mutations(mutations)
    cell_ops.guarded_put_outcomes(cells, guarded).write.mode("errorifexists").parquet(outcomes)
    report = spark.read.schema("row_key STRING, version BIGINT, cells INT, applied BOOLEAN").parquet(outcomes)
    return write_cells(cell_ops.apply_mutations(cells, mutations, outcomes=report), target)


# After this many batches, what they changed is written anew as one.
COMPACT_EVERY = 8


def mutation_batches_job(spark: SparkSession, mutations_source: str, cells_source: str, target: str,
                         feed: str | None = None) -> str:
    """Apply mutation batches strictly in ``batch_id`` order, each to the previous result.

    A batch writes only the rows that it names; rows that no batch names are written
    once, in the final table.  That cuts the lineage between batches, so a lost executor
    repeats no more than the current one.  Only the short list of distinct batch ids
    reaches the driver.  With ``feed``, what each batch really changed is written there,
    in a folder of its own (see ``cells.changed_values``).
    """
    mutations = spark.read.schema(CELL_MUTATIONS_SCHEMA).parquet(mutations_source)
    base, log, steps = read_cells(spark, cells_source), new_path(spark, "changed-rows"), 0
    for batch in sorted(r.batch_id for r in mutations.select("batch_id").distinct().collect()):
        changes = mutations.where(F.col("batch_id") == batch)
        named = new_path(spark, "named-rows")
        row_log.read_rows(base, log, steps, changes).write.parquet(named)
        before = read_cells(spark, named)
        row_log.write_rows(cell_ops.change_rows(before, changes), changes, log, steps)
        if feed:
            after = read_cells(spark, f"{log}/step={steps}").where(F.col("family").isNotNull())
            (cell_ops.changed_values(before, after)
             .write.mode("errorifexists").parquet(f"{feed}/batch_id={batch}"))
        steps += 1
        if steps == COMPACT_EVERY:
            log, steps = row_log.compact(spark, log, steps, new_path(spark, "changed-rows")), 1
    return write_cells(cell_ops.latest_cells(row_log.read_rows(base, log, steps)), target)


def user_scan_export_job(spark: SparkSession, cells_source: str, target: str, start: str | None,
                         stop: str | None, prefixes: Sequence[str]) -> str:
    """Export the newest matching cells of a key range as text lines.

    A line holds row key, family, qualifier and the rendered cell, apart by tabs and
    escaped.  Lines are in order of the first three, so those of one row stand together,
    and a row with very many cells spreads over several files.
    """
    found = cell_ops.scan_cells(read_cells(spark, cells_source), start, stop,
                                [cell_ops.qualifier_prefixes(prefixes)])
    text = F.concat_ws(":", "family", "qualifier", cell_ops.render_value())
    fields = [cell_ops.escape_field(field) for field in (*map(F.col, cell_ops.COORD), text)]
    (found.repartitionByRange(*cell_ops.COORD).sortWithinPartitions(*cell_ops.COORD)
     .select(F.concat_ws("\t", *fields).alias("value"))
     .write.mode("errorifexists").text(target))
    return target


def read_scan_export(spark: SparkSession, target: str) -> DataFrame:
    """(row_key, family, qualifier, text) of an export."""
    fields = F.split("line", "\t")
    return read_lines(spark, target).select(*[cell_ops.unescape_field(F.get(fields, i)).alias(name)
                                              for i, name in enumerate([*cell_ops.COORD, "text"])])


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def run_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count job over text_lines; the word TAB count lines read back."""
    out = word_count_job(spark, _table(tables_dir, "text_lines"), new_path(spark, "word_count"), fmt="parquet")
    kv = read_key_values(spark, out)
    return kv.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def run_inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index job over text_lines; the word TAB postings lines read back."""
    out = inverted_index_job(spark, _table(tables_dir, "text_lines"), new_path(spark, "inverted_index"),
                             fmt="parquet")
    return read_key_values(spark, out).select(F.col("key").alias("word"), F.col("value").alias("postings"))


def run_secondary_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary sort job over pair_lines; both bucket outputs read back."""
    out = secondary_sort_job(spark, _table(tables_dir, "pair_lines"), new_path(spark, "secondary_sort"),
                             new_path(spark, "pair_rejects"))
    return read_secondary_sort_output(spark, out)


def run_age_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age histogram job over person_docs; the inserted {age, count} documents read back."""
    target = age_histogram_job(spark, _table(tables_dir, "person_docs"), new_path(spark, "age_result"),
                               new_path(spark, "person_rejects"))
    return read_documents(spark, target, "age INT, count BIGINT")


def run_product_etl_grouped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grouped product load of product_cells over online_product; the new table read back."""
    target = product_etl_grouped_job(spark, _table(tables_dir, "product_cells"),
                                     _table(tables_dir, "online_product"), new_path(spark, "online_product"),
                                     new_path(spark, "product_rejects"))
    return read_cells(spark, target)


def run_product_etl_direct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct product puts from product_cells; the written puts read back."""
    target = product_etl_direct_job(spark, _table(tables_dir, "product_cells"), new_path(spark, "product_puts"),
                                    new_path(spark, "product_rejects"))
    return (spark.read.schema("source_row_key STRING, row_key STRING, qualifier STRING, value BINARY")
            .parquet(target))


def run_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table after a grouped load, one typed row per product."""
    return product_ops.catalog(run_product_etl_grouped_job(spark, tables_dir))


def run_product_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the grouped product load adds to or changes in the product table, one row per product."""
    before = read_cells(spark, _table(tables_dir, "online_product"))
    fields = ("name", "price")
    return cell_ops.compare_rows(product_ops.catalog(before, fields=fields),
                                 product_ops.catalog(run_product_etl_grouped_job(spark, tables_dir), fields=fields),
                                 "row_key", fields)


def run_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price history of product_cells; the written periods read back."""
    target = price_history_job(spark, _table(tables_dir, "product_cells"), new_path(spark, "price_history"),
                               new_path(spark, "price_rejects"))
    return spark.read.schema("id STRING, valid_from BIGINT, valid_to BIGINT, price STRING").parquet(target)


def run_price_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price comparison over product_cells, read back."""
    target = price_comparison_job(spark, _table(tables_dir, "product_cells"), new_path(spark, "price_comparison"),
                                  new_path(spark, "unread_prices"))
    return spark.read.schema("id STRING, offers BIGINT, lowest_price DECIMAL(18,2), highest_price DECIMAL(18,2), "
                             "best_row_key STRING, best_source STRING").parquet(target)


def run_contact_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact index of user_cells, read back."""
    target = contact_index_job(spark, _table(tables_dir, "user_cells"), new_path(spark, "contact_index"))
    return spark.read.schema("qualifier STRING, value STRING, row_keys ARRAY<STRING>").parquet(target)


def run_profile_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines of user_cells, read back with the row key that each names."""
    target = profile_export_job(spark, _table(tables_dir, "user_cells"), new_path(spark, "profiles"))
    return read_lines(spark, target).select(cell_ops.profile_line_key(F.col("line")).alias("row_key"), "line")


def run_user_table_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of user_rows into user_cells; the new table read back."""
    target = user_table_load_job(spark, _table(tables_dir, "user_rows"), _table(tables_dir, "user_cells"),
                                 new_path(spark, "user_cells"))
    return read_cells(spark, target)


def run_cell_mutation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk cell_mutations applied to user_cells; the new table read back."""
    target = cell_mutation_job(spark, _table(tables_dir, "cell_mutations"), _table(tables_dir, "user_cells"),
                               new_path(spark, "user_cells"), new_path(spark, "guarded_outcomes"))
    return read_cells(spark, target)


def run_mutation_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cell_mutations applied batch by batch to user_cells; the final table read back."""
    target = mutation_batches_job(spark, _table(tables_dir, "cell_mutations"), _table(tables_dir, "user_cells"),
                                  new_path(spark, "user_cells"))
    return read_cells(spark, target)


def run_user_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch of cell_mutations changed in user_cells; all folders of the feed read back."""
    feed = new_path(spark, "user_changes")
    mutation_batches_job(spark, _table(tables_dir, "cell_mutations"), _table(tables_dir, "user_cells"),
                         new_path(spark, "user_cells"), feed)
    columns = "row_key STRING, family STRING, qualifier STRING, change STRING, old_value BINARY, new_value BINARY"
    return spark.read.schema(f"batch_id INT, {columns}").parquet(feed).select(
        "batch_id", "row_key", "family", "qualifier", "change", "old_value", "new_value")


# Parameters of the user export: keys in [row1, row5), id and name columns.
EXPORT_START, EXPORT_STOP, EXPORT_PREFIXES = "row1", "row5", ("id", "name")


def run_user_scan_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export of the id and name cells of rows [row1, row5) of user_cells; the written lines read back."""
    return read_scan_export(spark, user_scan_export_job(
        spark, _table(tables_dir, "user_cells"), new_path(spark, "user_export"), EXPORT_START, EXPORT_STOP, EXPORT_PREFIXES))


# Expected results as DuckDB SQL, over views of the input tables.
PRICE_HISTORY_SQL = """
WITH texts AS (
  SELECT row_key, version, regexp_extract_all(decode(value), '[^(){}|":,]+') AS t
  FROM product_cells WHERE family = 'f' AND qualifier = 'content'),
sightings AS (
  SELECT row_key, version, list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'p_id')[-1] AS id,
         list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'p_name')[-1] AS name,
         list_filter(t, lambda x, i: i % 2 = 0 AND t[i - 1] = 'price')[-1] AS price FROM texts),
seen AS (
  SELECT id, version, arg_max(price, encode(row_key)) AS price FROM sightings
  WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL GROUP BY id, version),
starts AS (
  SELECT * FROM (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY version) AS before FROM seen)
  WHERE before IS NULL OR before <> price)
SELECT id, version AS valid_from, lead(version) OVER (PARTITION BY id ORDER BY version) AS valid_to, price FROM starts
"""

CONTACT_INDEX_SQL = """
SELECT qualifier, value, list(row_key ORDER BY encode(row_key)) AS row_keys FROM (
  SELECT row_key, qualifier, decode(arg_max(value, version)) AS value FROM user_cells
  WHERE family = 'f' AND qualifier IN ('phone', 'email') GROUP BY row_key, qualifier)
WHERE value <> '' GROUP BY qualifier, value
"""
