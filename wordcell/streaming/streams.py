"""Incremental versions of the text, person, pair, product and cell jobs.

Every stream reads a directory of Parquet files with an explicit schema, keeps its
progress (and any aggregation state) in a checkpoint folder on shared storage, and
writes each micro-batch through ``foreachBatch`` into a folder named for the batch
id.  A batch that is replayed after a failure overwrites its own folder, so each
input row counts once however often the stream stops and restarts.

Tables kept this way are change logs: the current value of a key is its row from the
greatest batch id, and ``read_*`` functions resolve it with one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import cells as cell_ops
from ..operators import pairs as pair_ops
from ..operators import persons as person_ops
from ..operators import products as product_ops
from ..operators import text as text_ops
from ..schemas import CELL_MUTATIONS_SCHEMA, CELL_SCHEMA, PAIR_LINES_SCHEMA, PERSON_DOCS_SCHEMA, TEXT_LINES_SCHEMA
from ..sources import row_log
from ..sources.cells import read_cells
from ..storage import new_path


def read_arrivals(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming scan of the Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _batch_dir(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(table, batch_id))


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(changes: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    best = F.max(F.struct("batch_id", *fields)).alias("_l")
    return changes.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_l.{f}").alias(f) for f in fields])


def _read_changes(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(table)


def _snapshot_dir(table: str, through: int) -> str:
    return f"{table.rstrip('/')}-snapshots/through={through}"


def _last_snapshot(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The last batch of the newest complete snapshot, of those older than batch ``before``; -1 if there is none."""
    done = _committed_ids(spark, f"{table.rstrip('/')}-snapshots", "through=")
    return max((i for i in done if before is None or i < before), default=-1)


def _history(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """Change rows visible at ``batch_id``: the last snapshot before it plus the batches after it."""
    log = _read_changes(spark, table, schema)
    last = _last_snapshot(spark, table, batch_id)
    if last < 0:
        return log.where(F.col("batch_id") <= batch_id)
    snapshot = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(_snapshot_dir(table, last))
    return snapshot.unionByName(log.where((F.col("batch_id") > last) & (F.col("batch_id") <= batch_id)))


def _snapshot_if_due(spark: SparkSession, table: str, schema: str, keys: list[str], fields: list[str],
                     batch_id: int, every: int) -> None:
    """After every ``every`` batches, write the newest row per key (with its batch id) as a snapshot."""
    if (batch_id + 1) % every:
        return
    newest = _history(spark, table, schema, batch_id).groupBy(*keys).agg(
        F.max(F.struct("batch_id", *fields)).alias("_l"))
    (newest.select(*keys, *[F.col(f"_l.{f}").alias(f) for f in fields], "_l.batch_id")
     .write.mode("overwrite").parquet(_snapshot_dir(table, batch_id)))


def _committed_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the ``prefix<id>`` sub-folders of ``folder`` that hold a committed (_SUCCESS) write."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(prefix):]))
    return ids


def _resolve(spark: SparkSession, table: str, schema: str, keys: list[str], fields: list[str]) -> DataFrame:
    """Newest fields per key: the last committed snapshot plus every batch after it."""
    log = _read_changes(spark, table, schema)
    last = _last_snapshot(spark, table)
    if last >= 0:
        snapshot = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(_snapshot_dir(table, last))
        log = snapshot.unionByName(log.where(F.col("batch_id") > last))
    return _latest(log, keys, fields)


def _added(spark: SparkSession, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Amounts that add up to the totals through ``batch_id`` (all batches when None): last snapshot plus later deltas."""
    deltas = _read_changes(spark, table, schema)
    last = _last_snapshot(spark, table, batch_id)
    if batch_id is not None:
        deltas = deltas.where(F.col("batch_id") <= batch_id)
    if last >= 0:
        snapshot = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(_snapshot_dir(table, last))
        deltas = snapshot.unionByName(deltas.where(F.col("batch_id") > last))
    return deltas


# ---- word counts -------------------------------------------------------------------

_COUNTS = "word STRING, count BIGINT"


def start_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True,
                     snapshot_every: int = 8) -> StreamingQuery:
    """Running word counts: a stateful count per word, each batch's changed counts logged.

    Every ``snapshot_every`` batches the newest count per word is written as a snapshot
    that compacts the log.
    """
    counts = text_ops.word_count(read_arrivals(spark, source, TEXT_LINES_SCHEMA, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)
        _snapshot_if_due(spark, table, _COUNTS, ["word"], ["count"], batch_id, snapshot_every)

    return _start(counts, handle, checkpoint, "update", available_now)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """(word, count): the newest count of every word."""
    return _resolve(spark, table, _COUNTS, ["word"], ["count"])


def write_word_count_snapshot(spark: SparkSession, table: str, target: str) -> str:
    """Write the current counts of the change log as a plain table at ``target`` (which must not exist).

    The snapshot is also the log's compaction: readers can start from it instead of
    replaying every batch folder.
    """
    read_word_counts(spark, table).write.mode("errorifexists").parquet(target)
    return target


# ---- inverted index ----------------------------------------------------------------

_FREQUENCIES = "word STRING, path STRING, tf BIGINT"
_SECTION_BYTES = 1 << 20
_TASK_LINES = 40_000
_TASK_FREQUENCIES = 500_000


def _section_frequencies(lines: DataFrame) -> DataFrame:
    """(word, path, tf) of each section of a file; a word has a row in every section that holds it.

    Lines are dealt out by section before they are split into words, so a task counts
    about ``_TASK_LINES`` lines, however large the arriving files are.
    """
    section = F.floor(F.col("line_offset") / _SECTION_BYTES).alias("section")
    dealt = lines.select("path", section, "line").repartition(1 + lines.count() // _TASK_LINES, "path", "section")
    return (text_ops.words(dealt, keep=("path", "section")).groupBy("path", "section", "word")
            .agg(F.count(F.lit(1)).alias("tf")).select("word", "path", "tf"))


def _total_frequencies(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """(word, path, tf) over all batches through ``batch_id``, with the rows of a word in one partition."""
    added = _added(spark, table, _FREQUENCIES, batch_id)
    return (added.repartition(1 + added.count() // _TASK_FREQUENCIES, "word")
            .groupBy("word", "path").agg(F.sum("tf").alias("tf")))


def start_inverted_index(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         snapshot_every: int = 8) -> StreamingQuery:
    """Per batch: the term frequencies it adds, to ``table``; lines of one file may arrive in any batch.

    Readers add them up, so no task holds the index in memory.  Every ``snapshot_every``
    batches the totals are written as a snapshot.
    """
    lines = read_arrivals(spark, source, TEXT_LINES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_section_frequencies(batch), table, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            (_total_frequencies(spark, table, batch_id).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(_snapshot_dir(table, batch_id)))

    return _start(lines, handle, checkpoint, "append", available_now)


def read_inverted_index(spark: SparkSession, table: str) -> DataFrame:
    """(word, postings, postings_text) from the total frequency of every (word, path)."""
    return text_ops.postings_from_frequencies(_total_frequencies(spark, table))


# ---- person ages -------------------------------------------------------------------

_AGE_COUNTS = "age INT, count BIGINT"


def _age_totals(spark: SparkSession, counts_table: str, batch_id: int | None = None) -> DataFrame:
    """Per-age totals through ``batch_id`` (all batches when None)."""
    return _added(spark, counts_table, _AGE_COUNTS, batch_id).groupBy("age").agg(F.sum("count").alias("count"))


def start_age_histogram(spark: SparkSession, source: str, counts_table: str, quarantine: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        snapshot_every: int = 8) -> StreamingQuery:
    """Per batch: rejected documents to ``quarantine``, per-age counts of the batch to ``counts_table``.

    Every ``snapshot_every`` batches the running totals are written as a snapshot, so
    reading the histogram adds at most a few recent batch deltas to one snapshot.
    """
    docs = read_arrivals(spark, source, PERSON_DOCS_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = person_ops.classify_persons(batch).persist()
        _write_batch(classified.where(F.col("reason").isNotNull()).select("oid", "reason"), quarantine, batch_id)
        _write_batch(person_ops.count_by_key(classified.where(F.col("reason").isNull()), "age"),
                     counts_table, batch_id)
        classified.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            (_age_totals(spark, counts_table, batch_id).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").parquet(_snapshot_dir(counts_table, batch_id)))

    return _start(docs, handle, checkpoint, "append", available_now)


def read_age_histogram(spark: SparkSession, counts_table: str) -> DataFrame:
    """(age, count): the last snapshot's totals plus the batch counts after it."""
    return _age_totals(spark, counts_table)


# ---- pair lines --------------------------------------------------------------------

def start_pair_validation(spark: SparkSession, source: str, accepted: str, quarantine: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per batch: accepted pairs to ``accepted``, rejected lines with reasons to ``quarantine``."""
    lines = read_arrivals(spark, source, PAIR_LINES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = pair_ops.classify_pairs(batch).persist()
        _write_batch(classified.where(F.col("reason").isNull()).select("line_id", "first", "second"),
                     accepted, batch_id)
        _write_batch(classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"),
                     quarantine, batch_id)
        classified.unpersist()

    return _start(lines, handle, checkpoint, "append", available_now)


def read_quarantine(spark: SparkSession, quarantine: str, schema: str) -> DataFrame:
    """Every quarantined row with exactly the columns of ``schema`` (batch folders dropped)."""
    rows = spark.read.schema(schema).parquet(quarantine)
    return rows.select(*[f.strip().split()[0] for f in schema.split(",")])


# ---- product load ------------------------------------------------------------------

_STATUS = "source_row_key STRING, reason STRING, id STRING, name STRING, price STRING"
_WINNERS = "id STRING, name STRING, price STRING, source_row_key STRING"


def start_product_load(spark: SparkSession, source: str, status_table: str, winners_table: str,
                       checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True, snapshot_every: int = 8) -> StreamingQuery:
    """Load product rows as their cells arrive.

    A stateful aggregation keeps each source row's newest content.  Each batch
    re-validates the rows whose content changed, logs their status, and recomputes
    the winner of every product id those rows claim now or claimed before; an id
    left without a valid row is logged without a winner.  Every ``snapshot_every``
    batches the newest status per source row is written as a snapshot, which bounds
    what a batch reads to one snapshot and a few recent batch folders.
    """
    cells = read_arrivals(spark, source, CELL_SCHEMA, files_per_batch)
    content = (F.max(F.when((F.col("family") == "f") & (F.col("qualifier") == "content"),
                            F.struct("version", "value")))["value"].cast("string"))
    rows = cells.groupBy("row_key").agg(content.alias("content")).withColumnRenamed("row_key", "source_row_key")
    fields = ["reason", "id", "name", "price"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = product_ops.classify_products(batch).select("source_row_key", *fields)
        _write_batch(status, status_table, batch_id)
        history = _history(spark, status_table, _STATUS, batch_id)
        touched = history.where(F.col("batch_id") == batch_id).select("source_row_key")
        earlier = _latest(history.where(F.col("batch_id") < batch_id).join(touched, "source_row_key", "left_semi"),
                          ["source_row_key"], ["id"])
        ids = (history.where(F.col("batch_id") == batch_id).select("id")
               .unionByName(earlier.select("id")).where(F.col("id").isNotNull()).distinct())
        current = _latest(history, ["source_row_key"], fields).join(ids, "id", "left_semi")
        winners = product_ops.latest_by_key(current.where(F.col("reason").isNull()))
        _write_batch(ids.join(winners, "id", "left").select("id", "name", "price", "source_row_key"),
                     winners_table, batch_id)
        _snapshot_if_due(spark, status_table, _STATUS, ["source_row_key"], fields, batch_id, snapshot_every)

    return _start(rows, handle, checkpoint, "update", available_now)


def read_product_table(spark: SparkSession, existing: DataFrame, winners_table: str, version: int) -> DataFrame:
    """The product table: ``existing`` with each id's newest winner loaded over it."""
    winners = _latest(_read_changes(spark, winners_table, _WINNERS), ["id"], ["name", "price", "source_row_key"])
    puts = product_ops.product_puts(winners.where(F.col("source_row_key").isNotNull()), version)
    return cell_ops.merge_puts(existing, puts.select(*cell_ops.CELL_COLUMNS))


def read_product_rejects(spark: SparkSession, status_table: str) -> DataFrame:
    """(source_row_key, reason) of rows whose newest status is a reject."""
    status = _resolve(spark, status_table, _STATUS, ["source_row_key"], ["reason"])
    return status.where(F.col("reason").isNotNull())


# ---- cell mutations ----------------------------------------------------------------

def start_cell_mutations(spark: SparkSession, source: str, initial: str, log: str, checkpoint: str,
                         files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Apply arriving mutations to the table at ``initial``, of which only changed rows are written.

    A micro-batch applies what it holds in order of ``batch_id``, so it does not matter
    how many batches arrive together; all rows of one batch must.  Its result is a step of
    the log of changed rows, which a replay replaces.
    """
    mutations = read_arrivals(spark, source, CELL_MUTATIONS_SCHEMA, files_per_batch)

    def handle(arrived: DataFrame, step: int) -> None:
        arrived = arrived.persist()
        state = row_log.read_rows(read_cells(spark, initial), log, step, arrived)
        for (batch,) in sorted(arrived.select("batch_id").distinct().collect()):
            staged = new_path(spark, "named-rows")
            state.write.parquet(staged)
            state = cell_ops.change_rows(read_cells(spark, staged), arrived.where(F.col("batch_id") == batch))
        row_log.write_rows(state, arrived, log, step)
        arrived.unpersist()

    return _start(mutations, handle, checkpoint, "append", available_now)


def read_mutated_cells(spark: SparkSession, initial: str, log: str) -> DataFrame:
    """The newest cells of the table at ``initial`` after all finished steps of the log."""
    steps = max(_committed_ids(spark, log, "step="), default=-1) + 1
    return row_log.read_rows(read_cells(spark, initial), log, steps)
