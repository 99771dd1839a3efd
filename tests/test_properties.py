"""Laws that hold whatever the data: partition independence, idempotence, partitions of input."""

from pyspark.sql import functions as F

from wordcell.operators import cells as cell_ops
from wordcell.operators import pairs as pair_ops
from wordcell.operators import products as product_ops
from wordcell.operators import text as text_ops
from wordcell.plans import cells, pairs, persons, products, text


def _set(df):
    return {tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r) for r in df.collect()}


def test_word_count_does_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    one = _set(text_ops.word_count(lines.coalesce(1)))
    many = _set(text_ops.word_count(lines.repartition(13, "line_id")))
    assert one == many


def test_term_frequencies_add_up_to_word_counts(spark, sf001):
    tf = text.term_frequencies(spark, sf001).groupBy("word").agg(F.sum("tf").alias("n"))
    wc = text.word_count(spark, sf001)
    assert tf.join(wc, "word", "full").where(F.col("n") != F.col("count")).count() == 0
    df = text.document_frequency(spark, sf001)
    idx = text.inverted_index(spark, sf001).select("word", F.size("postings").alias("files"))
    assert df.join(idx, ["word", "files"], "left_anti").count() == 0


def test_file_totals_add_up(spark, sf001):
    totals = text.file_word_totals(spark, sf001).agg(F.sum("tokens")).first()[0]
    assert totals == text.word_count(spark, sf001).agg(F.sum("count")).first()[0]


def test_tokens_rejoin_to_normalized_line(spark, sf001):
    toks = text.tokenize(spark, sf001)
    joined = toks.groupBy("line_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "word"))), lambda s: s["word"]), " ")
        .alias("j"))
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select(
        "line_id", F.trim(F.regexp_replace("line", r"[ \t\n\r\f]+", " ")).alias("n"))
    assert joined.join(lines, "line_id").where(F.col("j") != F.col("n")).count() == 0


def test_accepted_and_rejected_partition_inputs(spark, sf001):
    n_pairs = spark.read.parquet(f"{sf001}/pair_lines.parquet").count()
    assert pairs.parse_int_pairs(spark, sf001).count() + pairs.pair_line_rejects(spark, sf001).count() == n_pairs
    n_docs = spark.read.parquet(f"{sf001}/person_docs.parquet").count()
    assert persons.persons_with_age(spark, sf001).count() + persons.person_rejects(spark, sf001).count() == n_docs
    keys = spark.read.parquet(f"{sf001}/product_cells.parquet").select("row_key").distinct().count()
    assert products.extract_products(spark, sf001).count() + products.product_rejects(spark, sf001).count() == keys


def test_upsert_is_idempotent_and_latest_is_stable(spark, sf001):
    users = spark.read.parquet(f"{sf001}/user_cells.parquet")
    muts = spark.read.parquet(f"{sf001}/cell_mutations.parquet")
    puts, _, _ = cell_ops.split_mutations(muts)
    once = cell_ops.merge_puts(users, puts)
    twice = cell_ops.merge_puts(once, puts)
    assert _set(once) == _set(twice)
    latest = cell_ops.latest_cells(users)
    assert _set(latest) == _set(cell_ops.latest_cells(latest))


def test_direct_puts_resolve_to_grouped_winners(spark, sf001):
    valid = products.extract_products(spark, sf001)
    direct = product_ops.product_puts(valid, 1, keep=("source_row_key",))
    best = direct.groupBy("row_key").agg(F.max("source_row_key").alias("source_row_key"))
    resolved = direct.join(best, ["row_key", "source_row_key"]).select("row_key", "qualifier", "value")
    grouped = product_ops.product_puts(product_ops.latest_by_key(valid), 1).select("row_key", "qualifier", "value")
    assert _set(resolved) == _set(grouped)


def test_secondary_sort_values_match_sorted_lists(spark, sf001):
    rows = pairs.secondary_sort(spark, sf001)
    lists = pair_ops.sorted_values_by_key(rows)
    assert _set(lists.select("first", "values_text")) == _set(
        pairs.sorted_values_by_key(spark, sf001).select("first", "values_text"))


def test_cell_scans_equal_filtered_latest(spark, sf001):
    latest = cells.latest_cells(spark, sf001)
    want = latest.where((F.col("row_key") >= "row1") & (F.col("row_key") < "row5"))
    assert _set(cells.scan_range(spark, sf001)) == _set(want)


def test_added_reports(spark, sf001):
    from helpers import assert_same, duck
    from wordcell.plans import quality
    assert_same(text.top_words_per_file(spark, sf001).collect(),
                duck(sf001, text.TOP_WORDS_PER_FILE_SQL, ["text_lines"]))
    assert_same(cells.user_row_sizes(spark, sf001).collect(), duck(sf001, cells.USER_ROW_SIZES_SQL, ["user_cells"]))
    assert_same(cells.cell_table_compaction(spark, sf001).collect(), duck(sf001, cells.LATEST_CELLS_SQL, ["user_cells"]))
    summary = {(r.source, r.reason): r.rejected for r in quality.reject_summary(spark, sf001).collect()}
    assert summary[("pair_lines", "field_count")] == pairs.pair_line_rejects(spark, sf001).where("reason = 'field_count'").count()
    assert sum(v for (s, _), v in summary.items() if s == "person_docs") == persons.person_rejects(spark, sf001).count()
