import pytest
from pyspark.sql import functions as F

from wordcell.operators import text as ops
from wordcell.plans import text as q
from helpers import assert_same, duck


def test_tokens_keep_vertical_tab_and_no_break_space(spark):
    df = spark.createDataFrame(
        [(1, "a b  a"), (2, "b\tA,"), (3, ""), (4, None), (5, "a\x0bb c\xa0d"), (6, "  x\r\n\fy ")],
        "line_id long, line string")
    got = {(r.line_id, r.position, r.word) for r in ops.tokenize(df).collect()}
    assert got == {(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (2, 0, "b"), (2, 1, "A,"),
                   (5, 0, "a\x0bb"), (5, 1, "c\xa0d"), (6, 0, "x"), (6, 1, "y")}


def test_word_count_and_postings_small(spark):
    df = spark.createDataFrame([("d1", "a b  a"), ("d2", "b\tA,"), ("d3", ""), ("d4", None)],
                               "path string, line string")
    wc = {(r.word, r["count"]) for r in ops.word_count(df).collect()}
    assert wc == {("A,", 1), ("a", 2), ("b", 2)}
    idx = {(r.word, r.postings_text) for r in ops.inverted_index(df).collect()}
    assert idx == {("A,", "d2:1"), ("a", "d1:2"), ("b", "d1:1;d2:1")}


@pytest.mark.parametrize("name,sql,cols", [
    ("word_count", q.WORD_COUNT_SQL, None),
    ("term_frequencies", q.TERM_FREQUENCIES_SQL, None),
    ("document_frequency", q.DOCUMENT_FREQUENCY_SQL, None),
    ("file_word_totals", q.FILE_WORD_TOTALS_SQL, None),
    ("tokenize", q.TOKENS_SQL, None),
    ("inverted_index", q.INVERTED_INDEX_TEXT_SQL, ["word", "postings_text"]),
])
def test_text_queries_match_duckdb_sql(spark, sf001, name, sql, cols):
    df = getattr(q, name)(spark, sf001)
    if cols:
        df = df.select(*cols)
    assert_same(df.collect(), duck(sf001, sql, ["text_lines"]))


def test_postings_agree_with_term_frequencies(spark, sf001):
    idx = q.inverted_index(spark, sf001)
    flat = idx.select("word", F.inline("postings")).groupBy().agg(F.sum("tf")).first()[0]
    total = q.word_count(spark, sf001).groupBy().agg(F.sum("count")).first()[0]
    assert flat == total


def test_approximations_within_bounds(spark, sf001):
    exact = q.word_count(spark, sf001)
    n_words = exact.count()
    est = q.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - n_words) <= 0.05 * n_words
    n = exact.groupBy().agg(F.sum("count")).first()[0]
    counts = {r.word: r["count"] for r in exact.collect()}
    got = {r.word: r.count_estimate for r in q.approx_frequent_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, e in got.items():
        assert counts[w] - 0.0001 * n <= e <= counts[w]


def test_sorted_word_count_is_in_byte_order(spark, sf001):
    df = q.sorted_word_count(spark, sf001)
    words = [r.word for r in df.collect()]
    enc = [w.encode("utf-8") for w in words]
    assert enc == sorted(enc) and len(set(enc)) == len(enc)


def test_write_key_values_modes(spark, sf001, tmp_path):
    from wordcell.sources.text import read_key_values, write_key_values
    got = {(r.key, int(r.value)) for r in q.write_key_values(spark, sf001).collect()}
    assert got == {(r.word, r["count"]) for r in q.word_count(spark, sf001).collect()}
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    out = str(tmp_path / "kv")
    write_key_values(df, "k", "v", out)
    write_key_values(spark.createDataFrame([("b", 2)], "k string, v long"), "k", "v", out)
    assert [(r.key, r.value) for r in read_key_values(spark, out).collect()] == [("b", "2")]
    write_key_values(df, "k", "v", out, mode="new-run", run_id="r1")
    with pytest.raises(Exception):
        write_key_values(df, "k", "v", out, mode="new-run", run_id="r1")


def test_write_lines_round_trip(spark, sf001):
    got = sorted(r.line for r in q.write_lines(spark, sf001).collect())
    src = [r.line for r in spark.read.parquet(f"{sf001}/text_lines.parquet").where("line IS NOT NULL").collect()]
    want = []
    for x in src:
        parts = x.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want += parts[:-1] if x.endswith("\r") else parts
    assert got == sorted(want)


def test_salted_top_words_equal_plain_ranking(spark):
    import collections
    lines = [("hot", " ".join(f"w{i % 37}" for i in range(j, j + 50))) for j in range(40)] + [("cold", "a b b c c c")]
    df = spark.createDataFrame(lines, "path string, line string")
    got = [(r.path, r["rank"], r.word, r.tf) for r in ops.top_words(df, k=5, salt=3).collect()]
    want = []
    for path in ("hot", "cold"):
        c = collections.Counter(w for p, line in lines if p == path for w in line.split())
        ordered = sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:5]
        want += [(path, i + 1, w, n) for i, (w, n) in enumerate(ordered)]
    assert sorted(got) == sorted(want)


def test_inverted_index_counts_lines_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ops, "_TASK_LINES", 10)
    # Made-up lines: every file stands in several partitions, one has no name, some lines are repeated.
    rows = [(path, line) for path in ("b", "a", None) for line in ["tea cup tea", "red", None, "", "red"] * 4]
    index = ops.inverted_index(spark.createDataFrame(rows, "path string, line string").repartition(3))
    assert {r.word: [tuple(p) for p in r.postings] for r in index.collect()} == {
        "tea": [(None, 8), ("a", 8), ("b", 8)], "cup": [(None, 4), ("a", 4), ("b", 4)], "red": [(None, 8), ("a", 8), ("b", 8)]}
    # Lines are dealt out before anything is counted, and the counts are shuffled once.
    plan = ops.inverted_index(spark.createDataFrame(rows, "path string, line string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Aggregate" not in plan.rsplit("Exchange", 1)[1]
