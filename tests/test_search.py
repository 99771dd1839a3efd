"""Search, collocations and the jobs that look at stored versions, against SQL and plain Python."""

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from wordcell.operators import cells as cell_ops
from wordcell.operators import search
from wordcell.operators import text as ops
from wordcell.plans import jobs, products, text
from wordcell.storage import new_path
from helpers import assert_same, duck

LINES = "path string, line string"


@pytest.mark.parametrize("module,name,sql", [
    (text, "search_files", text.SEARCH_FILES_SQL), (text, "word_collocations", text.WORD_COLLOCATIONS_SQL),
    (jobs, "run_price_history_job", jobs.PRICE_HISTORY_SQL), (jobs, "run_contact_index_job", jobs.CONTACT_INDEX_SQL)])
def test_queries_match_duckdb_sql(spark, sf001, odd, module, name, sql):
    for folder in (sf001, odd):
        assert_same(getattr(module, name)(spark, folder).collect(), duck(folder, sql, ["text_lines", "product_cells", "user_cells"]))


def test_search_scores_and_ties_match_python(spark):
    # Made-up files: b and c are alike, so they tie.
    files = {"a": ["tea cup tea", None, "red"], "c": ["tea red"], "b": ["red tea"], "d": ["cup of coffee and more"], "e": ["", None]}
    rows = [(path, line) for path, lines in files.items() for line in lines]
    index = search.write_search_index(spark.createDataFrame(rows, LINES).repartition(3), new_path(spark, "index"))
    words = {path: Counter(w for line in lines for w in (line or "").split()) for path, lines in files.items()}
    words = {path: own for path, own in words.items() if own}
    mean = sum(sum(own.values()) for own in words.values()) / len(words)
    queries, expected = ["tea tea red", "cup", "nothing"], []
    for query in queries:
        scores = {}
        for path, own in words.items():
            parts = []
            for word in set(query.split()) & own.keys():
                df = sum(word in other for other in words.values())
                parts.append(math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * 2.2 * own[word]
                             / (own[word] + 1.2 * (0.25 + 0.75 * sum(own.values()) / mean)))
            if parts:
                scores[path] = round(sum(parts), 6)
        ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:2]
        expected += [(query, rank, path, score) for rank, (path, score) in enumerate(ranked, 1)]
    assert_same(search.search_files(spark, index, queries, k=2).collect(), expected)


def test_index_counts_lines_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ops, "_TASK_LINES", 10)
    # Made-up lines: files a and b and lines without a path stand in several partitions, some lines are repeated.
    rows = [(path, line) for path in ("a", "b", None) for line in ["tea cup tea", "red", None, "", "red"] * 4]
    lines = spark.createDataFrame(rows, LINES).repartition(3)
    want = Counter((word, path) for path, line in rows for word in (line or "").split())
    folder = search.write_search_index(lines, new_path(spark, "index"))
    got = search.read_postings(spark, folder).collect()
    assert {(r.word, r.path): r.tf for r in got} == want and len(got) == len(want)
    # Reading tasks pass lines on: nothing is aggregated before the lines are dealt out, and no words are shuffled after it.
    plan = ops.part_frequencies(lines, 7)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("REPARTITION_BY_NUM", 1)
    assert "Aggregate" in above and "Aggregate" not in below and above.count("Exchange") == 1


def test_neighbouring_words(spark):
    rows = spark.createDataFrame([("x", "a a a"), ("x", "a"), ("y", "b a\tc"), ("y", None), ("y", "")], LINES)
    pairs = ops.word_pairs(rows)
    assert {tuple(r) for r in pairs.collect()} == {("a", "a", 2), ("b", "a", 1), ("a", "c", 1)}
    # The rare pairs count in the totals: 2 * 4 / (3 * 3).
    assert_same(ops.collocations(pairs, least=2).collect(), [("a", "a", 2, math.log2(8 / 9))])


def test_prefix_rows_are_those_of_the_whole_index(spark, sf001):
    want = {tuple(r) for r in text.inverted_index(spark, sf001).select("word", "postings_text").collect() if r.word.startswith("th")}
    assert {tuple(r) for r in text.postings_by_prefix(spark, sf001).select("word", "postings_text").collect()} == want
    lines = spark.createDataFrame([("x", "%a a_ab %a")], LINES)
    assert {r.word for r in ops.postings_by_prefix(lines, "%").collect()} == {"%a"}
    assert ops.postings_by_prefix(lines, "").count() == 2


def test_texts_without_a_price_are_quarantined(spark, sf001):
    quarantine = new_path(spark, "price-rejects")
    jobs.price_history_job(spark, f"{sf001}/product_cells.parquet", new_path(spark, "prices"), quarantine)
    want = set()
    for row_key, version, value in duckdb.sql(f"SELECT row_key, version, value FROM '{sf001}/product_cells.parquet' "
                                              "WHERE family = 'f' AND qualifier = 'content'").fetchall():
        tokens = re.findall(r'[^(){}|":,]+', value.decode())
        if not {"p_id", "p_name", "price"} <= set(tokens[: len(tokens) // 2 * 2 : 2]):
            want.add((row_key, version))
    got = spark.read.parquet(quarantine)
    assert {(r.row_key, r.version) for r in got.collect()} == want and want
    assert {r.reason for r in got.collect()} == {"missing_id", "missing_field"}


def _state(rows):
    newest = {}
    for row_key, family, qualifier, version, value in rows:
        newest.setdefault(row_key, {})
        if family == "f" and qualifier in ("name", "price"):
            newest[row_key][qualifier] = max(newest[row_key].get(qualifier, (-1, b"")), (version, value))
    return {key: tuple(own[q][1].decode() if q in own else None for q in ("name", "price")) for key, own in newest.items()}


def test_load_changes_name_every_product_once(spark, sf001):
    before = _state(duckdb.sql(f"SELECT * FROM '{sf001}/online_product.parquet'").fetchall())
    after = _state((r.row_key, r.family, r.qualifier, r.version, bytes(r.value)) for r in jobs.run_product_etl_grouped_job(spark, sf001).collect())
    want = {}
    for key, (name, price) in after.items():
        old = before.get(key, (None, None))
        change = "new" if key not in before else "changed" if old != (name, price) else "unchanged"
        want[key] = (change, old[0], name, old[1], price)
    got = jobs.run_product_load_changes(spark, sf001).collect()
    assert {r.row_key: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {r.change for r in got} == {"new", "changed", "unchanged"}


def test_null_differs_from_text_but_not_from_null(spark):
    kind = "k string, v string"
    before = spark.createDataFrame([("a", None), ("b", None), ("c", ""), ("d", "9")], kind)
    after = spark.createDataFrame([("a", None), ("b", ""), ("c", ""), ("d", " 9"), ("e", None)], kind)
    got = {r.k: r.change for r in cell_ops.compare_rows(before, after, "k", ["v"]).collect()}
    assert got == {"a": "unchanged", "b": "changed", "c": "unchanged", "d": "changed", "e": "new"}


def test_users_are_found_by_their_contacts(spark, sf001):
    index = jobs.run_contact_index_job(spark, sf001)
    users = cell_ops.cells_to_rows(spark.read.parquet(f"{sf001}/user_cells.parquet"))
    asked = users.selectExpr("row_key", "stack(2, 'phone', phone, 'email', email) AS (qualifier, value)").where("value <> ''")
    want = {tuple(r) for r in asked.select("qualifier", "value", "row_key").collect()}
    assert {tuple(r) for r in cell_ops.find_rows(index, asked).collect()} == want


def test_profile_lines(spark, sf001):
    # Made-up values with the characters that need escaping.
    cell = "row_key string, family string, qualifier string, version long, value binary"
    rows = [("r\t1", "f", "name", 1, b"a\\t\tb\r\nc\\"), ("r\t1", "f", "age", 1, b"\xff\xff\xff\xff"), ("r\t1", "f", "phone", 1, b""),
            ("row:2", "x", "audit", 1, b"z"), ("row:2", "f", "age", 1, b"12")]
    lines = {r.row_key: r.line for r in cell_ops.profile_lines(spark.createDataFrame(rows, cell)).collect()}
    assert lines == {"r\t1": "name:a\\\\t\\tb\\r\\nc\\\\\tage:-1\tphone:\trow:r\\t1", "row:2": "row:row:2"}
    for key, line in lines.items():
        frame = spark.createDataFrame([(line,)], "line string")
        assert frame.select(cell_ops.profile_line_key(frame["line"])).first()[0] == key
    got = {r.row_key: r.line for r in jobs.run_profile_export_job(spark, sf001).collect()}
    for row in cell_ops.cells_to_rows(spark.read.parquet(f"{sf001}/user_cells.parquet")).collect():
        fields = [f"{name}:{row[name]}" for name in ("id", "name", "age", "phone", "email") if row[name] is not None]
        assert got.pop(row.row_key) == "\t".join([*fields, f"row:{row.row_key}"])
    assert not got


def test_price_comparison_matches_python(spark, sf001, odd):
    for folder in (sf001, odd):
        cells = duckdb.sql(f"SELECT row_key, qualifier, arg_max(value, version) FROM '{folder}/product_cells.parquet' "
                           "WHERE family = 'f' GROUP BY row_key, qualifier").fetchall()
        sources = {row_key: value.decode() for row_key, qualifier, value in cells if qualifier == "src"}
        offers, unread = defaultdict(list), set()
        for row in products.extract_products_json(spark, folder).collect():
            if re.fullmatch(r" *([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})? *", row.price):
                offers[row.id].append((Decimal(row.price.replace(",", "").strip()), row.source_row_key))
            else:
                unread.add((row.source_row_key, row.price))
        want = {key: (len(own), min(own)[0], max(own)[0], min(own)[1], sources.get(min(own)[1])) for key, own in offers.items()}
        assert {r.id: tuple(r)[1:] for r in jobs.run_price_comparison_job(spark, folder).collect()} == want
        quarantine = new_path(spark, "unread")
        jobs.price_comparison_job(spark, f"{folder}/product_cells.parquet", new_path(spark, "compared"), quarantine)
        assert {tuple(r) for r in spark.read.parquet(quarantine).collect()} == unread and unread
