import pytest

from wordcell.operators import pairs as ops
from wordcell.plans import pairs as q
from helpers import assert_same, duck

# Lines made up for the test, some deliberately malformed.
ACCEPTED = ["1 10", "1 9", "1\t9", "2 5  ", "-3 7", "+4 -2"]
FIELD_COUNT = ["1  2", " 1 2", "1 2 3", "1", "", "   "]
NOT_INTEGER = ["a b", "1 2.0", "1 2147483648", "１ 2", "x NULL"]


def test_reasons(spark):
    lines = ACCEPTED + FIELD_COUNT + NOT_INTEGER
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line: r.reason for r in ops.classify_pairs(df).collect()}
    assert all(got[x] is None for x in ACCEPTED)
    assert all(got[x] == "field_count" for x in FIELD_COUNT)
    assert all(got[x] == "not_integer" for x in NOT_INTEGER)


def test_sorted_values_and_buckets(spark):
    df = spark.createDataFrame([(1, 10), (1, 9), (1, 9), (2, 5), (-3, 7), (-3, -30)], "first int, second int")
    got = {r.first: (r["values"], r.values_text) for r in ops.sorted_values_by_key(df).collect()}
    assert got == {1: ([9, 9, 10], "9,9,10,"), 2: ([5], "5,"), -3: ([-30, 7], "-30,7,")}
    b = {r.first: r.b for r in df.select("first", ops.parity_bucket("first").alias("b")).collect()}
    assert b == {1: 0, 2: 1, -3: 0}


@pytest.mark.parametrize("name,sql", [
    ("parse_int_pairs", q.PARSED_PAIRS_SQL),
    ("pair_line_rejects", q.PAIR_REJECTS_SQL),
])
def test_pair_queries_match_duckdb_sql(spark, sf001, name, sql):
    assert_same(getattr(q, name)(spark, sf001).collect(), duck(sf001, sql, ["pair_lines"]))


def test_sorted_values_match_duckdb_sql(spark, sf001):
    df = q.sorted_values_by_key(spark, sf001).select("first", "values_text")
    assert_same(df.collect(), duck(sf001, q.SORTED_VALUES_TEXT_SQL, ["pair_lines"]))


def test_secondary_sort_partitions(spark, sf001):
    df = q.secondary_sort(spark, sf001)
    parts = df.rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        keys = [(r.first, r.second) for r in part]
        assert keys == sorted(keys)
        for k, _ in keys:
            assert seen.setdefault(k, i) == i
    assert sum(len(p) for p in parts) == q.parse_int_pairs(spark, sf001).count()


def test_write_routed_files_sorted(spark, sf001):
    df = q.write_routed(spark, sf001)
    assert df.count() == q.parse_int_pairs(spark, sf001).count()
    bad = df.where("(bucket = 0) <> (pmod(first, 2) = 1)").count()
    assert bad == 0


def test_strict_parsing_fails_on_non_integers(spark):
    ok = spark.createDataFrame([(1, "1 2"), (2, "1 2 3")], "line_id long, line string")
    assert [(r.first, r.second) for r in ops.parse_int_pairs(ok, strict=True).collect()] == [(1, 2)]
    bad = spark.createDataFrame([(1, "1 2"), (2, "a b")], "line_id long, line string")
    with pytest.raises(Exception):
        ops.parse_int_pairs(bad, strict=True).collect()


def test_generic_validation_rules(spark):
    from pyspark.sql import functions as F
    from wordcell.operators.validation import rejected_rows, require_fields
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None), (None, None)], "name string, age int")
    assert {r.name for r in require_fields(df, ["name", "age"]).collect()} == {"a"}
    rej = {(r.name, r.age): r.reason for r in rejected_rows(
        df, [("missing_name", F.col("name").isNull()), ("missing_age", F.col("age").isNull())]).collect()}
    assert rej == {(None, 2): "missing_name", ("c", None): "missing_age", (None, None): "missing_name"}


def test_other_line_separators_do_not_end_a_field(spark):
    rows = spark.createDataFrame([("1 2 \u0085",), ("1 2 \u2028",)], "line string")
    assert [r["reason"] for r in ops.pair_rejects(rows, keep=()).collect()] == ["field_count"] * 2
