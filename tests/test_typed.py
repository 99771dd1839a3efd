import pytest
from pyspark.sql import functions as F

from wordcell.functions.case import convert_case, register_convert_case
from wordcell.operators import aggregates
from wordcell.functions.sums import exact_long_sum, typed_sum, wrapping_sum
from wordcell.plans import typed as q
from helpers import assert_same, duck


def test_sums_of_small_inputs(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 2), ("b", None)], "g string, x long")
    got = {r.g: r.s for r in df.groupBy("g").agg(exact_long_sum("x").alias("s")).collect()}
    assert got == {"a": 3, "b": None}
    big = spark.createDataFrame([("a", 9223372036854775807), ("a", 1)], "g string, x long")
    assert big.groupBy("g").agg(wrapping_sum("x").alias("s")).first().s == -9223372036854775808
    with pytest.raises(Exception):
        big.groupBy("g").agg(exact_long_sum("x").alias("s")).collect()


def test_typed_sum_refuses_other_types(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/typed_rows.parquet")
    for bad in (("price_dec",), ("qty_text",), ("*",), ("small", "big"), ()):
        with pytest.raises(TypeError):
            typed_sum(rows, *bad)


def test_case_modes(spark):
    df = spark.createDataFrame([("aB", "lower"), ("aB", "upper"), ("aB", "UPPER"), ("aB", None),
                                (None, "lower"), ("Straße", "upper"), ("İ", "lower"), ("ΟΔΟΣ", "lower"),
                                (" x ", " lower")], "t string, m string")
    got = [r.c for r in df.select(convert_case(F.col("t"), F.col("m")).alias("c")).collect()]
    assert got == ["ab", "AB", "aB", "aB", None, "STRASSE", "i̇", "οδος", " x "]
    fn = register_convert_case(spark, "convert_case_test")
    r = spark.sql(f"SELECT {fn}('aB') AS a, {fn}('aB', 'upper') AS b, {fn}('aB', NULL) AS c").first()
    assert (r.a, r.b, r.c) == ("ab", "AB", "aB")


@pytest.mark.parametrize("name,sql", [
    ("sum_integral", q.SUM_INTEGRAL_SQL),
    ("sum_floating", q.SUM_FLOATING_SQL),
    ("typed_sum", q.TYPED_SUM_SQL),
])
def test_sum_queries_match_duckdb_sql(spark, sf001, name, sql):
    assert_same(getattr(q, name)(spark, sf001).collect(), duck(sf001, sql, ["typed_rows"]))


def test_sql_convert_case_agrees_with_columns(spark, sf001):
    a = {(r.row_id, r.two_arg) for r in q.sql_convert_case(spark, sf001).collect()}
    b = {(r.row_id, r.converted) for r in q.convert_case(spark, sf001).collect()}
    assert a == b


def test_integral_sum_may_pass_the_range_on_the_way(spark):
    values = [9223372036854775807, 1, -5]
    for order in (values, values[::-1]):
        rows = spark.createDataFrame([("a", v) for v in order], "g string, v long").coalesce(1)
        assert aggregates.sum_integral(rows, "g", ["v"]).collect()[0]["sum_v"] == 9223372036854775803
