import re

import pytest
from pyspark.sql import functions as F

from wordcell.operators import products as ops
from wordcell.plans import products as q
from helpers import assert_same, duck, plan_text

# Invented product texts for the test.
CASES = [
    ("r01", '{"p_id":"1","p_name":"tea","price":"5"}', ("1", "tea", "5"), ("1", "tea", "5")),
    ("r02", '{"p_id":"2","p_name":"tea(green)","price":"5"}', "missing_field", ("2", "tea(green)", "5")),
    ("r03", '{"p_id":"3","p_name":"","price":"5"}', "missing_field", ("3", "price", None)),
    ("r04", '{"p_id": "4", "p_name": "tea", "price": "5"}', (" ", " ", " "), (" ", " ", " ")),
    ("r05", '{"p_id":"5","p_name":"a,b","price":"5"}', "missing_field", ("5", "a", None)),
    ("r06", '{"p_id":"6","p_id":"7","p_name":"tea","price":"5"}', ("7", "tea", "5"), ("7", "tea", "5")),
    ("r07", "p_id|8|p_name|tea|price|5", ("8", "tea", "5"), ("8", "tea", "5")),
    ("r08", '{"k": 69}', "missing_id", (None, None, None)),
    ("r09", "", "missing_id", (None, None, None)),
    ("r10", None, "missing_content", (None, None, None)),
]


@pytest.fixture
def contents(spark):
    return spark.createDataFrame([(k, c) for k, c, _, _ in CASES], "source_row_key string, content string")


def test_loader_dialect(spark, contents):
    got = {r.source_row_key: (r.reason or (r.id, r.name, r.price)) for r in ops.classify_products(contents).collect()}
    assert got == {k: e for k, _, e, _ in CASES}


def test_table_function_dialect_in_sql(spark, contents):
    fn = ops.register_product_rows(spark, "product_rows_test")
    contents.createOrReplaceTempView("contents_test")
    got = {r.source_row_key: (r.id, r.name, r.price) for r in
           spark.sql(f"SELECT c.source_row_key, p.* FROM contents_test c, LATERAL {fn}(c.content) p").collect()}
    assert got == {k: u for k, _, _, u in CASES}
    assert ops.with_trailer(contents.select("source_row_key", *ops.product_fields(F.col("content")))).count() == len(CASES) + 1


def test_json_dialect(spark, contents):
    got = {r.source_row_key: r.reason or (r.id, r.name, r.price)
           for r in ops.classify_products_json(contents).collect()}
    assert got["r02"] == ("2", "tea(green)", "5") and got["r04"] == ("4", "tea", "5")
    assert got["r05"] == ("5", "a,b", "5") and got["r07"] == "missing_id" and got["r03"] == ("3", "", "5")


def test_attribute_map_last_value_wins(spark):
    df = spark.createDataFrame([("a", '{"x":"1","y":"2","x":"3","z"}'), ("b", "")], "source_row_key string, content string")
    got = {r.source_row_key: r.attrs for r in ops.extract_attributes(df).collect()}
    assert got == {"a": {"x": "3", "y": "2"}, "b": {}}


def test_winner_is_whole_record(spark):
    df = spark.createDataFrame([("r1", "9", "a", "1"), ("r2", "9", "b", "2"), ("r10", "9", "c", "3")],
                               "source_row_key string, id string, name string, price string")
    w = ops.latest_by_key(df).first()
    assert (w.name, w.price, w.source_row_key) == ("b", "2", "r2")


@pytest.mark.parametrize("name,sql", [
    ("select_content", q.SELECT_CONTENT_SQL),
    ("extract_products", q.EXTRACT_PRODUCTS_SQL),
    ("product_rejects", q.PRODUCT_REJECTS_SQL),
    ("product_rows", q.PRODUCT_ROWS_SQL),
    ("latest_product_by_id", q.LATEST_PRODUCT_BY_ID_SQL),
    ("duplicate_product_ids", q.DUPLICATE_PRODUCT_IDS_SQL),
])
def test_product_queries_match_duckdb_sql(spark, sf001, name, sql):
    assert_same(getattr(q, name)(spark, sf001).collect(), duck(sf001, sql, ["product_cells"]))


def test_extraction_needs_no_shuffle_beyond_content(spark, sf001):
    plan = plan_text(q.extract_products(spark, sf001))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sort_products_order(spark, sf001):
    rows = [(r.id, r.name, r.price) for r in q.sort_products(spark, sf001).collect()]
    key = [tuple(x.encode() for x in r) for r in rows]
    assert key == sorted(key)


@pytest.mark.parametrize("dialect,pattern", [("etl", r'[^(){}|":,]+'), ("udtf", r'[^{}|":,]+')])
def test_attribute_maps_match_python(spark, sf001, odd, dialect, pattern):
    for folder in (sf001, odd):
        contents = q.contents(spark, folder)
        got = {r.source_row_key: r.attrs for r in ops.extract_attributes(contents, dialect=dialect).collect()}
        want = {}
        for r in contents.collect():
            if r.content is None:
                continue
            toks = re.findall(pattern, r.content)
            want[r.source_row_key] = {toks[i]: toks[i + 1] for i in range(0, len(toks) - 1, 2)}
        assert got == want


def test_json_attribute_dialect(spark):
    df = spark.createDataFrame([("a", '{"p_id": "1", "p_name": "a,b (c)", "n": 5}'), ("b", "p_id|1"), ("c", "")],
                               "source_row_key string, content string")
    got = {r.source_row_key: r.attrs for r in ops.extract_attributes(df, dialect="json").collect()}
    assert got == {"a": {"p_id": "1", "p_name": "a,b (c)", "n": "5"}, "b": None, "c": None}


def test_json_products_keep_source_text(spark):
    # Made-up texts: numbers as written, and texts that are not one standard JSON object.
    df = spark.createDataFrame([("a", '{"p_id":7,"p_name":"tea","price":5.10}'), ("b", "{'p_id':'7','p_name':'tea','price':'5'}"),
                                ("c", '{"p_id":"1","p_name":"tea","price":"5"} {"p_id":"2"}'), ("d", '{"p_id":"1","p_name":null,"price":1}')],
                               "source_row_key string, content string")
    got = {r.source_row_key: r.reason or (r.id, r.name, r.price) for r in ops.classify_products_json(df).collect()}
    assert got == {"a": ("7", "tea", "5.10"), "b": "missing_id", "c": "missing_id", "d": "missing_field"}


@pytest.mark.parametrize("name", ["extract_products", "product_rejects", "latest_product_by_id", "sort_products", "duplicate_product_ids"])
def test_each_text_is_cut_up_once(spark, sf001, name):
    assert getattr(q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all") == 1
