import pytest
from pyspark.sql import functions as F

from wordcell.functions.codec import decode_int32, encode_int32
from wordcell.operators import cells as ops
from wordcell.plans import cells as q
from helpers import assert_same, duck, plan_text

CELL = "row_key string, family string, qualifier string, version long, value binary"


def cells(spark, rows):
    return spark.createDataFrame([(k, f, q_, v, None if x is None else x.encode()) for k, f, q_, v, x in rows], CELL)


def test_int32_round_trip(spark):
    df = spark.createDataFrame([(0,), (23,), (-1,), (2147483647,), (-2147483648,), (None,)], "x int")
    got = df.select("x", F.hex(encode_int32("x")).alias("h"), decode_int32(encode_int32("x")).alias("y")).collect()
    assert {r.x: r.h for r in got}[-1] == "FFFFFFFF" and {r.x: r.h for r in got}[23] == "00000017"
    assert all(r.x == r.y for r in got)


def test_users_scenario(spark):
    # Made-up profile values. Put row1 with five columns, then rows 2-4, then a guarded put,
    # a get, a delete and a scan.
    base = spark.createDataFrame([], CELL)
    row1 = spark.createDataFrame([("row1", "1", "Ann", 23, "555", "a@x", 1)],
                                 "row_key string, id string, name string, age int, phone string, email string, version long")
    t = ops.merge_puts(base, ops.rows_to_cells(row1))
    assert t.count() == 5
    more = cells(spark, [(k, "f", q_, 1, v) for k in ("row2", "row3", "row4") for q_, v in (("id", k[-1]), ("name", "n" + k))])
    t = ops.merge_puts(t, more)
    assert t.count() == 11
    guarded = spark.createDataFrame([("row5", "f", "id", 1, b"6", "id")], CELL + ", guard_qualifier string")
    t = ops.merge_puts(t, ops.apply_guarded_puts(t, guarded))
    assert t.count() == 12
    t2 = ops.merge_puts(t, ops.apply_guarded_puts(t, guarded))
    assert sorted(t2.collect()) == sorted(t.collect())
    got = ops.cells_to_rows(ops.get_rows(t, spark.createDataFrame([("row1",)], "row_key string"))).first()
    assert (got.id, got.age) == ("1", 23)
    deletes = spark.createDataFrame([("row4", "f", "id", None), ("row4", "f", "name", None)],
                                    "row_key string, family string, qualifier string, version long")
    t = ops.delete_cells(t, deletes)
    assert t.count() == 10 and t.where("row_key = 'row4'").count() == 0
    scan = ops.scan_cells(t, "row1", "row5", [ops.qualifier_prefixes(["id", "name"])])
    assert sorted((r.row_key, r.qualifier) for r in scan.collect()) == sorted(
        (k, q_) for k in ("row1", "row2", "row3") for q_ in ("id", "name"))


def test_versions_and_order(spark):
    t = cells(spark, [("row1", "f", "a", 1, "x"), ("row1", "f", "a", 2, "y"), ("row10", "f", "uid", 1, "u"),
                      ("row10", "f", "id2", 1, "i"), ("row5", "f", "a", 1, "z"), ("row2", "f", "a", 3, "")])
    assert {r.value for r in ops.latest_cells(t).where("row_key = 'row1'").collect()} == {b"y"}
    after = ops.delete_cells(t, spark.createDataFrame([("row1", "f", "a", None)],
                                                      "row_key string, family string, qualifier string, version long"))
    assert {r.value for r in ops.latest_cells(after).where("row_key = 'row1'").collect()} == {b"x"}
    keys = {r.row_key for r in ops.scan_cells(t, "row1", "row5").collect()}
    assert keys == {"row1", "row10", "row2"}
    quals = {r.qualifier for r in ops.scan_cells(t, filters=[ops.qualifier_prefixes(["id"])]).collect()}
    assert quals == {"id2"}
    put = cells(spark, [("row1", "f", "a", 2, "a"), ("row2", "f", "a", 2, "late")])
    merged = {(r.row_key, r.value) for r in ops.merge_puts(t, put).where("qualifier = 'a'").collect()}
    assert ("row1", b"a") in merged and ("row2", b"") in merged


def test_guard_blocks_whole_put_and_empty_guard_passes(spark):
    t = cells(spark, [("r1", "f", "signup", 1, "yes"), ("r2", "f", "signup", 1, "")])
    g = spark.createDataFrame(
        [("r1", "f", "a", 5, b"1", "signup"), ("r1", "f", "b", 5, b"2", "signup"),
         ("r2", "f", "a", 5, b"3", "signup"), ("r2", "f", "a", 7, b"4", "signup"),
         ("r3", "f", "a", 1, b"5", "signup")], CELL + ", guard_qualifier string")
    out = {(r.row_key, r.version): (r.cells, r.applied) for r in ops.guarded_put_outcomes(t, g).collect()}
    assert out == {("r1", 5): (2, False), ("r2", 5): (1, True), ("r2", 7): (1, False), ("r3", 1): (1, True)}


def test_rows_cells_round_trip(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/user_rows.parquet").dropDuplicates(["row_key"])
    back = ops.cells_to_rows(ops.rows_to_cells(rows))
    want = rows.select("row_key", "id", "name", "age", "phone", "email")
    assert sorted(back.collect()) == sorted(want.collect())


@pytest.mark.parametrize("name,sql,cols", [
    ("latest_cells", q.LATEST_CELLS_SQL, None),
    ("scan_range", q.SCAN_RANGE_SQL, None),
    ("filter_qualifier_prefixes", q.FILTER_QUALIFIER_PREFIXES_SQL, None),
    ("scan_cells", q.SCAN_CELLS_SQL, None),
    ("get_rows", q.GET_ROWS_SQL, None),
    ("user_age_histogram", q.USER_AGE_HISTOGRAM_SQL, None),
    ("render_cells", q.RENDER_CELLS_SQL, None),
    ("upsert_cells", q.UPSERT_CELLS_SQL, None),
    ("delete_columns", q.DELETE_COLUMNS_SQL, None),
])
def test_cell_queries_match_duckdb_sql(spark, sf001, name, sql, cols):
    df = getattr(q, name)(spark, sf001)
    assert_same(df.collect(), duck(sf001, sql, ["user_cells", "user_rows", "cell_mutations"]))


def test_scan_filters_reach_parquet(spark, sf001):
    plan = plan_text(q.scan_cells(spark, sf001))
    assert "PushedFilters" in plan and "StringStartsWith(qualifier,email)" in plan
    assert "GreaterThanOrEqual(row_key,row3)" in plan


def test_write_cells_refuses_existing_target(spark, sf001):
    from wordcell.sources.cells import write_cells
    out = q.write_cells(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/user_cells.parquet").count()
    target = out.inputFiles()[0].rsplit("/", 1)[0]
    with pytest.raises(Exception):
        write_cells(out, target)


def test_puts_without_version_or_value_carry_no_cell(spark):
    t = cells(spark, [("r", "f", "a", 5, "old")])
    muts = spark.createDataFrame(
        [(1, 1, "put", "r", "f", "a", None, b"x", None), (2, 1, "put", "r", "f", "a", 5, None, None),
         (3, 1, "put", "r", "f", "b", 6, b"new", None)],
        "mutation_id long, batch_id int, op string, row_key string, family string, qualifier string, "
        "version long, value binary, guard_qualifier string")
    got = {(r.qualifier, r.version, bytes(r.value)) for r in ops.apply_mutations(t, muts).collect()}
    assert got == {("a", 5, b"old"), ("b", 6, b"new")}


def test_get_rows_by_literal_keys(spark, sf001):
    users = spark.read.parquet(f"{sf001}/user_cells.parquet")
    by_list = ops.get_rows(users, ["row1", "row2", "row2"])
    by_table = ops.get_rows(users, spark.createDataFrame([("row1",), ("row2",)], "row_key string"))
    assert sorted(by_list.collect()) == sorted(by_table.collect()) and by_list.count() > 0
    assert "In(row_key" in plan_text(by_list)
