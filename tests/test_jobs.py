import os

import duckdb
from pyspark.sql import functions as F

from wordcell.plans import jobs, pairs, persons, products, text
from wordcell.storage import new_path
import brute


def _cells(path):
    return [tuple(r) for r in duckdb.sql(
        f"SELECT row_key, family, qualifier, version, value FROM '{path}'").fetchall()]


def _muts(path):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM '{path}'")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def _set(df):
    return {(r.row_key, r.family, r.qualifier, r.version, bytes(r.value)) for r in df.collect()}


def test_word_count_job_round_trip(spark, sf001):
    got = {(r.word, r["count"]) for r in jobs.run_word_count_job(spark, sf001).collect()}
    want = {(r.word, r["count"]) for r in text.word_count(spark, sf001).collect()}
    assert got == want


def test_word_count_job_output_sorted_and_replaced(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("b a\nc\n")
    (src / "_skip.txt").write_text("zzz\n")
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, str(src), out)
    jobs.word_count_job(spark, str(src), out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            lines += open(os.path.join(out, name)).read().splitlines()
    assert lines == ["a\t1", "b\t1", "c\t1"]


def test_inverted_index_job_round_trip(spark, sf001):
    got = {(r.word, r.postings) for r in jobs.run_inverted_index_job(spark, sf001).collect()}
    want = {(r.word, r.postings_text) for r in text.inverted_index(spark, sf001).collect()}
    assert got == want


def test_secondary_sort_job(spark, sf001):
    got = {(r.bucket, r.first, r["values"]) for r in jobs.run_secondary_sort_job(spark, sf001).collect()}
    want = {(0 if r.first % 2 else 1, r.first, r.values_text)
            for r in pairs.sorted_values_by_key(spark, sf001).collect()}
    assert got == want


def test_age_histogram_job(spark, sf001):
    got = {(r.age, r["count"]) for r in jobs.run_age_histogram_job(spark, sf001).collect()}
    want = {(r.age, r["count"]) for r in persons.count_by_age(spark, sf001).collect()}
    assert got == want


def test_product_jobs_agree(spark, sf001):
    table = jobs.run_product_etl_grouped_job(spark, sf001)
    existing = _cells(f"{sf001}/online_product.parquet")
    winners = products.latest_product_by_id(spark, sf001).collect()
    puts = [(w.id, "f", q, jobs.LOAD_VERSION, getattr(w, q).encode()) for w in winners for q in ("id", "name", "price")]
    assert _set(table) == brute.merge(existing, puts)
    direct = jobs.run_product_etl_direct_job(spark, sf001)
    best = direct.groupBy("row_key").agg(F.max("source_row_key").alias("source_row_key"))
    resolved = {(r.row_key, r.qualifier, bytes(r.value)) for r in direct.join(best, ["row_key", "source_row_key"]).collect()}
    assert resolved == {(p[0], p[2], p[4]) for p in puts}
    cat = {r.row_key: r for r in jobs.run_product_catalog(spark, sf001).collect()}
    assert len(cat) == len({c[0] for c in brute.merge(existing, puts)})


def test_user_table_load(spark, sf001):
    got = _set(jobs.run_user_table_load_job(spark, sf001))
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{sf001}/user_rows.parquet'").fetchall()
    puts = set()
    for rk, id_, name, age, phone, email, ver in rows:
        for q, v in (("id", id_), ("name", name), ("phone", phone), ("email", email)):
            if v is not None:
                puts.add((rk, "f", q, ver, v.encode()))
        if age is not None:
            puts.add((rk, "f", "age", ver, (age & 0xFFFFFFFF).to_bytes(4, "big")))
    assert got == brute.merge(_cells(f"{sf001}/user_cells.parquet"), puts)


def test_cell_mutation_job_matches_brute_force(spark, sf001):
    got = _set(jobs.run_cell_mutation_job(spark, sf001))
    want, _ = brute.apply_mutations(_cells(f"{sf001}/user_cells.parquet"), _muts(f"{sf001}/cell_mutations.parquet"))
    assert got == want


def test_guarded_outcomes_match_brute_force(spark, sf001):
    from wordcell.plans import cells
    got = {(r.row_key, r.version): (r.cells, r.applied) for r in cells.guarded_put_outcomes(spark, sf001).collect()}
    _, want = brute.apply_mutations(_cells(f"{sf001}/user_cells.parquet"),
                                    [m for m in _muts(f"{sf001}/cell_mutations.parquet")])
    assert got == want


def test_mutation_batches_in_order_match_brute_force(spark, sf001):
    got = _set(jobs.run_mutation_batches(spark, sf001))
    state = _cells(f"{sf001}/user_cells.parquet")
    muts = _muts(f"{sf001}/cell_mutations.parquet")
    for b in sorted({m["batch_id"] for m in muts}):
        state, _ = brute.apply_mutations(state, [m for m in muts if m["batch_id"] == b])
    assert got == state


def test_user_scan_export(spark, sf001):
    from wordcell.plans import cells
    got = {(r.row_key, r.qualifier, r.text) for r in jobs.run_user_scan_export_job(spark, sf001).collect()}
    want = {(r.row_key, r.qualifier, r.text) for r in cells.render_cells(spark, sf001).collect()
            if "row1" <= r.row_key < "row5" and (r.qualifier.startswith("id") or r.qualifier.startswith("name"))}
    assert got == want


def test_product_table_appears_when_it_is_whole(spark, sf001, tmp_path, monkeypatch):
    from wordcell.operators import products as product_ops
    target, sources = str(tmp_path / "table"), [f"{sf001}/product_cells.parquet", f"{sf001}/online_product.parquet"]

    def run():
        return jobs.product_etl_grouped_job(spark, *sources, target, new_path(spark, "rejects"))

    whole = product_ops.load_products
    with monkeypatch.context() as patch:  # the first run dies while it writes
        patch.setattr(product_ops, "load_products", lambda *args: whole(*args).withColumn(
            "value", F.when(F.col("row_key") > "900", F.raise_error(F.lit("killed")).cast("binary")).otherwise(F.col("value"))))
        try:
            run()
            raise AssertionError("the run should have failed")
        except Exception as error:
            assert "killed" in str(error)
    assert not os.path.exists(target)
    assert _set(jobs.read_cells(spark, run())) == _set(jobs.run_product_etl_grouped_job(spark, sf001))
    try:
        run()
        raise AssertionError("a finished table was written over")
    except FileExistsError:
        pass


def test_secondary_sort_without_valid_lines(spark, tmp_path):
    rows = spark.createDataFrame([(1, "p", "x"), (2, "p", "")], "line_id long, path string, line string")
    rows.write.parquet(str(tmp_path / "in"))
    out = jobs.secondary_sort_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "rejects"))
    assert jobs.read_secondary_sort_output(spark, out).collect() == []
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_job_quarantines_equal_reject_queries(spark, sf001):
    q1, q2, q3 = (new_path(spark, n) for n in ("q-pairs", "q-persons", "q-products"))
    jobs.secondary_sort_job(spark, f"{sf001}/pair_lines.parquet", new_path(spark, "ss"), q1)
    assert {tuple(r) for r in spark.read.parquet(q1).select("line_id", "line", "reason").collect()} == \
        {tuple(r) for r in pairs.pair_line_rejects(spark, sf001).collect()}
    jobs.age_histogram_job(spark, f"{sf001}/person_docs.parquet", new_path(spark, "ages"), q2)
    assert {tuple(r) for r in spark.read.parquet(q2).collect()} == \
        {tuple(r) for r in persons.person_rejects(spark, sf001).collect()}
    jobs.product_etl_direct_job(spark, f"{sf001}/product_cells.parquet", new_path(spark, "puts"), q3)
    assert {tuple(r) for r in spark.read.parquet(q3).collect()} == \
        {tuple(r) for r in products.product_rejects(spark, sf001).collect()}


def test_inverted_index_job_over_text_files(spark, tmp_path):
    # Made-up files whose names need percent-encoding in URIs.
    root = tmp_path / "corpus"
    (root / "a dir").mkdir(parents=True)
    (root / "a dir" / "x+é.txt").write_text("tea cup\r\ntea\n", encoding="utf-8")
    (root / "b.txt").write_text("cup\n", encoding="utf-8")
    (root / ".hidden.txt").write_text("tea\n", encoding="utf-8")
    out = str(tmp_path / "out")
    jobs.inverted_index_job(spark, str(root), out)
    from wordcell.sources.text import read_key_values
    got = {r.key: r.value for r in read_key_values(spark, out).collect()}
    a = f"file://{root}/a dir/x+é.txt".replace("file:///", "file:/")
    b = f"file://{root}/b.txt".replace("file:///", "file:/")
    assert got == {"tea": f"{a}:2", "cup": ";".join(sorted([f"{a}:1", f"{b}:1"], key=lambda s: s.encode()))}


def test_guarded_puts_alone_match_brute_force(spark, sf001, odd):
    from wordcell.plans import cells
    for folder in (sf001, odd):
        got = _set(cells.put_if_absent(spark, folder))
        guarded = [m for m in _muts(f"{folder}/cell_mutations.parquet") if m["op"] == "put_if_absent" and m["value"] is not None]
        want, _ = brute.apply_mutations(_cells(f"{folder}/user_cells.parquet"), guarded)
        assert got == want


def test_profile_codecs_match_python(spark, sf001, odd):
    from wordcell.plans import cells
    for folder in (sf001, odd):
        rows = duckdb.sql(f"SELECT row_key, id, name, age, phone, email, version FROM '{folder}/user_rows.parquet'").fetchall()
        want = {}
        for rk, id_, name, age, phone, email, ver in rows:
            for q, v in (("id", id_), ("name", name), ("phone", phone), ("email", email),
                         ("age", None if age is None else (age & 0xFFFFFFFF).to_bytes(4, "big"))):
                if v is None:
                    continue
                v = v if isinstance(v, bytes) else v.encode()
                key = (rk, "f", q, ver)
                want[key] = max(want.get(key, v), v)
        got = {(r.row_key, r.family, r.qualifier, r.version): bytes(r.value)
               for r in cells.rows_to_cells(spark, folder).collect()}
        assert got == want
        decoded = {r.row_key: r for r in cells.cells_to_rows(spark, folder).collect()}
        newest = brute.newest(_cells(f"{folder}/user_cells.parquet"))
        for (rk, fam, q), (_, val) in newest.items():
            if fam != "f" or q not in ("id", "name", "phone", "email", "age"):
                continue
            expect = (int.from_bytes(val, "big", signed=True) if len(val) == 4 else None) if q == "age" \
                else val.decode("utf-8")
            assert getattr(decoded[rk], q) == expect, (rk, q)


def test_change_feed_replays_to_the_final_table(spark, odd):
    folder = odd
    values = {c: cell[1] for c, cell in brute.newest(_cells(f"{folder}/user_cells.parquet")).items()}
    state, expected, muts = _cells(f"{folder}/user_cells.parquet"), set(), _muts(f"{folder}/cell_mutations.parquet")
    for batch in sorted({m["batch_id"] for m in muts}):
        before = {c: cell[1] for c, cell in brute.newest(state).items()}
        state, _ = brute.apply_mutations(state, [m for m in muts if m["batch_id"] == batch])
        after = {c: cell[1] for c, cell in brute.newest(state).items()}
        for c in before.keys() | after.keys():
            old, new = before.get(c), after.get(c)
            if old != new:
                change = "added" if old is None else "removed" if new is None else "changed"
                expected.add((batch, *c, change, old, new))
    rows = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in jobs.run_user_change_feed(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    for row in sorted(rows, key=lambda r: r[0]):
        values.pop(row[1:4], None)
        if row[6] is not None:
            values[row[1:4]] = row[6]
    assert values == {c: cell[1] for c, cell in brute.newest(state).items()}


def test_puts_without_a_cell_are_reported(spark, odd):
    from wordcell.plans import cells
    for op, query in (("put", cells.upsert_cells), ("put_if_absent", cells.put_if_absent)):
        rejects = new_path(spark, "rejects")
        query(spark, odd, rejects)
        want = {(m["mutation_id"], "missing_version" if m["version"] is None else "missing_value")
                for m in _muts(f"{odd}/cell_mutations.parquet") if m["op"] == op and None in (m["version"], m["value"])}
        got = [tuple(r) for r in spark.read.parquet(rejects).collect()]
        assert set(got) == want and len(got) == len(want) > 0


def test_every_guard_of_a_put_counts(spark):
    # Made-up puts: the second names a guard that is set, and a row without a value blocks nothing.
    from wordcell.operators import cells as ops
    cell = "row_key string, family string, qualifier string, version long, value binary"
    table = spark.createDataFrame([("r1", "f", "a", 1, b"set"), ("r1", "f", "z", 1, b"")], cell)
    puts = spark.createDataFrame([("r1", "f", "n", 5, b"1", "z"), ("r1", "f", "m", 5, b"1", "a"), ("r2", "f", "n", 5, b"1", None)],
                                 f"{cell}, guard_qualifier string")
    assert {(r.row_key, r.applied) for r in ops.guarded_put_outcomes(table, puts).collect()} == {("r1", False), ("r2", True)}
