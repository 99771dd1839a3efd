"""What a second run does to outputs that are there already: replace, append or leave alone."""

import hashlib
import os
from collections import Counter

from wordcell.plans import jobs, pairs, persons, products, quality
from wordcell.sources import documents, text


def _files(folder):
    return {name: hashlib.sha256(open(os.path.join(folder, name), "rb").read()).hexdigest()
            for name in os.listdir(folder) if name.startswith("part-")}


def test_appending_leaves_earlier_files_unchanged(spark, tmp_path):
    out = str(tmp_path / "lines")
    text.write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), "line", out)
    before = _files(out)
    text.append_lines(spark.createDataFrame([("c",), (None,)], "line string"), "line", out)
    after = _files(out)
    assert before.items() < after.items()
    assert sorted(r.line for r in text.read_lines(spark, out).collect()) == ["a", "b", "c"]


def test_documents_are_inserted_again(spark, tmp_path):
    rows, out = spark.createDataFrame([(1, None), (2, "x")], "k int, v string"), str(tmp_path / "docs")
    for _ in range(2):
        documents.write_documents(rows, out)
    assert Counter(tuple(r) for r in documents.read_documents(spark, out, "k INT, v STRING").collect()) == {(1, None): 2, (2, "x"): 2}


def test_index_output_is_replaced_in_order_of_word(spark, tmp_path):
    # Made-up lines; the second run has no word of the first.
    out = str(tmp_path / "index")
    for words in ("old older", "b a\nc é Z"):
        source = tmp_path / words[:3].strip()
        source.mkdir()
        (source / "x.txt").write_text(words, encoding="utf-8")
        jobs.inverted_index_job(spark, str(source), out)
    lines = [line for name in sorted(_files(out)) for line in open(os.path.join(out, name), encoding="utf-8").read().splitlines()]
    assert [line.split("\t")[0] for line in lines] == ["Z", "a", "b", "c", "é"]


def test_age_counts_are_appended_on_a_rerun(spark, tiny, tmp_path):
    target = str(tmp_path / "result")
    for _ in range(2):
        jobs.age_histogram_job(spark, f"{tiny}/person_docs.parquet", target, str(tmp_path / "rejects"))
    once = Counter({(r.age, r["count"]): 2 for r in persons.count_by_age(spark, tiny).collect()})
    assert Counter(tuple(r) for r in documents.read_documents(spark, target, "age INT, count BIGINT").collect()) == once


def test_reject_summary_counts_every_reject(spark, odd):
    want = Counter()
    for source, rejects in (("pair_lines", pairs.pair_line_rejects), ("person_docs", persons.person_rejects),
                            ("product_cells", products.product_rejects)):
        want.update((source, r.reason) for r in rejects(spark, odd).collect())
    assert {(r.source, r.reason): r.rejected for r in quality.reject_summary(spark, odd).collect()} == want
