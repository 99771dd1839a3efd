"""Order and layout of written outputs, checked file by file in name order."""

import glob
import os

import pyarrow.parquet as pq

from wordcell.operators import text
from wordcell.plans import jobs, pairs
from wordcell.sources.cells import write_cells
from wordcell.sources.text import write_routed
from wordcell.storage import new_path


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _parts(directory, ext=".parquet"):
    return sorted(p for p in glob.glob(os.path.join(_local(directory), "**", "part-*"), recursive=True)
                  if p.endswith(ext) or ext == "")


def test_sorted_word_count_files_ascend_in_name_order(spark, sf001):
    out = new_path(spark, "wc-layout")
    from wordcell.operators import text as ops
    ops.word_count(spark.read.parquet(f"{sf001}/text_lines.parquet")).orderBy("word").write.parquet(out)
    words = []
    for f in _parts(out):
        words += pq.read_table(f).column("word").to_pylist()
    enc = [w.encode() for w in words]
    assert enc == sorted(enc) and len(set(enc)) == len(enc)


def test_index_files_ascend_and_their_number_grows_with_the_lines(spark, sf001, monkeypatch):
    monkeypatch.setattr(text, "_TASK_LINES", 400)
    source, files = f"{sf001}/text_lines.parquet", {}
    for tasks in (20, 1):
        lines = new_path(spark, "few-lines")
        spark.read.parquet(source).limit(400 * tasks - 1).write.parquet(lines)
        out = jobs.inverted_index_job(spark, lines, new_path(spark, "index-layout"), fmt="parquet")
        files[tasks] = _parts(out, ext=".txt")
        words = [line.split(b"\t", 1)[0] for f in files[tasks] for line in open(f, "rb").read().split(b"\n")[:-1]]
        assert words == sorted(set(words)) and words
    assert len(files[1]) == 1 and len(files[20]) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_routed_files_each_sorted(spark, sf001):
    out = new_path(spark, "routed-layout")
    write_routed(pairs.parse_int_pairs(spark, sf001).select("first", "second"), out)
    files = _parts(out)
    assert {os.path.basename(os.path.dirname(f)) for f in files} == {"bucket=0", "bucket=1"}
    for f in files:
        t = pq.read_table(f)
        rows = list(zip(t.column("first").to_pylist(), t.column("second").to_pylist()))
        assert rows == sorted(rows)
        odd = os.path.basename(os.path.dirname(f)) == "bucket=0"
        assert all((a % 2 == 1) == odd for a, _ in rows)


def test_secondary_sort_job_outputs_ordered_by_first(spark, sf001):
    out = new_path(spark, "ss-layout")
    jobs.secondary_sort_job(spark, f"{sf001}/pair_lines.parquet", out, new_path(spark, "ss-rejects"))
    for bucket in ("bucket=0", "bucket=1"):
        keys = []
        for f in _parts(os.path.join(out, bucket), ext=".txt"):
            keys += [int(line.split("\t", 1)[0]) for line in open(f, encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys) and len(keys) == len(set(keys)) and keys


def test_cell_files_cover_ordered_key_ranges(spark, sf001):
    out = write_cells(spark.read.parquet(f"{sf001}/user_cells.parquet"), new_path(spark, "cells-layout"), 4)
    last = None
    for f in _parts(out):
        keys = [k.encode() for k in pq.read_table(f).column("row_key").to_pylist()]
        assert keys == sorted(keys)
        if last is not None and keys:
            assert last <= keys[0]
        last = keys[-1] if keys else last
