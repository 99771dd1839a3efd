"""Streams over small arrival files that the test writes itself."""

from datetime import datetime

from wordcell.operators import pairs as pair_ops
from wordcell.operators import text as text_ops
from wordcell.schemas import PAIR_LINES_SCHEMA, TEXT_LINES_SCHEMA
from wordcell.streaming import streams


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_stream_with_snapshots_and_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    waves = [[(1, "p", 0, "a b a", None)], [(2, "p", 6, "b\tc", None), (3, "q", 0, None, None)],
             [(4, "q", 4, "a  a\x0bz", None)]]
    seen = []
    for wave in waves:
        _arrive(spark, src, [r[:4] + (__import__("datetime").datetime(2026, 1, 1),) for r in wave], TEXT_LINES_SCHEMA)
        seen += wave
        streams.start_word_count(spark, src, table, ckpt, files_per_batch=1, snapshot_every=2).awaitTermination()
    streams.start_word_count(spark, src, table, ckpt, files_per_batch=1, snapshot_every=2).awaitTermination()
    got = {(r.word, r["count"]) for r in streams.read_word_counts(spark, table).collect()}
    lines = spark.createDataFrame([(r[3],) for r in seen], "line string")
    assert got == {(r.word, r["count"]) for r in text_ops.word_count(lines).collect()}


def test_index_stream_adds_up_sections_and_batches_without_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "_TASK_LINES", 2)
    monkeypatch.setattr(streams, "_TASK_FREQUENCIES", 2)
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    waves = [[(1, "p", 0, "a b a"), (2, "p", 5 << 20, "a c")], [(3, "p", 9 << 20, "a"), (4, "q", 0, None)],
             [(5, "q", 4, "b a b"), (6, "p", None, "c")]]
    for wave in waves:
        _arrive(spark, src, [(*r, datetime(2026, 1, 1)) for r in wave], TEXT_LINES_SCHEMA)
        streams.start_inverted_index(spark, src, table, ckpt, files_per_batch=1, snapshot_every=2).awaitTermination()
    got = {(r.word, r.postings_text) for r in streams.read_inverted_index(spark, table).collect()}
    assert got == {("a", "p:4;q:1"), ("b", "p:1;q:2"), ("c", "p:2")}
    assert not (tmp_path / "ckpt" / "state").exists()


def test_pair_stream_quarantines_each_line_once(spark, tmp_path):
    src, accepted, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "ok", "bad", "ckpt"))
    rows = [(1, "f", "1 2"), (2, "f", "1  2"), (3, "f", "a b"), (4, "f", "-3 4 ")]
    _arrive(spark, src, rows[:2], PAIR_LINES_SCHEMA)
    streams.start_pair_validation(spark, src, accepted, quarantine, ckpt).awaitTermination()
    _arrive(spark, src, rows[2:], PAIR_LINES_SCHEMA)
    streams.start_pair_validation(spark, src, accepted, quarantine, ckpt).awaitTermination()
    got = {tuple(r) for r in streams.read_quarantine(spark, quarantine, "line_id BIGINT, line STRING, reason STRING").collect()}
    want = {tuple(r) for r in pair_ops.pair_rejects(spark.createDataFrame(rows, PAIR_LINES_SCHEMA)).collect()}
    assert got == want
    ok = {tuple(r) for r in spark.read.parquet(accepted).select("line_id", "first", "second").collect()}
    assert ok == {(1, 1, 2), (4, -3, 4)}
