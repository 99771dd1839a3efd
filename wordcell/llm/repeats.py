"""Remove long byte strings that occur more than once in a corpus.

Every window of REPEAT_BYTES bytes names one anchor, the first of the shorter strings inside
it with the smallest hash, so equal windows name equal anchors at equal distances.
Consecutive windows with one anchor form a run.  An anchor that occurs once settles its run
at once; a run whose text occurs twice is repeated as a whole; only runs that share an anchor
but differ are compared window by window.  Most of a corpus is thus settled by one row for
about a hundred bytes, and no group of copies meets in one task.

Strings count as equal when the 64-bit hashes of both their anchors and their texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import delete_table, new_path, read_documents, staged, written
from .words import Block, blocks, mix, powers_to

REPEAT_BYTES = 400
_ANCHOR_BYTES = 200
_PLACES = REPEAT_BYTES - _ANCHOR_BYTES + 1
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_RUN = "doc long, at long, windows long, anchor long, run long"


class _Hashes:
    """Hashes of any strings inside a block."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, 1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(block: Block) -> tuple[np.ndarray, ...]:
    """(row, first window, windows, anchor, hash of the text) of each run."""
    n = len(block.data) - REPEAT_BYTES + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = _Hashes(block.data)
    at = np.arange(len(block.data) - _ANCHOR_BYTES + 1)
    short = hashes.of(at, at + _ANCHOR_BYTES)
    anchors = _smallest(short, _PLACES)
    inside = np.arange(n) + REPEAT_BYTES <= np.repeat(block.offsets[1:], np.diff(block.offsets))[:n]
    # A run ends where a smaller hash comes in, or where its anchor was the first string of the last window.
    change = np.append(True, (anchors[1:] != anchors[:-1]) | (short[: n - 1] == anchors[:-1]) | ~inside[:-1])
    first = np.flatnonzero(inside & change)
    last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    rows = np.searchsorted(block.offsets, first, "right") - 1
    return rows, first - block.offsets[rows], last - first + 1, anchors[first], hashes.of(first, last + REPEAT_BYTES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        row, at, windows, anchor, run = _runs(block)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc").take(pa.array(row)), pa.array(at), pa.array(windows), pa.array(anchor.view(np.int64)),
             pa.array(run.view(np.int64))], ["doc", "at", "windows", "anchor", "run"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the runs listed with each document."""
    for block in blocks(batches):
        found = [(own["anchor"], own["run"], own["copies"], block.data[start + own["at"] :][: own["windows"] + REPEAT_BYTES - 1].tobytes())
                 for start, runs in zip(block.offsets.tolist(), block.rows.column("runs").to_pylist()) for own in runs]
        anchor, run, copies, text = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(run, pa.int64()), pa.array(copies, pa.int64()), pa.array(text, pa.binary())],
            ["anchor", "run", "copies", "text"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each piece."""
    for block in blocks(batches):
        windows = np.diff(block.offsets) - REPEAT_BYTES + 1
        row = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = block.offsets[row] + place
        own = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [*(block.rows.column(name).take(own) for name in ("anchor", "run", "copies")), pa.array(place),
             pa.array(_Hashes(block.data).of(at, at + REPEAT_BYTES).view(np.int64))], ["anchor", "run", "copies", "place", "window"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sizes, spans, kept = np.diff(block.offsets), [], []
        for row, runs in enumerate(block.rows.column("runs").to_pylist()):
            text = block.data[block.offsets[row] : block.offsets[row + 1]]
            steps = np.zeros(len(text) + 1, np.int64)
            for own in runs or ():
                places = np.arange(own["windows"]) if own["places"] is None else np.array(own["places"], np.int64)
                np.add.at(steps, own["at"] + places, 1)
                np.add.at(steps, own["at"] + places + REPEAT_BYTES, -1)
            covered = np.cumsum(steps[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False]))))
            spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(text[~covered].tobytes())
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(sizes),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the strings of REPEAT_BYTES bytes that start in two places or more.

    Returns (doc_id, n_bytes, spans, kept): the removed byte spans, which neither touch nor
    overlap, and the remaining bytes.  All occurrences go, also within one text; texts that
    are NULL, empty or shorter lose nothing.  Repeated rows count as occurrences of
    each other.  Cuts may fall inside a character, so ``kept`` is binary.
    """
    # Rows with one doc_id and text have equal runs, so they can share a key.
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    path = new_path(docs.sparkSession, "runs")
    runs = written(docs.select("doc", "text").mapInArrow(_cut, _RUN), path)
    # Written, so that the join can split the runs of an anchor that occurs very often.
    anchors = staged(runs.groupBy(F.col("anchor").alias("_anchor")).agg(F.count("*").alias("found"), F.min("run").alias("low"), F.max("run").alias("high"))
               .where("found > 1").select("_anchor", F.expr("low <> high").alias("compare")), "anchors")
    shared = staged(runs.join(anchors, F.col("anchor") == F.col("_anchor")).drop("_anchor"), "shared_runs")
    delete_table(docs.sparkSession, path)

    # One occurrence of each text stands for all; its windows differ from each other, as their anchor lies elsewhere in each.
    kinds = shared.where("compare").groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at", "windows")).alias("one"))
    listed = kinds.groupBy(F.col("one.doc").alias("_doc")).agg(
        F.collect_list(F.struct("one.at", "one.windows", "anchor", "run", "copies")).alias("runs"))
    pieces = staged(docs.join(listed, F.col("doc") == F.col("_doc")).select("text", "runs").mapInArrow(
        _pieces, "anchor long, run long, copies long, text binary"), "pieces")
    windows = pieces.mapInArrow(_windows, "anchor long, run long, copies long, place long, window long")
    repeated = (windows.groupBy(F.col("anchor").alias("_anchor"), F.col("window").alias("_window")).agg(F.sum("copies").alias("found"))
                .where("found > 1"))
    places = (windows.where("copies = 1")
              .join(repeated, (F.col("anchor") == F.col("_anchor")) & (F.col("window") == F.col("_window")), "left_semi")
              .groupBy("anchor", "run").agg(F.collect_set("place").alias("places")))
    whole = F.lit(None).cast("array<long>").alias("places")
    found = staged(pieces.where("copies > 1").select("anchor", "run", whole).union(places), "repeated_runs")
    covers = (shared.where("not compare").select("doc", "at", "windows", whole)
              .union(shared.where("compare").join(found, ["anchor", "run"]).select("doc", "at", "windows", "places"))
              .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("at", "windows", "places")).alias("runs")))
    return docs.join(covers, F.col("doc") == F.col("_doc"), "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as sizes and a checksum."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
