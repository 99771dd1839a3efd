"""Find documents that contain passages of a benchmark, tolerating substituted words.

Spaced seeds are hashes of a few words at fixed distances that skip the words between
them, so a passage with some words replaced still shares seeds with its source.  Words
put in or left out shift the rest of a passage; its parts are added up in their order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, read_table
from .words import blocks, mix, words

#: 1: the word counts, 0: it may differ.
MASKS = ("11101011", "1101100101", "110010100111", "1111")
#: A passage counts when so many of the item's words stand in their places, or so many words of a long item.
MATCHED_SHARE = 0.6
MATCHED_WORDS = 40
#: A quotation from an item counts from so many words in a row; each substituted word takes SUBSTITUTION more.
QUOTED_WORDS = 13
SUBSTITUTION = 3
#: Benchmark text that is held in memory at a time; a larger benchmark is matched in several passes.
PASS_BYTES = 16 << 20
_FILTER_BITS = 20


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed at every word where the mask fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    seeds = np.full(n, len(mask), np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            seeds = (seeds + hashes[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(seeds)


class _Index:
    """The seeds of some benchmark items, sorted, with a bit filter in front."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        found = [(seeds := _seeds(item, mask), np.full(len(seeds), i), np.arange(len(seeds)))
                 for i, item in enumerate(items) for mask in MASKS]
        seeds, item, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.at = seeds[order], item[order], at[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def alignments(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, place of the item's first word) that share a seed with these words."""
        found = [np.zeros((0, 2), np.int64)]
        for mask in MASKS:
            seeds = _seeds(hashes, mask)
            places = np.flatnonzero(self.filter[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, seeds[places], side) for side in ("left", "right"))
            counts = high - low
            entries = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append(np.stack([self.item[entries], np.repeat(places, counts) - self.at[entries]], 1))
        return np.unique(np.concatenate(found), axis=0)


def _quoted(same: np.ndarray) -> bool:
    """Whether some stretch of matched words is long enough for its substitutions."""
    totals = np.concatenate(([0], np.cumsum(np.where(same, 1, -SUBSTITUTION))))
    return int((totals - np.minimum.accumulate(totals)).max()) >= QUOTED_WORDS


def _in_order(places: list[int], same: np.ndarray) -> int:
    """The most words of an item that follow each other in both texts, over several places of its first word."""
    lane, word = np.nonzero(same)
    at = np.array(places)[lane] + word
    ends: list[int] = []  # the longest increasing sequence; a word of the item counts once, so its last place comes first
    for place in at[np.lexsort((-at, word))].tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends)


def _passage(item: np.ndarray, hashes: np.ndarray, places: list[int]) -> int:
    """Words of the item matched when its first word lies at these ascending places, 0 if they make no passage."""
    least, best, quoted = min(MATCHED_SHARE * len(item), MATCHED_WORDS), 0, False
    near: list[np.ndarray] = []
    for k, at in enumerate(places):
        start, stop = max(0, at), min(len(hashes), at + len(item))
        same = np.zeros(len(item), bool)
        same[start - at : stop - at] = hashes[start:stop] == item[start - at : stop - at]
        matched = int(np.count_nonzero(same))
        best, quoted = max(best, matched), quoted or (matched >= QUOTED_WORDS and _quoted(same))
        near.append(same)
        if k + 1 == len(places) or places[k + 1] - at > len(item):
            if len(near) > 1:
                lanes = np.stack(near)
                if np.count_nonzero(lanes.any(0)) >= max(best + 1, min(least, QUOTED_WORDS)):
                    best = max(best, _in_order(places[k + 1 - len(near) : k + 1], lanes))
            near = []
    return best if quoted or best >= least else 0


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document that holds a passage of a benchmark item: (doc_id, item_ids, matched).

    ``matched`` is the largest number of an item's words found in their order.  A passage
    counts with MATCHED_SHARE of the item's words, or MATCHED_WORDS words, or a quotation of
    QUOTED_WORDS words in a row, more if some are substituted.  Items shorter
    than the shortest mask, NULL and empty texts match nothing.  Rows that repeat a doc_id
    are answered together; an item repeated under other ids is listed with each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = None
    for k in range(passes):
        # Bounded by PASS_BYTES: the benchmark is the query set, matched in blocks against all documents.
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        hashes = [(block.rows.column("item_id").to_pylist(), words(block)) for block in blocks(iter(own.to_batches()))]
        ids = [i for names, _ in hashes for i in names]
        parts = [w.hashes[a:b] for _, w in hashes for a, b in zip(w.firsts[:-1], w.firsts[1:])]
        if not ids:
            continue
        shared = spark.sparkContext.broadcast((ids, parts))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, parts = shared.value
            index = _Index(parts)
            for block in blocks(batches):
                text = words(block)
                places: dict[tuple[int, int], list[int]] = defaultdict(list)
                for item, at in index.alignments(text.hashes).tolist():
                    # The words of neighbouring rows follow one another; each row is matched by itself.
                    last = np.searchsorted(text.firsts, max(at, 0) + 1, "left") - 1
                    for row in range(last, block.rows.num_rows):
                        first = int(text.firsts[row])
                        if first >= at + len(parts[item]):
                            break
                        places[row, item].append(at - first)
                best = {(row, item): matched for (row, item), own in places.items()
                        if (matched := _passage(parts[item], text.hashes[text.firsts[row] : text.firsts[row + 1]], own))}
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64())),
                     pa.array([ids[i] for _, i in rows], pa.int64()), pa.array([best[x] for x in rows], pa.int64())],
                    ["doc_id", "item_id", "matched"])

        part = docs.select("doc_id", "text").mapInArrow(match, "doc_id long, item_id long, matched long")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("matched")).where("false")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("matched").alias("matched"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark table."""
    return find_passages(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
