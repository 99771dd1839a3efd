"""Align the tokens that two tokenizers make of the same text, and see which ids go together.

Both tokenizers cut a text's bytes.  Where a token of each ends at the same byte, the text
is cut into groups; inside a group, tokens are linked if their bytes overlap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, staged
from .vocabularies import byte_level, piece_level
from .words import blocks

# Pairs of ids that hold over 1 / SHARE of all links are looked up in a broadcast table, which so has fewer rows than this.
SHARE = 1 << 17


class Aligner:
    """Aligns the ids that two vocabularies give the same texts; each is given as the bytes of every id."""

    def __init__(self, a: dict[int, bytes], b: dict[int, bytes]):
        self.sizes = [np.array([len(own.get(i, b"")) for i in range(max(own) + 1)]) for own in (a, b)]
        # An id as text: inside a slice, at its end, and at the end of the whole text.
        names = [[f"{i}{mark}" for i in range(len(size)) for mark in (",", end, "")] for size, end in zip(self.sizes, "|;")]
        self.names = np.array(names[0] + names[1], "S")

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """For each text: the number of groups, the groups as text, and the links as a list of (a, b, n)."""
        ids = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        stops = [np.cumsum([0, *map(len, own)]) for own in (a, b)]
        # Both sides cover the same bytes, so ends can be counted through all texts.
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
        cuts = self._cuts(ends, stops)
        groups = np.diff(np.searchsorted(cuts[0], stops[0], "right"))
        return groups, self._listed(ids, cuts, stops), self._links(ids, ends, cuts, stops[0])

    def _cuts(self, ends: list[np.ndarray], stops: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids of each side stand before each byte where tokens of both end, in ascending order."""
        met = []
        for text in range(len(stops[0]) - 1):
            own, other = (end[stop[text] : stop[text + 1]].tolist() for end, stop in zip(ends, stops))
            index = dict(zip(other, range(stops[1][text] + 1, stops[1][text + 1] + 1)))
            met.append(np.fromiter(map(index.get, own, repeat(0)), np.int64, len(own)))
        met = np.concatenate(met)
        return np.flatnonzero(met) + 1, met[met > 0]

    def _listed(self, ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray], stops: list[np.ndarray]) -> pa.Array:
        """Groups as ``a1,a2|b1;a3|b2,b3``: each slice of a's ids before the slice of b's."""
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        sizes = [np.diff(cut, prepend=0) for cut in cuts]
        # A slice moves back by the slices of the other side that stand before it.
        for own, cut, size, moved, base in zip(ids, cuts, sizes, (cuts[1] - sizes[1], cuts[0]), (0, 3 * len(self.sizes[0]))):
            name = 3 * own + base
            name[cut - 1] += 1
            names[np.arange(len(own)) + np.repeat(moved, size)] = name
        last = stops[0] + stops[1]
        filled = np.flatnonzero(np.diff(last))
        names[last[filled + 1] - 1] += 1
        letters = self.names[names].view(np.uint8).reshape(len(names), -1)
        solid = letters != 0
        offsets = np.concatenate(([0], np.cumsum(solid.sum(1))))[last]
        return pa.LargeStringArray.from_buffers(len(last) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[solid]))

    def _links(self, ids: tuple[np.ndarray, np.ndarray], ends: list[np.ndarray], cuts: tuple[np.ndarray, np.ndarray],
               stops: np.ndarray) -> pa.Array:
        """Tokens that overlap do so in one run of bytes, so each end of either side closes one link."""
        alone = np.ones(len(ids[1]), bool)
        alone[cuts[1] - 1] = False
        first = np.concatenate((np.arange(len(ids[0])), np.searchsorted(ends[0], ends[1][alone])))
        second = np.concatenate((np.searchsorted(ends[1], ends[0]), np.flatnonzero(alone)))
        text = np.searchsorted(stops, first, "right") - 1
        wide = [len(size) for size in self.sizes]
        pairs, n = np.unique((text * wide[0] + ids[0][first]) * wide[1] + ids[1][second], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(stops)) * wide[0] * wide[1])
        values = [pa.array(v, pa.int32()) for v in (pairs // wide[1] % wide[0], pairs % wide[1], n)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["a", "b", "n"]))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, n_a, n_b, n_groups, groups and links.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, and ``links`` has each linked pair of
    ids with the times it is linked there.  Each tokenizer reads the text with a space
    before it.  NULL and empty texts, and texts that either tokenizer does not keep byte
    for byte, have no tokens: zeros, an empty text and no links.  Strings of special
    tokens are plain text.  Other columns are ignored; repeated rows stay.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(byte_level_file), piece_level(piece_file)
        aligner = Aligner(first.bytes, second.bytes)
        none = np.zeros(0, np.int64)
        for block in blocks(batches):
            a, b = [], []
            for row in range(block.rows.num_rows):
                text = block.text(row)
                ids = second.encode(text.decode("utf-8", "replace")) if text else []
                kept = bool(text) and b"".join(map(second.bytes.__getitem__, ids)) == b" " + text
                a.append(first.encode_to_numpy(" " + text.decode()) if kept else none)
                b.append(np.array(ids) if kept else none)
            groups, listed, links = aligner.align(a, b)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(key), pa.array(list(map(len, a)), pa.int64()), pa.array(list(map(len, b)), pa.int64()), pa.array(groups),
                 listed.cast(pa.string()), links], [key, "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("binary").alias("text")).mapInArrow(
        align, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>")


def count_links(links: DataFrame) -> DataFrame:
    """(a, b, count, best) of all (a, b, n): how often each pair is linked, and whether no other a is linked to b more often."""
    counts = staged(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return staged(counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "links")


def rate_links(aligned: DataFrame, row: str) -> DataFrame:
    """(row, n_links, n_best, count_sum) of every row that has links; ``row`` must be unique.

    The counts of common pairs are broadcast: there are fewer than SHARE of them.  All
    others are joined by a shuffle, in which none of them has many rows.
    """
    links = aligned.select(row, F.inline("links"))
    counts = count_links(links)
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") > total / SHARE
    known = F.broadcast(counts.where(common))
    rated = links.join(known, ["a", "b"]).unionByName(
        links.join(known, ["a", "b"], "left_anti").join(counts.where(~common), ["a", "b"]))
    return rated.groupBy(row).agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, a byte-level vocabulary beside a piece vocabulary, both in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = staged(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links",
                                 F.monotonically_increasing_id().alias("row")), "aligned")
    rated = ["n_links", "n_best", "count_sum"]
    return kept.drop("links").join(rate_links(kept, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in rated], "groups_sha256")
