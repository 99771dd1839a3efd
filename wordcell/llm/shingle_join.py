"""Join documents whose sets of word shingles overlap, and name the groups they form.

Documents with equal sets are folded into one.  Band keys, each a hash of a few minimum
hashes, bring sets together that may be similar: at the threshold itself a pair shares
none of its 30 keys once in ten million times, above it less often.  The sets that share
a key are joined by a signature tree, which prunes whole groups by the largest overlap
their bitmaps and sizes allow, and what is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import block_pairs, components, read_documents, staged
from .words import blocks, mix, shingles, words

SHINGLE_WORDS = 5
#: Two sets link when the intersection is at least this share of the union, in hundredths.
LEAST_SHARE = 75
_BANDS, _BAND_ROWS = 30, 3
#: Bands are joined in turns: documents linked in one turn need not be compared in the next.
_TURNS = ((0, 2), (2, 10), (10, _BANDS))
#: Sets that a task compares at a time; larger groups are cut into pairs of blocks.
_GROUP_SETS = 4_096
_BITS = 1_024
_LEAF = 8
_draws = mix(np.arange(1, 2 * _BANDS * _BAND_ROWS + 1, dtype=np.uint64) << np.uint64(20))
_FACTORS, _MASKS = _draws[::2, None] | np.uint64(1), _draws[1::2, None]


def band_keys(own: np.ndarray) -> np.ndarray:
    """The band keys of a set of hashes."""
    least = np.full(_BANDS * _BAND_ROWS, np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(own), 4_096):
        np.minimum(least, ((own[at : at + 4_096] ^ _MASKS) * _FACTORS).min(1), out=least)
    keys = np.arange(1, _BANDS + 1, dtype=np.uint64)
    for row in range(_BAND_ROWS):
        keys = mix(keys + least[row::_BAND_ROWS])
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingles(words(block), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
             pa.array([band_keys(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingles(words(block), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "hashes"])


class SignatureTree:
    """Sets in a binary tree whose nodes hold their combined bitmap, sizes and repeated bits."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bitmaps = np.zeros((len(sets), _BITS), bool)
        for row, own in zip(bitmaps, sets):
            row[(own & np.uint64(_BITS - 1)).astype(np.int64)] = True
        # Elements beyond one for each bit: so many more may be shared than bits are.
        spare = self.sizes - bitmaps.sum(1)
        order = np.lexsort((self.sizes, [s[0] for s in sets]))
        self.nodes: list[tuple] = []
        self._build(order, np.packbits(bitmaps, axis=1).view(np.uint64), spare)

    def _build(self, members: np.ndarray, bitmaps: np.ndarray, spare: np.ndarray) -> int:
        place = len(self.nodes)
        self.nodes.append(())
        half = len(members) // 2
        children = () if len(members) <= _LEAF else tuple(
            self._build(part, bitmaps, spare) for part in (members[:half], members[half:]))
        sizes = self.sizes[members]
        self.nodes[place] = (np.bitwise_or.reduce(bitmaps[members]), int(sizes.min()), int(sizes.max()),
                             int(spare[members].max()), children, members.tolist())
        return place

    def may_link(self, a: int, b: int) -> bool:
        """Whether any two sets below these nodes can overlap enough."""
        bits_a, least_a, most_a, spare_a, *_ = self.nodes[a]
        bits_b, least_b, most_b, spare_b, *_ = self.nodes[b]
        if 100 * most_a < LEAST_SHARE * least_b or 100 * most_b < LEAST_SHARE * least_a:
            return False
        overlap = int(np.bitwise_count(bits_a & bits_b).sum()) + min(spare_a, spare_b)
        return (100 + LEAST_SHARE) * overlap >= LEAST_SHARE * (least_a + least_b)

    def linked(self, a: int, b: int) -> bool:
        small, large = sorted((int(self.sizes[a]), int(self.sizes[b])))
        if 100 * small < LEAST_SHARE * large:
            return False
        shared = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
        return 100 * shared >= LEAST_SHARE * (small + large - shared)

    def links(self, groups: list[int]) -> list[tuple[int, int]]:
        """Links that join sets of different groups, and no more than it takes to join them."""
        parent = {g: g for g in groups}

        def root(g: int) -> int:
            while parent[g] != g:
                parent[g] = g = parent[parent[g]]
            return g

        joined = [False] * len(self.nodes)

        def common(place: int) -> int | None:
            """The group that all sets below a node belong to by now, if there is one."""
            *_, children, members = self.nodes[place]
            if not joined[place]:
                own = {common(child) for child in children} if children else {root(groups[x]) for x in members}
                joined[place] = len(own) == 1 and None not in own
            return root(groups[members[0]]) if joined[place] else None

        found, pairs = [], [(0, 0)]
        while pairs:
            a, b = pairs.pop()
            if not self.may_link(a, b) or ((group := common(a)) is not None and group == common(b)):
                continue
            left, right = self.nodes[a][4], self.nodes[b][4]
            if left or right:
                # Each half is joined before the two are compared, so halves of one group are skipped whole.
                pairs += [left, *((x, x) for x in left)] if a == b else [(x, y) for x in left or (a,) for y in right or (b,)]
                continue
            for x in self.nodes[a][5]:
                for y in self.nodes[b][5]:
                    if (a != b or x < y) and (r := root(groups[x])) != (s := root(groups[y])) and self.linked(x, y):
                        parent[max(r, s)] = min(r, s)
                        found.append((x, y))
        return found


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with equal (key, part); rows arrive sorted by them."""
    held: dict[int, tuple[int, np.ndarray]] = {}
    now, found = None, []

    def close() -> None:
        if len(set(group for group, _ in held.values())) > 1:
            nodes = list(held)
            found.extend((nodes[x], nodes[y]) for x, y in
                         SignatureTree([own for _, own in held.values()]).links([group for group, _ in held.values()]))
        held.clear()

    for batch in batches:
        key, part, node, group = (batch.column(c).to_pylist() for c in ("key", "part", "node", "root"))
        hashes = batch.column("hashes")
        for row, at in enumerate(zip(key, part)):
            if at != now:
                close()
                now = at
            held[node[row]] = group[row], np.frombuffer(hashes[row].as_py(), np.uint64)
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})
            found.clear()
    close()
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id reachable over links, the document included.
    A text with fewer than SHINGLE_WORDS words is one shingle; a NULL text, or one without
    words, has none and links with nothing.  Equal texts always share a group.  Rows with
    a NULL doc_id take part; a group of such rows alone has a NULL component_id.
    """
    docs = docs.select("doc_id", "text")
    sketches = staged(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, node long, keys array<long>"), "sketches")
    sets = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    bands = sets.select("node", "doc_id", F.posexplode("keys").alias("band", "key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    bands = staged(bands.join(shared, "key"), "bands")
    wanted = bands.select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("text").mapInArrow(_sets, "node long, hashes binary")
    hashes = staged(texts.where("node is not null").groupBy("node").agg(F.first("hashes").alias("hashes")), "sets")

    roots = None
    for first, stop in _TURNS:
        turn = bands.where(F.col("band").between(first, stop - 1)).select("key", "members", "node")
        if roots is None:
            turn = turn.withColumn("root", F.col("node"))
        else:
            turn = turn.join(roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left").select(
                "key", "members", "node", F.coalesce("root", "node").alias("root"))
            mixed = turn.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
            turn = turn.join(mixed.select("key"), "key")
        turn = block_pairs(turn, "members", "node", _GROUP_SETS).join(hashes, "node")
        links = turn.select("key", "part", "node", "root", "hashes").repartition("key", "part").sortWithinPartitions(
            "key", "part").mapInArrow(_join, "a long, b long")
        roots = components(links if roots is None else links.union(roots.select("node", "root")))

    named = sketches.select("doc_id", "n_shingles", "node").join(
        roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = named.where("root is not null").groupBy(F.col("root").alias("_r")).agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, F.col("root") == F.col("_r"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their near-duplicate group."""
    return similar_groups(read_documents(spark, tables_dir))
