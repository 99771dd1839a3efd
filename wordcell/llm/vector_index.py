"""Link near-duplicate vectors with an inverted multi-index.

The two halves of every unit vector are coded by codebooks of their own, and the pairs of
codes form a grid of cells.  A vector looks for its neighbours cell by cell, nearest
first, up to a distance that reaches the wanted share of the hardest links; what it finds
there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import components, read_table, staged, unit

LEAST_COSINE = 0.95
#: Share of the links exactly at LEAST_COSINE whose cell is visited from either side.
TARGET_RECALL = 0.98
#: Vectors that the codebooks are fitted on, on average; more are sampled by hash.
FITTED_VECTORS = 20_000
#: Vectors of an average cell: the codebooks grow with the square root of the corpus.
_CELL_VECTORS = 64
_MOST_CODES = 1_024
#: Vectors compared with as many others at a time; fuller cells are cut into parts.
_PART_VECTORS = 512
_CHUNK = 1_024


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(10):
        nearest = np.concatenate([_gaps(part, centres).argmin(1) for part in np.array_split(points, len(points) // _CHUNK + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=codes)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _gaps(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centres."""
    return (centres**2).sum(1) - 2 * points @ centres.T


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """A codebook for each half, and how far beyond a vector's own cell its search goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def excess(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each half: how much farther, in squared distance, each code is than the nearest."""
        half = self.books[0].shape[1]
        gaps = [_gaps(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books)]
        return tuple(g - g.min(1, keepdims=True) for g in gaps)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.excess(vectors)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, cell) of every cell within reach: the two sorted sequences of codes are walked together."""
        first, second = self.excess(vectors)
        order, other = first.argsort(1), second.argsort(1)
        first, second = np.take_along_axis(first, order, 1), np.take_along_axis(second, other, 1)
        rows, cells = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(first.shape[1]):
            left = self.reach - first[:, step]
            open_rows = np.flatnonzero(left >= 0)
            if not len(open_rows):
                break
            row, at = np.nonzero(second[open_rows] <= left[open_rows, None])
            rows.append(open_rows[row])
            cells.append(order[rows[-1], step] * len(self.books[1]) + other[rows[-1], at])
        return np.concatenate(rows), np.concatenate(cells)


def fit_index(vectors: np.ndarray, total: int, seed: int = 7) -> MultiIndex:
    """Codebooks for a corpus of ``total`` vectors, and the reach that finds links at LEAST_COSINE."""
    rng = np.random.default_rng(seed)
    vectors = unit_rows(vectors)
    codes = int(min(_MOST_CODES, max(1, len(vectors) // 8), np.ceil(np.sqrt(total / _CELL_VECTORS))))
    half = vectors.shape[1] // 2
    index = MultiIndex((_codebook(vectors[:, :half], codes, rng), _codebook(vectors[:, half:], codes, rng)))
    some = vectors[rng.choice(len(vectors), min(len(vectors), 4_000), replace=False)]
    away = rng.normal(size=some.shape)
    away -= (away * some).sum(1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    near = LEAST_COSINE * some + np.sqrt(1 - LEAST_COSINE**2) * away

    def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        place, (first, second) = index.cells(b), index.excess(a)
        at = np.arange(len(a))
        return first[at, place // codes] + second[at, place % codes]

    index.reach = float(np.quantile(np.minimum(needed(some, near), needed(near, some)), TARGET_RECALL))
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _groups(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, column) links that join whatever a matrix of links joins, one for each row and column reached."""
    rows_left, columns_left = near.any(1), near.any(0)
    while rows_left.any():
        todo = [int(rows_left.argmax())]
        rows_left[todo] = False
        while todo:
            row = todo.pop()
            for column in np.flatnonzero(near[row] & columns_left).tolist():
                columns_left[column] = False
                yield row, column
                for other in np.flatnonzero(near[:, column] & rows_left).tolist():
                    rows_left[other] = False
                    todo.append(other)
                    yield other, column


def link_vectors(vectors: DataFrame) -> DataFrame:
    """The near-duplicate links and group of every vector: (vec_id, n_links, component_id).

    Vectors with a cosine of LEAST_COSINE or more, in double precision, link; ``n_links``
    counts those found and ``component_id`` is the smallest vec_id reachable over links,
    the vector included.  Vectors of different lengths never link; each length has an index of its
    own.  Vectors that are NULL, empty, zero, or hold NULL or non-finite components link with
    nothing.  Repeated rows count as vectors of their own.
    """
    ok = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
          & F.exists("embedding", lambda x: x != 0))
    sized = vectors.select("vec_id", "embedding", F.when(ok, F.size("embedding")).alias("length"))
    found = sized.where("length is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for row in sized.where("length is not null").select("length").distinct().orderBy("length").collect():
        found = found.union(_link_equal_lengths(sized.where(F.col("length") == row["length"])))
    return found


def _link_equal_lengths(vectors: DataFrame) -> DataFrame:
    """What ``link_vectors`` returns, for vectors of one length that can link."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("node"))
    nodes = staged(rows.groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "vectors")
    total = nodes.count()
    sample = nodes.where(unit(F.xxhash64(F.lit("sample"), "node")) <= min(1.0, FITTED_VECTORS / total)).orderBy("node")
    picked = sample.select("embedding").toArrow()["embedding"].combine_chunks()  # bounded by FITTED_VECTORS
    if not len(picked):
        picked = nodes.limit(1).select("embedding").toArrow()["embedding"].combine_chunks()
    shared = spark.sparkContext.broadcast(fit_index(_matrix(picked), total))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(start, _CHUNK)
                own = unit_rows(_matrix(part.column("embedding")))
                row, cell = shared.value.visits(own)
                home = shared.value.cells(own)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(row)), pa.array(cell), pa.array(home[row] == cell)], ["node", "cell", "home"])

    visits = staged(nodes.select("node", "embedding").mapInArrow(place, "node long, cell long, home boolean"), "visits")
    sizes = visits.groupBy(F.col("cell").alias("_cell")).agg(
        F.count_if("home").alias("homes"), F.count("*").alias("guests")).where("homes > 0 and guests > 1")
    # A grid of parts: every guest meets every resident of the cell once.
    own = F.xxhash64(F.lit("part"), "node")
    tall, wide = (F.ceil(F.col(c) / F.lit(_PART_VECTORS)).cast("int") for c in ("guests", "homes"))
    row, column = F.pmod(own, tall).cast("int"), F.pmod(own, wide).cast("int")
    grid = visits.join(sizes, F.col("cell") == F.col("_cell"))
    as_guest = grid.select("node", "cell", F.lit(False).alias("resident"),
                           F.explode(F.transform(F.sequence(F.lit(0), wide - 1), lambda c: row * wide + c)).alias("part"))
    as_resident = grid.where("home").select("node", "cell", F.lit(True).alias("resident"), F.explode(
        F.transform(F.sequence(F.lit(0), tall - 1), lambda r: r * wide + column)).alias("part"))
    meetings = as_guest.union(as_resident).join(nodes, "node").repartition("cell", "part").sortWithinPartitions("cell", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value

        def close(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            resident = rows["resident"].to_numpy()
            nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            own = unit_rows(_matrix(rows["embedding"].combine_chunks()))
            guests, homes = np.flatnonzero(~resident), np.flatnonzero(resident)
            near = (own[guests] @ own[homes].T >= LEAST_COSINE) & (nodes[guests][:, None] != nodes[homes])
            # A resident that does not visit the guest's cell would miss this link, so it is counted here for both.
            linked = np.flatnonzero(near.any(0))
            visitor, cell = index.visits(own[homes[linked]])
            cells = index.cells(own[guests])
            codes = len(index.books[0]) * len(index.books[1])
            back = np.isin(np.arange(len(linked)) * codes + cells[:, None], visitor * codes + cell)
            missed = near[:, linked] & ~back
            pairs = list(_groups(near))
            a = np.concatenate([nodes[guests], nodes[homes[linked]], nodes[guests[[x for x, _ in pairs]]] if pairs else nodes[:0]])
            links = np.concatenate([near @ copies[homes], copies[guests] @ missed, np.zeros(len(pairs), np.int64)])
            b = np.concatenate([a[: len(guests) + len(linked)], nodes[homes[[y for _, y in pairs]]] if pairs else nodes[:0]])
            some = (links > 0) | (a != b)
            return pa.RecordBatch.from_arrays([pa.array(x[some].astype(np.int64)) for x in (a, b, links)], ["a", "b", "links"])

        held, now = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "part")], 1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, stop in zip(starts[:-1], starts[1:]):
                if stop > start:
                    if held and now != tuple(keys[start]):
                        yield close(held)
                        held = []
                    now = tuple(keys[start])
                    held.append(batch.slice(start, stop - start))
        if held:
            yield close(held)

    found = staged(meetings.select("cell", "part", "resident", "node", "copies", "embedding")
                   .mapInArrow(compare, "a long, b long, links long"), "links")
    counts = found.groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    roots = components(found.select("a", "b")).withColumnRenamed("node", "_n")
    known = nodes.select(F.col("node").alias("_node"), "copies").join(counts, F.col("_node") == F.col("_a"), "left").join(
        roots, F.col("_node") == F.col("_n"), "left").select(
        "_node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "_node").alias("root"))
    named = staged(rows.select("vec_id", "node").join(known, F.col("node") == F.col("_node")).select("vec_id", "n_links", "root"), "named")
    smallest = named.groupBy(F.col("root").alias("_root")).agg(F.min("vec_id").alias("component_id"))
    return named.join(smallest, F.col("root") == F.col("_root")).select("vec_id", "n_links", "component_id")


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of the embeddings table with their near duplicates; the first of each group is kept."""
    return link_vectors(read_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
