"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the number of documents of each length matters for how full the sequences get, and
there are no more lengths than a sequence has tokens.  So Spark counts the lengths, the
search below decides on fillings and how often to use each, and Spark deals the documents
to them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, running_total, staged, unit
from .vocabularies import byte_level
from .words import blocks

# A filling is a tuple of lengths, and a packing lists fillings with how often each is used.
Packing = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Place each document, longest first, in the sequence where it leaves the least room."""
    rooms: list[int] = []  # ascending
    open_: dict[int, Packing] = {}

    def put(filling: tuple[int, ...], times: int, room: int) -> None:
        if times:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((filling, times))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, filling, times = capacity, (), left
            each = room // size
            full = min(times, left // each)
            put(filling + (size,) * each, full, room - each * size)
            left -= full * each
            rest = min(left, each - 1) if full < times else 0
            put(filling + (size,) * rest, int(rest > 0), room - rest * size)
            left -= rest
            if filling:
                put(filling, times - full - (rest > 0), room)
    return [one for fillings in open_.values() for one in fillings]


def least_sequences(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences than this: documents that leave too little room waste it."""
    number, tokens = np.zeros(capacity + 2, np.int64), np.zeros(capacity + 2, np.int64)
    number[sizes + 1], tokens[sizes + 1] = counts, sizes * counts
    number, tokens = np.cumsum(number), np.cumsum(tokens)  # of sizes below the index
    half = capacity // 2
    small = np.arange(half + 1)  # sizes below this are left out
    alone = number[-1] - number[capacity - small + 1]
    large = number[capacity - small + 1] - number[half + 1]
    room = large * capacity - (tokens[capacity - small + 1] - tokens[half + 1])
    more = -((room - (tokens[half + 1] - tokens[small])) // capacity)
    return int((alone + large + np.maximum(0, more)).max())


def fillings(sizes: list[int], counts: dict[int, int], room: int, tries: int) -> list[tuple[int, ...]]:
    """Ways to fill ``room``, the fullest first and of those the ones that spare short documents.

    Tries one document, then two, and so on until some fill the room, looking at no more
    than ``tries`` fillings of each number.  A filling is left out if a further document
    fits, or if a longer one could stand in for one or two of its documents.
    """

    def free(low: int, high: int, used: tuple[int, ...]) -> bool:
        """Whether a document that is not used has a size from low to high."""
        return any(counts[s] > used.count(s) for s in sizes[bisect_left(sizes, low) : bisect_right(sizes, high)])

    def extend(used: tuple[int, ...], left: int, number: int) -> Iterator[tuple[int, ...]]:
        at = bisect_right(sizes, min(left, used[-1]) if used else left)
        for size in reversed(sizes[:at]):
            if counts[size] > used.count(size):
                if number > 1:
                    yield from extend((*used, size), left - size, number - 1)
                else:
                    yield (*used, size)
                    return

    def beaten(used: tuple[int, ...]) -> bool:
        left = room - sum(used)
        pairs = {a + b for i, a in enumerate(used) for b in used[i + 1 :]}
        return free(1, left, used) or any(free(s + 1, s + left, used) for s in set(used)) or any(free(s, s + left, used) for s in pairs)

    found: list[tuple[int, ...]] = []
    for number in count(1):
        some = list(islice(extend((), room, number), tries))
        found += [one for one in some if not beaten(one)]
        if not some or any(sum(one) == room for one in found):
            return sorted(found, key=lambda one: (-sum(one), len(one), -one[-1]))


def pack_lengths(counts: dict[int, int], capacity: int, steps: int = 2_000, tries: int = 1_000, width: int = 4) -> Packing:
    """Bin completion: complete the sequence of the longest document left, again and again, and branch on how.

    What each of the ``width`` first fillings leaves is packed by best fit: that gives a
    packing to beat, and the order in which to try them.  A branch ends when the room it
    has wasted rules out a packing with fewer sequences.  A filling is used as often as
    the documents allow, so a large corpus takes no more steps than a small one.
    ``steps``, ``tries`` and ``width`` bound the search, not the documents: all are
    packed, by the best packing found.
    """

    def total(packing: Packing) -> int:
        return sum(times for _, times in packing)

    def bound(left: dict[int, int]) -> int:
        return least_sequences(np.array(list(left), np.int64), np.array(list(left.values()), np.int64), capacity) if left else 0

    best = best_fit(counts, capacity)
    fewest, least, stack = total(best), bound(counts), [(counts, (), 0)]
    while stack and fewest > least and steps > 0:
        left, packed, used = stack.pop()
        if not left or used + bound(left) >= fewest:
            continue
        sizes = sorted(left)
        longest, branches = sizes[-1], []
        others = left | {longest: left[longest] - 1}
        for filling in (fillings(sizes, others, capacity - longest, tries) or [()])[:width]:
            filling = (longest, *filling)
            times = min(left[s] // filling.count(s) for s in filling)
            after = {s: n for s in sizes if (n := left[s] - times * filling.count(s))}
            rest = best_fit(after, capacity)
            steps -= 1
            # The way here is a chain of (earlier part, filling, times).
            branches.append((used + times + total(rest), after, (packed, filling, times), used + times))
            if branches[-1][0] < fewest:
                fewest, best, part = branches[-1][0], rest, branches[-1][2]
                while part:
                    best, part = [*best, part[1:]], part[0]
        branches.sort(key=lambda branch: branch[0], reverse=True)
        stack += [branch[1:] for branch in branches]
    return best


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id") -> DataFrame:
    """Encode documents and cut those of more than ``capacity`` tokens: (key, piece, start, length, ids).

    Each document ends with ``end_id``; a NULL text is empty.  All pieces of a document
    but the first have ``capacity`` tokens.  ``ids`` holds unsigned 32-bit little-endian
    integers.  Other columns are ignored; repeated rows stay.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_level(tokenizer)
        for block in blocks(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row in range(block.rows.num_rows):
                own = np.array([*vocabulary.encode(block.text(row).decode("utf-8", "replace"), special=True), end_id], "<u4")
                stops = range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(own[start:stop].tobytes())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(key).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of each piece and its place there.

    ``length`` must lie between 1 and ``capacity``.  The columns ``order`` decide which of
    equally long pieces goes where; they may be NULL or repeat.  An empty table stays empty.
    """
    rows = staged(pieces.select("*", unit(F.xxhash64(*order)).alias("_at"), F.lit(1).cast("long").alias("_one")), "pieces")
    # One row per length: at most ``capacity``.
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {size: [] for size in counts}
    dealt, first = dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, capacity):
        offset = 0
        for size in filling:
            slots[size].append((dealt[size], first, offset))
            dealt[size] += times
            offset += size
        first += times
    plan, columns = {size: np.array(own, np.int64).T for size, own in slots.items()}, pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                starts, firsts, offsets = plan[size]
                slot = np.searchsorted(starts, ranks[own] - 1, "right") - 1
                sequence[own] = firsts[slot] + ranks[own] - 1 - starts[slot]
                offset[own] = offsets[slot]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    ranked = running_total(rows, "_one", "length", "_at", ["_at", *order], "_rank").select(*columns, "_rank")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with the byte-level vocabulary in TOKENIZER_DIR."""
    pieces = document_pieces(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                             end_id=2, capacity=1024)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests, 1024, ["doc_id", "piece", "ids_crc32"])
