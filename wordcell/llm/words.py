"""Hashes of the words and word shingles of many texts at once, inside Spark tasks.

A word is a maximal run of bytes other than space and tab to carriage return; A-Z count
as a-z. Texts arrive as the buffers of an Arrow column, so the work is done on whole
arrays and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _byte_values() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    values = mix(letters + np.uint64(1))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
_SOLID = _VALUES != 0
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base, and of its inverse, up to an exponent below n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Block:
    """Some consecutive rows of an Arrow batch: their bytes, and where each row starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut batches into blocks of about a megabyte of text, so memory stays bounded.

    A single longer text makes a block of its own. NULL counts as an empty text.
    """
    for batch in batches:
        texts = batch.column(column)
        if not pa.types.is_large_string(texts.type) and not pa.types.is_large_binary(texts.type):
            texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"" if pa.types.is_large_binary(texts.type) else "")
        if not len(texts):
            continue
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _BLOCK_BYTES, "right")) - 1)
            stop = min(stop, len(texts))
            yield Block(
                batch.slice(start, stop - start),
                data[ends[start] : ends[stop]],
                ends[start : stop + 1] - ends[start],
            )
            start = stop


@dataclass
class Words:
    """Words of a block in order: hash, first byte, and the number of the first word of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray


def words(block: Block) -> Words:
    solid = _SOLID[block.data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = block.offsets[:-1][block.offsets[:-1] < len(solid)]
    first[heads] = solid[heads]
    starts = np.flatnonzero(first)
    if len(starts):
        power, inverse = powers_to(len(solid))
        hashes = mix(np.add.reduceat(_VALUES[block.data] * power[: len(solid)], starts) * inverse[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, starts, np.searchsorted(starts, block.offsets))


def prefixes(block: Block, found: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of each word, the whole of a shorter one."""
    ends = np.append(found.starts[1:], len(block.data))
    ends = np.minimum(found.starts + size, ends)
    hashes = np.full(len(found.starts), size, np.uint64)
    for k in range(size):
        at = found.starts + k
        hashes += np.where(at < ends, _VALUES[block.data[np.minimum(at, len(block.data) - 1)]], 0) * powers_to(size + 1)[0][k]
    return mix(hashes)


def shingles(found: Words, size: int) -> list[np.ndarray]:
    """For each row, the distinct hashes of its runs of ``size`` words, in ascending order.

    A row with fewer words has one shingle, its whole sequence; a row without words none.
    """
    hashes, n = found.hashes, len(found.hashes)
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        runs += hashes[k : n - size + 1 + k] * powers_to(size + 2)[0][k + 1]
    runs = mix(runs)
    out = []
    for start, stop in zip(found.firsts[:-1], found.firsts[1:]):
        if stop - start >= size:
            out.append(np.unique(runs[start : stop - size + 1]))
        elif stop > start:
            own = hashes[start:stop] * powers_to(size + 2)[0][1 : stop - start + 1]
            out.append(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(stop - start)])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
