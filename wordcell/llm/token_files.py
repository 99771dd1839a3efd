"""Encode documents into flat files of token ids, and read them back memory-mapped.

A folder of token files holds three files for each part: ``.ids``, unsigned 16-bit
integers (32-bit if the vocabulary needs them); ``.ends``, signed 64-bit offsets of the
end of each document in its part, counted in ids; and ``.keys``, the documents' keys as
signed 64-bit integers.  All are little-endian.  ``parts.parquet`` lists the parts in
order with the ids and documents before each, from which any document's place in the
whole corpus follows.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import new_path, read_documents
from .vocabularies import byte_letters
from .words import blocks

_NO_KEY = -(1 << 63)
_CACHED_WORDS = 1_000_000
_READ_IDS = 1 << 22
_encoders: dict[tuple[str, str], "Encoder"] = {}


class Encoder:
    """Encodes white-space separated words one at a time, remembering those seen before.

    Right for tokenizers that drop white space and never join across it; far faster than
    encoding whole texts, since most words repeat.  New words in Latin script are cut into
    pieces as the tokenizer's file says, and these are remembered too.
    """

    def __init__(self, path: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype, self.known = Tokenizer.from_file(path), dtype, {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"].encode() for token in spec["added_tokens"]]
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        normal = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
        known = [step["type"] for step in steps] == ["Split", "ByteLevel"] and normal == ["NFC", "Replace", "Lowercase"]
        self.cut = regex.compile(steps[0]["pattern"]["Regex"]) if known else None
        self.pieces = _Pieces(self.tokenizer.model, self.tokenizer.get_vocab_size(), dtype)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as little-endian integers."""
        split = [text.split() for text in texts]  # of bytes: at ASCII white space only
        if len(self.known) > _CACHED_WORDS:
            self.known = {}
            self.pieces.clear()
        new = list(set().union(*split) - self.known.keys())
        # Letters up to U+024F change case one by one and have a single form.
        cut, piece, others = self.cut, self.pieces.__getitem__, []
        if cut is None or any(token in text for token in self.special for text in texts):
            new, others = [], [(word, word.decode("utf-8", "replace")) for word in new]
        for word in new:
            text = word.decode("utf-8", "replace")
            if text.isprintable() and (text.isascii() or max(text) < "\u0250"):
                self.known[word] = b"".join(map(piece, cut.findall(text.lower())))
            else:
                others.append((word, text))
        codes = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        self.known.update((word, np.array(c.ids, self.dtype).tobytes()) for (word, _), c in zip(others, codes))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


class _Pieces(dict):
    """The ids of pieces that the tokenizer never cuts before merging, found when first asked for."""

    def __init__(self, model, model_size: int, dtype: str):
        self.model, self.letters = model, {byte: letter for letter, byte in byte_letters().items()}
        self.codes = [np.array(i, dtype).tobytes() for i in range(model_size)]

    def __missing__(self, piece: str) -> bytes:
        own = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        self[piece] = ids = b"".join([self.codes[token.id] for token in self.model.tokenize(own)])
        return ids


def _encoder(path: str, dtype: str) -> Encoder:
    """The encoder of this worker process; later tasks find its words again."""
    if (path, dtype) not in _encoders:
        _encoders[path, dtype] = Encoder(path, dtype)
    return _encoders[path, dtype]


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if urlsplit(folder).scheme else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Encode every text and write the ids in ascending order of ``key``; returns the list of parts.

    Each document ends with ``end_id``.  A NULL text is empty; a NULL key sorts first and
    is stored as the smallest integer.  Rows with equal keys follow one another by a hash
    of their text.  ``folder`` must be a new one that all executors reach.  Each task
    writes files of its own name, and only those of finished tasks are listed, so
    a lost executor leaves no trace in the result.
    """
    from tokenizers import Tokenizer

    dtype = "<u2" if max(end_id, Tokenizer.from_file(tokenizer).get_vocab_size() - 1) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, dtype)
        fs, root = _filesystem(folder)
        fs.create_dir(root)
        name, end, ends, keys, first = uuid.uuid4().hex, np.array([end_id], dtype).tobytes(), [0], [], None
        out = None
        for block in blocks(batches):
            out = out or fs.open_output_stream(f"{root}/{name}.ids")
            first = block.rows.column("part")[0].as_py() if first is None else first
            ids = encoder.encode([block.text(i) for i in range(block.rows.num_rows)])
            for one in ids:
                out.write(one + end)
                ends.append(ends[-1] + len(one) // len(end) + 1)
            keys.append(block.rows.column(key).cast(pa.int64()).fill_null(_NO_KEY).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        for suffix, values in (("ends", np.array(ends[1:], "<i8")), ("keys", np.concatenate(keys).astype("<i8"))):
            with fs.open_output_stream(f"{root}/{name}.{suffix}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [first], "name": [name], "docs": [len(ends) - 1], "ids": [ends[-1]]})

    rows = docs.select(key, F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("tie"))
    ordered = (rows.repartitionByRange(F.col(key).asc_nulls_first(), "tie")
               .sortWithinPartitions(F.col(key).asc_nulls_first(), "tie")
               .select(key, "text", F.spark_partition_id().alias("part")))
    parts = ordered.mapInArrow(write, "part long, name string, docs long, ids long")
    parts.write.parquet(f"{folder}/written.parquet")
    # A row for each part: the prefix sums give every part its base.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.sparkSession.read.parquet(f"{folder}/written.parquet").select(
        "*", F.lit(dtype).alias("type"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("docs", "ids")])
    parts.write.parquet(f"{folder}/parts.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/parts.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, and the checksum is that of the
    ids as 32-bit little-endian integers.  Local files are memory-mapped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(folder)
        local = fs.type_name == "local"

        def load(name: str, dtype: str) -> np.ndarray:
            if local:
                return np.memmap(f"{root}/{name}", dtype, "r")
            with fs.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read(), dtype)

        for part in (row for batch in batches for row in batch.to_pylist()):
            ids, ends, keys = (load(f"{part['name']}.{s}", t) for s, t in (("ids", part["type"]), ("ends", "<i8"), ("keys", "<i8")))
            for at in range(0, len(ends), 10_000):
                stops = np.asarray(ends[at : at + 10_000])
                starts = np.concatenate(([ends[at - 1] if at else 0], stops[:-1]))
                sums = []
                for a, b in zip(starts.tolist(), stops.tolist()):
                    total = 0
                    for c in range(a, b, _READ_IDS):
                        total = zlib.crc32(ids[c : min(b, c + _READ_IDS)].astype("<u4"), total)
                    sums.append(total)
                own = np.asarray(keys[at : at + 10_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == _NO_KEY), pa.array(starts + part["ids_before"]), pa.array(stops - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{folder}/parts.parquet")
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents through token files, with the word-level vocabulary in TOKENIZER_DIR."""
    folder = new_path(spark, "tokens")
    write_token_files(read_documents(spark, tables_dir), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder)
