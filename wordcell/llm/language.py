"""Tell the language of a text by how well samples of each language help to compress it."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, unit
from .words import blocks

#: Texts read for each language to fill its dictionary, on average; a larger corpus is sampled by hash.
SAMPLED_TEXTS = 400
_SAMPLED_CHARS = 2_000
_DICTIONARY_BYTES = 1 << 16
_PIECE_BYTES = 4_000
_LEVEL = 6
#: Below this margin, as a share of the second smallest size, the answer counts as unsure.
_SURE_MARGIN = 0.02
_FULL_MARGIN = 0.1
_OTHER = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """The words of a text in lower case; nothing if it has no letter, only signs such as ½."""
    found = _OTHER.sub(" ", text.lower()).strip()
    return found.encode("utf-8", "replace") if any(map(str.isalpha, found)) else b""


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A raw-content dictionary of each language in (text, lang), the most frequent language first.

    Reads about SAMPLED_TEXTS texts of each language, chosen by a hash, so what reaches
    the driver is bounded.  Each of them gives the dictionary an equal share.  Rows without text or language are ignored.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], min(1.0, SAMPLED_TEXTS / row["count"])).otherwise(share)
    sample = rows.where(unit(F.xxhash64(F.lit("sample"), "text")) <= share).select("lang", F.left("text", F.lit(_SAMPLED_CHARS)))
    texts = defaultdict(set)
    for lang, text in sample.collect():
        texts[lang].add(_letters(text))
    ordered = sorted(counts, key=lambda row: (-row["count"], row["lang"]))
    shares = {lang: _DICTIONARY_BYTES // len(own) for lang, own in texts.items()}
    return {row["lang"]: b" ".join(text[: shares[row["lang"]]] for text in sorted(texts[row["lang"]], key=zlib.crc32))
            for row in ordered if row["lang"] in shares}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id") -> DataFrame:
    """The language of each whole text: (doc_id, lang, score, sure).

    A text is compressed piece by piece with every language's dictionary; the smallest
    total wins, a tie goes to the language listed first.  ``score`` grows from 0 to 1 with
    the margin over the second, and ``sure`` is false where the margin is narrow.  A text
    that is NULL or has no letter gets ``und`` and 0, and so does every text when there are no
    dictionaries.  Repeated rows get equal answers; other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = {}
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=_LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
        for block in blocks(batches):
            langs, scores = [], []
            for row in range(block.rows.num_rows):
                text = _letters(block.text(row).decode("utf-8", "replace"))
                pieces = [text[at : at + _PIECE_BYTES] for at in range(0, len(text), _PIECE_BYTES)]
                sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), place, lang)
                               for place, (lang, c) in enumerate(compressors.items())) if pieces else []
                langs.append(sizes[0][2] if sizes else "und")
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else float(bool(sizes))
                scores.append(min(1.0, margin / _FULL_MARGIN))
            sure = [score >= _SURE_MARGIN / _FULL_MARGIN for score in scores]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(key), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure)],
                [key, "lang", "score", "sure"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(identify, f"`{key}` {kind}, lang string, score double, sure boolean")


def held_out() -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the language learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    found = identify_languages(docs, fit_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "sure")
