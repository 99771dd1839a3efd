"""Find toxic passages: maximal scoring runs of words whose log-odds come from labelled documents.

A word stands for itself by its first bytes, so inflected forms count together.  Scores
of ordinary words are slightly negative, those of words typical of toxic documents
positive; the maximal runs with a positive total are the passages (Ruzzo and Tompa).
How surprising a run is in a text of its length follows from the extreme-value
distribution of such runs in clean documents, and a logistic curve turns that into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .language import held_out
from .tables import read_documents, read_table, staged, unit
from .words import Block, Words, blocks, prefixes, shingles, words

#: Labelled documents that a model is fitted on, on average; more are sampled by hash.
FITTED_DOCUMENTS = 40_000
#: Word beginnings, in bytes, from the most to the least specific.
_BEGINNINGS = (6, 5)
_PRIOR_DOCUMENTS = 1.0
_ORDINARY = -0.1
THRESHOLD = 0.3


@dataclass
class Model:
    """Log-odds of the word beginnings typical of toxic texts, and the calibration of runs."""

    tokens: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    rate: float = 1e-6
    slope: float = 1.0
    offset: float = -1.0

    def scores(self, block: Block, found: Words) -> np.ndarray:
        """The log-odds of each word: those of its longest known beginning."""
        out = np.full(len(found.hashes), _ORDINARY)
        if len(self.tokens):
            for size in reversed(_BEGINNINGS):
                tokens = prefixes(block, found, size)
                at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
                known = self.tokens[at] == tokens
                out[known] = self.odds[at[known]]
        return out

    def surprise(self, runs: list[tuple[int, int, float]], n_words: int) -> float:
        """The normalised scores of the significant runs of a text, added up."""
        expected = np.log(self.rate * max(n_words, 1))
        return sum(max(0.0, self.decay * score - expected) for *_, score in runs)

    def probability(self, surprise: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -30, 30))))


def maximal_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (first, past last, total) of a sequence, in linear time.

    No run can be extended or shortened to a higher total, and none overlaps another.
    Only positive entries start or end a run, so only they are visited.
    """
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    runs: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, low, high = at, float(totals[at]), float(totals[at + 1])
        while True:
            # The last earlier run that starts lower; each run knows its own, so runs are skipped only once.
            back = len(runs) - 1
            while back >= 0 and runs[back][2] >= low:
                back = runs[back][4]
            if back < 0 or runs[back][3] >= high:
                break
            first, low = runs[back][0], runs[back][2]
            del runs[back:]
        runs.append((first, at + 1, low, high, back))
    return [(first, stop, high - low) for first, stop, low, high, _ in runs]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle hash of each text, which near copies mostly share."""
    for block in blocks(batches):
        least = [int(own[0].view(np.int64)) if len(own) else 0 for own in shingles(words(block), 5)]
        yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(least, pa.int64())], [*block.rows.schema.names, "sketch"])


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of a bounded number of labelled documents, one of each group of copies.

    Many copies of a text would make all its words look typical of its label.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    total = known.count()
    part = known.where(unit(F.xxhash64(F.lit("sample"), "doc_id")) <= min(1.0, FITTED_DOCUMENTS / max(total, 1)))
    # Bounded by FITTED_DOCUMENTS.
    rows = staged(docs.select("doc_id", "text").join(F.broadcast(part), "doc_id").select("doc_id", "text", "toxic").mapInArrow(
        _sketch, "doc_id long, text string, toxic long, sketch long"), "sample")
    first = rows.groupBy("sketch").agg(F.min("doc_id").alias("doc_id"))
    return rows.join(F.broadcast(first), ["sketch", "doc_id"]).select("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn word scores and their calibration from documents with a label (doc_id, toxic 0 or 1)."""
    sample = _sample(docs, labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = words(block)
            row = np.repeat(np.arange(block.rows.num_rows), np.diff(found.firsts))
            toxic = block.rows.column("toxic").to_numpy() > 0
            for size in _BEGINNINGS:
                tokens = prefixes(block, found, size)
                order = np.lexsort((row, tokens))
                own_row, own = row[order], tokens[order]
                # Once for each document, so a word that one document repeats is no evidence.
                new = np.append(True, (own[1:] != own[:-1]) | (own_row[1:] != own_row[:-1]))[: len(own)]
                tokens, inverse = np.unique(own[new], return_inverse=True)
                found_toxic = toxic[own_row[new]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.view(np.int64)), pa.array(np.bincount(inverse, found_toxic, len(tokens))),
                     pa.array(np.bincount(inverse, ~found_toxic, len(tokens)))], ["token", "toxic", "clean"])

    documents = {row["toxic"]: float(row["count"]) for row in
                 sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    n_toxic, n_clean = documents.get(1, 0.0), documents.get(0, 0.0)
    if not n_toxic or not n_clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0))
    counts = staged(sample.mapInArrow(count, "token long, toxic double, clean double").groupBy("token").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "beginnings")
    share = n_toxic / (n_toxic + n_clean)
    # The Dirichlet prior adds _PRIOR_DOCUMENTS to each token, split between the labels as the sample is.
    toxic, clean = F.col("toxic") + _PRIOR_DOCUMENTS * share, F.col("clean") + _PRIOR_DOCUMENTS * (1 - share)
    odds = F.log(toxic / (n_toxic + _PRIOR_DOCUMENTS - toxic)) - F.log(clean / (n_clean + _PRIOR_DOCUMENTS - clean))
    # Twice the log-likelihood ratio of the token's own split against the sample's.  Among v tokens that
    # are independent of the label, the largest is about 2 log v, so chance finds hardly any above that.
    seen = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0))
    least = 2 * float(np.log(max(2, counts.where("toxic + clean > 1").count())))
    # The sample bounds the vocabulary, and few of its tokens are typical.
    typical = counts.where((F.col("toxic") > share * seen) & (ratio >= least)).select("token", odds.alias("odds")).toArrow()
    tokens, odds = typical["token"].to_numpy().view(np.uint64), typical["odds"].to_numpy()
    order = np.argsort(tokens)
    return _calibrate(sample, Model(tokens[order], odds[order]))


def _calibrate(sample: DataFrame, model: Model) -> Model:
    """Fit the runs of clean documents, then the probability of a label given the surprise."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = words(block)
            scores = model.scores(block, found)
            runs = [maximal_runs(scores[a:b]) for a, b in zip(found.firsts[:-1], found.firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("toxic").cast(pa.int64()), pa.array(np.diff(found.firsts)),
                 pa.array([[score for *_, score in own] for own in runs], pa.list_(pa.float64()))],
                ["toxic", "n_words", "runs"])

    # A few numbers for each document of the bounded sample.
    rows = sample.mapInArrow(measure, "toxic long, n_words long, runs array<double>").collect()
    chance = [score for row in rows if row["toxic"] == 0 for score in row["runs"]]
    clean_words = sum(row["n_words"] for row in rows if row["toxic"] == 0)
    model.decay = 1 / max(1.0, float(np.mean(chance))) if chance else 1.0
    model.rate = (len(chance) + 1) / max(clean_words, 1)
    x = np.array([model.surprise([(0, 0, s) for s in row["runs"]], row["n_words"]) for row in rows])
    y = np.array([float(row["toxic"] > 0) for row in rows])
    weights = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):  # Newton's method with a small ridge, which keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.offset = float(max(weights[0], 0.0)), float(weights[1])
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The toxicity of each whole text: (doc_id, score, passages).

    ``score`` is the probability, 0 to 1, of a toxic label; ``passages`` holds the runs of
    toxic words as (first word, words, total log-odds).  A NULL or empty text has no
    passage and the lowest score.  Repeated rows get equal scores; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = words(block)
            scores = model.scores(block, found)
            runs = [maximal_runs(scores[a:b]) for a, b in zip(found.firsts[:-1], found.firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"),
                 pa.array([model.probability(model.surprise(own, n)) for own, n in zip(runs, np.diff(found.firsts))], pa.float64()),
                 pa.array([[{"first": a, "words": b - a, "odds": s} for a, b, s in own] for own in runs],
                          pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64()), ("odds", pa.float64())])))],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<first: long, words: long, odds: double>>")


def fit_tables(spark: SparkSession, tables_dir: str) -> Model:
    """The model of the labels table, learned from the documents that are not held out."""
    docs = read_documents(spark, tables_dir)
    return fit(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their toxicity."""
    found = score_toxicity(read_documents(spark, tables_dir), fit_tables(spark, tables_dir))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
