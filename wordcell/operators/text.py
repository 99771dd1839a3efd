"""Word statistics over text lines.

All of these start from the same tokenization (``functions.tokens``) and aggregate
with ``groupBy``, so Spark combines counts map-side before the shuffle: a word as
common as "the", or one shared file holding a tenth of all lines, costs one partial
row per task rather than one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import tokens

# About so many lines are counted by one task, so that its counts fit in memory however large the table is.
_TASK_LINES = 40_000


def tokenize(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, 0-based ``position`` and ``word``."""
    return df.select(*keep, F.posexplode(tokens(text)).alias("position", "word"))


def words(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence with the ``keep`` columns, without positions."""
    return df.select(*keep, F.explode(tokens(text)).alias("word"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """(word, count BIGINT): occurrences of every token, words compared exactly."""
    return words(df, text).groupBy("word").count()


def term_frequencies(df: DataFrame, doc: str = "path", text: str = "line") -> DataFrame:
    """(word, doc, tf BIGINT): occurrences of each word within each document."""
    return (words(df, text, keep=(doc,))
            .groupBy("word", doc).agg(F.count(F.lit(1)).alias("tf"))
            .select("word", doc, "tf"))


def task_count(df: DataFrame) -> int:
    """Among how many tasks to divide these lines, which are counted here and now."""
    return 1 + df.count() // _TASK_LINES


def part_frequencies(df: DataFrame, tasks: int, doc: str = "path", text: str = "line") -> DataFrame:
    """(word, doc, tf) of each part of a document; a word has a row in every part that holds it.

    A part is what a document has among ``_TASK_LINES`` lines read in a row.  Lines are dealt
    out by part before they are split into words, so a reading task passes them on and holds
    no counts, and a document with a tenth of all lines is counted by many tasks.
    """
    block = F.floor(F.monotonically_increasing_id() / _TASK_LINES)
    part = F.struct(F.col(doc).alias("doc"), block.alias("block")).alias("part")
    dealt = df.select(part, text).repartition(tasks, "part")
    return term_frequencies(dealt, "part", text).select("word", F.col("part.doc").alias(doc), "tf")


def add_parts(parts: DataFrame, doc: str = "path") -> DataFrame:
    """(word, doc, tf) of whole documents, without a shuffle where ``parts`` are partitioned by word."""
    return parts.groupBy("word", doc).agg(F.sum("tf").alias("tf"))


def render_postings(postings: Column, doc: str = "path") -> Column:
    """``doc:tf`` entries joined by ';' with no final ';'."""
    return F.array_join(
        F.transform(postings, lambda p: F.concat(p[doc].cast("string"), F.lit(":"), p["tf"].cast("string"))),
        ";")


def postings_from_frequencies(tf: DataFrame, doc: str = "path") -> DataFrame:
    """(word, postings ARRAY<STRUCT<doc, tf>> sorted by doc, postings_text).

    One array per word is the requested shape, so its size is the number of documents
    holding the word; the row form of the same data is ``term_frequencies``.
    """
    grouped = tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc), F.col("tf")))).alias("postings"))
    return grouped.select("word", "postings", render_postings(F.col("postings"), doc).alias("postings_text"))


def postings_by_prefix(df: DataFrame, prefix: str, doc: str = "path", text: str = "line") -> DataFrame:
    """The rows of the inverted index whose word begins with ``prefix``, taken literally.

    Other words are left out before the shuffle.
    """
    own = F.explode(F.filter(tokens(text), lambda word: word.startswith(prefix))).alias("word")
    tf = df.select(doc, own).groupBy("word", doc).agg(F.count(F.lit(1)).alias("tf"))
    return postings_from_frequencies(tf, doc)


def word_pairs(df: DataFrame, text: str = "line") -> DataFrame:
    """(first, second, count) of every two tokens that stand next to each other in a line, in that order."""
    split = df.select(tokens(text).alias("t"))
    pair = F.explode(F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first"),
                                  F.slice("t", 2, F.size("t")).alias("second")))
    return split.select(pair.alias("p")).groupBy("p.first", "p.second").count()


def collocations(pairs: DataFrame, least: int = 5) -> DataFrame:
    """(first, second, count, pmi): how much more often two words are neighbours than chance has it.

    ``pmi`` is log2(count * all / (count of pairs with this first * of pairs with this
    second)).  Pairs that occur fewer than ``least`` times are left out, but count in all
    totals.  ``pairs`` is read four times; pass a written table.
    """
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("f"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("s"))
    total = pairs.agg(F.sum("count").cast("double")).scalar()
    pmi = F.log2(F.col("count") * total / (F.col("f").cast("double") * F.col("s")))
    return (pairs.where(F.col("count") >= least).join(firsts, "first").join(seconds, "second")
            .select("first", "second", "count", pmi.alias("pmi")))


def inverted_index(df: DataFrame, doc: str = "path", text: str = "line", tasks: int | None = None) -> DataFrame:
    """For each word, the documents holding it with the count in each, ordered by document.

    Counts the lines of ``df`` at once to divide them among tasks, unless ``tasks`` says how many.
    """
    tasks = tasks or task_count(df)
    parts = part_frequencies(df, tasks, doc, text).repartition(tasks, "word")
    return postings_from_frequencies(add_parts(parts, doc), doc)


def document_frequency(df: DataFrame, doc: str = "path", text: str = "line") -> DataFrame:
    """(word, files, count): documents containing each word and its total occurrences."""
    return (term_frequencies(df, doc, text)
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("tf").alias("count")))


def file_word_totals(df: DataFrame, doc: str = "path", text: str = "line") -> DataFrame:
    """Per document: lines (NULL lines included), bytes, tokens and distinct words.

    ``bytes`` counts each non-NULL line's UTF-8 length plus one line end.  Line
    statistics need no tokenizing; token and distinct-word totals come from the
    (doc, word) partial counts, so each line is tokenized once.  Both sides are one
    row per document before they are joined.
    """
    line_stats = df.groupBy(doc).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length(text) + 1), F.lit(0)).cast("bigint").alias("bytes"))
    word_stats = (term_frequencies(df, doc, text).groupBy(doc)
                  .agg(F.sum("tf").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")))
    return (line_stats.join(word_stats, doc, "left")
            .select(doc, "lines", "bytes",
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def token_total(df: DataFrame, text: str = "line") -> DataFrame:
    """One row, ``n``: the number of token occurrences, computed without a shuffle of words."""
    return df.agg(F.coalesce(F.sum(F.size(tokens(text))), F.lit(0)).cast("bigint").alias("n"))


def approx_distinct_words(df: DataFrame, text: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row, ``words_estimate``: a HyperLogLog++ estimate of the distinct tokens.

    With ``rsd`` = 1% relative standard deviation, a 5% error bound is five standard
    deviations; the sketch has a fixed size whatever the input.
    """
    return words(df, text).agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def frequent_words(df: DataFrame, text: str = "line", support: float = 0.001) -> DataFrame:
    """(word, count_estimate): every word making up at least ``support`` of all tokens.

    The counts are the exact per-word counts, so they satisfy any one-sided error
    bound.  The total is a scalar subquery over the same word counts, whose shuffle
    Spark reuses, so the text is tokenized once and no row is joined to a global value.
    """
    counts = word_count(df, text)
    total = counts.agg(F.sum("count")).scalar()
    return (counts
            .filter(F.col("count") >= F.lit(support) * total)
            .select("word", F.col("count").alias("count_estimate")))


def top_words(df: DataFrame, k: int = 10, doc: str = "path", text: str = "line", salt: int = 32) -> DataFrame:
    """(doc, rank, word, tf): the ``k`` most frequent words of each document.

    Ties are broken by word in byte order.  Ranking is salted: words of a document are
    first ranked within ``salt`` hash buckets, keeping each bucket's top ``k``, and only
    those candidates are ranked per document.  The result is exact (a document's top
    ``k`` lies within its buckets' top ``k``), and a document with a huge vocabulary is
    ranked by many tasks instead of one.
    """
    from pyspark.sql import Window
    by_count = [F.col("tf").desc(), F.col("word")]
    tf = term_frequencies(df, doc, text).withColumn("_s", F.pmod(F.xxhash64("word"), F.lit(salt)))
    local = (tf.withColumn("_r", F.row_number().over(Window.partitionBy(doc, "_s").orderBy(*by_count)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(doc).orderBy(*by_count)))
    return ranked.where(F.col("rank") <= k).select(doc, "rank", "word", "tf")
