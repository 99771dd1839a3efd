"""Named queries over the ``text_lines`` table (one row per line of a text file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search
from ..operators import text as ops
from ..storage import new_path, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: line_id, position, word."""
    return ops.tokenize(_lines(spark, tables_dir).select("line_id", "line"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token over all lines."""
    return ops.word_count(_lines(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each file."""
    return ops.term_frequencies(_lines(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the files holding it with the count in each, ordered by file."""
    return ops.inverted_index(_lines(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token, the number of files holding it and its total occurrences."""
    return ops.document_frequency(_lines(spark, tables_dir))


def file_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, bytes, tokens and distinct words."""
    return ops.file_word_totals(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return ops.approx_distinct_words(_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least a thousandth of all token occurrences."""
    return ops.frequent_words(_lines(spark, tables_dir), support=0.001)


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts exported in global byte order of the word, read back.

    ``orderBy`` range-partitions on the word, so part files in name order, each read
    top to bottom, ascend strictly: the single-reducer output, written in parallel.
    """
    out = new_path(spark, "sorted_word_count")
    ops.word_count(_lines(spark, tables_dir)).orderBy("word").write.parquet(out)
    return spark.read.schema("word STRING, count BIGINT").parquet(out)


# Expected results as DuckDB SQL, for the exact text queries, over a view named text_lines.
TOKENS_SQL = r"""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines) t,
     range(1, len(toks) + 1) r(pos)
"""

WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

TERM_FREQUENCIES_SQL = r"""
SELECT word, path, CAST(count(*) AS BIGINT) AS tf
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, path
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS files, CAST(sum(tf) AS BIGINT) AS count
FROM ({TERM_FREQUENCIES_SQL}) GROUP BY word
"""

INVERTED_INDEX_TEXT_SQL = f"""
SELECT word, string_agg(path || ':' || tf, ';' ORDER BY encode(path)) AS postings_text
FROM ({TERM_FREQUENCIES_SQL}) GROUP BY word
"""

FILE_WORD_TOTALS_SQL = r"""
WITH lines AS (
  SELECT path, CAST(count(*) AS BIGINT) AS lines,
         CAST(coalesce(sum(octet_length(encode(line)) + 1), 0) AS BIGINT) AS bytes,
         CAST(coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0) AS BIGINT) AS tokens
  FROM text_lines GROUP BY path),
words AS (
  SELECT path, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
  FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY path)
SELECT l.path, lines, bytes, tokens, CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words
FROM lines l LEFT JOIN words w ON l.path = w.path
"""


def write_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``word TAB count`` lines into a new run directory, read back."""
    from ..sources.text import read_key_values, write_key_values as write
    run_root = new_path(spark, "key_values")
    out = write(ops.word_count(_lines(spark, tables_dir)), "word", "count", run_root, mode="new-run",
                run_id="run-1")
    return read_key_values(spark, out)


def write_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL line exported as a text dataset with a replication factor, read back."""
    from ..sources.text import read_lines, write_lines as write
    out = write(_lines(spark, tables_dir), "line", new_path(spark, "lines"), {"dfs.replication": "1"})
    return read_lines(spark, out)


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of every file, ties broken by word."""
    return ops.top_words(_lines(spark, tables_dir), k=10)


TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, CAST(rank AS INTEGER) AS rank, word, tf FROM (
  SELECT path, word, tf, row_number() OVER (PARTITION BY path ORDER BY tf DESC, encode(word)) AS rank
  FROM ({TERM_FREQUENCIES_SQL}))
WHERE rank <= 10
"""


# Parameters of the example searches.
SEARCHES = ("Public License, version 2.", "Copyright reserved. Page", "that the Example")
PREFIX = "th"


def search_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten files that match each example search best, from a newly written index."""
    index = search.write_search_index(_lines(spark, tables_dir), new_path(spark, "search-index"))
    return search.search_files(spark, index, SEARCHES)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that stand next to each other at least five times, with how much chance explains."""
    pairs = new_path(spark, "word-pairs")
    ops.word_pairs(_lines(spark, tables_dir)).write.parquet(pairs)
    return ops.collocations(spark.read.schema("first STRING, second STRING, count BIGINT").parquet(pairs))


def postings_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index of all words that begin with th."""
    return ops.postings_by_prefix(_lines(spark, tables_dir), PREFIX)


SEARCH_FILES_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
docs AS (SELECT path, sum(tf) AS length FROM tf GROUP BY path),
total AS (SELECT count(*) AS n, avg(length) AS mean FROM docs),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(query, '[^ \\t\\n\\r\\f]+')) AS word
          FROM (SELECT unnest([{", ".join(f"'{q}'" for q in SEARCHES)}]) AS query)),
scores AS (
  SELECT query, path, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                                / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN tf USING (word) JOIN df USING (word) JOIN docs USING (path), total GROUP BY query, path)
SELECT query, CAST(rank AS INTEGER) AS rank, path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, encode(path)) AS rank FROM scores)
WHERE rank <= 10
"""

WORD_COLLOCATIONS_SQL = r"""
WITH pairs AS (
  SELECT toks[i] AS first, toks[i + 1] AS second, count(*) AS count
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines) t, range(1, len(toks)) r(i)
  GROUP BY ALL)
SELECT first, second, CAST(count AS BIGINT) AS count,
       log2(count * (SELECT sum(count) FROM pairs)
            / (CAST(sum(count) OVER (PARTITION BY first) AS DOUBLE) * sum(count) OVER (PARTITION BY second))) AS pmi
FROM pairs QUALIFY count >= 5
"""

POSTINGS_BY_PREFIX_TEXT_SQL = f"SELECT * FROM ({INVERTED_INDEX_TEXT_SQL}) WHERE starts_with(word, '{PREFIX}')"
