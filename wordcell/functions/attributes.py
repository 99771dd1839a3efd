"""Key/value attribute text, as the product loader and product table function read it.

The text is cut into tokens, maximal runs of characters outside a delimiter set, and
the tokens alternate key, value.  This is not a JSON parser: spaces are data, empty
tokens do not exist and quotes protect nothing, so an empty value or a delimiter inside
a value shifts every later pair.  A final unpaired token is dropped and a repeated key
keeps its last value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of the loader dialect: ( ) { } | " : ,
ETL_TOKEN_PATTERN = r'[^(){}|":,]+'
# Delimiters of the table-function dialect: { } | " : ,  (parentheses stay in tokens)
UDTF_TOKEN_PATTERN = r'[^{}|":,]+'

DIALECT_PATTERNS = {"etl": ETL_TOKEN_PATTERN, "udtf": UDTF_TOKEN_PATTERN}


def attribute_tokens(text: Column, dialect: str = "etl") -> Column:
    """ARRAY<STRING> of the tokens of ``text`` in the given dialect."""
    return F.regexp_extract_all(text, F.lit(DIALECT_PATTERNS[dialect]), 0)


def values_of(tokens: Column, key: str) -> Column:
    """Every value paired with ``key``, in order; empty when the key never has a value."""
    return F.filter(tokens, lambda x, i: (i % 2 == 1) & (F.get(tokens, i - 1) == F.lit(key)))


def has_key(tokens: Column, key: str) -> Column:
    return F.size(values_of(tokens, key)) > 0


def value_of(tokens: Column, key: str) -> Column:
    """The last value paired with ``key``, or NULL."""
    return F.try_element_at(values_of(tokens, key), F.lit(-1))


def attribute_map(tokens: Column) -> Column:
    """MAP<STRING,STRING> of every pair, the last value winning for a repeated key.

    Pairs are sorted by key and descending position, and the first entry per key is
    kept, which is O(n log n) per row and never trips Spark's duplicate-key check.
    """
    pairs = F.filter(
        F.transform(tokens, lambda x, i: F.struct(
            F.get(tokens, i - 1).alias("k"), (-i).alias("o"), x.alias("v"))),
        lambda p, i: i % 2 == 1,
    )
    ordered = F.sort_array(pairs)
    last_per_key = F.filter(
        ordered, lambda p, i: (i == 0) | (p["k"] != F.get(ordered, i - 1)["k"]))
    return F.map_from_entries(F.transform(last_per_key, lambda p: F.struct(p["k"], p["v"])))
