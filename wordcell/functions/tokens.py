"""Whitespace tokens as native Spark expressions.

A token is a maximal run of characters other than space, tab, LF, CR and form feed.
Vertical tab, no-break space, punctuation and case stay inside tokens, so ``\\s``
(which also matches vertical tab) must not be used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one token is a run of characters that are not one of the five separators.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``text``; NULL text gives NULL, which explodes to no rows."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)
