"""Word tokenizing: split on runs of space, tab, CR and LF; keep tokens as is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only these four separators split words; the no-break space stays inside a
# token, as do case and punctuation.
WORD_SEPARATORS = "[ \\t\\r\\n]+"


def tokens(col: Column | str) -> Column:
    """Array of non-empty tokens of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, WORD_SEPARATORS), lambda t: t != F.lit(""))
