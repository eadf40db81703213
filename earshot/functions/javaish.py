"""Java string semantics expressed with built-in Spark SQL functions.

The saved formats this library reads and writes were produced by JVM code
that keyed users by ``String.trim()`` and hashed them with
``String.hashCode()``.  Both are reproduced here as pure Column expressions,
so they stay inside the JVM and need no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's trim() strips every char <= U+0020 at both ends; Spark's trim() only
# strips spaces.  \z anchors at the very end (``$`` would also match before a
# final line terminator).
_JAVA_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: Column | str) -> Column:
    """Trim like ``java.lang.String.trim``: no-break spaces are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _JAVA_TRIM_PATTERN, "")


# s[0]*31^(n-1) + ... + s[n-1] over UTF-16 code units, wrapped to a signed
# 32-bit int.  The string is encoded as UTF-16BE, each 4-hex-digit group is
# one code unit (so surrogate pairs count twice, as in Java).
_JAVA_HASH_SQL = (
    "aggregate("
    "regexp_extract_all(hex(encode({c}, 'UTF-16BE')), '.{{4}}', 0), 0L, "
    "(h, u) -> (h * 31 + CAST(conv(u, 16, 10) AS BIGINT)) % 4294967296L, "
    "h -> CAST(IF(h >= 2147483648L, h - 4294967296L, h) AS INT))"
)


def java_hash_code(col_name: str) -> Column:
    """``String.hashCode()`` of a string column, as a signed 32-bit int.

    This runs as an interpreted higher-order function, costing several
    microseconds per row, so callers apply it to distinct values only
    (see :func:`earshot.operators.minhash.user_codes`).  Null maps to 0, the
    hash of the empty string.
    """
    quoted = "`" + col_name.replace("`", "``") + "`"
    return F.expr(_JAVA_HASH_SQL.format(c=f"coalesce({quoted}, '')"))


def java_double_text(col: Column | str) -> Column:
    """Format a double the way ``Double.toString`` does (0.0, 5.0E-4, 0.85).

    Spark's cast of a double to string already follows Java's shortest
    round-trip rendering, including the scientific form below 1e-3.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


# Reference SQL (DuckDB) for the same two expressions, used by the tests'
# independent re-computation of the queries.  ``{u}`` is the column.
JAVA_TRIM_DUCKDB = "regexp_replace({u}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
JAVA_HASH_DUCKDB = (
    "((list_reduce(list_prepend(0::BIGINT, list_transform("
    "list_filter(string_split({u}, ''), lambda ch: ch <> ''), lambda ch: unicode(ch)::BIGINT)), "
    "lambda h, ch: (h * 31 + ch) % 4294967296) + 2147483648) % 4294967296 - 2147483648)"
)
