"""Text layouts of the saved ``(key,value)`` tuple lines.

Each output is a folder of unordered, unescaped UTF-8 lines:

=================== ==========================================
layout              line
=================== ==========================================
``count``           ``(Artist,11)``
``distance``        ``(Artist,0.8333333333333334)``
``set``             ``(Artist,[u1, u2])``
``signature``       ``(Artist,1,2,3)``
``signature_spaced`` ``(Artist,1, 2, 3)``
=================== ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.javaish import java_double_text

LAYOUTS = ("count", "distance", "set", "signature", "signature_spaced")


def tuple_line(layout: str, key: str, value: str) -> Column:
    """Build the line column for one of :data:`LAYOUTS`."""
    k = F.col(key)
    v = F.col(value)
    if layout == "count":
        body = v.cast("string")
    elif layout == "distance":
        body = java_double_text(v)
    elif layout == "set":
        body = F.concat(F.lit("["), F.array_join(v, ", "), F.lit("]"))
    elif layout == "signature":
        body = F.array_join(v.cast("array<string>"), ",")
    elif layout == "signature_spaced":
        body = F.array_join(v.cast("array<string>"), ", ")
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    return F.concat(F.lit("("), k, F.lit(","), body, F.lit(")")).alias("line")
