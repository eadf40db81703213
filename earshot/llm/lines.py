"""Remove lines that recur across many sites.

Menus, licence notices and other boilerplate show up as the same line on many
sites, however often each site repeats them.  A HyperLogLog sketch per line
hash estimates its number of distinct sites; sketches merge by aggregation, so
a line that a third of all documents carry costs no more than any other.
Lines whose estimate lies near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.textbuf import free_name

# Near copies of a text carry its lines to a few sites; a line on so many sites is boilerplate, whatever its length.
MIN_SITES = 8

# Sketches of 2**10 registers err by about 3 %; estimates within this share of the limit are counted exactly.
SKETCH_BITS = 10
NEAR = 0.2


def _line_hashes(documents: DataFrame, site: str) -> DataFrame:
    """``doc_id, body, pos, site, line``: a hash for each line that has a visible character; ``body`` is the text's hash."""
    text = F.col("text").cast("string")
    hashes = F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))
    return documents.select(
        "doc_id", F.xxhash64(text).alias("body"), F.col(site).cast("string").alias("site"), F.posexplode(hashes).alias("pos", "line")
    ).where(F.col("line").isNotNull())


def spread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``line, first``: hashes of lines on at least ``min_sites`` sites, and the first place of each.

    A document without a site adds none.  ``first`` is the smallest triple of
    ``doc_id``, hash of the text and line number.
    """
    lines = _line_hashes(documents, site)
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "body", "pos")).alias("first"),
    )
    candidates = sketched.where(F.col("sites") >= min_sites * (1 - NEAR))
    sure = candidates.where(F.col("sites") > min_sites * (1 + NEAR))
    near = candidates.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (
        lines.select("line", "site").join(near.select("line"), "line", "left_semi").distinct()
        .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return sure.select("line", "first").unionByName(near.join(exact.select("line"), "line", "left_semi").select("line", "first"))


def remove_spread_lines(
    documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES, removed: str | None = None
) -> DataFrame:
    """``documents`` without the lines that at least ``min_sites`` sites share.

    Every shared line stays in its first place, so no content is lost
    altogether.  Lines are compared without surrounding spaces; blank lines,
    texts without shared lines and null texts stay as they are.  A text whose
    lines all go becomes empty.  Rows with one ``doc_id``, or none, are told
    apart by their texts; repeated rows lose the same lines.  ``removed``
    names a further column for the number of lines taken out.
    """
    spread = spread_lines(documents, site, min_sites)
    cut, owner, body = (free_name(documents, name) for name in ("cut", "owner", "body"))
    places = (
        _line_hashes(documents, site)
        .join(spread, "line")
        .where(F.col("first") != F.struct("doc_id", "body", "pos"))
        .groupBy(F.col("doc_id").alias(owner), F.col("body").alias(body))
        .agg(F.collect_set("pos").alias(cut))
    )
    text = F.col("text").cast("string")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, pos: ~F.array_contains(cut, pos)), "\n")
    columns = [F.when(F.col(cut).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    if removed:
        columns.append(F.coalesce(F.size(cut), F.lit(0)).alias(removed))
    own = F.col("doc_id").eqNullSafe(F.col(owner)) & (F.xxhash64(text) == F.col(body))
    return documents.join(places, own, "left").select(*columns)
