"""Removal of lines that several documents share, such as menus, licences and footers.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

SPACE = " \t\n\x0b\x0c\r"
COMMON = 1000  # a line is common when more than one in so many lines is equal to it


def line_keys(docs: DataFrame, shortest: int) -> DataFrame:
    """Each line of at least ``shortest`` characters as ``doc_id``, ``twin`` (a hash of the whole text), ``place``
    and two hashes of the line's key: the line in lower case (A-Z only) without white space around it.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("twin"), F.posexplode(F.split(lowered, "\n")).alias("place", "line"))
    keys = lines.withColumn("key", F.btrim("line", F.lit(SPACE))).where(F.char_length("key") >= shortest)
    return keys.select("doc_id", "twin", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, documents: int = 2) -> DataFrame:
    """``docs`` with ``kept``, each text without the lines that it shares with earlier documents.

    A line whose key (see :func:`line_keys`) occurs in at least ``documents`` documents stays only in the one
    with the smallest ``doc_id``, there as often as it occurs.  ``n_lines`` and ``n_dropped`` count the lines
    before and those dropped.  Columns of these three names are replaced.

    A null or empty text is one empty line.  Rows with equal ``doc_id`` count as one document, as do rows without
    one, which come after all others.
    """
    lines = cut_lineage(line_keys(docs, shortest))
    key = ["high", "low"]
    holders = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    repeated = cut_lineage(lines.groupBy(*key).agg(
        F.count("*").alias("n"), holders.alias("holders"), F.min("doc_id").alias("first"))
        .where(F.col("holders") >= documents).select(*key, "n", "first"))
    # Fewer than COMMON lines can be common, so they are broadcast and no task gets all copies of one.
    common = F.col("n") * COMMON > lines.count()
    widespread = F.broadcast(repeated.where(common))
    others = lines.join(widespread, key, "left_anti").join(repeated.where(~common), key)
    gone = (lines.join(widespread, key).unionByName(others).where(~F.col("doc_id").eqNullSafe(F.col("first")))
            .groupBy(F.col("doc_id").alias("of"), F.col("twin").alias("of_twin"))
            .agg(F.sort_array(F.collect_set("place")).alias("gone")))

    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept")]
    whole = docs.select(F.struct(*own).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("twin"))
    joined = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("twin") == F.col("of_twin")), "left")
    # One flag for each line up to the last dropped one: the gap before each dropped line, then that line.
    gap = lambda place, i: place - F.coalesce(F.get("gone", i - 1), F.lit(-1)) - 1
    flags = F.flatten(F.transform("gone", lambda place, i: F.concat(
        F.array_repeat(F.lit(False), gap(place, i)), F.array(F.lit(True)))))
    text = F.coalesce("row.text", F.lit(""))
    left = F.zip_with(F.split(text, "\n"), flags, lambda line, flag: F.when(~F.coalesce(flag, F.lit(False)), line))
    counted = joined.select(
        "row", F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n")).alias("kept"))
    return counted.select("row.*", "n_lines", "n_dropped", "kept")
