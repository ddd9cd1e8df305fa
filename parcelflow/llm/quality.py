"""Quality rules for texts whose limits adapt to each language and source.

Everything here is made of built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
ACCURACY = 0.01  # relative error of a quantile
LANGUAGE_WEIGHT = 200  # documents of its language that every source's sketch is mixed with

#: Measures spread around a middle: the least spread that a limit allows for, and whether low values fail too.
SPREADS = {
    "symbols": (0.01, False),  # symbols for each character in a word
    "word_length": (0.4, True),  # characters for each word
}
#: Measures that are 0 in most texts: how far above the 99th percentile a text may lie.
TAILS = {
    "dup_lines": 0.3,  # share of lines that repeat an earlier one
    "repeats": 0.2,  # share of words in repeated three-word windows
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts on which the rules rest, beside ``doc_id``, ``lang`` and ``source``.

    ``n_repeat_words`` are the words in a window of three words found twice or more in the text.  Such
    windows are found by sorting: each window's hash is packed with its position into one number,
    the position taking only as many bits as the text needs, and equal windows become neighbours.
    """
    filled = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(
        "doc_id", "lang", "source", F.regexp_extract_all(filled, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(filled, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("lines"))
    hashed = split.withColumn("windows", F.expr(
        "CASE WHEN size(words) < 4 THEN array() ELSE transform(sequence(0, size(words) - 3), "
        "i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"))
    # Most texts repeat no window; only the others are sorted.
    packed = hashed.withColumn("bits", F.length(F.bin(F.size("words").cast("bigint")))).withColumn(
        "packed", F.expr("CASE WHEN size(array_distinct(windows)) < size(windows) THEN "
                         "sort_array(transform(windows, (h, i) -> shiftleft(h, bits) | i)) END"))
    starts = packed.withColumn("starts", F.expr("""
        CASE WHEN packed IS NOT NULL THEN array_sort(filter(transform(packed, (p, k) -> CASE
            WHEN k > 0 AND shiftright(packed[k - 1], bits) = shiftright(p, bits)
              OR k + 1 < size(packed) AND shiftright(packed[k + 1], bits) = shiftright(p, bits)
            THEN p & (shiftleft(1L, bits) - 1) END), p -> p IS NOT NULL)) END"""))
    return starts.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        # Each start covers three words, or fewer where the next start comes sooner.
        F.expr("CASE WHEN starts IS NULL OR size(starts) = 0 THEN 0L ELSE 3L + aggregate(transform(starts, "
               "(p, k) -> CASE WHEN k > 0 THEN least(3L, p - starts[k - 1]) ELSE 0L END), 0L, (a, x) -> a + x) "
               "END").alias("n_repeat_words"))


def quantile_sketch(values: DataFrame, keys: list[str]) -> DataFrame:
    """Sketch of the column ``value`` for each group: counts ``n`` by logarithmic ``bin``.

    A bin's values differ by at most twice ``ACCURACY``, so any quantile read from the counts is that
    close, whatever the number of rows.  Sketches merge by adding counts, in any order and to the same
    result, and have a few hundred bins.  Values of 0 or less have a bin of their own.
    """
    step = math.log((1 + ACCURACY) / (1 - ACCURACY))
    level = F.when(F.col("value") > 1e-9, F.ceil(F.log("value") / step).cast("int")).otherwise(F.lit(-(1 << 20)))
    return values.groupBy(*keys, level.alias("bin")).agg(F.count("*").alias("n"))


def sketch_quantiles(sketch: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """The quantiles named in ``shares`` and the number of values ``n`` for each group of a sketch."""
    step = math.log((1 + ACCURACY) / (1 - ACCURACY))
    value = F.when(F.col("bin") == -(1 << 20), 0.0).otherwise(F.exp((F.col("bin") - 0.5) * step))
    group = Window.partitionBy(*keys)
    up_to = F.sum("n").over(group.orderBy("bin"))
    placed = sketch.select(*keys, "n", value.alias("value"), up_to.alias("up_to"), F.sum("n").over(group).alias("all"))
    return placed.groupBy(*keys).agg(F.sum("n").alias("n"), *[
        F.min(F.when(F.col("up_to") >= F.col("all") * share, F.col("value"))).alias(name) for name, share in shares.items()])


def with_language(by_source: DataFrame) -> DataFrame:
    """Each source's sketch with its language's sketch added at the weight of ``LANGUAGE_WEIGHT`` documents.

    A new source thus starts with the limits of its language and moves to its own as it grows.
    """
    whole = by_source.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "measure"))
    whole = whole.select(F.col("lang").alias("of_lang"), F.col("measure").alias("of_measure"), "bin",
                         (share * LANGUAGE_WEIGHT).alias("n"))
    sources = by_source.select("lang", "source", "measure").distinct()
    lent = sources.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("measure") == F.col("of_measure")))
    return by_source.union(lent.select("lang", "source", "measure", "bin", "n")).groupBy(
        "lang", "source", "measure", "bin").agg(F.sum("n").alias("n"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Fixed base rules, then limits learned from each language and source.

    The base fails texts under 50 words and those with over half of their words in repeated three-word
    windows.  For the others, each of :data:`SPREADS` may lie at most three times the spread between
    the quartiles above the upper quartile of its source (for word length also below the lower one), and
    each of :data:`TAILS` a fixed margin above the 99th percentile.  The quantiles are those of
    :func:`with_language`.

    Returns one row per input row: ``doc_id``, ``lang``, ``source``, the counts of
    :func:`text_measures`, ``base_failed`` and ``kept``.  A null text has no words and fails the base; null
    languages and sources are groups of their own.  Repeated rows are judged alike.
    """
    n = lambda column: F.greatest(F.col(column), F.lit(1))
    ratios = {"symbols": F.col("n_symbols") / n("word_chars"), "dup_lines": F.col("n_dup_lines") / n("n_lines"),
              "repeats": F.col("n_repeat_words") / n("n_words"), "word_length": F.col("word_chars") / n("n_words")}
    rows = cut_lineage(text_measures(docs).withColumn("base_failed", (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    values = rows.where(~F.col("base_failed")).select("lang", "source", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), ratio.alias("value")) for name, ratio in ratios.items()])).alias("m")
    ).select("lang", "source", "m.*")
    sketch = with_language(quantile_sketch(values, ["lang", "source", "measure"]))
    quantiles = sketch_quantiles(sketch, ["lang", "source", "measure"], {"low": 0.25, "high": 0.75, "top": 0.99})
    value = lambda name, column: F.max(F.when(F.col("measure") == name, F.col(column)))
    limits = quantiles.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(*[
        value(name, column).alias(f"{name}_{column}") for name in ratios for column in ("low", "high", "top")])
    good = F.lit(True)
    for name, (least, both_sides) in SPREADS.items():
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        reach = 3 * F.greatest(high - low, F.lit(least))
        good = good & (ratios[name] <= high + reach)
        if both_sides:
            good = good & (ratios[name] >= low - reach)
    for name, margin in TAILS.items():
        good = good & (ratios[name] <= F.col(f"{name}_top") + margin)
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                      & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select(*rows.columns, (~F.col("base_failed") & F.coalesce(good, F.lit(True))).alias("kept")))
