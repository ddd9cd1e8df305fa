"""Mixing of text sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST = 3  # times that a source may be repeated
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Words to take from each source, given ``(source, source_size)``; adds ``target``.

    Sources in order of their names, null last, get ``weights`` in turn and share the sum of all sizes
    in that proportion.  A target stops at ``most`` times its source's size and what is over goes to
    the others by weight, until none is above.  That is a level: with sources in order of size per
    weight, the first ones are full, and the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    share = limits.withColumn("share", left / F.sum("weight").over(after))
    full = share.withColumn("full", F.col("limit") <= F.col("share") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("share")))).over(everything)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("limit").cast("double"))
                       .otherwise(F.least(level["share"] * F.col("weight"), F.col("limit").cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often the mix takes each document, so that sources come near their targets.

    A source's rate is its target over its size.  Each document is taken ``floor(rate)`` times and once
    more with a chance equal to the rest, drawn from a hash of its ``doc_id`` and text.  One aggregate
    tries several seeds for that hash and keeps, for each source, the one whose words come nearest to
    the target.  Results depend on the rows only, so reruns agree.

    Adds to the columns of ``docs``: ``size`` (words), ``source_size``, ``target`` and ``copies``.
    Columns of these names are replaced, all others stay.  A null text has size 0; a null source is a source of its own.
    Repeated rows are taken alike.
    """
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    return planned_mix(docs, weights, most).select(*own, "size", "source_size", "target", "copies")


def planned_mix(docs: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with what :func:`mix_sources` adds."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "source", "doc_id", word_count(F.col("text")).alias("size"),
                        F.xxhash64("text").alias("draw"))
    chance = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id", "draw"), F.lit(1 << 30)) / (1 << 30)
    # Texts are hashed once; the seeds only stir that hash.
    narrow = sized.select("source", "doc_id", "size", "draw")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.least(
        F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(F.lit(1.0)))
    rest = F.col("rate") - F.floor("rate")
    drawn = narrow.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))).select(
        F.col("r.source").alias("source"), "source_size", "target", "rate", "doc_id", "size", "draw")
    sums = drawn.groupBy("source", "source_size", "target", "rate").agg(
        *[F.sum(F.when(chance(k) < rest, F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)])
    miss = lambda k: F.abs(F.col("target") - F.floor("rate") * F.col("source_size") - F.col(f"s{k}"))
    best = sums.select(F.col("source").alias("of"), "source_size", "target", "rate", F.array_min(
        F.array(*[F.struct(miss(k).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)]))["seed"].alias("seed"))
    seeded = F.pmod(F.xxhash64("seed", "doc_id", "draw"), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor("rate") + F.when(seeded < rest, 1).otherwise(0)
    return (sized.join(best, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` takes it, with its own columns."""
    taken = planned_mix(docs, weights, most).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
