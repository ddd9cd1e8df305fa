"""Sharding of documents by extendible hashing, so that every shard fits a byte limit."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

LIMIT = 64 << 20
SPARE = 5  # bits by which the first count is finer than an even split needs
BITS = 64


def prefix(code: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit hash as text."""
    bits = F.lpad(F.bin(code), BITS, "0")
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Shards for hashed sizes (``code``, ``bytes``): ``cell``, ``shard``, ``shard_bytes``.

    One count by hash prefix covers all documents; only cells over the limit are counted again, by more
    bits.  From these cells the directory is split from the top: a bucket stays whole as soon as it fits.
    ``cell`` is a prefix of the codes, ``shard`` the prefix of the bucket that it belongs to.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE)
    count = lambda rows, depth: cut_lineage(rows.groupBy(prefix(F.col("code"), depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), (F.min("code") != F.max("code")).alias("splits")))
    cells, rest = count(sizes, depth), sizes
    while depth < BITS:
        over = cells.where((F.length("cell") == depth) & (F.col("bytes") > limit) & F.col("splits"))
        if over.isEmpty():
            break
        rest = rest.join(over.select("cell"), prefix(F.col("code"), depth) == F.col("cell"), "left_semi")
        finer = min(BITS, depth + SPARE)
        cells = cells.join(over.select("cell"), "cell", "left_anti").union(count(rest, finer))
        depth = finer
    levels = F.sequence(F.lit(0), F.length("cell"))
    above = cells.select("cell", "bytes", F.explode(levels).alias("depth")).withColumn(
        "bucket", F.substring(F.col("cell"), F.lit(1), F.col("depth")))
    buckets = above.groupBy("bucket").agg(F.sum("bytes").alias("shard_bytes"))
    # The shortest prefix that fits; a cell that cannot be split any more stands for itself.
    fits = above.join(buckets, "bucket").where((F.col("shard_bytes") <= limit) | (F.col("bucket") == F.col("cell")))
    best = F.min(F.struct("depth", F.col("bucket").alias("shard"), "shard_bytes")).alias("best")
    return cut_lineage(fits.groupBy("cell").agg(best).select("cell", "best.shard", "best.shard_bytes"))


def shard_documents(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Gives each document a shard whose texts have at most ``limit`` bytes of UTF-8 together.

    Shards are buckets of an extendible hash table: named by the first bits of the hash of ``doc_id`` and
    text, and split on one more bit only where they are too large.  So when the corpus grows, only full
    shards split.

    Adds ``n_bytes``, ``shard`` and ``shard_bytes`` (columns of these names are replaced; all others stay).  A null text has no
    bytes.  A single text over the limit, or rows alike in id and text, cannot be split and may exceed it.
    """
    own = [c for c in docs.columns if c not in ("n_bytes", "shard", "shard_bytes")]
    coded = docs.select(F.struct(*own).alias("doc"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        F.xxhash64("doc_id", "text").alias("code"))
    sizes = cut_lineage(coded.select("code", F.col("n_bytes").alias("bytes")))
    cells = directory(sizes, limit)
    depths = [r[0] for r in cells.select(F.length("cell")).distinct().collect()]  # a few of 0 to 64
    placed = None
    for depth in depths:
        part = coded.join(cells.where(F.length("cell") == depth), prefix(F.col("code"), depth) == F.col("cell"))
        placed = part if placed is None else placed.union(part)
    if placed is None:
        placed = coded.withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("bigint")})
    return placed.select("doc.*", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write each shard as one Parquet file in a folder of its own under ``path``."""
    shard_documents(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)
