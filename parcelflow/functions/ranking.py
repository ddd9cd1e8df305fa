"""Positions in a global order without a single-partition window.

``row_number().over(Window.orderBy(...))`` without a partition moves every row into one task,
and a window partitioned by a low-cardinality column (such as the column name of a long-form
profile) does the same for each of its groups.  :func:`ordered_positions` instead

1. range-partitions the rows on the ordering keys and sorts inside each partition (a
   distributed sort),
2. numbers rows inside each partition with ``monotonically_increasing_id``, whose upper bits
   are the partition index and lower 33 bits the row's place in the partition,
3. turns per-partition row counts (one small number per partition) into offsets.

The numbered rows are materialised in the shared work root before they are counted: range
bounds come from sampling, so two evaluations could cut partitions differently, and the counts
must describe exactly the rows that get the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.storage import cut_lineage

_ROW_BITS = 33


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties broken by a key) for positions to be repeatable.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = cut_lineage(ranged.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", _ROW_BITS).cast("int").alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS))
        .alias("_local")).drop("_mid"))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    # One row per partition: a proven, small bound, so it is broadcast.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    out = numbered.join(F.broadcast(offset_df), "_part", "left")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_part", "_local",
                                                                             "_offset")


def previous_in_key(df: DataFrame, key: str, order: list[str], carry: list[str],
                    partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the same
    ``key`` in ``order`` (NULL on a key's first row), and ``number_in_key`` (1, 2, ...).

    A ``lag`` window partitioned by the key would put every row of a hot key into one task.
    Here every row gets its position in the total order ``(key, *order)`` (a range-partitioned
    sort, see :func:`ordered_positions`), and its predecessor is the row at the position before:
    an equi-join on unique integers, spread evenly whatever the keys.  Numbering within a key is
    the position minus the position of the key's first row (a partial aggregate per key).
    """
    sort_cols = [F.col(key).asc(), *[F.col(c).asc() for c in order]]
    positioned = ordered_positions(df, sort_cols, name="_pos", partitions=partitions)
    # Rows now carry a global position; the predecessor of position p is position p - 1.
    lookup = positioned.select((F.col("_pos") + 1).alias("_next"), F.col(key).alias("_pkey"),
                               *[F.col(c).alias(f"_p_{c}") for c in carry])
    joined = positioned.join(lookup, positioned["_pos"] == lookup["_next"], "left")
    same = F.col("_pkey") == F.col(key)
    firsts = positioned.groupBy(F.col(key).alias("_fkey")).agg(F.min("_pos").alias("_first"))
    out = joined.withColumns({f"prev_{c}": F.when(same, F.col(f"_p_{c}")) for c in carry})
    out = out.join(firsts, out[key] == firsts["_fkey"], "left")
    out = out.withColumn("number_in_key", (F.col("_pos") - F.col("_first") + 1).cast("int"))
    return out.drop("_next", "_pkey", "_fkey", "_first", "_pos",
                    *[f"_p_{c}" for c in carry])
