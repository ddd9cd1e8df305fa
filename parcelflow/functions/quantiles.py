"""Exact and approximate quantiles that scale with the data.

``F.percentile`` merges every value of a group into one buffer, so a column of billions of rows ends up in one
task.  Here a value is found digit by digit.  The bits of a double, with those of negative numbers flipped, order like
the doubles themselves.  One pass counts values by their leading bits; the counts tell which leading bits the wanted
rank has, and the next pass counts only values that share them by the bits that follow.  A search ends as soon as all
values that are left are equal.  Memory and what tasks exchange depend on the number of digits, not on that of rows,
so the same method serves every size.

Quantiles follow the usual linear interpolation: the q-quantile of n sorted values is the value at 0-based position
(n - 1) q, interpolated between its two neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.sources.storage import cut_lineage

FIRST_BITS = 20  # sign, exponent and the first eight bits of the fraction
NEXT_BITS = 14
GROUP_BITS = 22  # more where counts stay in Spark
REST = np.int64((1 << 63) - 1)


def ordered_codes(values: np.ndarray) -> np.ndarray:
    """Integers that order like ``values``; -0.0 counts as 0.0."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & REST)


def decoded(codes: np.ndarray) -> np.ndarray:
    return (codes ^ ((codes >> 63) & REST)).view(np.float64)


def shifts(bits: int) -> list[int]:
    """How many bits are still unknown after each pass."""
    return [*range(64 - FIRST_BITS, 0, -bits), 0]


def merged(keys, n, low, high) -> tuple[np.ndarray, ...]:
    """One entry for each key: sum of ``n``, least ``low`` and greatest ``high``."""
    if not len(keys):
        return keys, n, low, high
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return (keys[first], np.add.reduceat(n[order], first), np.minimum.reduceat(low[order], first),
            np.maximum.reduceat(high[order], first))


def _digit_counts(df: DataFrame, wanted: dict[str, np.ndarray | None], known: int, shift: int) -> dict[str, tuple]:
    """For each column the leading bits (all but ``shift``) of its values with their number, least and greatest code.

    Only values whose bits above ``known`` are among those wanted count; None wants all.
    """
    names = list(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [tuple(np.empty(0, np.int64) for _ in range(4)) for _ in names]
        for batch in batches:
            for i, name in enumerate(names):
                values = batch.column(i).to_numpy(zero_copy_only=False)
                codes = ordered_codes(values[~np.isnan(values)])
                if wanted[name] is not None:
                    codes = codes[np.isin(codes >> known, wanted[name])]
                own = codes >> shift, np.ones(len(codes), np.int64), codes, codes
                seen[i] = merged(*(np.concatenate(pair) for pair in zip(seen[i], own)))
        for i, own in enumerate(seen):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own[0]), i)), *map(pa.array, own)],
                                             ["column", "bits", "n", "low", "high"])

    counted = (df.select(*[F.col(f"`{c}`").cast("double") for c in names])
               .mapInArrow(run, "column long, bits long, n long, low long, high long")
               .groupBy("column", "bits").agg(F.sum("n"), F.min("low"), F.max("high")).orderBy("column", "bits").toArrow())
    column, *rest = (c.to_numpy() for c in counted.columns)
    return {name: tuple(x[column == i] for x in rest) for i, name in enumerate(names)}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], *,
                    bits: int = NEXT_BITS) -> dict[str, list[float | None]]:
    """Exact quantiles of several numeric columns, found together.

    NULL and NaN are ignored.  Returns ``{column: [q for q in probs]}``, with ``None`` for a column that has no
    present value.  Each pass reads only the columns still searched, and brings the driver at most ``2**bits`` counts
    for each quantile.
    """
    found: dict[tuple[str, int], int] = {}  # code of the value at a column's rank
    search: dict[tuple[str, int], tuple[int | None, int]] = {}  # its known bits, and its rank among values with these
    size: dict[str, int] = {}
    known = 64
    for shift in shifts(bits):
        if size and not search:
            break
        open_ = {c for c, _ in search} if size else set(columns)
        wanted = {c: np.array(sorted({bits_ for (name, _), (bits_, _) in search.items() if name == c})) if size else None
                  for c in columns if c in open_}
        counts = _digit_counts(df, wanted, known, shift) if wanted else {}
        if not size:
            size = {c: int(counts[c][1].sum()) for c in wanted}
            search = {(c, rank): (None, rank) for c in wanted if size[c] for p in probs for rank in _ranks(size[c], p)[:2]}
        todo, search = search, {}
        for (c, rank), (above, left) in todo.items():
            keys, n, low, high = counts[c]
            inside = slice(None) if above is None else slice(*np.searchsorted(keys >> (known - shift), [above, above + 1]))
            up_to = np.cumsum(n[inside])
            at = int(np.searchsorted(up_to, left, side="right"))
            if low[inside][at] == high[inside][at]:
                found[c, rank] = low[inside][at]
            else:
                search[c, rank] = int(keys[inside][at]), left - int(up_to[at] - n[inside][at])
        known = shift

    def value(c: str, p: float) -> float:
        down, up, part = _ranks(size[c], p)
        low, high = decoded(np.array([found[c, down], found[c, up]], np.int64)).tolist()
        return low if low == high else low + part * (high - low)
    return {c: [value(c, p) if size[c] else None for p in probs] for c in columns}


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    """Ranks around the position of the quantile ``p`` of ``n`` values, and how far it is from the lower one."""
    place = (n - 1) * float(p)
    return math.floor(place), math.ceil(place), place - math.floor(place)


@F.arrow_udf(T.LongType())
def _code(values: pa.Array) -> pa.Array:
    return pa.array(ordered_codes(values.to_numpy(zero_copy_only=False)))


@F.arrow_udf(T.DoubleType())
def _value(codes: pa.Array) -> pa.Array:
    return pa.array(decoded(codes.to_numpy(zero_copy_only=False)))


def grouped_exact_quantiles(data: DataFrame, keys: list[str], value: str, probs: list[float], *,
                            bits: int = GROUP_BITS) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, by the search of :func:`exact_quantiles` in every group at once.

    ``data`` must hold only present values (no NULL, no NaN) in ``value``.  Returns one row per
    group: the keys, ``n`` and one double column ``q{i}`` per entry of ``probs``.  NULL keys
    form groups of their own.  ``data`` is read once.
    """
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0))
    coded = cut_lineage(data.select(group.alias("of"), _code(F.col(value).cast("double")).alias("code")))
    place = lambda p: (F.col("size") - 1).cast("double") * F.lit(float(p))
    search, found, known = None, [], 64
    for shift in shifts(bits):
        digit = F.shiftright("code", shift).alias("bits")
        if search is None:
            rows = coded.select("of", F.lit(0).cast("bigint").alias("above"), "code", digit)
        else:
            wanted = search.select("of", "above").distinct()
            rows = coded.select("of", F.shiftright("code", known).alias("above"), "code", digit).join(
                wanted, ["of", "above"], "left_semi")
        counts = rows.groupBy("of", "above", "bits").agg(
            F.count("*").alias("n"), F.min("code").alias("low"), F.max("code").alias("high"))
        if search is None:
            sizes = counts.groupBy("of").agg(F.sum("n").alias("size"))
            ranks = [F.struct(F.lit(i).alias("i"), F.lit(up).alias("up"), F.lit(0).cast("bigint").alias("above"),
                              (F.ceil if up else F.floor)(place(p)).cast("bigint").alias("left"))
                     for i, p in enumerate(probs) for up in (False, True)]
            search = sizes.select("of", "size", F.explode(F.array(*ranks)).alias("r")).select("of", "size", "r.*")
        # At most 2**bits counts share their leading bits in a group.
        up_to = F.sum("n").over(Window.partitionBy("of", "above").orderBy("bits"))
        hit = search.join(counts.withColumn("up_to", up_to), ["of", "above"]).where(
            (F.col("left") < F.col("up_to")) & (F.col("left") >= F.col("up_to") - F.col("n")))
        hit = cut_lineage(hit.select("of", "size", "i", "up", F.col("bits").alias("above"),
                                     (F.col("left") - F.col("up_to") + F.col("n")).alias("left"), "low", "high"))
        found.append(hit.where("low = high"))
        search, known = hit.where("low <> high").drop("low", "high"), shift
        if not shift or search.isEmpty():
            break
    values = found[0]
    for more in found[1:]:
        values = values.union(more)
    pick = lambda i, up: F.max(F.when((F.col("i") == i) & (F.col("up") == up), F.col("value")))
    wide = values.select("of", "size", "i", "up", _value("low").alias("value")).groupBy("of", "size").agg(
        *[pick(i, up).alias(f"{side}{i}") for i in range(len(probs)) for side, up in (("low", False), ("high", True))])
    between = lambda i, p: F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(
        F.col(f"low{i}") + (place(p) - F.floor(place(p))) * (F.col(f"high{i}") - F.col(f"low{i}")))
    return wide.select(*[F.col("of")[k].alias(k) for k in keys], F.col("size").alias("n"),
                       *[between(i, p).alias(f"q{i}") for i, p in enumerate(probs)])


def unpivot_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(column_name, value)`` of the present (not NULL, not NaN) numeric values."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])).alias("cv")).select("cv.column_name", "cv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def present(column: str):
    """``column`` as a double, NULL where it is missing or NaN."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], *,
                     rank_error: float = 0.001) -> dict[str, list[float | None]]:
    """Approximate quantiles of several columns from mergeable sketches.

    Each returned value has a rank within ``rank_error * n`` of the exact position (n - 1) q.  A sketch names single
    values.  Where a column has so few that one rank matters, those on both sides of the position are taken and
    interpolated.
    """
    accuracy = max(100, math.ceil(2.0 / rank_error))
    sketches = [F.struct(F.count(present(c)).alias("n"), F.percentile_approx(present(c), [float(p) for p in probs], accuracy)
                         .alias("q")).alias(c) for c in columns]
    seen = df.agg(*sketches).first() if columns else {}
    out = {c: list(seen[c].q) if seen[c].n else [None] * len(probs) for c in columns}
    # Half the allowed error is the sketch's; one rank more fits into the rest unless a column has few values.
    few = [c for c in columns if 0 < seen[c].n * rank_error < 2]
    if not few:
        return out
    # The value at rank r is the sketch's answer for every share above r / n up to (r + 1) / n.
    shares = lambda c: [(rank + 0.5) / seen[c].n for p in probs for rank in _ranks(seen[c].n, p)[:2]]
    row = df.agg(*[F.percentile_approx(present(c), shares(c), accuracy).alias(c) for c in few]).first()
    for c in few:
        for i, p in enumerate(probs):
            low, high = row[c][2 * i:2 * i + 2]
            out[c][i] = low + _ranks(seen[c].n, p)[2] * (high - low)
    return out
