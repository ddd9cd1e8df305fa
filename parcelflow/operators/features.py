"""Feature operators: repeatable exact-size splits, min-max scaling, one-hot indicators and
polynomial terms.  Fitted state is small and lives on the driver."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from parcelflow.functions.missing import clean_value, column_types
from parcelflow.operators.profile import seeded_hash

# Top bits of the 60-bit seeded hash that define split buckets.
BUCKET_BITS = 18


def split_sizes(n: int, test: float = 0.2, validate: float = 0.3) -> tuple[int, int, int]:
    """Sizes (train, validate, test): test takes ceil(0.2 n) and validate ceil(0.3 of the rest)."""
    n_test = math.ceil(test * n)
    n_validate = math.ceil(validate * (n - n_test))
    return n - n_test - n_validate, n_validate, n_test


def exact_split(df: DataFrame, key: Column, seed: int, test: float = 0.2,
                validate: float = 0.3, name: str = "split") -> DataFrame:
    """Assign rows to 'test', 'validate' and 'train' with exact sizes, uniformly at random.

    Rows are ordered by a seeded hash of their key, so the assignment depends only on the seed
    and the keys, never on partitioning or order.  Rows fall into 2^18 hash buckets; each
    bucket's start position comes from a running sum over the bucket counts (a table of at most
    2^18 rows), and only the rows of the (at most two) buckets holding a cut point are ranked,
    inside their bucket.  Every other row is placed by its bucket alone.
    """
    hashed = df.withColumn("_h", seeded_hash(key, seed)).withColumn(
        "_b", F.shiftright(F.col("_h"), 60 - BUCKET_BITS).cast("int")).withColumn(
        "_key", key.cast("string"))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2^18 rows: a single ordered pass over them is bounded.
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = starts.persist()
    n = starts.agg(F.sum("_n")).first()[0] or 0
    n_train, n_validate, n_test = split_sizes(n, test, validate)
    cuts = [n_test, n_test + n_validate]
    end = F.col("_start") + F.col("_n")
    holds = [(F.col("_start") < c) & (end > c) for c in cuts]
    cut_rows = starts.where(holds[0] | holds[1] if n else F.lit(False)).collect()
    cut_buckets = sorted({r["_b"] for r in cut_rows})

    def label_of_position(pos: Column) -> Column:
        return (F.when(pos < F.lit(cuts[0]), F.lit("test"))
                .when(pos < F.lit(cuts[1]), F.lit("validate")).otherwise(F.lit("train")))

    placed = hashed.join(F.broadcast(starts.select("_b", "_start")), "_b", "left")
    plain = placed.where(~F.col("_b").isin(cut_buckets) if cut_buckets else F.lit(True))
    plain = plain.withColumn(name, label_of_position(F.col("_start")))
    if cut_buckets:
        edge = placed.where(F.col("_b").isin(cut_buckets))
        w = Window.partitionBy("_b").orderBy("_h", "_key")
        edge = edge.withColumn(name, label_of_position(
            F.col("_start") + F.row_number().over(w) - 1))
        plain = plain.unionByName(edge)
    return plain.drop("_h", "_b", "_key", "_start")


@dataclass
class MinMaxScaler:
    """``(x - lo) / (hi - lo)`` with ``lo``, ``hi`` learned on one frame; a zero range divides
    by 1.  Values are not clipped; missing stays NULL."""

    ranges: dict[str, tuple[float | None, float | None]]

    @staticmethod
    def fit(df: DataFrame, columns: list[str]) -> "MinMaxScaler":
        types = column_types(df)
        exprs = []
        for c in columns:
            val = clean_value(c, types[c]).cast("double")
            exprs += [F.min(val).alias(f"{c}__lo"), F.max(val).alias(f"{c}__hi")]
        row = df.agg(*exprs).first()
        return MinMaxScaler({c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns})

    def column(self, name: str, source: Column | None = None) -> Column:
        lo, hi = self.ranges[name]
        val = source if source is not None else F.col(name).cast("double")
        val = F.when(~F.isnan(val), val)
        if lo is None:
            return F.lit(None).cast("double")
        span = (hi - lo) if hi != lo else 1.0
        return (val - F.lit(lo)) / F.lit(span)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.column(c) for c in self.ranges})

    def inverse_column(self, name: str, scaled: Column) -> Column:
        lo, hi = self.ranges[name]
        span = (hi - lo) if hi != lo else 1.0
        return scaled * F.lit(span) + F.lit(lo)


@dataclass
class OneHot:
    """0/1 indicator columns for the levels seen when fitting, the lowest level left out."""

    column: str
    levels: list[float]
    prefix: str

    @staticmethod
    def fit(df: DataFrame, column: str, prefix: str | None = None) -> "OneHot":
        types = column_types(df)
        distinct = (df.select(clean_value(column, types[column]).alias("_l"))
                    .where(F.col("_l").isNotNull()).distinct())
        rows = distinct.orderBy("_l").collect()  # each level becomes a column
        return OneHot(column, [r["_l"] for r in rows], prefix or column)

    def names(self) -> list[str]:
        return [f"{self.prefix}_{_level_name(level)}" for level in self.levels[1:]]

    def transform(self, df: DataFrame) -> DataFrame:
        col = F.col(self.column)
        return df.withColumns({
            name: F.when(col == F.lit(level), F.lit(1)).otherwise(F.lit(0))
            for name, level in zip(self.names(), self.levels[1:])
        })


def _level_name(level) -> str:
    if isinstance(level, float) and level.is_integer():
        return str(int(level))
    return str(level)


def polynomial_terms(columns: dict[str, Column], degree: int,
                     include_constant: bool = True) -> dict[str, Column]:
    """Every product of at most ``degree`` inputs, named by concatenating input names.

    ``{'a': x, 'b': y}`` at degree 2 gives ``1, a, b, aa, ab, bb`` (the constant as ``1``).
    A NULL input makes every term containing it NULL.
    """
    names = list(columns)
    terms: dict[str, Column] = {}
    if include_constant:
        terms["1"] = F.lit(1.0)
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(names, d):
            expr = columns[combo[0]]
            for other in combo[1:]:
                expr = expr * columns[other]
            terms["".join(combo)] = expr.cast("double")
    return terms
