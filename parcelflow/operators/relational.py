"""Relational operators: latest row per key, lookup joins, column de-duplication, key filters.

All joins are equi-joins.  Lookup tables are joined with a plain left join: Catalyst broadcasts
them when their estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a shuffle join otherwise, so nothing is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows on each key's greatest ``order`` value; ties all survive.

    Rows with a NULL key or a NULL ``order`` never match.  The maximum is a partial (map-side)
    aggregate and the rows are then matched on ``(key, order)``, so a key holding a large share
    of the rows is spread over the join's partitions by its order values instead of landing in a
    single window partition.
    """
    dated = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    latest = dated.groupBy(F.col(key).alias("_latest_key")).agg(F.max(order).alias("_latest"))
    cond = (F.col(key) == F.col("_latest_key")) & (F.col(order) == F.col("_latest"))
    return dated.join(latest, cond, "left_semi")


def group_max(df: DataFrame, key: str, order: str, name: str = "latest") -> DataFrame:
    """Greatest ``order`` per ``key`` (NULL keys and values ignored)."""
    return (df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
            .groupBy(key).agg(F.max(order).alias(name)))


def lookup_join(df: DataFrame, lookup: DataFrame, code: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of ``lookup`` by ``code``; unmatched and NULL codes give NULLs."""
    right = lookup.select(F.col(code).alias("_code"), *columns)
    return df.join(right, df[code] == right["_code"], "left").drop("_code")


def lookup_joins(df: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Chain of :func:`lookup_join`: ``{name: (lookup_df, code_column, description_column)}``."""
    out = df
    for _, (table, code, desc) in lookups.items():
        out = lookup_join(out, table, code, [desc])
    return out


def unmatched_codes(df: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
    """Distinct non-NULL codes of ``df`` missing from ``lookup``, with their row counts."""
    used = df.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("n"))
    known = lookup.select(F.col(code).alias("_code")).distinct()
    return used.join(known, used[code] == known["_code"], "left_anti")


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of each repeated column name (values are not compared)."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    first = [i for i, name in enumerate(names) if name not in names[:i]]
    by_place = df.toDF(*[f"c{i}" for i in range(len(names))])
    return by_place.select(*[F.col(f"c{i}").alias(names[i]) for i in first])


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error, as a typo should be."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def drop_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove rows whose ``key`` occurs in ``keys``."""
    return df.join(keys.select(key).distinct(), key, "left_anti")


def drop_rare_levels(df: DataFrame, column: str, min_count: int,
                     learn_on: Column | None = None) -> DataFrame:
    """Keep rows whose level of ``column`` (NULL is a level) has at least ``min_count`` rows.

    Level counts are a partial aggregate; the kept levels are matched back with a null-safe
    semi join, so a level holding most rows is never gathered into one task.  With ``learn_on``
    only the rows that meet it are counted.
    """
    counted = df if learn_on is None else df.where(learn_on)
    levels = (counted.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_count).select(F.col(column).alias("_level")))
    return df.join(levels, df[column].eqNullSafe(levels["_level"]), "left_semi")
