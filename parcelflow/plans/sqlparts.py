"""Shared fragments of the reference SQL (DuckDB dialect) that states what several jobs return.

The reference statements are independent, single-machine formulations of the jobs' results,
used by the tests to check the Spark plans on small tables.
"""

from __future__ import annotations

from parcelflow.sources.tables import LOOKUPS, PROPERTY_COLUMNS

PROPERTY_TYPES = dict(PROPERTY_COLUMNS)

# A sale date: trimmed text in strict yyyy-MM-dd form that names a real calendar day.
SALE_DATE = ("(CASE WHEN regexp_full_match(trim(transactiondate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN try_strptime(trim(transactiondate), '%Y-%m-%d')::DATE END)")

DISTINCT_SALES = "(SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017)"

RESIDENTIAL_CODES = "260, 261, 262, 263, 264, 266"


def present(col: str, dtype: str | None = None) -> str:
    """SQL: the column with NaN as NULL (double columns), as DOUBLE."""
    dtype = dtype or PROPERTY_TYPES.get(col, "double")
    if dtype == "double":
        return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"
    return f"({col})::DOUBLE"


def missing(col: str, dtype: str | None = None) -> str:
    dtype = dtype or PROPERTY_TYPES.get(col, "double")
    if dtype == "double":
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


def lookup_joins(alias: str = "p") -> str:
    return "\n".join(
        f"LEFT JOIN {name} ON {name}.{code} = {alias}.{code}"
        for name, (code, _) in LOOKUPS.items())


def lookup_descriptions() -> str:
    return ", ".join(f"{name}.{desc}" for name, (_, desc) in LOOKUPS.items())


def county_case(col: str = "fips") -> str:
    return (f"(CASE WHEN {col} = 6037 THEN 'Los Angeles' WHEN {col} = 6059 THEN 'Orange' "
            f"WHEN {col} = 6111 THEN 'Ventura' END)")


def split_case(col: str = "parcelid") -> str:
    return (f"(CASE WHEN {col} % 10 <= 5 THEN 'train' WHEN {col} % 10 <= 7 THEN 'validate' "
            f"ELSE 'test' END)")


def histogram_sql(columns: list[str], bins: int = 10, source: str = "properties_2017") -> str:
    """Equal-width histogram of each column: all bins, left-closed, last bin holds the max."""
    parts = []
    for c in columns:
        v = present(c)
        parts.append(f"""
SELECT '{c}' AS column_name, g.bin, r.lo + (g.bin - 1) * r.w AS lower, r.lo + g.bin * r.w AS upper,
       (SELECT count(*) FROM (
           SELECT CASE WHEN x < r.lo + (b - 1) * r.w AND b > 1 THEN b - 1
                       WHEN x >= r.lo + b * r.w AND b < {bins} THEN b + 1 ELSE b END AS fb
           FROM (SELECT x, least(greatest(floor((x - r.lo) / r.w)::INTEGER + 1, 1), {bins}) AS b
                 FROM (SELECT {v} AS x FROM {source}) WHERE x IS NOT NULL)
       ) WHERE fb = g.bin) AS n
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             (CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END
              - CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END) / {bins} AS w
      FROM (SELECT {v} AS x FROM {source}) WHERE x IS NOT NULL) r,
     (SELECT range AS bin FROM range(1, {bins} + 1)) g""")
    return "\nUNION ALL\n".join(parts)
