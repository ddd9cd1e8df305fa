"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["properties_2017", "predictions_2017", "airconditioningtype", "architecturalstyletype",
          "buildingclasstype", "heatingorsystemtype", "propertylandusetype", "storytype",
          "typeconstructiontype", "customer", "orders", "nation", "region"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def compare(spark_df, sql: str, data_dir: str, *, rel: float = 1e-7, abs_tol: float = 1e-9,
            ignore_columns: tuple[str, ...] = ()) -> list[str]:
    """Problems found (empty when the results agree, order-insensitively)."""
    problems = []
    con = duck(data_dir)
    cur = con.execute(sql)
    ref_all = [d[0] for d in cur.description]
    ref_records = [dict(zip(ref_all, r)) for r in cur.fetchall()]
    got_cols = [c for c in spark_df.columns if c not in ignore_columns]
    ref_cols = [c for c in ref_all if c not in ignore_columns]
    if got_cols != ref_cols:
        return [f"columns differ: {got_cols} vs {ref_cols}"]
    got = rows_of([r.asDict() for r in spark_df.collect()], got_cols)
    want = rows_of(ref_records, ref_cols)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
        return problems
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for c, a, b in zip(got_cols, g, w):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and a is not None \
                    and b is not None:
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {a} vs {b} in {g}")
            elif a != b:
                problems.append(f"{c}: {a!r} vs {b!r} in {g}")
        if len(problems) > 5:
            break
    return problems
