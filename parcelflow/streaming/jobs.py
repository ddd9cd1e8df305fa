"""The streaming jobs as functions of ``(spark, data_dir)``.

Each job keeps its checkpoint and output under a folder fixed by the job and its input, so
running a job again resumes from its checkpoint: files already processed are not read again and
nothing is written twice.  ``STATE_VERSION`` is part of the folder so that a change to a job's
state layout starts a new checkpoint instead of reading an incompatible one.
"""

from __future__ import annotations

import uuid

from parcelflow.plans import sqlparts as q
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.relational import latest_per_key
from parcelflow.plans.modeling import fit_candidate, model_rows, parcel_features
from parcelflow.sources.storage import move, output_path, path_exists, write_table
from parcelflow.sources.tables import read_properties, read_sales
from parcelflow.streaming import sales as S

STATE_VERSION = "v3"


def _paths(spark: SparkSession, job: str, data_dir: str) -> dict[str, str]:
    root = output_path(spark, job, data_dir, STATE_VERSION)
    return {name: f"{root}/{name}" for name in ("checkpoint", "output", "quarantine", "model")}


def stream_ingest_sales(spark: SparkSession, data_dir: str, files_per_batch: int = 1
                        ) -> DataFrame:
    p = _paths(spark, "stream_ingest_sales", data_dir)
    source = S.sales_stream(spark, data_dir, S.SALES_FILE, files_per_batch)
    S.ingest_stream(spark, source, p["output"], p["quarantine"], p["checkpoint"])
    return S.read_batches(spark, p["output"], S.CLEAN_SALES_SCHEMA).select(
        "sale_id", "parcelid", "logerror", "sale_date")


def stream_latest_sale_per_parcel(spark: SparkSession, data_dir: str,
                                  files_per_batch: int = 1) -> DataFrame:
    p = _paths(spark, "stream_latest_sale_per_parcel", data_dir)
    source = S.sales_stream(spark, data_dir, S.SALES_FILE, files_per_batch)
    S.latest_sale_stream(spark, source, p["output"], p["checkpoint"])
    return S.read_latest_table(spark, p["output"])


def stream_monthly_logerror(spark: SparkSession, data_dir: str, files_per_batch: int = 1
                            ) -> DataFrame:
    p = _paths(spark, "stream_monthly_logerror", data_dir)
    source = S.sales_stream(spark, data_dir, S.SALES_FILE, files_per_batch)
    S.monthly_stream(spark, source, p["output"], p["checkpoint"])
    return S.read_monthly_table(spark, p["output"])


def stream_score_sales(spark: SparkSession, data_dir: str, files_per_batch: int = 1
                       ) -> DataFrame:
    """Fit the linear model on train sales before the stream first starts, then score the stream.

    The model is stored beside the checkpoint; a restarted stream goes on with the same one.
    """
    p = _paths(spark, "stream_score_sales", data_dir)
    if not path_exists(spark, p["model"]):
        model = fit_candidate(model_rows(spark, data_dir), "linear")
        unfinished = f"{p['model']}-{uuid.uuid4().hex}"
        model.pipeline.save(unfinished)
        move(spark, unfinished, p["model"])  # so that a stored model is always whole
    source = S.sales_stream(spark, data_dir, S.SALES_FILE, files_per_batch)
    feats = parcel_features(read_properties(spark, data_dir))
    S.score_stream(spark, source, p["model"], feats, p["output"], p["checkpoint"])
    return S.read_batches(spark, p["output"], S.SCORED_SCHEMA).select(
        "sale_id", "parcelid", "logerror", "predicted_logerror")


def upsert_latest_sales(spark: SparkSession, data_dir: str, cutoff: int | None = None
                        ) -> DataFrame:
    """Build a latest-sale table from ids up to ``cutoff``, then merge the later ids into it
    (twice: the second merge must change nothing).  ``cutoff`` defaults to the middle id."""
    sales = read_sales(spark, data_dir)
    if cutoff is None:
        lo, hi = sales.agg(F.min("id"), F.max("id")).first()
        cutoff = (lo + hi) // 2 if lo is not None else 0
    first = S.dated_distinct(sales.where(F.col("id") <= cutoff))
    later = S.dated_distinct(sales.where(F.col("id") > cutoff))
    root = output_path(spark, "upsert_latest_sales", data_dir)
    table = write_table(latest_per_key(first, "parcelid", "sale_date"), f"{root}/initial")
    merged = write_table(S.merge_latest(table, later), f"{root}/merged")
    again = write_table(S.merge_latest(merged, later), f"{root}/merged_again")
    return again


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the final tables of the streams, over views named like the tables.
_VALID = f"""(SELECT id, parcelid, logerror, {q.SALE_DATE} AS sale_date FROM {q.DISTINCT_SALES}
             WHERE parcelid IS NOT NULL AND isfinite(logerror) AND {q.SALE_DATE} IS NOT NULL)"""

LATEST_VALID_SALE_PER_PARCEL = f"""
SELECT parcelid, id AS sale_id, sale_date, logerror FROM {_VALID}
QUALIFY sale_date = max(sale_date) OVER (PARTITION BY parcelid)
"""

MONTHLY_LOGERROR = f"""
SELECT date_trunc('month', sale_date)::DATE AS month, count(*) AS n_sales,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM {_VALID} GROUP BY 1
"""
