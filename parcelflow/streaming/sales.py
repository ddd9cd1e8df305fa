"""Structured Streaming jobs over the sales feed.

Source: Parquet files of sale records in a folder, read in file order.  Checkpoints hold the
source offsets and any operator state, so a stopped query restarts where it left off.

Sinks are ``foreachBatch`` writers that put micro-batch ``b`` in ``<table>/batch=<b>`` with
``mode("overwrite")``.  Spark replays an uncommitted batch with the same id and the same input
after a restart, so a replay rewrites the same folder: every record is written exactly once.
Readers of such a table see the union of the batch folders, or, for monthly figures, the newest
version of each month.  The latest-sale table is keyed: a batch rewrites the buckets of its parcels.

* :func:`ingest_stream` - validated, de-duplicated sales plus a quarantine (dedupe state keyed by
  sale id).
* :func:`latest_sale_stream` - each parcel's latest sale records, upserted into buckets by parcel.
* :func:`monthly_stream` - running monthly counts and sums; late records update their month.
* :func:`score_stream` - predictions of a stored model for every arriving sale.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.derived import sale_date
from parcelflow.operators.relational import latest_per_key
from parcelflow.plans.ingest import checked_sales, rejected_sales, valid_sales
from parcelflow.sources.storage import matching_paths
from parcelflow.sources.tables import SCHEMAS

SALES_FILE = "predictions_2017.parquet"
LATEST_SCHEMA = "parcelid bigint, sale_id bigint, sale_date date, logerror double"
BUCKETS = 64  # of the latest-sale table; a table keeps the number that it began with


def sales_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 files_per_batch: int = 1) -> DataFrame:
    """Sale records arriving as Parquet files in ``folder`` (oldest file first)."""
    return (spark.readStream.schema(SCHEMAS["predictions_2017"])
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder))


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Union of all committed batch folders of a stream table (empty if none yet)."""
    try:
        df = spark.read.schema(schema).option("basePath", target).parquet(f"{target}/batch=*")
    except Exception as exc:  # no batch folder written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


# ----------------------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, source: DataFrame, output: str, quarantine: str,
                  checkpoint: str) -> None:
    """Validated sales, each id once across batches and restarts, plus a quarantine."""
    deduped = source.dropDuplicates(["id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_sales(batch).persist()
        valid_sales(checked).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        rejected_sales(checked).write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}")
        checked.unpersist()

    _run(deduped.writeStream.foreachBatch(write), checkpoint)


CLEAN_SALES_SCHEMA = "sale_id bigint, parcelid bigint, logerror double, sale_date date"
QUARANTINE_SCHEMA = ("id bigint, parcelid bigint, logerror double, transactiondate string, "
                     "reason string")


# ----------------------------------------------------------------------- latest sale

def latest_sale_stream(spark: SparkSession, source: DataFrame, output: str,
                       checkpoint: str) -> None:
    """Upsert each batch's valid sale records into the latest-sale table at ``output``.

    The table lies in ``BUCKETS`` buckets by parcel.  A batch merges its records with the newest rows of the
    buckets that it touches and writes these buckets anew, as ``version=<batch>/bucket=<n>``; the others
    stay as they are.  A version counts once Spark has marked its folder as complete.  A replayed batch
    starts from the versions before it and replaces its own, so it changes nothing.  The stream keeps
    no state, and older versions stay for those who still read them.
    """
    valid = checked_sales(source).where(F.col("reason").isNull()).select(
        "parcelid", F.col("id").alias("sale_id"), "sale_date", "logerror")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("parcelid"), F.lit(BUCKETS)).cast("int")).persist()
        touched = {r.bucket for r in rows.select("bucket").distinct().collect()}  # at most BUCKETS
        newest = newest_buckets(session, output, before=batch_id)
        stored = read_buckets(session, output, [newest[b] for b in sorted(touched & newest.keys())])
        merged = latest_per_key(stored.unionByName(rows).distinct(), "parcelid", "sale_date")
        # Ranges keep a bucket in few files and still split one that is large.
        (merged.repartitionByRange("bucket", "parcelid", "sale_id").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{output}/version={batch_id}"))
        rows.unpersist()

    _run(valid.writeStream.foreachBatch(write), checkpoint)


def newest_buckets(spark: SparkSession, output: str, before: int | None = None) -> dict[int, str]:
    """Folder of each bucket's newest complete version, of those ``before`` a batch if given."""
    number = lambda path: int(path.rsplit("=", 1)[1])
    complete = {path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{output}/version=*/_SUCCESS")}
    newest: dict[int, str] = {}
    for folder in sorted(matching_paths(spark, f"{output}/version=*/bucket=*"),
                         key=lambda path: number(path.rsplit("/", 1)[0])):
        version = folder.rsplit("/", 1)[0]
        if version in complete and (before is None or number(version) < before):
            newest[number(folder)] = folder
    return newest


def read_buckets(spark: SparkSession, output: str, folders: list[str]) -> DataFrame:
    """Rows of some buckets, with the number of their ``bucket``."""
    schema = f"{LATEST_SCHEMA}, bucket int"
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", output).parquet(*folders)
    return rows.select("parcelid", "sale_id", "sale_date", "logerror", "bucket")


def read_latest_table(spark: SparkSession, output: str) -> DataFrame:
    """Latest sale records of each parcel; copies of a record count once."""
    return read_buckets(spark, output, list(newest_buckets(spark, output).values())).drop("bucket")


# ---------------------------------------------------------------------- batch upsert

def dated_distinct(sales: DataFrame) -> DataFrame:
    """Records with a real sale date, one per id, as (parcelid, sale_id, sale_date, logerror)."""
    dated = sales.distinct().withColumn("sale_date", sale_date("transactiondate"))
    return dated.where(F.col("sale_date").isNotNull() & F.col("parcelid").isNotNull()).select(
        "parcelid", F.col("id").alias("sale_id"), "sale_date", "logerror")


def merge_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new (parcelid, sale_id, sale_date, logerror) records into a latest-sale table.

    Only parcels present in the batch are recomputed; the rest of the table passes through.
    Merging the same batch twice gives the same table.
    """
    touched = batch.select("parcelid").distinct()
    untouched = existing.join(touched, "parcelid", "left_anti")
    candidates = existing.join(touched, "parcelid", "left_semi").unionByName(batch)
    candidates = candidates.distinct()
    return untouched.unionByName(latest_per_key(candidates, "parcelid", "sale_date"))


# --------------------------------------------------------------------- monthly stats

def monthly_stream(spark: SparkSession, source: DataFrame, output: str,
                   checkpoint: str) -> None:
    """Running per-month counts and sums of distinct valid sales (no watermark: a late record
    updates its month however late it is)."""
    valid = checked_sales(source.dropDuplicates(["id"])).where(F.col("reason").isNull())
    monthly = (valid.groupBy(F.trunc("sale_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("logerror").alias("sum_logerror"),
                    F.sum(F.abs("logerror")).alias("sum_abs_logerror")))
    _run(monthly.writeStream.outputMode("update").foreachBatch(_batch_writer(output)),
         checkpoint)


def read_monthly_table(spark: SparkSession, output: str) -> DataFrame:
    versions = read_batches(spark, output, "month date, n_sales long, sum_logerror double, "
                                           "sum_abs_logerror double, batch int")
    newest = versions.groupBy("month").agg(F.max("batch").alias("_newest"))
    rows = versions.join(newest, (versions["month"] == newest["month"])
                         & (versions["batch"] == newest["_newest"]), "left_semi")
    return rows.select("month", "n_sales",
                       (F.col("sum_logerror") / F.col("n_sales")).alias("mean_logerror"),
                       (F.col("sum_abs_logerror") / F.col("n_sales")).alias("mean_abs_logerror"))


# ------------------------------------------------------------------------ scoring

def score_stream(spark: SparkSession, source: DataFrame, model_path: str,
                 parcel_features: DataFrame, output: str, checkpoint: str) -> None:
    """Predict every distinct arriving sale whose parcel has the model's features, with a
    model loaded once from ``model_path``."""
    model = PipelineModel.load(model_path)
    sales = source.dropDuplicates(["id"]).where(F.col("parcelid").isNotNull())
    feats = parcel_features.withColumnRenamed("parcelid", "_fpid")
    joined = sales.select(F.col("id").alias("sale_id"), "parcelid", "logerror").join(
        feats, F.col("parcelid") == F.col("_fpid"), "inner").drop("_fpid")
    scored = model.transform(joined).select("sale_id", "parcelid", "logerror",
                                            F.col("prediction").alias("predicted_logerror"))
    _run(scored.writeStream.foreachBatch(_batch_writer(output)), checkpoint)


SCORED_SCHEMA = "sale_id bigint, parcelid bigint, logerror double, predicted_logerror double"
