"""A result cache in a folder: read it when complete, otherwise compute, write and read back.

A cache is complete only when Spark's ``_SUCCESS`` marker is present, which the writer
adds after every task has committed; a partly written or failed cache therefore counts as absent
and is overwritten.  The cache is never invalidated: a hit does not read the sources at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.relational import dedupe_columns
from parcelflow.sources.csv import read_csv_folder, write_csv_folder


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return _fs_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def cached(spark: SparkSession, folder: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Serve ``compute()`` from Parquet files in ``folder``; column names are made unique before writing,
    so a hit and a miss return the same schema."""
    if not is_complete(spark, folder):
        dedupe_columns(compute()).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def cached_csv(spark: SparkSession, folder: str, schema: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Serve ``compute()`` from CSV files in ``folder``, which other tools can open too.

    ``schema`` declares the columns, since CSV keeps no types; a computed result with others is refused before anything
    is written.  A hit and a miss both return the rows as read from the files.
    """
    if not is_complete(spark, folder):
        result = dedupe_columns(compute())
        declared = [(f.name, f.dataType) for f in spark.createDataFrame([], schema).schema]
        if [(f.name, f.dataType) for f in result.schema] != declared:
            raise ValueError(f"the result has the columns {result.schema.simpleString()}, not {schema}")
        write_csv_folder(result, folder)
    return read_csv_folder(spark, folder, schema)
