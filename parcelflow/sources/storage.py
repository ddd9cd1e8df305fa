"""Where jobs write: result tables, caches, stream checkpoints and copies that cut a lineage.

Everything a job writes goes under one root that all executors share:

* ``spark.checkpoint.dir`` when the session has it, or else the session's checkpoint folder;
* in a local session without either, a folder beside ``spark.sql.warehouse.dir``, which is then also
  registered as the checkpoint folder.  On a cluster there is no such fallback.

Paths stay whole URIs, so the root can be in any store that Spark reaches.  A result table has a path
that depends only on the job and its input folder.  A rerun replaces it, while frames that an earlier run
returned keep their rows.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_copies: dict[str, str] = {}  # application id -> folder of this run's copies
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()  # where each copy lies


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, as Hadoop resolves it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that a Hadoop glob pattern names; none if its folder does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target``, which must not exist yet."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(new_path(source), new_path(target)):
        raise OSError(f"could not move {source} to {target}")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs; sets the checkpoint folder only in local sessions without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_parcelflow"
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never collide."""
    whole = qualified(spark, data_dir).rstrip("/")
    return f"{whole.rsplit('/', 1)[-1]}-{hashlib.sha1(whole.encode('utf-8')).hexdigest()[:10]}"


def output_path(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    return "/".join([work_root(spark), "parcelflow", job, input_tag(spark, data_dir), *parts])


def fresh_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new, unused folder for one run of a job (stream checkpoints, scratch outputs)."""
    return output_path(spark, job, data_dir, "runs", uuid.uuid4().hex)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the Parquet table at ``path`` and return this run's rows.

    The rows are computed once, into a copy of this run (see :func:`cut_lineage`), and the table is written from
    it.  The returned frame reads the copy, so it stays whole when a later run replaces the table, and ``df`` may
    read the table that it replaces.  The folder itself only ever holds the rows of one run.
    """
    snapshot = cut_lineage(df)
    snapshot.write.mode("overwrite").parquet(path)
    return snapshot


def cut_lineage(df: DataFrame, clean: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return it read back.

    The copy survives the loss of executors and, unlike a checkpoint, keeps its columnar format.  Copies
    are removed when the Python process that made them ends, or by :func:`discard`.  With ``clean`` the shuffle files
    behind the copy go as soon as it is written, which suits frames that nothing else runs.
    """
    spark = df.sparkSession
    run = spark.sparkContext.applicationId
    if run not in _copies:
        _copies[run] = f"{work_root(spark)}/parcelflow/_copies/{uuid.uuid4().hex}"
        atexit.register(_remove, spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), _copies[run])
    path = f"{_copies[run]}/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    if clean:
        spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if clean:
            spark.conf.set(CLEAN_SHUFFLES, before)
    copy = spark.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    return copy


def discard(copy: DataFrame) -> None:
    """Remove a copy that :func:`cut_lineage` made in this run and that no frame reads any more."""
    spark = copy.sparkSession
    _remove(spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), _folders.pop(copy))


def _remove(jvm, configuration, folder: str) -> None:
    with contextlib.suppress(Exception):  # the JVM may be gone already
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(configuration).delete(path, True)
