r"""Lossless CSV folders: header line, declared types on read, text kept byte for byte.

Spark's CSV defaults trim surrounding spaces on write, use a backslash escape and read both an
empty field and ``""`` as NULL; all three lose information.  These options keep spaces, double
embedded quotes (RFC 4180), write NULL as ``\N`` and an empty string as ``""``, and read
multi-line fields.  Text that starts with a backslash gets another one in front, so that it is never
taken for NULL.  Doubles are written with Java's shortest round-trip form, so they read back to the same bits; NaN reads back as NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "nanValue": "NaN",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _change_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.regexp_replace(f"`{c}`", pattern, replacement).alias(c) if c in texts else F.col(f"`{c}`")
                       for c in df.columns])


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as CSV with one header line per file, replacing the folder."""
    marked = _change_text(df, r"^\\", r"\\\\")
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv_folder` with declared column types."""
    return _change_text(spark.read.options(**READ_OPTIONS).schema(schema).csv(folder), r"^\\", "")
