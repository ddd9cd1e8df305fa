"""Missing values: NULL everywhere, and NaN as well in floating columns.

Spark treats NaN as a value (it compares greater than every number and ``NaN > 3`` is true),
while the workflow treats it as missing.  These helpers make that choice explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType,
           T.DecimalType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def column_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def is_missing(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(name: str, dtype: T.DataType) -> Column:
    return ~is_missing(name, dtype)


def clean_value(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into NULL (floating columns only)."""
    col = F.col(name)
    if is_floating(dtype):
        return F.when(~F.isnan(col), col)
    return col


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    types = column_types(df)
    targets = [c for c in (columns or df.columns) if is_floating(types[c])]
    if not targets:
        return df
    return df.withColumns({c: clean_value(c, types[c]).alias(c) for c in targets})


def numeric_value(name: str, dtype: T.DataType) -> Column:
    """A numeric column as double, NaN turned into NULL."""
    return clean_value(name, dtype).cast("double")


def finite(col: Column) -> Column:
    """True when ``col`` is a present, finite number."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
