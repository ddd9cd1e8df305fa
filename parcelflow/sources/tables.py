"""Declared schemas of the source tables and a typed Parquet reader.

Every job reads its inputs through :func:`read_table`, so a file whose physical schema drifts
(an int written as a long, a column dropped) fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order and types of the parcel extract, as delivered.
PROPERTY_COLUMNS: list[tuple[str, str]] = [
    ("parcelid", "bigint"),
    ("id", "bigint"),
    ("airconditioningtypeid", "int"),
    ("architecturalstyletypeid", "int"),
    ("basementsqft", "double"),
    ("bathroomcnt", "double"),
    ("bedroomcnt", "double"),
    ("buildingclasstypeid", "int"),
    ("buildingqualitytypeid", "double"),
    ("calculatedbathnbr", "double"),
    ("decktypeid", "double"),
    ("calculatedfinishedsquarefeet", "double"),
    ("finishedsquarefeet12", "double"),
    ("finishedsquarefeet50", "double"),
    ("fips", "double"),
    ("fireplacecnt", "double"),
    ("fullbathcnt", "double"),
    ("garagecarcnt", "double"),
    ("hashottuborspa", "double"),
    ("heatingorsystemtypeid", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("lotsizesquarefeet", "double"),
    ("poolcnt", "double"),
    ("propertycountylandusecode", "string"),
    ("propertylandusetypeid", "int"),
    ("propertyzoningdesc", "string"),
    ("rawcensustractandblock", "double"),
    ("regionidcity", "double"),
    ("regionidcounty", "double"),
    ("regionidneighborhood", "double"),
    ("regionidzip", "double"),
    ("roomcnt", "double"),
    ("storytypeid", "int"),
    ("threequarterbathnbr", "double"),
    ("typeconstructiontypeid", "int"),
    ("unitcnt", "double"),
    ("yardbuildingsqft17", "double"),
    ("yearbuilt", "double"),
    ("numberofstories", "double"),
    ("structuretaxvaluedollarcnt", "double"),
    ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "double"),
    ("landtaxvaluedollarcnt", "double"),
    ("taxamount", "double"),
    ("taxdelinquencyflag", "string"),
    ("taxdelinquencyyear", "double"),
    ("censustractandblock", "double"),
]

SALE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("parcelid", "bigint"),
    ("logerror", "double"),
    ("transactiondate", "string"),
]

# The seven code lookups: table name -> (code column, description column).
LOOKUPS: dict[str, tuple[str, str]] = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

# Shared star-schema tables used by the customer/order variant of the acquisition job.
ORDER_TABLES: dict[str, list[tuple[str, str]]] = {
    "customer": [
        ("c_custkey", "bigint"),
        ("c_name", "string"),
        ("c_nationkey", "int"),
        ("c_acctbal", "double"),
        ("c_mktsegment", "string"),
    ],
    "orders": [
        ("o_orderkey", "bigint"),
        ("o_custkey", "bigint"),
        ("o_orderstatus", "string"),
        ("o_totalprice", "double"),
        ("o_orderdate", "timestamp_ntz"),
        ("o_orderpriority", "string"),
    ],
    "nation": [("n_nationkey", "int"), ("n_name", "string"), ("n_regionkey", "int")],
    "region": [("r_regionkey", "int"), ("r_name", "string")],
}


# Type names used above; resolved without a JVM so the module imports inside Python workers.
_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType(),
          "date": T.DateType()}


def _struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[dtype], True) for name, dtype in columns])


SCHEMAS: dict[str, T.StructType] = {
    "properties_2017": _struct(PROPERTY_COLUMNS),
    "predictions_2017": _struct(SALE_COLUMNS),
    **{name: _struct([(key, "int"), (desc, "string")]) for name, (key, desc) in LOOKUPS.items()},
    **{name: _struct(cols) for name, cols in ORDER_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a declared column that is missing or has another type is an error."""
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    declared = SCHEMAS.get(name)
    if declared is None:
        return table
    found = {f.name: f.dataType for f in table.schema.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in declared.fields if found.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} lacks columns or has them with other types: {', '.join(wrong)}")
    return table.select(*declared.names)


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "properties_2017")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions_2017")


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LOOKUPS}
