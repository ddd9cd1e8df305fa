"""The saved preparation and result tables, against a plain pandas version of the same steps."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from parcelflow.plans import cleaning
from parcelflow.sources.cache import cached_csv
from parcelflow.sources.storage import cut_lineage, write_table
from parcelflow.sources.tables import read_properties

COUNTIES = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}


def test_earlier_results_outlive_a_rerun(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    first = write_table(spark.range(5), path)
    second = write_table(spark.read.parquet(path).where("id < 2"), path)
    assert (first.count(), second.count(), spark.read.parquet(path).count()) == (5, 2, 2)


def test_csv_cache_hits_without_the_sources_and_refuses_other_columns(spark, scratch_dir):
    # Made-up values that CSV often loses.
    rows = [(1, "a \"b\",\nc ", float("nan")), (2, "", None), (3, None, 0.1 + 0.2), (4, "\\N", -0.0)]
    folder, schema = os.path.join(scratch_dir, "cache"), "k bigint, s string, d double"
    miss = cached_csv(spark, folder, schema, lambda: spark.createDataFrame(rows, schema))
    hit = cached_csv(spark, folder, schema, lambda: pytest.fail("read the sources"))
    assert sorted(map(repr, miss.collect())) == sorted(map(repr, hit.collect())) and miss.schema == hit.schema
    assert sorted(map(repr, hit.collect())) == sorted(map(repr, spark.createDataFrame(rows, schema).collect()))
    os.remove(os.path.join(folder, "_SUCCESS"))  # as if the writer had stopped half-way
    again = cached_csv(spark, folder, schema, lambda: spark.createDataFrame(rows[:1], schema))
    assert again.count() == 1
    with pytest.raises(ValueError):
        cached_csv(spark, os.path.join(scratch_dir, "other"), schema, lambda: spark.createDataFrame(rows, "k int, s string, d double"))


def test_preview_shows_the_worst_misses_and_then_the_next(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = cleaning.build_analysis_table(spark, folder).toPandas().sort_values(
        ["abs_logerr", "sale_id"], ascending=[False, True]).drop(columns="parcelid")

    def shown(seen=()):
        rows = sorted(cleaning.preview_analysis_table(spark, folder, seen).collect())
        assert [r.position for r in rows] == list(range(1, len(table.columns) + 1))
        assert rows[1].column_name == "num_bedrooms" and rows[2].column_name == "num_bathrooms"
        return [[r[f"row_{i}"] for r in rows] for i in range(1, 6)]

    def text(name, value):
        if value is None or value != value:
            return None
        if name in ("sale_id", "quadrimester"):  # pandas holds integers with gaps as floats
            return str(int(value))
        return f"{value:.6f}".replace("-0.000000", "0.000000") if isinstance(value, float) else str(value)
    want = [[text(c, v) for c, v in zip(table, row)] for row in table.head(10).itertuples(index=False)]
    assert shown() == want[:5]
    assert shown(tuple(int(i) for i in table.sale_id.head(5))) == want[5:]
