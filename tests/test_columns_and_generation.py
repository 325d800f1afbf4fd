import datetime

import pytest
from featureline.operators.columns import assemble, drop_columns, vector_element
from featureline.plans import staff
from featureline.sources.generate import time_spine


def test_drop_columns_by_name_and_substring(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a long, seq_no long, C1_vec long, b long")
    assert drop_columns(df, names=("seq_no",), containing=("_vec",)).columns == ["a", "b"]


def test_vector_element_narrows(spark):
    df = assemble(spark.createDataFrame([(1.1, 2.0)], "x double, y double"), ["x", "y"], "v")
    row = df.select(vector_element("v", 0, "float").alias("f"), vector_element("v", 1).alias("d")).first()
    assert row["f"] == pytest.approx(1.1, rel=1e-7) and row["d"] == 2.0
    assert dict(df.select(vector_element("v", 0, "float").alias("f")).dtypes)["f"] == "float"


def test_one_minute_spine_at_one_second(spark):
    start = datetime.datetime(2025, 1, 1)
    spine = time_spine(spark, start, start + datetime.timedelta(minutes=1), 1, "t")
    rows = [r[0] for r in spine.collect()]
    assert len(rows) == 61 and rows[0] == start and rows[-1] == start + datetime.timedelta(minutes=1)


def test_use_database_restores(spark):
    before = spark.catalog.currentDatabase()
    previous = staff.use_database(spark, "featureline_scratch_db")
    assert spark.catalog.currentDatabase() == "featureline_scratch_db" and previous == before
    spark.catalog.setCurrentDatabase(previous)
    assert "featureline_scratch_db" in staff.list_databases(spark)
