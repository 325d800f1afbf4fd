"""The as-of join and the generator of load-test input."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from featureline.plans import conversion, pairing
from featureline.sources.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from tests.support import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_asof_time_join_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(pairing.asof_time_join(spark, path), pairing.ASOF_TIME_JOIN_SQL, path)


def test_asof_borders(spark, tmp_path):
    start = datetime(2025, 7, 1, 10)
    at = lambda s: start + timedelta(seconds=s) if s is not None else None
    wide = [(1, at(s), *[v] * 10, at(i)) for s, v, i in [(0, 10, 0), (0, 20, 5), (0, 15, 5), (0, 15, 5), (299.5, 30, 300), (None, 40, 0)]]
    narrow = [(site, at(s), *[1] * 5, at(s or 0)) for site, s in [(1, 0), (1, 299), (1, 599.5), (1, 599.500001), (1, -1), (1, None), (2, 0), (1, 0)]]
    spark.createDataFrame(wide, WIDE_SCHEMA).write.parquet(f"{tmp_path}/wide_readings.parquet")
    spark.createDataFrame(narrow, NARROW_SCHEMA).write.parquet(f"{tmp_path}/narrow_readings.parquet")
    rows = pairing.asof_time_join(spark, str(tmp_path)).select("site_id", "event_time2", "C1", "age_seconds").collect()
    assert Counter((r[0], r[1], r[2], r[3]) for r in rows) == Counter([
        (1, at(0), 15, 0.0), (1, at(0), 15, 0.0), (1, at(299), 15, 299.0), (1, at(599.5), 30, 300.0), (1, at(599.500001), None, None),
        (1, at(-1), None, None), (1, None, None, None), (2, at(0), None, None),
    ])


def test_narrow_files_are_numbered_in_time_order(spark, sf001):
    ranges = conversion.narrow_csv_to_parquet(spark, sf001).groupBy("file").agg(F.min("event_time2").alias("a"), F.max("event_time2").alias("b"))
    rows = ranges.orderBy("file").collect()
    assert [r["file"] for r in rows] == list(range(1, 9))
    assert all(x["b"] < y["a"] for x, y in zip(rows, rows[1:]))
