"""Streams over small readings made up for these tests, landed file by file."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from featureline.columns import NARROW_MEASURES, NARROW_TIME, WIDE_MEASURES, WIDE_TIME
from featureline.operators.scaling import ScalerModel
from featureline.sources.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from featureline.streaming import readings

START = datetime(2025, 3, 1, 12)


def at(minutes):
    return START + timedelta(minutes=minutes)


def land(spark, path, schema, time_col, measures, batches):
    """One file per batch of (event minute, arrival minute, value), in order of arrival."""
    for rows in batches:
        values = [
            {"site_id": 1, time_col: None if event is None else at(event), "ingest_time": at(arrival)} | dict.fromkeys(measures, value)
            for event, arrival, value in rows
        ]
        frame = spark.createDataFrame([tuple(v[f] for f in schema.fieldNames()) for v in values], schema)
        frame.coalesce(1).write.mode("append").parquet(path)
    return readings.series_stream(spark, path, schema)


#: A reading stamped two hours ahead, then on-time ones, a late one and one without a time.
BATCHES = [
    [(0, 0, 20_000), (120, 1, 30_000)],
    [(0, 2, 10_000), (2, 3, 40_000), (2, 3, 35_000), (None, 3, 50_000)],
    [(10, 20, 60_000), (9, 20, 70_000)],
    [(120, 121, 80_000), (100, 121, 90_000)],
]


@pytest.fixture
def wide(spark, tmp_path):
    return land(spark, str(tmp_path / "wide"), WIDE_SCHEMA, WIDE_TIME, WIDE_MEASURES, BATCHES)


@pytest.fixture
def narrow(spark, tmp_path):
    return land(spark, str(tmp_path / "narrow"), NARROW_SCHEMA, NARROW_TIME, NARROW_MEASURES, BATCHES)


def test_pairs_of_on_time_rows_are_complete(spark, tmp_path, wide, narrow):
    out = str(tmp_path / "out")
    readings.time_join_stream(narrow, wide, out, str(tmp_path / "checkpoint"), state_partitions=2).awaitTermination()
    found = spark.read.parquet(out).groupBy(WIDE_TIME).count().collect()
    assert sorted(map(tuple, found)) == [(at(0), 4), (at(2), 4), (at(10), 1), (at(120), 4)]


def test_scores_follow_the_frozen_models(spark, tmp_path, wide, narrow):
    fitted = {}
    for name, schema, measures in (("wide", WIDE_SCHEMA, WIDE_MEASURES), ("narrow", NARROW_SCHEMA, NARROW_MEASURES)):
        rows = spark.read.schema(schema).parquet(str(tmp_path / name))
        fitted[name] = (ScalerModel.fit(rows, measures), rows.agg(F.stddev_samp(measures[0])).first()[0])
    out = str(tmp_path / "out")
    readings.scoring_stream(
        narrow, wide, fitted["narrow"][0], fitted["wide"][0], out, str(tmp_path / "checkpoint"), state_partitions=2
    ).awaitTermination()
    scored = spark.read.parquet(out).where(F.col(WIDE_TIME) == F.lit(at(10)).cast("timestamp_ntz")).first()
    assert scored["C1_scaled"] == pytest.approx(60_000 / fitted["wide"][1])
    assert scored["C21_scaled"] == pytest.approx(60_000 / fitted["narrow"][1])


def test_late_rows_are_counted_by_hour_of_arrival(spark, tmp_path, wide):
    out = str(tmp_path / "out")
    readings.late_rows_stream(wide, WIDE_TIME, out, str(tmp_path / "checkpoint")).awaitTermination()
    rows = readings.late_rows(spark, out).select("site_id", "arrival_hour", "arrived_rows", "late_rows", "max_delay_seconds").collect()
    assert sorted(map(tuple, rows)) == [(1, at(0), 7, 1, 660.0), (1, at(120), 2, 1, 1260.0)]
