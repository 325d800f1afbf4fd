"""The daily refreshed feature table and its change log."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from featureline.operators.arrivals import DailyArrivals
from featureline.plans import feature_refresh as refresh
from featureline.sources.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from tests.support import assert_frames_match, assert_matches_sql, duck


def test_refresh_and_its_changes_match_sql(spark, sf001):
    store = refresh.refreshed_store(spark, sf001, refresh.DEFAULT_CUT)
    table = refresh.feature_table(spark, store)
    assert_matches_sql(table, refresh.FEATURE_TABLE_SQL, sf001)
    log = refresh.change_log(spark, store)
    later = log.where(F.col("day") >= refresh.DEFAULT_CUT.date())
    assert_matches_sql(later, refresh.FEATURE_CHANGES_SQL, sf001)
    assert duck(sf001).execute(refresh.FEATURE_CHANGES_SQL).df()["change"].nunique() >= 1


def wide(spark, rows):
    at = lambda t: datetime.fromisoformat(t) if t else None
    return spark.createDataFrame([(1, at(t), *[v] * 10, at(i)) for t, v, i in rows], WIDE_SCHEMA)


def narrow(spark, rows):
    at = lambda t: datetime.fromisoformat(t) if t else None
    return spark.createDataFrame([(1, at(t), *[v] * 5, at(i)) for t, v, i in rows], NARROW_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    """Built with two pairs; the days after it add, correct, confirm and spoil readings."""
    path = str(tmp_path / "store")
    refresh.build(
        spark, path,
        wide(spark, [("2025-07-01T10", 10_000, "2025-07-01T10"), ("2025-07-01T11", 20_000, "2025-07-01T11")]),
        narrow(spark, [("2025-07-01T10", 30_000, "2025-07-01T10"), ("2025-07-01T11", 50_000, "2025-07-01T11")]),
        date(2025, 7, 1),
    )
    return path


def days(spark):
    return {
        # A wide reading without a partner, and a correction.
        date(2025, 7, 2): ([("2025-07-02T10", 40_000, "2025-07-02T10"), ("2025-07-01T10", 11_000, "2025-07-02T11")], []),
        # The late partner; a repeat that changes nothing; a glitch; a reading without a time.
        date(2025, 7, 3): (
            [("2025-07-01T11", 20_000, "2025-07-03T08"), ("2025-07-01T10", 0, "2025-07-03T09"), (None, 12_000, "2025-07-03T09")],
            [("2025-07-02T10", 60_000, "2025-07-03T07")],
        ),
    }


def test_only_touched_rows_change(spark, store):
    for day, (w, n) in days(spark).items():
        refresh.merge_day(spark, store, wide(spark, w), narrow(spark, n), day)
    log = [(str(r["day"]), r["change"], r["event_time"].isoformat()[:13], r["C1"], r["C21"]) for r in refresh.change_log(spark, store).collect()]
    assert sorted(log) == [
        ("2025-07-01", "insert", "2025-07-01T10", 10_000, 30_000), ("2025-07-01", "insert", "2025-07-01T11", 20_000, 50_000),
        ("2025-07-02", "update", "2025-07-01T10", 11_000, 30_000), ("2025-07-03", "insert", "2025-07-02T10", 40_000, 60_000),
    ]
    # The deviation of 10,000 and 20,000 stays in use.
    scaled = {r["C1"]: r["C1_scaled"] for r in refresh.feature_table(spark, store).collect()}
    assert scaled == {v: pytest.approx(v / 7071.0678, rel=1e-6) for v in (11_000, 20_000, 40_000)}
    bad = spark.read.parquet(f"{store}/readings").where("reason is not null").groupBy("reason").count().collect()
    assert dict(map(tuple, bad)) == {"out_of_range": 1, "no_time": 1}


def test_a_day_can_be_merged_again(spark, store):
    merged = days(spark)
    for day in (*merged, *merged):
        w, n = merged[day]
        refresh.merge_day(spark, store, wide(spark, w), narrow(spark, n), day)
        table = refresh.feature_table(spark, store).toPandas()
    log = refresh.change_log(spark, store)
    assert log.count() == 4
    assert_frames_match(refresh.feature_table(spark, store).toPandas(), table)


def test_no_readings(spark, tmp_path):
    path = str(tmp_path / "store")
    refresh.build(spark, path, wide(spark, []), narrow(spark, []), date(2025, 7, 1))
    assert refresh.feature_table(spark, path).count() == 0
    assert refresh.feature_table(spark, path).columns == refresh.FEATURE_COLUMNS


def test_a_day_of_arrivals_reads_its_own_files(spark, tmp_path):
    rows = wide(spark, [("2025-07-01T10", 10_000, "2025-07-01T10"), ("2025-07-01T10", 20_000, "2025-07-02T00"), (None, 30_000, "2025-07-02T23")])
    arrivals = DailyArrivals(rows, str(tmp_path / "arrivals"))
    assert arrivals.days == {date(2025, 7, 1), date(2025, 7, 2)}
    second = arrivals.on(date(2025, 7, 2))
    assert second.schema == rows.schema and sorted(r["C1"] for r in second.collect()) == [20_000, 30_000]
    assert all("arrival_day=2025-07-02" in f for f in second.inputFiles())
    assert arrivals.on(date(2025, 7, 3)).count() == 0
