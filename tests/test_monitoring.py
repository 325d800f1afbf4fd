"""Gap causes, completeness, level shifts, correlations and daily summaries."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from featureline.columns import WIDE_MEASURES
from featureline.plans import correlations, monitoring, summaries
from featureline.sources.files import read_table
from featureline.sources.schemas import WIDE_SCHEMA
from tests.support import assert_matches_sql

CASES = [
    (monitoring.wide_gap_causes, monitoring.WIDE_GAP_CAUSES_SQL),
    (monitoring.measure_level_shifts, monitoring.MEASURE_LEVEL_SHIFTS_SQL),
    (monitoring.fleet_completeness_report, monitoring.FLEET_COMPLETENESS_SQL),
    (correlations.feature_correlations, correlations.FEATURE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("entry, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_entry_matches_sql(spark, sf01, entry, sql):
    assert_matches_sql(entry(spark, sf01), sql, sf01, rtol=1e-7)


@pytest.mark.parametrize("entry, sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_tables(spark, odd_dir, entry, sql):
    assert_matches_sql(entry(spark, odd_dir), sql, odd_dir, rtol=1e-7)


def test_correlation_of_columns_that_do_not_vary(spark):
    df = spark.createDataFrame([(1, 2, None), (2, 2, 5), (3, 2, None), (None, 2, 5)], "a int, b int, c int")
    rows = {(r["column_a"], r["column_b"]): (r["n"], r["correlation"]) for r in correlations.correlations(df, ["a", "b", "c"]).collect()}
    assert rows == {("a", "b"): (3, None), ("a", "c"): (1, None), ("b", "c"): (2, None)}
    assert [r["n"] for r in correlations.correlations(df.limit(0), ["a", "b", "c"]).collect()] == [0, 0, 0]


def test_quartiles_of_four_weeks(spark, sf001):
    wide = read_table(spark, sf001, "wide_readings").toPandas().dropna(subset=["event_time1"])
    wide["day"] = wide["event_time1"].dt.date
    rows = summaries.period_measure_quartiles(spark, sf001).collect()
    assert len(rows) == 10 * wide["day"].nunique()
    for r in rows[::37]:
        part = wide[(wide["day"] <= r["last_day"]) & (wide["day"] > r["last_day"] - timedelta(days=28))]
        values = np.sort(part[r["column_name"]].dropna().to_numpy())
        assert r["n"] == len(values)
        assert r["readings"] == pytest.approx(len(part[["site_id", "event_time1"]].drop_duplicates()), rel=0.05)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            low, high = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            rank = np.ceil(p * len(values))
            assert q in values and low - 0.01 * len(values) <= rank <= high + 0.01 * len(values)


def test_late_readings_change_their_own_day_only(spark, tmp_path):
    store, start = str(tmp_path / "store"), datetime(2025, 7, 1)
    rows = lambda days: spark.createDataFrame([(1, start + timedelta(days=d), *[None] * 9, 50_000 + d, start) for d in days], WIDE_SCHEMA)
    summaries.add_arrivals(store, rows([0, 1, 2]))
    before = {str(p): p.stat().st_mtime_ns for d in (tmp_path / "store").glob("day=*") for p in d.glob("part-*")}
    summaries.add_arrivals(store, rows([1, 1]))
    after = {str(p): p.stat().st_mtime_ns for d in (tmp_path / "store").glob("day=*") for p in d.glob("part-*")}
    assert len(after) == 3 and len(before.items() & after.items()) == 2
    result = {(r["last_day"].day, r["column_name"]): (r["n"], r["q50"]) for r in summaries.quartiles_of_spans(spark.read.parquet(store), 2).collect()}
    assert [result[d, WIDE_MEASURES[-1]] for d in (1, 2, 3)] == [(1, 50_000), (4, 50_001), (4, 50_001)]
    assert result[1, "C1"] == (0, None)
