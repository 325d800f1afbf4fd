import math

import pytest

from pyspark.sql import functions as F

from featureline.columns import WIDE_MEASURES
from featureline.operators import cleaning, grid
from featureline.plans import models, quality
from featureline.sources.files import read_table


def test_approx_quantiles_within_rank_error(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    got = {r["column_name"]: r for r in quality.approx_measure_quantiles(spark, sf01).collect()}
    for c in WIDE_MEASURES:
        vals = sorted(r[0] for r in wide.select(c).collect() if r[0] is not None)
        n = len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            v = got[c][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    exact = {r[0]: r[1] for r in wide.groupBy("site_id").agg(F.countDistinct("event_time1")).collect()}
    got = {r[0]: r[1] for r in quality.approx_site_distinct_instants(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] + 0.5 for s in exact)


def test_spine_rows_follow_each_site_grid(spark, sf01):
    wide = read_table(spark, sf01, "wide_readings")
    spine = quality.spine_aligned_readings(spark, sf01)
    pairs = grid.consecutive_instants(wide, "site_id", "event_time1")
    steps = {r[0]: r[1] for r in grid.site_steps(pairs, "site_id", "event_time1").collect()}
    bounds = wide.groupBy("site_id").agg(F.min("event_time1").alias("a"), F.max("event_time1").alias("b")).collect()
    counts = {r[0]: r[1] for r in spine.groupBy("site_id").count().collect()}
    for r in bounds:
        if r["a"] is None:
            continue
        span = (r["b"] - r["a"]).total_seconds() * 1_000_000
        expected = int(span // steps[r["site_id"]]) + 1 if r["site_id"] in steps else 1
        assert counts[r["site_id"]] == expected
    present = spine.filter("present")
    clean = cleaning.keep_latest(wide.filter(F.col("event_time1").isNotNull()), ["site_id", "event_time1"], WIDE_MEASURES)
    cols = ["site_id", "event_time", *WIDE_MEASURES]
    extra = present.select(*cols).exceptAll(clean.withColumnRenamed("event_time1", "event_time").select(*cols))
    assert extra.count() == 0
    assert spine.filter(~F.col("present") & F.col("C1").isNotNull()).count() == 0


def test_vector_model_matches_unit_scaling_on_complete_rows(spark):
    rows = [(1, 2.0, 10.0), (2, 4.0, 10.0), (3, 9.0, 30.0), (4, None, 5.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    model = models.vector_scaler(["a", "b"]).fit(df)
    out = {r["id"]: r["scaled"] for r in models.apply_vector_scaler(model, df, ["a", "b"]).collect()}
    complete = df.dropna()
    sa = complete.agg(F.stddev_samp("a")).first()[0]
    sb = complete.agg(F.stddev_samp("b")).first()[0]
    assert out[4] is None
    assert out[1] == pytest.approx([2.0 / sa, 10.0 / sb], rel=1e-12)


def test_running_moments_equal_daily_steps(spark, sf01, tmp_path):
    wide = read_table(spark, sf01, "wide_readings").select("ingest_time", "C1", "C2")
    days = [r[0] for r in wide.select(F.to_date("ingest_time")).distinct().orderBy(1).limit(4).collect()]
    state = None
    for i, d in enumerate(days):
        out = str(tmp_path / f"state{i}")
        models.advance_moments(state, wide.filter(F.to_date("ingest_time") == F.lit(d)), ["C1", "C2"], out)
        state = out
    final = {r["column_name"]: r for r in spark.read.parquet(state).collect()}
    upto = wide.filter(F.to_date("ingest_time") <= F.lit(days[-1]))
    exact = upto.agg(F.count("C1"), F.avg("C1"), F.stddev_samp("C1")).first()
    n = final["C1"]["n"]
    assert n == exact[0]
    assert abs(final["C1"]["mean"] - exact[1]) < 1e-6
    assert abs(math.sqrt(final["C1"]["m2"] / (n - 1)) - exact[2]) < 1e-6


def test_latest_per_key_prefers_late_then_small_then_null(spark):
    from featureline.operators.cleaning import keep_first, keep_latest

    t1, t2 = "2025-01-01 00:00:00", "2025-01-01 00:00:05"
    # Made-up versions of one key: a later arrival, then ties broken on measures.
    rows = [(1, t1, 5, 1), (1, t2, 9, 9), (1, t2, 3, None), (1, t2, 3, 2), (1, t2, None, 7), (2, t1, -9223372036854775808, 0)]
    df = spark.createDataFrame(rows, "k long, ingest string, a long, b long").withColumn(
        "ingest_time", F.col("ingest").cast("timestamp_ntz")
    ).drop("ingest")
    latest = {r["k"]: (r["a"], r["b"]) for r in keep_latest(df, ["k"], ["a", "b"]).collect()}
    assert latest == {1: (None, 7), 2: (-9223372036854775808, 0)}
    first = {r["k"]: (r["a"], r["b"]) for r in keep_first(df, ["k"], ["a", "b"]).collect()}
    assert first[1] == (5, 1)
