"""State kept between days of arrivals: running moments, the keyed table and saved models."""

from datetime import datetime

import pytest

from featureline.operators.scaling import ScalerModel
from featureline.plans import keyed_merge, models, quality
from featureline.workspace import fresh_dir

WIDE = "site_id long, event_time1 timestamp_ntz, C1 long, ingest_time timestamp_ntz"


def test_running_moments_of_a_nearly_constant_column(spark):
    state = None
    for values in ([1_000_000_007, 1_000_000_008], [None], [1_000_000_009, 1_000_000_006]):
        after = fresh_dir(spark, "moments")
        models.advance_moments(state, spark.createDataFrame([(v,) for v in values], "C1 long"), ["C1"], after)
        state = after
    row = spark.read.parquet(state).first()
    assert (row["n"], row["mean"]) == (4, 1_000_000_007.5)
    assert row["m2"] == pytest.approx(5.0, rel=1e-6)


def test_keyed_table_holds_one_row_per_key_and_replays_alike(spark):
    at, other_day = datetime(2025, 7, 1, 12), datetime(2025, 7, 2, 12)
    first = [(1, at, 5, datetime(2025, 7, 1, 13)), (1, other_day, 9, datetime(2025, 7, 1, 13)), (2, None, 1, datetime(2025, 7, 1, 13))]
    second = [(1, at, 7, datetime(2025, 7, 2, 13)), (1, at, 6, datetime(2025, 7, 2, 13))]
    table = fresh_dir(spark, "keyed")
    for rows in (first, second, first, second):
        keyed_merge.merge_arrivals(table, spark.createDataFrame(rows, WIDE), measures=["C1"])
    stored = keyed_merge.stored_table(spark, table)
    assert sorted((r["event_time1"], r["C1"]) for r in stored.collect()) == [(at, 6), (other_day, 9)]


def test_saved_zscore_model_scales_other_rows(spark):
    path = fresh_dir(spark, "zscore")
    models.fit_and_save(spark, spark.createDataFrame([(1,), (3,), (None,)], "C1 long"), ["C1"], "zscore", path)
    scaled = ScalerModel.load(spark, path).transform(spark.createDataFrame([(5,), (None,)], "C1 long"))
    assert [r["C1_scaled"] for r in scaled.collect()] == [3.0, None]


def test_vector_model_without_a_complete_row(spark):
    rows = spark.createDataFrame([(1, None), (None, 2)], "a long, b long")
    assert [r["scaled"] for r in models.scale_vectors(rows, ["a", "b"], fresh_dir(spark, "vector")).collect()] == [None, None]


def test_table_shape_counts_undeclared_columns(spark):
    folder = fresh_dir(spark, "shape")
    for name in quality.PROFILED_TABLES:
        spark.range(2).selectExpr("id", "id AS extra").write.parquet(f"{folder}/{name}.parquet")
    assert {tuple(r)[1:] for r in quality.table_shape(spark, folder).collect()} == {(2, 2)}


def test_running_moments_keep_their_precision_when_the_level_moves():
    import numpy as np
    import pandas as pd

    days = [np.array([1e9 * d, 1e9 * d + 1, 1e9 * d + 2]) if d else np.array([]) for d in range(4)]
    rows = [(d, len(x), x.mean() if len(x) else None, x.var() * len(x) if len(x) else None) for d, x in enumerate(days)]
    result = models.running_moments(pd.DataFrame(rows, columns=["day", "n", "mean", "m2"]))
    for d, r in enumerate(result.itertuples()):
        so_far = np.concatenate(days[: d + 1])
        assert r.n == len(so_far)
        if len(so_far):
            assert abs(r.mean / so_far.mean() - 1) < 1e-14 and abs(r.m2 / (so_far.var() * len(so_far)) - 1) < 1e-12
