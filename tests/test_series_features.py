import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from featureline.functions import features as fx
from featureline.plans import series_features as sf
from featureline.workspace import fresh_dir, table_path
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "entry",
    [sf.series_features_parquet, sf.series_features_csv, sf.series_features_gzip, sf.series_features_object_store],
)
def test_feature_job_matches_sql(spark, sf01, entry):
    assert_matches_sql(entry(spark, sf01), sf.SERIES_FEATURES_SQL, sf01)


@pytest.mark.parametrize(
    "entry,sql",
    [
        (sf.scale_measures_unit_std, sf.SCALE_MEASURES_UNIT_STD_SQL),
        (sf.scale_measures_zscore, sf.SCALE_MEASURES_ZSCORE_SQL),
        (sf.derive_wide_features, sf.DERIVE_WIDE_FEATURES_SQL),
        (sf.derive_narrow_features, sf.DERIVE_NARROW_FEATURES_SQL),
        (sf.feature_branch_counts, sf.FEATURE_BRANCH_COUNTS_SQL),
        (sf.series_features_zscore_chunks, sf.SERIES_FEATURES_ZSCORE_CHUNKS_SQL),
    ],
)
def test_parts_match_sql(spark, sf01, entry, sql):
    assert_matches_sql(entry(spark, sf01), sql, sf01)


def test_odd_tables_match_sql(spark, odd_dir):
    assert_matches_sql(sf.series_features_parquet(spark, odd_dir), sf.SERIES_FEATURES_SQL, odd_dir)


def _rows(spark, rows, names):
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame(rows, schema)


def test_threshold_blend_boundaries(spark):
    cases = [(0.75, 0.25, 1.0), (0.25, 0.75, 1.0), (0.25, 0.125, 0.125), (0.5, 0.625, -0.125),
             (0.65, 0.65, 0.0), (0.35, 0.35, 0.35), (0.65, 0.35, 0.5)]
    df = _rows(spark, [(a, b) for a, b, _ in cases], ["a", "b"])
    got = [r[0] for r in df.select(fx.threshold_blend("a", "b")).collect()]
    assert got == pytest.approx([e for _, _, e in cases])


def test_gated_rules_boundaries(spark):
    cases = [(0.75, 1, -3, 4.0, 2.0), (0.125, 2, -3, -6.0, -0.375), (0.25, 9, -4.25, 2.0, 2.0), (0.5, 9, 1.75, 1.5, 1.5)]
    df = _rows(spark, [(float(a), float(b), float(c)) for a, b, c, _, _ in cases], ["a", "b", "c"])
    got = df.select(fx.gated_gap("a", "b", "c"), fx.gated_sum("a", "b", "c")).collect()
    assert [r[0] for r in got] == pytest.approx([c[3] for c in cases])
    assert [r[1] for r in got] == pytest.approx([c[4] for c in cases])


def test_banded_boundaries(spark):
    cases = [(0.125, 2, 2.125), (0.25, 2, 0.0625), (0.5, 2, 1.0), (0.75, 2, 1.375)]
    df = _rows(spark, [(a, float(b)) for a, b, _ in cases], ["a", "b"])
    assert [r[0] for r in df.select(fx.banded("a", "b")).collect()] == pytest.approx([c[2] for c in cases])


def test_null_and_nan_inputs_give_null(spark):
    df = _rows(spark, [(0.3, None, 1.0), (float("nan"), 0.1, 0.2), (None, 0.6, 0.7)], ["a", "b", "c"])
    out = df.select(
        fx.gated_gap("a", "b", "c").alias("g"), fx.threshold_blend("a", "b").alias("t"),
        fx.GATED_GAP.branch("a", "b", "c").alias("br"),
    ).collect()
    assert all(r["g"] is None and r["t"] is None and r["br"] == 0 for r in out)


def test_constant_column_and_single_row_scale_to_zero(spark):
    from featureline.operators.scaling import ScalerModel

    df = spark.createDataFrame([(5, 1), (5, None)], "x long, y long")
    out = ScalerModel.fit(df, ["x", "y"], "unit_std").transform(df).collect()
    assert [r["x_scaled"] for r in out] == [0.0, 0.0]
    assert [r["y_scaled"] for r in out] == [0.0, None]
    z = ScalerModel.fit(df, ["x"], "zscore").transform(df).collect()
    assert [r["x_scaled"] for r in z] == [0.0, 0.0]


def test_unpaired_outlier_still_moves_the_fit(spark, sf01):
    wide, narrow = sf._inputs(spark, sf01)
    base = sf.series_features(wide, narrow).select("C1_scaled").limit(5).collect()
    outlier = spark.createDataFrame(
        [(999_999_999, None, 10**9, 1, 1, 1, 1, 1, 1, 1, 1, 1, None)], wide.schema
    )
    moved = sf.series_features(wide.unionByName(outlier), narrow).select("C1_scaled").limit(5).collect()
    assert [r[0] for r in base] != [r[0] for r in moved]


def test_feature_plan_has_no_python(spark, sf01):
    wide, narrow = sf._inputs(spark, sf01)
    plan = sf.series_features(wide, narrow)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_gzip_output_files_are_gzip(spark, sf01):
    sf.series_features_gzip(spark, sf01)
    root = os.path.join(spark.conf.get("spark.checkpoint.dir").replace("file:", ""), "featureline-runs")
    runs = sorted(glob.glob(os.path.join(root, "series_features_gzip-*")), key=os.path.getmtime)
    files = glob.glob(os.path.join(runs[-1], "out", "*.parquet"))
    assert files
    for f in files:
        md = pq.ParquetFile(f).metadata
        assert all(md.row_group(i).column(j).compression == "GZIP"
                   for i in range(md.num_row_groups) for j in range(md.num_columns))


def test_output_files_are_time_ordered(spark, sf01):
    wide, narrow = sf._inputs(spark, sf01)
    out = fresh_dir(spark, "ordered-check")
    sf.run_feature_job(spark, table_path(sf01, "wide_readings"), table_path(sf01, "narrow_readings"), out)
    files = sorted(glob.glob(os.path.join(out.replace("file:", ""), "part-*.parquet")))
    keys = []
    for f in files:
        t = pq.read_table(f, columns=["event_time2", "site_id"]).to_pylist()
        keys += [(r["event_time2"], r["site_id"]) for r in t]
    assert keys == sorted(keys)


def test_float32_variant(spark, sf01):
    df = sf.series_features_float32(spark, sf01)
    types = dict(df.dtypes)
    assert types["C1_scaled"] == "float" and types["feature11"] == "double"
    row = df.select("C1_scaled", "C2_scaled", "feature11").first()
    import numpy as np

    assert row["feature11"] == float(np.float32(row["C1_scaled"]) * np.float32(row["C2_scaled"]))
