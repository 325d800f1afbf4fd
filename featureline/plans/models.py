"""Scaling models: fitted once, saved, loaded and applied without refitting."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import WIDE_MEASURES, WIDE_TIME, scaled
from featureline.operators.arrivals import arrival_days, arrivals_on
from featureline.operators.scaling import ScalerModel
from featureline.sources.files import read_table
from featureline.workspace import fresh_dir

# Default boundary between the fitting period and the scored period.
DEFAULT_CUT = datetime(2025, 7, 25)


def _wide(spark, folder):
    return read_table(spark, folder, "wide_readings")


def fit_and_save(spark: SparkSession, df: DataFrame, cols: list[str], mode: str, path: str) -> ScalerModel:
    model = ScalerModel.fit(df, cols, mode)
    model.save(spark, path)
    return model


def _fit_query(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    path = fresh_dir(spark, f"scaler_{mode}")
    fit_and_save(spark, _wide(spark, folder), WIDE_MEASURES, mode, path)
    return ScalerModel.load(spark, path).to_frame(spark).orderBy("position").select("column_name", "n", "mean", "std")


def scaler_fit_unit_std(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the uncentred (sample deviation) model on the wide series, save it, show it."""
    return _fit_query(spark, folder, "unit_std")


def scaler_fit_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the centred (mean, population deviation) model on the wide series, save it, show it."""
    return _fit_query(spark, folder, "zscore")


def scaler_apply_saved(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Fit on readings before ``cut``, save, reload and scale the readings from ``cut`` on."""
    wide = _wide(spark, folder)
    cut_col = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    path = fresh_dir(spark, "scaler_apply_saved")
    fit_and_save(spark, wide.filter(F.col(WIDE_TIME) < cut_col), WIDE_MEASURES, "unit_std", path)
    model = ScalerModel.load(spark, path)
    later = wide.filter(F.col(WIDE_TIME) >= cut_col)
    return model.transform(later).select("site_id", WIDE_TIME, "ingest_time", *scaled(WIDE_MEASURES))


def vector_scaler(cols: list[str]) -> Pipeline:
    """Assemble ``cols`` into one vector and scale it by per-element sample deviation.

    Rows with any null measure are skipped by the fit (the assembler drops them).
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="__measures", handleInvalid="skip"),
            StandardScaler(inputCol="__measures", outputCol="__scaled", withMean=False, withStd=True),
        ]
    )


def apply_vector_scaler(model: PipelineModel, df: DataFrame, cols: list[str]) -> DataFrame:
    """Scaled vector as ``scaled`` ARRAY<DOUBLE>; null when any measure of the row is null."""
    assembler, scaler = model.stages
    keep = VectorAssembler(inputCols=cols, outputCol="__measures", handleInvalid="keep")
    out = scaler.transform(keep.transform(df))
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return out.withColumn(
        "scaled", F.when(complete, vector_to_array(F.col("__scaled"))).otherwise(F.lit(None))
    ).drop("__measures", "__scaled")


def scaler_vector_model(spark: SparkSession, folder: str) -> DataFrame:
    """The ten wide measures scaled as one vector by a fitted, saved and reloaded model."""
    scaled_rows = scale_vectors(_wide(spark, folder), WIDE_MEASURES, fresh_dir(spark, "scaler_vector_model"))
    return scaled_rows.select("site_id", WIDE_TIME, "ingest_time", "scaled")


def scale_vectors(df: DataFrame, cols: list[str], path: str) -> DataFrame:
    """Fit the vector model on ``df``, save it at ``path``, reload it and append ``scaled``.

    Without a row whose measures are all present there is nothing to fit or to scale:
    no model is saved and every ``scaled`` is null.
    """
    if df.dropna(subset=cols).isEmpty():
        return df.withColumn("scaled", F.lit(None).cast("array<double>"))
    vector_scaler(cols).fit(df).write().overwrite().save(path)
    return apply_vector_scaler(PipelineModel.load(path), df, cols)


def per_site_scaling(df: DataFrame, cols: list[str], site: str = "site_id") -> DataFrame:
    """Z-score scaling fitted per site.

    Site statistics come from one aggregation with partial aggregation on every task, so a
    site holding a third of all rows is still combined map-side; the per-site table is
    attached by a join that adaptive execution broadcasts or splits by its measured size.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"__m_{c}"), F.stddev_pop(x).alias(f"__d_{c}")]
    stats = df.groupBy(site).agg(*aggs)
    joined = df.join(stats, [site], "left")
    out = {}
    for c in cols:
        x, m, d = F.col(c).cast("double"), F.col(f"__m_{c}"), F.col(f"__d_{c}")
        out[f"{c}_scaled"] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            d.isNull() | (d == 0), F.lit(0.0)
        ).otherwise((x - m) / d)
    return joined.withColumns(out).drop(*[f"__m_{c}" for c in cols], *[f"__d_{c}" for c in cols])


def per_site_scaling_query(spark: SparkSession, folder: str) -> DataFrame:
    """Wide measures z-scored within each site."""
    out = per_site_scaling(_wide(spark, folder), WIDE_MEASURES)
    return out.select("site_id", WIDE_TIME, "ingest_time", *scaled(WIDE_MEASURES))


# ---------------------------------------------------------------------------------------
# Running moments by arrival day.


def partial_moments(df: DataFrame, cols: list[str], *by: str) -> DataFrame:
    """Per column (and group of ``by``): n, mean and m2 (the sum of squared deviations from the mean), from one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), (F.var_pop(x) * F.count(x)).alias(f"q{i}")]
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"), F.col(f"q{i}").alias("m2"))
        for i, c in enumerate(cols)
    ]
    return df.groupBy(*by).agg(*aggs).select(*by, F.explode(F.array(*items)).alias("x")).select(*by, "x.*")


def merge_moments(state: DataFrame, partial: DataFrame) -> DataFrame:
    """Combine running (n, mean, m2) per column with one more batch (Chan et al.'s update).

    Deviations are merged, never large sums of squares, so columns that hardly vary keep
    their precision. Both inputs have one row per column, so the join is tiny.
    """
    s, p = state.alias("s"), partial.alias("p")
    j = s.join(p, "column_name", "full_outer")
    n1, n2 = F.coalesce(F.col("s.n"), F.lit(0)), F.coalesce(F.col("p.n"), F.lit(0))
    m1, m2_ = F.coalesce(F.col("s.mean"), F.lit(0.0)), F.coalesce(F.col("p.mean"), F.lit(0.0))
    q1, q2 = F.coalesce(F.col("s.m2"), F.lit(0.0)), F.coalesce(F.col("p.m2"), F.lit(0.0))
    n = n1 + n2
    delta = m2_ - m1
    mean = F.when(n > 0, m1 + delta * n2 / n)
    m2 = F.when(n > 0, q1 + q2 + delta * delta * n1 * n2 / n)
    return j.select("column_name", n.cast("long").alias("n"), mean.alias("mean"), m2.alias("m2"))


def advance_moments(state_path: str | None, arrivals: DataFrame, cols: list[str], out_path: str) -> None:
    """One step: read the stored running state (if any), fold in these arrivals only, and
    store the new state at ``out_path``."""
    new = partial_moments(arrivals, cols)
    if state_path:
        new = merge_moments(arrivals.sparkSession.read.parquet(state_path), new)
    new.coalesce(1).write.mode("overwrite").parquet(out_path)  # one row per column


def running_moments(days: pd.DataFrame) -> pd.DataFrame:
    """One column's moments of each day as those of all days up to it, merged day by day."""
    days = days.sort_values("day")
    n, mean, m2, result = 0, 0.0, 0.0, []
    for more, other, squares in zip(days["n"], days["mean"], days["m2"]):
        if more:
            apart, total = other - mean, n + more
            mean, m2, n = mean + apart * more / total, m2 + squares + apart * apart * n * more / total, total
        result.append((n, mean if n else None, m2 if n else None))
    return days.assign(**dict(zip(("n", "mean", "m2"), zip(*result))))


def backfill_moments(arrivals: DataFrame, cols: list[str], store: str) -> None:
    """The running state after every day of a history, from one scan, as ``<store>/day=<date>``.

    Only one row per day and column is merged in order, never readings.
    """
    daily = partial_moments(arrivals.withColumn("day", F.to_date("ingest_time")), cols, "day")
    states = daily.groupBy("column_name").applyInPandas(running_moments, daily.schema)
    states.write.partitionBy("day").parquet(store)


def incremental_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Running wide-measure statistics after each arrival day: the history is filled in from
    one scan, and the latest day is added from the stored state and its own arrivals."""
    wide = _wide(spark, folder)
    store = fresh_dir(spark, "incremental_moments")
    days = arrival_days(wide.where(F.col("ingest_time").isNotNull()))
    if not days:
        return spark.createDataFrame([], "day date, column_name string, n long, mean double, stddev_samp double")
    if days[:-1]:
        backfill_moments(wide.where(F.to_date("ingest_time") < F.lit(days[-1])), WIDE_MEASURES, store)
    states = [f"{store}/day={day.isoformat()}" for day in days[-2:]]
    advance_moments(states[0] if days[:-1] else None, arrivals_on(wide, days[-1]), WIDE_MEASURES, states[-1])
    deviation = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1)))
    return spark.read.parquet(store).select("day", "column_name", "n", "mean", deviation.alias("stddev_samp"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the entry points above.


def _fit_sql(std: str, where: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, {std}({c}) AS std FROM wide_readings {where}"
        for c in WIDE_MEASURES
    )


SCALER_FIT_UNIT_STD_SQL = _fit_sql("stddev_samp")
SCALER_FIT_ZSCORE_SQL = _fit_sql("stddev_pop")

SCALER_APPLY_SAVED_SQL = (
    "SELECT site_id, event_time1, ingest_time, "
    + ", ".join(
        f"CASE WHEN w.{c} IS NULL THEN NULL WHEN s.{c} IS NULL OR s.{c} = 0 THEN 0.0 ELSE w.{c} / s.{c} END AS {c}_scaled"
        for c in WIDE_MEASURES
    )
    + " FROM wide_readings w CROSS JOIN (SELECT "
    + ", ".join(f"stddev_samp({c}) AS {c}" for c in WIDE_MEASURES)
    + " FROM wide_readings WHERE event_time1 < TIMESTAMP '2025-07-25 00:00:00') s "
    "WHERE w.event_time1 >= TIMESTAMP '2025-07-25 00:00:00'"
)

PER_SITE_SCALING_SQL = (
    "SELECT site_id, event_time1, ingest_time, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN coalesce(stddev_pop({c}) OVER s, 0) = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER s) / stddev_pop({c}) OVER s END AS {c}_scaled"
        for c in WIDE_MEASURES
    )
    + " FROM wide_readings WINDOW s AS (PARTITION BY site_id)"
)

INCREMENTAL_MOMENTS_SQL = (
    "WITH d AS (SELECT DISTINCT CAST(ingest_time AS DATE) AS day FROM wide_readings) "
    + " UNION ALL ".join(
        f"SELECT d.day, '{c}' AS column_name, count(w.{c}) AS n, avg(w.{c}) AS mean, "
        f"stddev_samp(w.{c}) AS stddev_samp FROM d JOIN wide_readings w "
        f"ON CAST(w.ingest_time AS DATE) <= d.day GROUP BY d.day"
        for c in WIDE_MEASURES
    )
)

SCALER_VECTOR_MODEL_SQL = (
    "SELECT site_id, event_time1, ingest_time, CASE WHEN "
    + " AND ".join(f"w.{c} IS NOT NULL" for c in WIDE_MEASURES)
    + " THEN ["
    + ", ".join(f"CASE WHEN coalesce(s.{c}, 0) = 0 THEN 0.0 ELSE w.{c} / s.{c} END" for c in WIDE_MEASURES)
    + "] END AS scaled FROM wide_readings w CROSS JOIN (SELECT "
    + ", ".join(f"stddev_samp({c}) AS {c}" for c in WIDE_MEASURES)
    + " FROM wide_readings WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in WIDE_MEASURES)
    + ") s"
)
