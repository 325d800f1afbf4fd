"""Feature drift per site: how far each day's mean of a derived feature sits from the
site's own overall mean, in units of the site's standard deviation.

Features come from the feature job's scaling and rules (unit-std scaling fitted on the
whole wide series). Daily means and the per-site baseline (mean and population
deviation) are aggregations with map-side partial aggregation, so a site holding a large
share of readings costs no more than its partial rows; the baseline, one row per site
and feature, is attached through a size-checked join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import WIDE_MEASURES, WIDE_TIME
from featureline.functions.features import WIDE_FEATURES
from featureline.operators.scaling import ScalerModel
from featureline.plans.series_features import DERIVE_WIDE_FEATURES_SQL, WIDE_FEATURE_NAMES, scored_series
from featureline.sources.files import read_table


def feature_drift(features: DataFrame, names: list[str], time_col: str, site: str = "site_id") -> DataFrame:
    """site_id, day, feature, n, day_mean, site_mean, site_std, drift for every site, event
    day and feature with at least one non-null value. ``drift`` is
    (day_mean - site_mean) / site_std, 0.0 when the site's deviation is 0."""
    long = features.filter(F.col(time_col).isNotNull()).select(
        site, F.to_date(time_col).alias("day"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])).alias("f"),
    ).select(site, "day", "f.feature", "f.value").filter(F.col("value").isNotNull())
    daily = long.groupBy(site, "day", "feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("day_mean"))
    baseline = long.groupBy(site, "feature").agg(
        F.avg("value").alias("site_mean"), F.stddev_pop("value").alias("site_std")
    )
    joined = daily.join(baseline, [site, "feature"], "left")
    drift = F.when(F.col("site_std") == 0, F.lit(0.0)).otherwise((F.col("day_mean") - F.col("site_mean")) / F.col("site_std"))
    return joined.select(site, "day", "feature", "n", "day_mean", "site_mean", "site_std", drift.alias("drift"))


def site_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily drift of feature11..13 per wide site against the site's own baseline."""
    wide = read_table(spark, folder, "wide_readings")
    model = ScalerModel.fit(wide, WIDE_MEASURES, "unit_std")
    return feature_drift(scored_series(wide, WIDE_MEASURES, WIDE_FEATURES, model), WIDE_FEATURE_NAMES, WIDE_TIME)


def _drift_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT site_id, CAST(event_time1 AS DATE) AS day, '{n}' AS feature, {n} AS value FROM f "
        f"WHERE event_time1 IS NOT NULL AND {n} IS NOT NULL"
        for n in WIDE_FEATURE_NAMES
    )
    return (
        f"WITH f AS ({DERIVE_WIDE_FEATURES_SQL}), v AS ({parts}), "
        "d AS (SELECT site_id, day, feature, count(*) AS n, avg(value) AS day_mean FROM v GROUP BY ALL), "
        "b AS (SELECT site_id, feature, avg(value) AS site_mean, stddev_pop(value) AS site_std FROM v GROUP BY ALL) "
        "SELECT d.site_id, d.day, d.feature, d.n, d.day_mean, b.site_mean, b.site_std, "
        "CASE WHEN b.site_std = 0 THEN 0.0 ELSE (d.day_mean - b.site_mean) / b.site_std END AS drift "
        "FROM d JOIN b USING (site_id, feature)"
    )


SITE_FEATURE_DRIFT_SQL = _drift_sql()
