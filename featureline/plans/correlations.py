"""Correlations among the measures and features of the feature table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import NARROW_MEASURES, WIDE_MEASURES
from featureline.plans.series_features import NARROW_FEATURE_NAMES, SERIES_FEATURES_SQL, WIDE_FEATURE_NAMES, series_features
from featureline.sources.files import read_table

COLUMNS = [*WIDE_MEASURES, *NARROW_MEASURES, *WIDE_FEATURE_NAMES, *NARROW_FEATURE_NAMES]


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every two columns, over the rows that hold both, from one aggregation.

    Null where fewer than two rows hold both, or one of the columns does not vary in them.
    """
    pairs = list(combinations(columns, 2))
    x = {c: F.col(c).cast("double") for c in columns}
    functions = {"n": F.regr_count, "xx": F.regr_sxx, "yy": F.regr_syy, "xy": F.regr_sxy}
    sums = [f(x[p], x[q]).alias(f"{name}{i}") for i, (p, q) in enumerate(pairs) for name, f in functions.items()]
    rows = []
    for i, (p, q) in enumerate(pairs):
        r = F.try_divide(f"xy{i}", F.sqrt(f"xx{i}") * F.sqrt(f"yy{i}"))
        rows.append(F.struct(F.lit(p).alias("column_a"), F.lit(q).alias("column_b"), F.col(f"n{i}").alias("n"), r.alias("correlation")))
    return df.agg(*sums).select(F.inline(F.array(*rows)))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which measures and features of the feature table carry the same information."""
    wide, narrow = read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings")
    return correlations(series_features(wide, narrow, ordered=False), COLUMNS)


FEATURE_CORRELATIONS_SQL = f"WITH t AS MATERIALIZED ({SERIES_FEATURES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count({b}) FILTER (WHERE {a} IS NOT NULL) AS n, "
    f"CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END AS correlation FROM t"
    for a, b in combinations(COLUMNS, 2)
)
