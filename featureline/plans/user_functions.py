"""Features computed by user-supplied per-row Python functions.

``blend`` and ``gated_gap`` are ordinary functions of plain numbers, written the way a
user would write them; the job applies them to every scaled wide reading through the
vectorised adapter. Their results equal the native feature12 and feature13 row for row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from featureline.columns import WIDE_MEASURES, WIDE_TIME
from featureline.functions.udfs import batch_feature
from featureline.operators.scaling import ScalerModel
from featureline.sources.files import read_table


def blend(a: float, b: float) -> float:
    if a > 0.65 or b > 0.65:
        return a + b
    if a < 0.35 or b > 0.35:
        return a - b
    return (a + b) / 2


def gated_gap(a: float, b: float, c: float) -> float:
    if a > 0.5:
        return abs(b - c)
    if a < 0.25:
        return b * c
    return math.sqrt(abs(a + c))


def user_function_features(spark: SparkSession, folder: str) -> DataFrame:
    """feature12 and feature13 of every wide reading from the user's own functions."""
    wide = read_table(spark, folder, "wide_readings")
    scaled = ScalerModel.fit(wide, WIDE_MEASURES, "unit_std").transform(wide)
    f12, f13 = batch_feature(blend), batch_feature(gated_gap)
    return scaled.select(
        "site_id", WIDE_TIME, "ingest_time",
        f12("C2_scaled", "C4_scaled").alias("feature12"),
        f13("C6_scaled", "C8_scaled", "C10_scaled").alias("feature13"),
    )
