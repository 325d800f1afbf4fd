"""Reproducible synthetic series: a time spine and hashed uniform measures.

Values are a hash of (seed, column name, key), so they do not depend on partitioning,
task order or cluster size, unlike ``rand(seed)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def time_spine(spark: SparkSession, start: datetime, end: datetime, step_seconds: float, name: str) -> DataFrame:
    """One zoneless timestamp per step from ``start`` to ``end``, both ends included."""
    step_us = int(round(step_seconds * 1_000_000))
    n = int((end - start).total_seconds() * 1_000_000) // step_us + 1
    origin = F.lit(start.isoformat(sep=" ")).cast(T.TimestampNTZType())
    offset = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.col("id") * F.lit(step_us)).cast("decimal(38,0)") / F.lit(1_000_000)
    )
    return spark.range(n).select((origin + offset).alias(name))


def hashed_uniform(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """An integer in [low, high) from the first 60 bits of md5('<seed>:<name>:<key>')."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return (F.lit(low) + bits % F.lit(high - low)).cast("long")


def random_measures(df: DataFrame, key: str, names: list[str], low: int, high: int, seed: int) -> DataFrame:
    """Append independent uniform integer measures in [low, high) keyed by ``key``."""
    return df.withColumns({c: hashed_uniform(seed, c, F.col(key), low, high) for c in names})
