"""Validation, quarantine and de-duplication of delivered readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.columns import INGEST, SITE, VALID_HIGH, VALID_LOW


def out_of_range(measures: list[str], low: int = VALID_LOW, high: int = VALID_HIGH) -> Column:
    """True when any non-null measure lies outside [low, high]; nulls are valid."""
    tests = [F.coalesce((F.col(c) < low) | (F.col(c) > high), F.lit(False)) for c in measures]
    return reduce(lambda a, b: a | b, tests)


def rejection_reason(time_col: str, measures: list[str]) -> Column:
    """'no_time' for a null time, else 'out_of_range' for a glitch measure, else null."""
    return (
        F.when(F.col(time_col).isNull(), F.lit("no_time"))
        .when(out_of_range(measures), F.lit("out_of_range"))
        .otherwise(F.lit(None).cast("string"))
    )


def split_valid(df: DataFrame, time_col: str, measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column), from one expression."""
    tagged = df.withColumn("reason", rejection_reason(time_col, measures))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def latest_rank(measures: list[str], ingest: str = INGEST) -> Column:
    """Rank where larger is preferred: latest arrival, then smallest measures, nulls first.

    Each measure contributes (is null, bitwise_not(value)): a null ranks above any value
    and a smaller value above a larger one, with no overflow at the extremes.
    """
    parts = [F.col(ingest).alias("r0")]
    for i, c in enumerate(measures, start=1):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.bitwise_not(F.col(c)).alias(f"v{i}")]
    return F.struct(*parts)


def first_rank(measures: list[str], ingest: str = INGEST) -> Column:
    """Rank where smaller is preferred: earliest arrival, then smallest measures, nulls first
    (Spark's natural struct order)."""
    return F.struct(F.col(ingest).alias("r0"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(measures, start=1)])


def keep_one_per_key(df: DataFrame, keys: list[str], rank: Column, largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``rank``.

    An aggregate with ``max_by``/``min_by``, so candidates are reduced map-side before
    the shuffle: a key repeated millions of times costs one partial row per task, never a
    sort of all its copies in one task. Rows tied on the rank are identical on every
    column the rank covers.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    chosen = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in others]), rank).alias("__row"))
    return chosen.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def keep_latest(df: DataFrame, keys: list[str], measures: list[str], ingest: str = INGEST) -> DataFrame:
    """The current version per key: latest arrival, ties to the smallest measures (nulls first)."""
    return keep_one_per_key(df, keys, latest_rank(measures, ingest), largest=True)


def keep_first(df: DataFrame, keys: list[str], measures: list[str], ingest: str = INGEST) -> DataFrame:
    """The first arrival per key, ties to the smallest measures (nulls first)."""
    return keep_one_per_key(df, keys, first_rank(measures, ingest), largest=False)


def clean_readings(
    df: DataFrame, time_col: str, measures: list[str], site: str = SITE
) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantine): valid rows reduced to the latest version per site and
    instant; rows with no time or a glitch measure quarantined with their reason."""
    valid, bad = split_valid(df, time_col, measures)
    return keep_latest(valid, [site, time_col], measures), bad


def exact_dedup(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (nulls equal); partial aggregation map-side."""
    return df.dropDuplicates()


def duplicate_instants(df: DataFrame, time_col: str, site: str = SITE, ingest: str = INGEST) -> DataFrame:
    """Keys (site, instant) delivered more than once: copies, distinct versions, first and
    last arrival. Versions are distinct whole rows among the copies, nulls equal."""
    keyed = df.filter(F.col(time_col).isNotNull())
    others = [c for c in df.columns if c not in (site, time_col)]
    per_version = keyed.groupBy(site, time_col, *others).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        per_version.groupBy(site, time_col)
        .agg(
            F.sum("__copies").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("versions"),
            F.min(ingest).alias("first_ingest"),
            F.max(ingest).alias("last_ingest"),
        )
        .filter(F.col("copies") > 1)
    )
