"""Pairing the two series: exact time join and one-to-one alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import NARROW_MEASURES, NARROW_TIME, WIDE_MEASURES, WIDE_TIME
from featureline.operators import cleaning
from featureline.operators.joins import align_on_key as align
from featureline.operators.joins import latest_before
from featureline.operators.joins import time_join as join_on_time
from featureline.sources.files import read_table
from featureline.workspace import materialize


def paired_readings(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Narrow rows then wide rows of the same site and exact instant, ingest times renamed."""
    n = narrow.select("site_id", NARROW_TIME, *NARROW_MEASURES,
                      narrow["ingest_time"].alias("narrow_ingest_time"))
    w = wide.select("site_id", WIDE_TIME, *WIDE_MEASURES, wide["ingest_time"].alias("wide_ingest_time"))
    return join_on_time(n, w)


def time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every narrow/wide pair of one site at exactly the same instant."""
    return paired_readings(read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings"))


def align_on_key(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one alignment of the clean series under one key column ``event_time``.

    The clean tables hold one row per key; raw input with repeated keys raises instead.
    """
    wide, _ = cleaning.clean_readings(read_table(spark, folder, "wide_readings"), WIDE_TIME, WIDE_MEASURES)
    narrow, _ = cleaning.clean_readings(read_table(spark, folder, "narrow_readings"), NARROW_TIME, NARROW_MEASURES)
    # Each clean side is checked for repeated keys and then joined: write it once.
    w = materialize(wide.select("site_id", WIDE_TIME, *WIDE_MEASURES), "aligned-wide")
    n = materialize(narrow.select("site_id", NARROW_TIME, *NARROW_MEASURES), "aligned-narrow")
    return align(w, n, WIDE_TIME, NARROW_TIME, key="event_time")


#: Seconds that a wide reading may be older than the narrow one it is paired with.
OLDEST_PARTNER = 300


def asof_time_join(spark: SparkSession, folder: str, oldest: int = OLDEST_PARTNER) -> DataFrame:
    """Every narrow reading with its site's latest wide reading at or before its instant, so a
    reading whose exact partner was lost still has measures of both series."""
    wide, narrow = read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings")
    pairs = latest_before(narrow, wide, NARROW_TIME, WIDE_TIME, cleaning.latest_rank(WIDE_MEASURES), oldest)
    return pairs.select(
        "left.site_id", f"left.{NARROW_TIME}", *[f"left.{c}" for c in NARROW_MEASURES], F.col("left.ingest_time").alias("narrow_ingest_time"),
        f"right.{WIDE_TIME}", *[f"right.{c}" for c in WIDE_MEASURES], F.col("right.ingest_time").alias("wide_ingest_time"),
        (F.col("age_us") / 1e6).alias("age_seconds"),
    )


TIME_JOIN_SQL = (
    "SELECT n.site_id, n.event_time2, " + ", ".join(f"n.{c}" for c in NARROW_MEASURES)
    + ", n.ingest_time AS narrow_ingest_time, w.event_time1, " + ", ".join(f"w.{c}" for c in WIDE_MEASURES)
    + ", w.ingest_time AS wide_ingest_time FROM narrow_readings n JOIN wide_readings w "
    "ON n.site_id = w.site_id AND n.event_time2 = w.event_time1"
)


def _clean_sql(table: str, time_col: str, measures: list[str]) -> str:
    bad = " OR ".join(f"{c} < 9999 OR {c} > 999998" for c in measures)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in measures)
    return (
        f"SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY site_id, {time_col} "
        f"ORDER BY ingest_time DESC, {order}) AS rk FROM {table} "
        f"WHERE {time_col} IS NOT NULL AND NOT coalesce({bad}, false)) WHERE rk = 1"
    )


WIDE_CLEAN_SQL = _clean_sql("wide_readings", WIDE_TIME, WIDE_MEASURES)
NARROW_CLEAN_SQL = _clean_sql("narrow_readings", NARROW_TIME, NARROW_MEASURES)
ALIGN_ON_KEY_SQL = (
    "SELECT w.site_id, w.event_time1 AS event_time, " + ", ".join(f"w.{c}" for c in WIDE_MEASURES) + ", "
    + ", ".join(f"n.{c}" for c in NARROW_MEASURES)
    + f" FROM ({WIDE_CLEAN_SQL}) w JOIN ({NARROW_CLEAN_SQL}) n "
    "ON w.site_id = n.site_id AND w.event_time1 = n.event_time2"
)

_NEAR = f"epoch_us(n.event_time2) - epoch_us(w.event_time1) <= {OLDEST_PARTNER} * 1000000"
ASOF_TIME_JOIN_SQL = f"""
WITH w AS (SELECT * FROM wide_readings WHERE event_time1 IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY site_id, event_time1 ORDER BY ingest_time DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in WIDE_MEASURES)}) = 1)
SELECT n.site_id, n.event_time2, {", ".join(f"n.{c}" for c in NARROW_MEASURES)}, n.ingest_time AS narrow_ingest_time,
       {", ".join(f"CASE WHEN {_NEAR} THEN w.{c} END AS {c}" for c in [WIDE_TIME, *WIDE_MEASURES])},
       CASE WHEN {_NEAR} THEN w.ingest_time END AS wide_ingest_time,
       CASE WHEN {_NEAR} THEN (epoch_us(n.event_time2) - epoch_us(w.event_time1)) / 1e6 END AS age_seconds
FROM narrow_readings n ASOF LEFT JOIN w ON n.site_id = w.site_id AND n.event_time2 >= w.event_time1
"""
