"""Merging arriving readings, day by day, into a table keyed by site and instant.

The stored table holds one row per key and is partitioned by event date. A merge reads only
the event dates that the arrivals touch, keeps the preferred row of each key (latest arrival,
then smallest measures with nulls first) and rewrites those partitions; the rest of the table
stays as it is. The preference is a total order, so replaying a day changes nothing, and a
history of many days can be merged at once with the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import WIDE_MEASURES, WIDE_TIME
from featureline.operators.arrivals import arrival_days, arrivals_on
from featureline.operators.cleaning import keep_latest
from featureline.sources.files import read_table
from featureline.workspace import Scratch, fresh_dir

EVENT_DATE = "event_date"


def stored_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The keyed table with its partition column, or None before the first row is merged."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_arrivals(
    table_path: str, arrivals: DataFrame, time_col: str = WIDE_TIME, measures: list[str] = WIDE_MEASURES,
    site: str = "site_id", ingest: str = "ingest_time",
) -> None:
    """Merge arrivals into the keyed table at ``table_path``, which is created if missing.

    Rows with a null time are not merged; measures are not validated.
    """
    spark = arrivals.sparkSession
    rows = arrivals.filter(F.col(time_col).isNotNull()).withColumn(EVENT_DATE, F.to_date(time_col))
    stored = stored_table(spark, table_path)
    if stored is not None:
        touched = [r[0] for r in rows.select(EVENT_DATE).distinct().collect()]  # one row per event date
        rows = rows.unionByName(stored.filter(F.col(EVENT_DATE).isin(touched)).select(*rows.columns))
    with Scratch(spark, "keyed-merge") as scratch:
        # A partition cannot be overwritten while it is read, so the merged rows are set aside first.
        merged = scratch.materialize(keep_latest(rows, [EVENT_DATE, site, time_col], measures, ingest), "merged")
        (
            merged.repartitionByRange(EVENT_DATE, site, time_col).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EVENT_DATE)
            .parquet(table_path)
        )


def readings_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series merged into a fresh keyed table: the history in one merge, then the
    latest day of arrivals; the first day is then replayed, which must change nothing."""
    wide = read_table(spark, folder, "wide_readings")
    table = fresh_dir(spark, "readings_latest_upsert")
    days = arrival_days(wide)
    if days[:-1]:
        latest = F.to_date("ingest_time").eqNullSafe(F.lit(days[-1]))
        merge_arrivals(table, wide.where(~latest))
    for day in days[-1:] + days[:1]:
        merge_arrivals(table, arrivals_on(wide, day))
    stored = stored_table(spark, table)
    return wide.limit(0) if stored is None else stored.select(*wide.columns)


LATEST_PER_KEY_SQL = (
    "SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY site_id, event_time1 "
    "ORDER BY ingest_time DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in WIDE_MEASURES)
    + ") AS rk FROM wide_readings WHERE event_time1 IS NOT NULL) WHERE rk = 1"
)
