"""Taking a series one day of arrivals at a time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.columns import INGEST


def arrival_days(df: DataFrame, ingest: str = INGEST) -> list[date | None]:
    """The calendar days on which rows arrived, oldest first; None stands for rows without an arrival time."""
    days = df.select(F.to_date(ingest).alias("day")).distinct().orderBy(F.col("day").asc_nulls_first())
    return [row["day"] for row in days.collect()]  # one row per calendar day


def arrivals_on(df: DataFrame, day: date | None, ingest: str = INGEST) -> DataFrame:
    """The rows that arrived on one day, selected by a time range that Parquet scans can push down."""
    if day is None:
        return df.where(F.col(ingest).isNull())
    begin, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + timedelta(days=1)))
    return df.where((F.col(ingest) >= begin) & (F.col(ingest) < end))


class DailyArrivals:
    """A series set aside by day of arrival, so that taking a day reads that day alone.

    For many days taken in turn: the series itself is read once, however large it is.
    """

    def __init__(self, df: DataFrame, path: str, ingest: str = INGEST):
        self.spark, self.schema, self.path = df.sparkSession, df.schema, path
        dated = df.where(F.col(ingest).isNotNull()).withColumn("arrival_day", F.to_date(ingest))
        dated.hint("rebalance", F.col("arrival_day")).write.partitionBy("arrival_day").parquet(path)
        found = self.spark.read.schema("arrival_day date").parquet(path).distinct().collect()  # one row per calendar day
        self.days = {row["arrival_day"] for row in found}

    def on(self, day: date) -> DataFrame:
        if day not in self.days:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/arrival_day={day.isoformat()}")
