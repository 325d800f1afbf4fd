"""Live monitoring of the fleet: hourly statistics and alarms for silent sites.

Both jobs read arrivals in the order of their ingest time. What they keep between two
micro-batches is a small table in the checkpoint folder: open hours, or the last sign of each
site. A batch reads what its predecessor left and writes to the other of two folders, so a
batch that is replayed after a stop finds what it found the first time.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.columns import INGEST, SITE, WIDE_MEASURES, WIDE_TIME
from featureline.operators.cleaning import rejection_reason
from featureline.operators.grid import micros_between, plus_micros, time_bucket
from featureline.streaming.readings import LATENESS_US, delay_us, first_arrival_stream
from featureline.streaming.sinks import BATCH, read_batches, write_batch

HOUR_US = 3_600_000_000
STATISTICS = "site_id long, hour timestamp_ntz, column_name string, n long, mean double, m2 double, min_value long, max_value long, as_of long"
SIGNS = "site_id long, last timestamp_ntz, now timestamp_ntz, raised boolean"


def hour_statistics(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Per site, hour and measure: n, mean, squared deviations, smallest and largest value."""
    hour = plus_micros(F.lit("1970-01-01").cast("timestamp_ntz"), time_bucket(WIDE_TIME, 3600) * HOUR_US)
    parts = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("m2"),
            F.min(c).alias("min_value"), F.max(c).alias("max_value"),
        ).alias(c)
        for c in measures
    ]
    return rows.groupBy(SITE, hour.alias("hour")).agg(*parts).select(SITE, "hour", F.inline(F.array(*measures)))


def together(a: Column, b: Column) -> Column:
    """Moments of two sets of values as one, without large sums of squares."""
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    return F.struct(
        n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"), (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2")
    )


def merge_statistics(parts: DataFrame) -> DataFrame:
    """Statistics of the same site, hour and measure from several batches as one row."""
    moments = F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "m2")))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    merged = parts.groupBy(SITE, "hour", "column_name").agg(
        F.reduce(moments, none, together).alias("x"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")
    )
    return merged.select(SITE, "hour", "column_name", "x.*", "min_value", "max_value")


def hourly_statistics_stream(stream: DataFrame, out: str, checkpoint: str, measures: list[str] = WIDE_MEASURES, available_now: bool = True) -> StreamingQuery:
    """Statistics of each site and clock hour over valid readings that arrived on time, each counted once.

    The counted readings go to ``out/readings``. An hour is written to ``out/hours`` once, when
    arrivals have passed its end by the lateness limit.
    """

    def add(first: DataFrame, earliest: datetime | None, number: int) -> None:
        spark, new = first.sparkSession, hour_statistics(first, measures)
        ended = new.where(F.lit(False))
        if number:
            before = spark.read.schema(STATISTICS).parquet(f"{checkpoint}/hours/{(number - 1) % 2}").drop("as_of")
            # This batch and later ones bring nothing from before its first arrival.
            over = F.lit(False) if earliest is None else micros_between(F.lit(earliest.isoformat(sep=" ")).cast("timestamp_ntz"), F.col("hour")) > HOUR_US + LATENESS_US
            ended, new = before.where(over), new.unionByName(before.where(~over))
        write_batch(ended, f"{out}/hours", number)
        merge_statistics(new).withColumn("as_of", F.lit(number)).write.mode("overwrite").parquet(f"{checkpoint}/hours/{number % 2}")

    valid = stream.where(rejection_reason(WIDE_TIME, measures).isNull())
    return first_arrival_stream(valid, WIDE_TIME, measures, f"{out}/readings", checkpoint, available_now, then=add)


def hourly_statistics(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All hours so far: those that are written, and the open ones as they stand."""
    hours = spark.read.schema(STATISTICS).parquet(f"{out}/hours").drop(BATCH)
    latest = max(int(re.search(rf"{BATCH}=(\d+)", f)[1]) for f in hours.inputFiles())
    still_open = spark.read.schema(STATISTICS).parquet(f"{checkpoint}/hours/0", f"{checkpoint}/hours/{min(latest, 1)}").where(F.col("as_of") == latest)
    some = F.col("n") > 0
    return hours.unionByName(still_open.distinct()).select(
        SITE, "hour", "column_name", "n", F.when(some, F.col("mean")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("stddev_samp"), "min_value", "max_value",
    )


def silence_stream(arrivals: DataFrame, out: str, checkpoint: str, silence_us: int = HOUR_US, available_now: bool = True) -> StreamingQuery:
    """One alarm for each time that a site gives no sign of life for longer than ``silence_us``.

    ``arrivals`` holds site_id, event_time and ingest_time of every reading, of all series, in
    the order of arrival. Late readings and those without a time are no sign of life, but
    show that time goes on. An alarm is raised while the site is silent and closed when it
    reports again; see ``silences``.
    """

    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        alive = batch.where(F.col("event_time").isNotNull() & (delay_us("event_time") <= LATENESS_US))
        # No silence fits into a span of its own length: the first and last sign of each are enough.
        spans = alive.groupBy(SITE, time_bucket(INGEST, silence_us // 1_000_000).alias("span")).agg(F.min(INGEST).alias("first"), F.max(INGEST).alias("last"))
        signs = spans.select(SITE, "first", "last", F.lit(False).alias("raised"))
        now = batch.agg(F.max(INGEST)).first()[0]
        if number:
            before = spark.read.schema(SIGNS).parquet(f"{checkpoint}/signs/{(number - 1) % 2}")
            signs = signs.unionByName(before.select(SITE, F.col("last").alias("first"), "last", "raised"))
            known = before.agg(F.max("now")).first()[0]
            now = max((t for t in (now, known) if t), default=None)
        order = Window.partitionBy(SITE).orderBy("first", "last", F.desc("raised"))
        steps = signs.withColumns({"next": F.lead("first").over(order)}).persist()
        clock = F.lit(now and now.isoformat(sep=" ")).cast("timestamp_ntz")
        quiet = lambda until: micros_between(until, F.col("last")) > silence_us
        latest = steps.where("next is null")
        ended = steps.where(quiet(F.col("next")))
        begun = latest.where(quiet(clock) & ~F.col("raised"))
        write_batch(ended.unionByName(begun).select(SITE, F.col("last").alias("silent_since"), F.col("next").alias("resumed_at")), out, number)
        latest.select(SITE, "last", clock.alias("now"), (F.col("raised") | quiet(clock)).alias("raised")).write.mode("overwrite").parquet(
            f"{checkpoint}/signs/{number % 2}"
        )
        steps.unpersist()

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")).start()


def silences(spark: SparkSession, out: str, silence_us: int = HOUR_US) -> DataFrame:
    """One row per silence; ``resumed_at`` is null while it lasts."""
    rows = read_batches(spark, out).groupBy(SITE, "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
    return rows.select(SITE, "silent_since", plus_micros(F.col("silent_since"), F.lit(silence_us)).alias("alarm_time"), "resumed_at")
