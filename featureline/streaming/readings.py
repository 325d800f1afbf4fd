"""Streams of readings: validation with a quarantine, first-arrival de-duplication,
pairing of the two series, scoring with frozen scaling models, and a report of late rows.

A reading is late when it arrives more than the lateness limit after its event time; that
depends on the reading alone. Readings arrive in the order of their ingest time, so an
instant is closed once arrivals have passed it by the limit, and only then is its state
released. A reading stamped in the future never closes an instant early.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureline.columns import NARROW_MEASURES, NARROW_TIME, WIDE_MEASURES, WIDE_TIME, scaled
from featureline.functions.times import ntz_to_utc_instant
from featureline.operators.cleaning import rejection_reason
from featureline.operators.grid import micros_between
from featureline.operators.scaling import ScalerModel
from featureline.plans.series_features import (
    NARROW_FEATURE_NAMES,
    WIDE_FEATURE_NAMES,
    scored_pairs,
)
from featureline.streaming.sinks import BATCH, read_batches, write_batch

LATENESS_US = 10 * 60 * 1_000_000
#: One second above the limit: watermarks count whole milliseconds and drop their own instant.
WATERMARK_DELAY = "601 seconds"


def series_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A Parquet folder read as a stream with a declared schema, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


EVENT = "__event"
ARRIVAL = "__arrival"


def delay_us(time_col: str, ingest: str = "ingest_time") -> Column:
    """Microseconds from a reading's event time to its arrival."""
    return micros_between(F.col(ingest), F.col(time_col))


def on_time(df: DataFrame, time_col: str) -> DataFrame:
    """Rows with a time that arrived no later than the lateness limit after it."""
    return df.filter(F.col(time_col).isNotNull() & (delay_us(time_col) <= LATENESS_US))


def watermarked(df: DataFrame, time_col: str) -> DataFrame:
    """Both times as instants (UTC reading), each with a watermark.

    A query's watermark is the lowest of all its watermarks, so that of the arrivals holds
    back the one of the event times when a reading is stamped in the future.
    """
    instants = df.withColumns({ARRIVAL: ntz_to_utc_instant(F.col("ingest_time")), EVENT: ntz_to_utc_instant(F.col(time_col))})
    return instants.withWatermark(ARRIVAL, WATERMARK_DELAY).withWatermark(EVENT, WATERMARK_DELAY)


def _start(df_writer, checkpoint: str, available_now: bool, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query, with session settings that hold for this query alone."""
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    spark = SparkSession.getActiveSession()
    previous = {key: spark.conf.get(key) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            spark.conf.set(key, value)
        return w.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def pairing_settings(state_partitions: int | None) -> dict[str, str]:
    """Settings of a query that pairs streams.

    Two watermarks on one stream need the one-watermark mode of a query with a single
    stateful operator. ``state_partitions`` sets the number of state-store partitions, which
    the checkpoint keeps from the first start on; size it to the cores that run the stream.
    """
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false", "spark.sql.streaming.multipleWatermarkPolicy": "min"}
    return settings | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})


def quarantine_stream(stream: DataFrame, time_col: str, measures: list[str], out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Valid rows unchanged to ``out/clean``; invalid rows with a reason to ``out/quarantine``."""
    tagged = stream.withColumn("reason", rejection_reason(time_col, measures))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reason").isNull()).drop("reason"), f"{out}/clean", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        batch.unpersist()

    return _start(tagged.writeStream.foreachBatch(process), checkpoint, available_now)


def first_arrival_stream(stream: DataFrame, time_col: str, measures: list[str], out: str, checkpoint: str,
                         available_now: bool = True, site: str = "site_id",
                         then: Callable[[DataFrame, datetime | None, int], None] | None = None) -> StreamingQuery:
    """One row per (site, instant): the first arrival (smallest ingest time, ties to the
    smallest measures, nulls first), late rows dropped. Each key is written once.

    ``then`` is called for each micro-batch with the rows it wrote, the batch's earliest arrival and its number.

    Beside its progress the checkpoint keeps the keys written so far whose instant is still
    open. A micro-batch reads the keys its predecessor left and writes its own to the other
    of two folders, so a replayed batch finds what it found the first time.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["ingest_time", *measures]
        keys = batch.select(site, time_col).schema
        # No later batch begins before this arrival, and no row of this one came before it.
        earliest = batch.agg(F.min("ingest_time")).first()[0]
        rows = on_time(batch, time_col).select(site, time_col, F.struct(F.lit(True).alias("new"), *columns).alias("b"))
        if batch_id:
            known = spark.read.schema(keys).parquet(f"{checkpoint}/open-keys/{(batch_id - 1) % 2}")
            if earliest is not None:  # an empty batch closes nothing
                known = known.where(micros_between(F.lit(earliest.isoformat(sep=" ")).cast("timestamp_ntz"), F.col(time_col)) <= LATENESS_US)
            # A known key comes first in its group and so keeps out whatever arrives for it.
            none = [F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in columns]
            rows = rows.unionByName(known.select(site, time_col, F.struct(F.lit(False).alias("new"), *none).alias("b")))
        best = rows.groupBy(site, time_col).agg(F.min("b").alias("b")).where("b.new")
        first = best.select(site, time_col, *[F.col(f"b.{c}").alias(c) for c in measures], F.col("b.ingest_time").alias("ingest_time"))
        write_batch(first, out, batch_id)
        if then:
            then(spark.read.schema(first.schema).parquet(f"{out}/{BATCH}={batch_id}"), earliest, batch_id)
        written = spark.read.schema(keys).parquet(f"{out}/{BATCH}={batch_id}")
        if batch_id:
            written = written.unionByName(known)
        written.write.mode("overwrite").parquet(f"{checkpoint}/open-keys/{batch_id % 2}")

    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def late_rows_stream(stream: DataFrame, time_col: str, out: str, checkpoint: str, available_now: bool = True,
                     site: str = "site_id") -> StreamingQuery:
    """Count arrivals and late rows per site and clock hour of arrival, for ``late_rows``."""
    arrived = F.col("ingest_time")
    hour = arrived - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(arrived), F.date_part(F.lit("SECOND"), arrived))
    late = F.when(F.col("delay") > LATENESS_US, F.col("delay"))
    timed = stream.filter(F.col(time_col).isNotNull() & arrived.isNotNull())
    delays = timed.select(site, hour.alias("arrival_hour"), delay_us(time_col).alias("delay"))

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(site, "arrival_hour").agg(
            F.count(F.lit(1)).alias("arrived_rows"), F.count(late).alias("late_rows"), F.max(late).alias("max_delay")
        )
        write_batch(counts, out, batch_id)

    return _start(delays.writeStream.foreachBatch(process), checkpoint, available_now)


def late_rows(spark: SparkSession, out: str, site: str = "site_id") -> DataFrame:
    """The report kept by ``late_rows_stream`` so far: hours of arrival with a late row, with
    all timed arrivals, the late ones and the longest delay in seconds."""
    return (
        read_batches(spark, out)
        .groupBy(site, "arrival_hour")
        .agg(F.sum("arrived_rows").alias("arrived_rows"), F.sum("late_rows").alias("late_rows"), (F.max("max_delay") / 1e6).alias("max_delay_seconds"))
        .filter("late_rows > 0")
    )


def paired_stream(narrow: DataFrame, wide: DataFrame, site: str = "site_id") -> DataFrame:
    """Stream-stream inner pairing on site and exact instant, late rows dropped.

    The instants are join keys, so Spark releases a key's buffered rows once the arrivals
    of both streams have passed it by the lateness limit; each pair is emitted once,
    whichever side arrives first.
    """
    n = watermarked(on_time(narrow, NARROW_TIME), NARROW_TIME).alias("n")
    w = watermarked(on_time(wide, WIDE_TIME), WIDE_TIME).alias("w")
    cond = (F.col(f"n.{site}") == F.col(f"w.{site}")) & (F.col(f"n.{EVENT}") == F.col(f"w.{EVENT}"))
    return n.join(w, cond, "inner")


def time_join_stream(narrow: DataFrame, wide: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Pairs of the time join, appended to a Parquet table (exactly-once file sink)."""
    pairs = paired_stream(narrow, wide).select(
        F.col("n.site_id").alias("site_id"), F.col(f"n.{NARROW_TIME}"), *[F.col(f"n.{c}") for c in NARROW_MEASURES],
        F.col("n.ingest_time").alias("narrow_ingest_time"), F.col(f"w.{WIDE_TIME}"),
        *[F.col(f"w.{c}") for c in WIDE_MEASURES], F.col("w.ingest_time").alias("wide_ingest_time"),
    )
    return _start(pairs.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint,
                  available_now, pairing_settings(state_partitions))


def scoring_stream(narrow: DataFrame, wide: DataFrame, narrow_model: ScalerModel, wide_model: ScalerModel,
                   out: str, checkpoint: str, available_now: bool = True,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Paired readings scaled with frozen models and given their six features; the feature
    table columns appended to a Parquet table. The models are never refitted. Scaling follows
    the pairing, so the buffered rows hold no derived columns."""
    pairs = paired_stream(narrow, wide).select(
        F.col("n.site_id").alias("site_id"), *[F.col(f"n.{c}") for c in [*NARROW_MEASURES, NARROW_TIME]],
        *[F.col(f"w.{c}") for c in [*WIDE_MEASURES, WIDE_TIME]],
    )
    table = scored_pairs(pairs, wide_model, narrow_model).select(
        "site_id", *NARROW_MEASURES, NARROW_TIME, *scaled(NARROW_MEASURES), *NARROW_FEATURE_NAMES,
        *WIDE_MEASURES, WIDE_TIME, *scaled(WIDE_MEASURES), *WIDE_FEATURE_NAMES,
    )
    return _start(table.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint,
                  available_now, pairing_settings(state_partitions))
