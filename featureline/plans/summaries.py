"""Daily summaries of the wide series that answer any span of days without the readings.

A summary holds, for one event date, a sketch of each measure's values, their exact number,
and a sketch of the distinct readings. Sketches of a fixed size merge, so a span of days costs
as many small rows as it has days, however many readings lie behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import INGEST, SITE, WIDE_MEASURES, WIDE_TIME
from featureline.operators.grid import micros_between
from featureline.plans.keyed_merge import stored_table
from featureline.sources.files import read_table
from featureline.workspace import Scratch, fresh_dir

#: Size of a quantile sketch: ranks are off by about 0.3 % of the values.
SKETCH_SIZE = 1_000
#: Log2 of the registers of a distinct sketch: counts are off by about 1 %.
DISTINCT_BITS = 14
SPAN_DAYS = 28


def summarise(rows: DataFrame, measures: list[str] = WIDE_MEASURES) -> DataFrame:
    """One row per event date: ``instants`` (distinct sketch), and per measure a count and a sketch."""
    timed = rows.where(F.col(WIDE_TIME).isNotNull())
    reading = F.concat_ws(":", SITE, micros_between(F.col(WIDE_TIME), F.lit("1970-01-01").cast("timestamp_ntz")))
    return timed.groupBy(F.to_date(WIDE_TIME).alias("day")).agg(
        F.hll_sketch_agg(reading, DISTINCT_BITS).alias("instants"),
        *[F.count(c).alias(f"{c}_n") for c in measures], *[F.kll_sketch_agg_bigint(c, SKETCH_SIZE).alias(f"{c}_values") for c in measures],
    )


def merge_summaries(parts: DataFrame, *by: str, measures: list[str] = WIDE_MEASURES) -> DataFrame:
    """Summaries of several days, or several summaries of one day, as one per group of ``by``."""
    return parts.groupBy(*by).agg(
        F.hll_union_agg("instants").alias("instants"),
        *[F.sum(f"{c}_n").alias(f"{c}_n") for c in measures], *[F.kll_merge_agg_bigint(f"{c}_values", SKETCH_SIZE).alias(f"{c}_values") for c in measures],
    )


def add_arrivals(store: str, rows: DataFrame) -> None:
    """Add readings to the stored summaries of their event dates; other days are not touched.

    Each reading must be added once: values that are added twice count twice.
    """
    spark, new = rows.sparkSession, summarise(rows)
    stored = stored_table(spark, store)
    with Scratch(spark, "summaries") as scratch:
        new = scratch.materialize(new, "new")
        if stored is not None:
            touched = stored.join(F.broadcast(new.select("day")), "day", "left_semi")
            new = scratch.materialize(merge_summaries(new.unionByName(touched.select(*new.columns)), "day"), "merged")
        new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def quartiles_of_spans(summaries: DataFrame, days: int = SPAN_DAYS, measures: list[str] = WIDE_MEASURES) -> DataFrame:
    """For each stored day and measure, quartiles and counts over the ``days`` days that end with it."""
    present = summaries.select(F.col("day").alias("last_day"))
    ends = summaries.withColumn("last_day", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))))
    spans = merge_summaries(ends.join(F.broadcast(present), "last_day"), "last_day")
    quantile = lambda c, p: F.when(F.col(f"{c}_n") > 0, F.kll_sketch_get_quantile_bigint(f"{c}_values", F.lit(p)))
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("n"),
            *[quantile(c, p).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))],
        )
        for c in measures
    ]
    return spans.select("last_day", F.hll_sketch_estimate("instants").alias("readings"), F.inline(F.array(*rows))).select(
        "last_day", "column_name", "n", "q25", "q50", "q75", "readings"
    )


def period_measure_quartiles(spark: SparkSession, folder: str, days: int = SPAN_DAYS) -> DataFrame:
    """Approximate quartiles of the wide measures for the four weeks before each day.

    Readings that arrived on the day they were taken are summarised first; the late ones are
    then added to the days they belong to.
    """
    wide, store = read_table(spark, folder, "wide_readings"), fresh_dir(spark, "daily-summaries")
    late = F.coalesce(F.to_date(INGEST) > F.to_date(WIDE_TIME), F.lit(False))
    add_arrivals(store, wide.where(~late))
    add_arrivals(store, wide.where(late))
    stored = stored_table(spark, store)
    return quartiles_of_spans(summarise(wide.limit(0)) if stored is None else stored, days)
