"""A feature table that is kept current day by day, and the log of what each day changed.

A store folder holds three tables:

* ``readings``: every reading delivered so far, both series in one table, by event date and
  merged day. Invalid readings are kept there with their ``reason``, as the quarantine.
* ``models``: the scaling statistics, fitted once on the first build and never again.
* ``changes``: by merged day, the feature rows that the day added or corrected.

Merging a day writes its readings, then works out the rows of the keys that they touch, from
the event dates that they touch, as they were before the day and as they are after it. Only
rows that differ are written. The current feature table is each key's latest row in the log.

Every step replaces what an earlier run of the same day left, so a day can be merged again, or
after a stop, with the same result. One writer at a time is assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import INGEST, NARROW_MEASURES, NARROW_TIME, SITE, VALID_HIGH, VALID_LOW, WIDE_MEASURES, WIDE_TIME, scaled
from featureline.operators.arrivals import DailyArrivals
from featureline.operators.cleaning import keep_one_per_key, latest_rank, rejection_reason
from featureline.operators.scaling import ScalerModel
from featureline.plans.models import DEFAULT_CUT
from featureline.plans.pairing import NARROW_CLEAN_SQL, WIDE_CLEAN_SQL
from featureline.plans.series_features import (
    NARROW_FEATURE_NAMES, NARROW_FEATURES_SQL, WIDE_FEATURE_NAMES, WIDE_FEATURES_SQL, scored_pairs, scored_series_sql,
)
from featureline.sources.files import read_table
from featureline.workspace import Scratch, fresh_dir

KEY = [SITE, "event_time"]
MEASURES = {"wide": WIDE_MEASURES, "narrow": NARROW_MEASURES}
#: Days whose changes are worked out at the same time.
MERGES = 4
FEATURE_COLUMNS = [
    *KEY, *WIDE_MEASURES, *scaled(WIDE_MEASURES), *WIDE_FEATURE_NAMES, *NARROW_MEASURES, *scaled(NARROW_MEASURES), *NARROW_FEATURE_NAMES,
]


def one_table(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Readings of both series as one table: series, site, event_time, all measures, arrival, reason."""
    parts = []
    for series, df, time_col in (("wide", wide, WIDE_TIME), ("narrow", narrow, NARROW_TIME)):
        own = MEASURES[series]
        measures = [F.col(c) if c in own else F.lit(None).cast("long").alias(c) for c in WIDE_MEASURES + NARROW_MEASURES]
        parts.append(df.select(
            F.lit(series).alias("series"), SITE, F.col(time_col).alias("event_time"), *measures, INGEST,
            rejection_reason(time_col, own).alias("reason"), F.to_date(time_col).alias("event_date"),
        ))
    return parts[0].unionByName(parts[1])


def add_readings(store: str, rows: DataFrame, day: date) -> None:
    """Store a day's readings; what an earlier merge of the day stored is replaced."""
    # Event dates are dealt out by measured size, so a day becomes few files and a large one several.
    (
        rows.withColumn("day", F.lit(day)).hint("rebalance", F.col("event_date")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "day").parquet(f"{store}/readings")
    )


def current(series: str, seen: Column) -> Column:
    """The current measures of a key in one series, out of the readings for which ``seen`` holds."""
    measures = MEASURES[series]
    best = F.max(F.when(seen & (F.col("series") == series), latest_rank(measures)))
    # The rank holds each measure inverted, so the measures need not be carried beside it.
    return F.when(best.isNotNull(), F.struct(*[F.bitwise_not(best[f"v{i}"]).alias(c) for i, c in enumerate(measures, start=1)]))


def changed_rows(spark: SparkSession, store: str, day: date, dates: list[date]) -> DataFrame:
    """Paired rows of the keys touched on ``day`` that the day added or corrected, with ``change``.

    ``dates`` are the event dates of the day's readings; nothing else is read.
    """
    folders = [f"{store}/readings/event_date={d.isoformat()}" for d in dates]
    rows = spark.read.option("basePath", f"{store}/readings").parquet(*folders).where(F.col("reason").isNull() & (F.col("day") <= day))
    touched = rows.where(F.col("day") == day).select(*KEY).distinct()
    before, always = F.col("day") < day, F.lit(True)
    states = rows.join(touched, KEY, "left_semi").groupBy(*KEY).agg(
        *[current(s, seen).alias(f"{s}_{when}") for s in MEASURES for when, seen in (("before", before), ("after", always))]
    )
    new = F.col("wide_before").isNull() | F.col("narrow_before").isNull()
    same = F.col("wide_before").eqNullSafe(F.col("wide_after")) & F.col("narrow_before").eqNullSafe(F.col("narrow_after"))
    return states.where(F.col("wide_after").isNotNull() & F.col("narrow_after").isNotNull() & (new | ~same)).select(
        F.when(new, "insert").otherwise("update").alias("change"), *KEY, "wide_after.*", "narrow_after.*"
    )


def merge_day(spark: SparkSession, store: str, wide: DataFrame, narrow: DataFrame, day: date) -> None:
    """Merge the readings that arrived on one day into the feature table of ``store``."""
    write_changes(spark, store, day, store_day(store, wide, narrow, day), frozen_models(spark, store))


def store_day(store: str, wide: DataFrame, narrow: DataFrame, day: date) -> list[date]:
    """Store the readings that arrived on one day; returns the event dates of the valid ones."""
    rows = one_table(wide, narrow)
    add_readings(store, rows, day)
    # One row per event date.
    return [d for (d,) in rows.where(F.col("reason").isNull()).select("event_date").distinct().collect()]


def frozen_models(spark: SparkSession, store: str) -> list[ScalerModel]:
    return [ScalerModel.load(spark, f"{store}/models/{s}") for s in MEASURES]


def write_changes(spark: SparkSession, store: str, day: date, dates: list[date], models: list[ScalerModel]) -> None:
    if dates:
        write_features(changed_rows(spark, store, day, dates), store, day, models)


def write_features(pairs: DataFrame, store: str, day: date, models: list[ScalerModel]) -> None:
    rows = scored_pairs(pairs, *models).select("change", *FEATURE_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{store}/changes/day={day.isoformat()}")


def merge_days(spark: SparkSession, store: str, arrivals: list[DailyArrivals]) -> None:
    """Merge every day of ``arrivals`` (wide, narrow), oldest first.

    What a day changed depends on no later reading, so it is worked out while the readings of
    the days after it are being stored.
    """
    models = frozen_models(spark, store)
    with ThreadPoolExecutor(max_workers=MERGES) as pool:
        merges = []
        for day in sorted(arrivals[0].days | arrivals[1].days):
            dates = store_day(store, *[series.on(day) for series in arrivals], day)
            merges.append(pool.submit(write_changes, spark, store, day, dates, models))
        for merge in merges:
            merge.result()


def build(spark: SparkSession, store: str, wide: DataFrame, narrow: DataFrame, day: date) -> None:
    """The first build of ``store``: fit and freeze the scaling, and fill the table.

    The readings count as merged on ``day``, which must come before any later merge.
    """
    rows = one_table(wide, narrow)
    add_readings(store, rows, day)
    stored = spark.read.schema(rows.withColumn("day", F.lit(day)).schema).parquet(f"{store}/readings")
    valid = stored.where(F.col("reason").isNull() & (F.col("day") == day))
    with Scratch(spark, "first-build") as scratch:
        # Both series reduced at once: the statistics and the pairs need one shuffle in all.
        states = scratch.materialize(valid.groupBy(*KEY).agg(*[current(s, F.lit(True)).alias(s) for s in MEASURES]), "current")
        for series, measures in MEASURES.items():
            ScalerModel.fit(states.where(F.col(series).isNotNull()).select(f"{series}.*"), measures, "unit_std").save(spark, f"{store}/models/{series}")
        pairs = states.where(F.col("wide").isNotNull() & F.col("narrow").isNotNull())
        write_features(pairs.select(F.lit("insert").alias("change"), *KEY, "wide.*", "narrow.*"), store, day, frozen_models(spark, store))


def change_log(spark: SparkSession, store: str) -> DataFrame:
    """Every row that a merge wrote: day, change and the feature row; empty before the first."""
    try:
        return spark.read.parquet(f"{store}/changes").select("day", "change", *FEATURE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    integers = {*WIDE_MEASURES, *NARROW_MEASURES, SITE}
    kinds = [f"{c} {'long' if c in integers else 'timestamp_ntz' if c == 'event_time' else 'double'}" for c in FEATURE_COLUMNS]
    return spark.createDataFrame([], "day date, change string, " + ", ".join(kinds))


def feature_table(spark: SparkSession, store: str) -> DataFrame:
    """The current feature table: the latest row of each site and instant."""
    return keep_one_per_key(change_log(spark, store).drop("change"), KEY, F.col("day")).drop("day")


def refreshed_store(spark: SparkSession, folder: str, cut: datetime) -> str:
    """A store built from what arrived before ``cut`` and brought up to date one day at a time."""
    store = fresh_dir(spark, "feature-store")
    wide, narrow = read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings")
    border = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    build(spark, store, wide.where(F.col(INGEST) < border), narrow.where(F.col(INGEST) < border), cut.date() - timedelta(days=1))
    later = [DailyArrivals(df.where(F.col(INGEST) >= border), fresh_dir(spark, "arrivals")) for df in (wide, narrow)]
    merge_days(spark, store, later)
    return store


def feature_table_daily_refresh(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """The feature table after a first build and one merge for each later day of arrivals."""
    return feature_table(spark, refreshed_store(spark, folder, cut))


def feature_table_changes(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """What each merged day changed in the feature table, for those who keep a copy of it."""
    return change_log(spark, refreshed_store(spark, folder, cut)).where(F.col("day") >= cut.date())


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the entry points above.


def _scored_sql(rows: str) -> str:
    """Scaled values and features of the paired rows ``rows``, with the frozen statistics."""
    cut = f"TIMESTAMP '{DEFAULT_CUT}'"
    fitted = [
        sql.replace(f"FROM {table} WHERE", f"FROM {table} WHERE ingest_time < {cut} AND")
        for sql, table in ((WIDE_CLEAN_SQL, "wide_readings"), (NARROW_CLEAN_SQL, "narrow_readings"))
    ]
    wide = scored_series_sql(f"({rows})", WIDE_MEASURES, WIDE_FEATURES_SQL, fitted=f"({fitted[0]})")
    return scored_series_sql(f"({wide})", NARROW_MEASURES, NARROW_FEATURES_SQL, fitted=f"({fitted[1]})")


_PAIRS = f"""SELECT w.site_id, w.event_time1 AS event_time, {", ".join(WIDE_MEASURES + NARROW_MEASURES)}
FROM ({WIDE_CLEAN_SQL}) w JOIN ({NARROW_CLEAN_SQL}) n ON w.site_id = n.site_id AND w.event_time1 = n.event_time2"""
FEATURE_TABLE_SQL = f"SELECT {', '.join(FEATURE_COLUMNS)} FROM ({_scored_sql(_PAIRS)})"


def _versions_sql(table: str, time_col: str, measures: list[str]) -> str:
    """A key's best valid reading of each merged day; what came before the first merge is one day."""
    bad = " OR ".join(f"{c} < {VALID_LOW} OR {c} > {VALID_HIGH}" for c in measures)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in measures)
    first = f"DATE '{DEFAULT_CUT.date() - timedelta(days=1)}'"
    return f"""SELECT site_id, {time_col} AS event_time, greatest(CAST(ingest_time AS DATE), {first}) AS day,
    struct_pack({", ".join(f"{c} := {c}" for c in measures)}) AS v FROM {table}
    WHERE {time_col} IS NOT NULL AND NOT coalesce({bad}, false)
    QUALIFY row_number() OVER (PARTITION BY site_id, {time_col}, greatest(CAST(ingest_time AS DATE), {first})
                               ORDER BY ingest_time DESC, {order}) = 1"""


_CHANGES = f"""
WITH w AS ({_versions_sql("wide_readings", WIDE_TIME, WIDE_MEASURES)}),
n AS ({_versions_sql("narrow_readings", NARROW_TIME, NARROW_MEASURES)}),
k AS (SELECT site_id, event_time, day FROM w UNION SELECT site_id, event_time, day FROM n),
p AS (SELECT k.*, w.v AS wv, n.v AS nv
      FROM k ASOF LEFT JOIN w ON k.site_id = w.site_id AND k.event_time = w.event_time AND k.day >= w.day
      ASOF LEFT JOIN n ON k.site_id = n.site_id AND k.event_time = n.event_time AND k.day >= n.day),
c AS (SELECT *, lag(wv) OVER s AS wb, lag(nv) OVER s AS nb FROM p WHERE wv IS NOT NULL AND nv IS NOT NULL
      WINDOW s AS (PARTITION BY site_id, event_time ORDER BY day))
SELECT day, CASE WHEN wb IS NULL THEN 'insert' ELSE 'update' END AS change, site_id, event_time,
       {", ".join([f"wv.{c} AS {c}" for c in WIDE_MEASURES] + [f"nv.{c} AS {c}" for c in NARROW_MEASURES])}
FROM c WHERE day >= DATE '{DEFAULT_CUT.date()}' AND (wb IS DISTINCT FROM wv OR nb IS DISTINCT FROM nv)
"""
FEATURE_CHANGES_SQL = f"SELECT day, change, {', '.join(FEATURE_COLUMNS)} FROM ({_scored_sql(_CHANGES)})"
