"""Watching over the fleet: causes of gaps, completeness, and sensors whose level shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.columns import NARROW_TIME, SITE, WIDE_MEASURES, WIDE_TIME
from featureline.operators import cleaning, grid
from featureline.plans.pairing import WIDE_CLEAN_SQL
from featureline.plans.quality import READING_GAPS_SQL, SPINE_ALIGNED_READINGS_SQL
from featureline.sources.files import read_table
from featureline.workspace import materialize

#: Greatest distance from a steady level that chance alone passes in one case of twenty.
SHIFT_LIMIT = 1.358


def gap_causes(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Each gap in the wide series with the narrow readings taken meanwhile, and what they tell.

    'wide_only': the site went on reporting the narrow series. 'site': it did not, though it
    reported before and after the gap. 'unknown': its narrow series was not in use.
    """
    gaps = materialize(grid.reading_gaps(wide, SITE, WIDE_TIME), "wide-gaps")
    instants = materialize(narrow.where(F.col(NARROW_TIME).isNotNull()).select(SITE, NARROW_TIME).distinct(), "narrow-instants")
    inside = grid.instants_within(gaps.select(SITE, "gap_start", "gap_end"), instants, SITE, "gap_start", "gap_end", NARROW_TIME)
    used = instants.groupBy(SITE).agg(F.min(NARROW_TIME).alias("first"), F.max(NARROW_TIME).alias("last"))
    around = (F.col("first") <= F.col("gap_start")) & (F.col("last") >= F.col("gap_end"))
    cause = F.when(F.col("inside") > 0, "wide_only").when(around, "site").otherwise("unknown")
    return gaps.join(inside, [SITE, "gap_start"], "left").join(used, SITE, "left").select(
        SITE, "gap_start", "gap_end", "missing", F.coalesce("inside", F.lit(0)).alias("narrow_instants"), cause.alias("cause")
    )


def wide_gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each gap in a site's wide series, whether only that series failed or the whole site."""
    return gap_causes(read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings"))


def completeness_levels(daily: DataFrame) -> DataFrame:
    """Completeness by site and day, by site, by day and for the fleet, from (site, day, expected, received)."""
    level = F.element_at(F.array(*map(F.lit, ("site_day", "site", "day", "fleet"))), (F.grouping_id() + 1).cast("int"))
    totals = daily.cube(SITE, "day").agg(level.alias("level"), F.sum("expected").alias("expected"), F.sum("received").alias("received"))
    return totals.select("level", SITE, "day", "expected", "received", (F.col("received") / F.col("expected")).alias("completeness"))


def fleet_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the expected wide readings that were delivered, at four levels."""
    return completeness_levels(grid.daily_completeness(read_table(spark, folder, "wide_readings"), SITE, WIDE_TIME))


def level_shifts(clean: DataFrame, time_col: str, measures: list[str], bucket_seconds: int = 86_400) -> DataFrame:
    """Per site and measure with two values or more: where its level most likely shifted.

    With running sums S_k over a measure's values in time order, a shift after the k-th value
    weighs |n S_k - k S_n|; the greatest weight wins, the earliest of equal ones. Running
    sums are taken within spans of time and raised by the totals of the site's earlier
    spans, so no task reads a whole site. Rows are one per site and instant.
    """
    rows = clean.select(SITE, time_col, *measures).withColumn("span", grid.time_bucket(time_col, bucket_seconds))
    x = {c: F.col(c) for c in measures}
    by_span = materialize(
        rows.groupBy(SITE, "span").agg(*[f(x[c]).alias(f"{c}_{n}") for c in measures for n, f in (("n", F.count), ("s", F.sum))]), "span-sums"
    )
    earlier = Window.partitionBy(SITE).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    start = by_span.select(SITE, "span", *[F.coalesce(F.sum(f"{c}_{n}").over(earlier), F.lit(0)).alias(f"{c}_{n}") for c in measures for n in "ns"])
    before = Window.partitionBy(SITE, "span").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    # Each value may be the first after a shift; k and s count and add up the values before it.
    running = [
        F.struct(
            F.lit(c).alias("column_name"), x[c].isNotNull().alias("given"),
            (F.col(f"{c}_n") + F.count(c).over(before)).alias("k"), (F.col(f"{c}_s") + F.coalesce(F.sum(c).over(before), F.lit(0))).alias("s"),
        )
        for c in measures
    ]
    cuts = rows.join(start, [SITE, "span"]).select(SITE, time_col, F.array(*running).alias("cuts"))
    cuts = cuts.select(SITE, time_col, F.inline("cuts")).where("given and k > 0")
    stats = rows.groupBy(SITE).agg(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.sum(c).alias("total"), F.stddev_pop(c).alias("d")).alias(c) for c in measures
    ]).select(SITE, F.inline(F.array(*measures)))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    weight = F.abs(whole("n") * whole("s") - whole("k") * whole("total"))
    best = cuts.join(stats, [SITE, "column_name"]).groupBy(SITE, "column_name", "n", "total", "d").agg(
        F.max(F.struct(weight.alias("weight"), (-F.col("k")).alias("k"), F.col(time_col).alias("time"), "s")).alias("b")
    )
    k, s = -F.col("b.k"), F.col("b.s")
    score = F.when(F.col("d") > 0, F.col("b.weight").cast("double") / (F.col("n") * F.sqrt("n") * F.col("d"))).otherwise(0.0)
    return best.select(
        SITE, "column_name", "n", F.col("b.time").alias("shift_time"), (s / k).alias("mean_before"),
        ((F.col("total") - s) / (F.col("n") - k)).alias("mean_after"), score.alias("score"), (score > SHIFT_LIMIT).alias("shifted"),
    )


def measure_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each wide measure of a site most likely shifted for good, and from what level to what."""
    clean, _ = cleaning.clean_readings(read_table(spark, folder, "wide_readings"), WIDE_TIME, WIDE_MEASURES)
    return level_shifts(materialize(clean, "clean-wide"), WIDE_TIME, WIDE_MEASURES)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the entry points above.

WIDE_GAP_CAUSES_SQL = f"""
WITH g AS ({READING_GAPS_SQL}),
i AS (SELECT DISTINCT site_id, event_time2 AS t FROM narrow_readings WHERE event_time2 IS NOT NULL),
c AS (SELECT g.site_id, g.gap_start, g.gap_end, g.missing, count(i.t) FILTER (WHERE i.t > gap_start AND i.t < gap_end) AS narrow_instants,
             coalesce(min(i.t) <= gap_start AND max(i.t) >= gap_end, false) AS used
      FROM g LEFT JOIN i ON g.site_id = i.site_id GROUP BY g.site_id, g.gap_start, g.gap_end, g.missing)
SELECT * EXCLUDE (used), CASE WHEN narrow_instants > 0 THEN 'wide_only' WHEN used THEN 'site' ELSE 'unknown' END AS cause FROM c
"""

FLEET_COMPLETENESS_SQL = f"""
WITH s AS ({SPINE_ALIGNED_READINGS_SQL})
SELECT CASE WHEN grouping(site_id) = 0 AND grouping(day) = 0 THEN 'site_day' WHEN grouping(site_id) = 0 THEN 'site'
            WHEN grouping(day) = 0 THEN 'day' ELSE 'fleet' END AS level, site_id, day, count(*) AS expected,
       count(*) FILTER (WHERE present) AS received, count(*) FILTER (WHERE present) / count(*) AS completeness
FROM (SELECT site_id, CAST(event_time AS DATE) AS day, present FROM s)
GROUP BY CUBE (site_id, day) HAVING count(*) > 0
"""

MEASURE_LEVEL_SHIFTS_SQL = f"""
WITH x AS (UNPIVOT (SELECT site_id, event_time1, {", ".join(WIDE_MEASURES)} FROM ({WIDE_CLEAN_SQL}))
           ON {", ".join(WIDE_MEASURES)} INTO NAME column_name VALUE v),
r AS (SELECT *, count(*) OVER a AS n, sum(v) OVER a AS total, stddev_pop(v) OVER a AS d,
             count(*) OVER b - 1 AS k, sum(v) OVER b - v AS s
      FROM x WINDOW a AS (PARTITION BY site_id, column_name),
                    b AS (PARTITION BY site_id, column_name ORDER BY event_time1 ROWS UNBOUNDED PRECEDING)),
m AS (SELECT *, abs(n::HUGEINT * s::HUGEINT - k::HUGEINT * total::HUGEINT) AS weight FROM r WHERE k > 0),
t AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY site_id, column_name ORDER BY weight DESC, k) = 1)
SELECT site_id, column_name, n, event_time1 AS shift_time, s / k AS mean_before, (total - s) / (n - k) AS mean_after,
       CASE WHEN d = 0 THEN 0.0 ELSE weight / (n * sqrt(n) * d) END AS score,
       CASE WHEN d = 0 THEN 0.0 ELSE weight / (n * sqrt(n) * d) END > {SHIFT_LIMIT} AS shifted FROM t
"""
