"""Data-quality jobs over the delivered series: validation, de-duplication, keyed merges
and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.columns import NARROW_MEASURES, NARROW_TIME, WIDE_MEASURES, WIDE_TIME
from featureline.operators import cleaning, grid, profiling
from featureline.operators.scaling import moments_long
from featureline.sinks.files import write_parquet
from featureline.sources.files import read_parquet, read_table
from featureline.sources.schemas import SCHEMAS
from featureline.workspace import fresh_dir, table_path

PROFILED_TABLES = ["wide_readings", "narrow_readings", "sites", "reading_lines", "staff_batches"]
LATENESS_SECONDS = 600  # a reading is late when it arrives more than 10 minutes after its event


def _wide(spark, folder):
    return read_table(spark, folder, "wide_readings")


def _narrow(spark, folder):
    return read_table(spark, folder, "narrow_readings")


def clean_series(spark: SparkSession, df: DataFrame, time_col: str, measures: list[str], name: str) -> DataFrame:
    """Validate one series, write the clean table and the quarantine (with reasons) under a
    fresh folder, and return the clean table read back."""
    clean, bad = cleaning.clean_readings(df, time_col, measures)
    run = fresh_dir(spark, name)
    write_parquet(bad, f"{run}/quarantine")
    write_parquet(clean, f"{run}/clean")
    return df.sparkSession.read.parquet(f"{run}/clean")


def wide_readings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean wide table: valid rows only, one current row per site and instant."""
    return clean_series(spark, _wide(spark, folder), WIDE_TIME, WIDE_MEASURES, "wide_readings_clean")


def narrow_readings_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean narrow table: valid rows only, one current row per site and instant."""
    return clean_series(spark, _narrow(spark, folder), NARROW_TIME, NARROW_MEASURES, "narrow_readings_clean")


def readings_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The wide series with exact repeats collapsed to one copy."""
    return cleaning.exact_dedup(_wide(spark, folder))


def duplicate_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Wide keys delivered more than once, with copies, versions and arrival span."""
    return cleaning.duplicate_instants(_wide(spark, folder), WIDE_TIME)


def measure_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and out-of-range counts of every measure of both series."""
    return profiling.measure_quality(_wide(spark, folder), "wide_readings", WIDE_MEASURES).unionByName(
        profiling.measure_quality(_narrow(spark, folder), "narrow_readings", NARROW_MEASURES)
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and event day: rows, late rows and the longest arrival delay."""
    return profiling.late_arrivals(_wide(spark, folder), WIDE_TIME, LATENESS_SECONDS)


def orphan_site_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per series and site whose site is missing from the site register."""
    sites = read_table(spark, folder, "sites")
    return profiling.orphans(_wide(spark, folder), sites, "wide_readings").unionByName(
        profiling.orphans(_narrow(spark, folder), sites, "narrow_readings")
    )


def _profiled(spark, folder):
    """The tables as delivered, with any column that their declared schemas do not name."""
    return {name: read_parquet(spark, table_path(folder, name)) for name in PROFILED_TABLES}


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of every delivered table."""
    return profiling.table_shape(_profiled(spark, folder))


def column_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Logical bytes of every column of every delivered table."""
    return profiling.column_footprint(_profiled(spark, folder))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each wide measure, in one pass."""
    return profiling.approx_quantiles(_wide(spark, folder), WIDE_MEASURES, [0.25, 0.5, 0.75])


def approx_site_distinct_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reading instants per site (mergeable HyperLogLog++ sketches)."""
    return _wide(spark, folder).groupBy("site_id").agg(
        F.approx_count_distinct(WIDE_TIME, rsd=0.01).cast("long").alias("distinct_instants")
    )


def measure_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population and sample deviations of every measure of both series."""
    return moments_long(_wide(spark, folder), WIDE_MEASURES, "wide_readings").unionByName(
        moments_long(_narrow(spark, folder), NARROW_MEASURES, "narrow_readings")
    )


def site_daily_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, event day and wide measure: n, mean and sample deviation."""
    return profiling.daily_moments(_wide(spark, folder), WIDE_TIME, WIDE_MEASURES)


def coverage(wide: DataFrame, narrow: DataFrame, site: str = "site_id") -> DataFrame:
    """Per site: rows of each series, rows the exact pairing produces, and unpaired rows.

    Both sides are first reduced to counts per (site, instant), so the join sees one row
    per key and a hot site only adds keys; null times stay unmatched.
    """
    w = wide.groupBy(site, F.col(WIDE_TIME).alias("t")).agg(F.count(F.lit(1)).alias("w"))
    n = narrow.groupBy(site, F.col(NARROW_TIME).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    cond = (w[site] == n[site]) & (w["t"] == n["t"])
    joined = w.join(n, cond, "full_outer").select(
        F.coalesce(w[site], n[site]).alias(site), F.coalesce("w", F.lit(0)).alias("w"), F.coalesce("n", F.lit(0)).alias("n")
    )
    return joined.groupBy(site).agg(
        F.sum("w").cast("long").alias("wide_rows"),
        F.sum("n").cast("long").alias("narrow_rows"),
        F.sum(F.col("w") * F.col("n")).cast("long").alias("paired_rows"),
        F.sum(F.when(F.col("n") == 0, F.col("w")).otherwise(0)).cast("long").alias("wide_unpaired"),
        F.sum(F.when(F.col("w") == 0, F.col("n")).otherwise(0)).cast("long").alias("narrow_unpaired"),
    )


def wide_narrow_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: how many wide and narrow readings exist and how many pair up."""
    return coverage(_wide(spark, folder), _narrow(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each site's wide reading grid with the number of lost readings."""
    return grid.reading_gaps(_wide(spark, folder), "site_id", WIDE_TIME)


def reading_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: grid step, instants, gaps, lost readings, longest gap and completeness of
    its wide reading grid, for monitoring sites that drop readings."""
    return grid.gap_summary(_wide(spark, folder), "site_id", WIDE_TIME)


def spine_aligned_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's readings on its regular grid, one row per grid instant."""
    wide = _wide(spark, folder)
    current = cleaning.keep_latest(wide.filter(F.col(WIDE_TIME).isNotNull()), ["site_id", WIDE_TIME], WIDE_MEASURES)
    instants = grid.spine(wide, "site_id", WIDE_TIME)
    readings = current.select("site_id", F.col(WIDE_TIME).alias("event_time"), *WIDE_MEASURES,
                              F.lit(True).alias("present"))
    out = instants.join(readings, ["site_id", "event_time"], "left")
    return out.select("site_id", "event_time", F.coalesce("present", F.lit(False)).alias("present"), *WIDE_MEASURES)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the entry points above.


_ALL_WIDE = ", ".join(["site_id", WIDE_TIME, *WIDE_MEASURES, "ingest_time"])


def _latest_sql(table: str, time_col: str, measures: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in measures)
    return (
        f"SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY site_id, {time_col} "
        f"ORDER BY ingest_time DESC, {order}) AS rk FROM {table} WHERE {time_col} IS NOT NULL) WHERE rk = 1"
    )


def _quality_sql(table: str, measures: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f"count(*) FILTER (WHERE {c} < 9999) AS below, count(*) FILTER (WHERE {c} > 999998) AS above FROM {table}"
        for c in measures
    )


MEASURE_QUALITY_PROFILE_SQL = (
    _quality_sql("wide_readings", WIDE_MEASURES) + " UNION ALL " + _quality_sql("narrow_readings", NARROW_MEASURES)
)

DUPLICATE_INSTANTS_SQL = (
    "SELECT site_id, event_time1, sum(c) AS copies, count(*) AS versions, min(ingest_time) AS first_ingest, "
    f"max(ingest_time) AS last_ingest FROM (SELECT {_ALL_WIDE}, count(*) AS c FROM wide_readings "
    f"WHERE event_time1 IS NOT NULL GROUP BY {_ALL_WIDE}) GROUP BY site_id, event_time1 HAVING sum(c) > 1"
)

LATE_ARRIVAL_PROFILE_SQL = (
    "SELECT site_id, CAST(event_time1 AS DATE) AS day, count(*) AS rows, "
    f"count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time1) > {LATENESS_SECONDS} * 1000000) "
    "AS late_rows, max((epoch_us(ingest_time) - epoch_us(event_time1)) / 1e6) AS max_delay_seconds "
    "FROM wide_readings WHERE event_time1 IS NOT NULL GROUP BY ALL"
)

ORPHAN_SITE_READINGS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, site_id, count(*) AS rows FROM {t} "
    "WHERE site_id NOT IN (SELECT site_id FROM sites) GROUP BY site_id"
    for t in ("wide_readings", "narrow_readings")
)

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS column_count "
    f"FROM {t}"
    for t in PROFILED_TABLES
)


def _footprint_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for f in SCHEMAS[t].fields:
            kind = f.dataType.simpleString().lower()
            if kind == "string":
                size = f"coalesce(sum(strlen({f.name})), 0)"
            else:
                size = f"{4 if kind == 'int' else 8} * count({f.name})"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{kind}' AS data_type, "
                f"CAST({size} AS BIGINT) AS bytes FROM {t}"
            )
    return " UNION ALL ".join(parts)


COLUMN_FOOTPRINT_SQL = _footprint_sql()


def _moments_sql(table: str, measures: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
        f"stddev_pop({c}) AS stddev_pop, stddev_samp({c}) AS stddev_samp FROM {table}"
        for c in measures
    )


MEASURE_MOMENTS_SQL = _moments_sql("wide_readings", WIDE_MEASURES) + " UNION ALL " + _moments_sql(
    "narrow_readings", NARROW_MEASURES
)

SITE_DAILY_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT site_id, CAST(event_time1 AS DATE) AS day, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev_samp FROM wide_readings WHERE event_time1 IS NOT NULL GROUP BY site_id, day"
    for c in WIDE_MEASURES
)

WIDE_NARROW_COVERAGE_SQL = """
WITH w AS (SELECT site_id, event_time1 AS t, count(*) AS w FROM wide_readings GROUP BY ALL),
n AS (SELECT site_id, event_time2 AS t, count(*) AS n FROM narrow_readings GROUP BY ALL),
j AS (SELECT coalesce(w.site_id, n.site_id) AS site_id, coalesce(w.w, 0) AS w, coalesce(n.n, 0) AS n
      FROM w FULL OUTER JOIN n ON w.site_id = n.site_id AND w.t = n.t)
SELECT site_id, sum(w)::BIGINT AS wide_rows, sum(n)::BIGINT AS narrow_rows, sum(w * n)::BIGINT AS paired_rows,
       sum(CASE WHEN n = 0 THEN w ELSE 0 END)::BIGINT AS wide_unpaired,
       sum(CASE WHEN w = 0 THEN n ELSE 0 END)::BIGINT AS narrow_unpaired
FROM j GROUP BY site_id
"""

READINGS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM wide_readings"

READING_GAPS_SQL = """
WITH k AS (SELECT DISTINCT site_id, event_time1 FROM wide_readings WHERE event_time1 IS NOT NULL),
p AS (SELECT site_id, event_time1,
             lag(event_time1) OVER (PARTITION BY site_id ORDER BY event_time1) AS prev FROM k),
d AS (SELECT site_id, prev, event_time1, epoch_us(event_time1) - epoch_us(prev) AS d FROM p WHERE prev IS NOT NULL),
c AS (SELECT site_id, d, count(*) AS n FROM d GROUP BY ALL),
s AS (SELECT site_id, arg_min(d, (-n, d)) AS step FROM c GROUP BY site_id)
SELECT d.site_id, d.prev AS gap_start, d.event_time1 AS gap_end, s.step / 1e6 AS step_seconds,
       CAST(round(CAST(d.d AS DECIMAL(38, 6)) / s.step) - 1 AS BIGINT) AS missing
FROM d JOIN s USING (site_id) WHERE d.d * 2 > s.step * 3
"""

READING_GAP_SUMMARY_SQL = READING_GAPS_SQL.split("SELECT d.site_id")[0] + """
SELECT k.site_id, s.step / 1e6 AS step_seconds, count(*) AS instants,
       count(*) FILTER (WHERE d.d * 2 > s.step * 3) AS gaps,
       coalesce(sum(CAST(round(CAST(d.d AS DECIMAL(38, 6)) / s.step) - 1 AS BIGINT))
                FILTER (WHERE d.d * 2 > s.step * 3), 0)::BIGINT AS missing,
       max(d.d) FILTER (WHERE d.d * 2 > s.step * 3) / 1e6 AS longest_gap_seconds,
       count(*) / (count(*) + coalesce(sum(CAST(round(CAST(d.d AS DECIMAL(38, 6)) / s.step) - 1 AS BIGINT))
                FILTER (WHERE d.d * 2 > s.step * 3), 0)) AS completeness
FROM k JOIN s USING (site_id) LEFT JOIN d ON d.site_id = k.site_id AND d.event_time1 = k.event_time1
GROUP BY k.site_id, s.step
"""

SPINE_ALIGNED_READINGS_SQL = READING_GAPS_SQL.split("SELECT d.site_id")[0] + """,
b AS (SELECT site_id, min(event_time1) AS first, max(event_time1) AS last FROM k GROUP BY site_id),
g AS (SELECT b.site_id, b.first, coalesce(s.step, 1) AS step,
             (epoch_us(b.last) - epoch_us(b.first)) // coalesce(s.step, 1) AS kmax
      FROM b LEFT JOIN s USING (site_id)),
spine AS (SELECT site_id, first + to_microseconds(i * step) AS event_time
          FROM g, range(0, kmax + 1) AS r(i)),
cur AS (""" + _latest_sql("wide_readings", WIDE_TIME, WIDE_MEASURES) + """)
SELECT spine.site_id, spine.event_time, cur.site_id IS NOT NULL AS present, """ + ", ".join(
    f"cur.{c}" for c in WIDE_MEASURES
) + """
FROM spine LEFT JOIN cur ON cur.site_id = spine.site_id AND cur.event_time1 = spine.event_time
"""
