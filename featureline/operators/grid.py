"""Regular reading grids: each site's step, the gaps in its grid and a full time spine.

Consecutive instants of a site are found without a per-site window over the whole
site (a hot site would sit in one task): instants are grouped into (site, time bucket)
groups of bounded size, ordered within the bucket, and the first instant of each bucket
is linked to the last instant of the site's previous non-empty bucket through a small
per-bucket summary. Spines are generated the same way, bucket by bucket, so no single
row ever expands into a whole site's grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.workspace import materialize

_DAY_US = 86_400_000_000


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact ``later - earlier`` in microseconds (BIGINT) for zoneless timestamps."""
    delta = later - earlier
    return (
        F.extract(F.lit("DAY"), delta).cast("long") * F.lit(_DAY_US)
        + F.extract(F.lit("HOUR"), delta).cast("long") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), delta).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), delta) * F.lit(1_000_000)).cast("long")
    )


def plus_micros(ts: Column, micros: Column) -> Column:
    """``ts`` shifted by an exact number of microseconds."""
    return ts + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Bucket number of a zoneless time: whole ``bucket_seconds`` spans since the epoch,
    computed without any time zone so the numbering is monotone in time."""
    return F.floor(micros_between(F.col(time_col), _epoch()) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def consecutive_instants(
    df: DataFrame, site: str, time_col: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Distinct (site, instant) pairs with ``prev``: the site's previous distinct instant.

    The first instant of each site has a null ``prev``.
    """
    keys = df.filter(F.col(time_col).isNotNull()).select(site, time_col).distinct()
    keys = keys.withColumn("__bucket", time_bucket(time_col, bucket_seconds))
    within = Window.partitionBy(site, "__bucket").orderBy(time_col)
    local = keys.withColumn("__prev", F.lag(time_col).over(within))
    edges = keys.groupBy(site, "__bucket").agg(F.max(time_col).alias("__last"))
    edges = edges.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(site).orderBy("__bucket"))
    ).select(site, "__bucket", "__carry")
    return (
        local.join(edges, [site, "__bucket"], "left")
        .select(site, time_col, F.coalesce("__prev", "__carry").alias("prev"))
    )


def instants_within(spans: DataFrame, instants: DataFrame, site: str, start: str, end: str, time_col: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Per span (site, start, end) with an instant strictly inside it: how many there are, as ``inside``.

    Spans of one site must not overlap; instants must be distinct. Spans are cut at the borders
    of time buckets, so a bucket is searched for itself: in one pass over its sorted rows
    each instant meets only the piece that began last.
    """
    pieces = spans.withColumn("__bucket", F.explode(F.sequence(time_bucket(start, bucket_seconds), time_bucket(end, bucket_seconds))))
    begins = plus_micros(_epoch(), F.col("__bucket") * (bucket_seconds * 1_000_000))
    pieces = pieces.select(site, "__bucket", F.greatest(start, begins).alias("__time"), F.struct(start, end).alias("span"))
    seen = instants.select(site, time_bucket(time_col, bucket_seconds).alias("__bucket"), F.col(time_col).alias("__time"), F.lit(True).alias("seen"))
    order = Window.partitionBy(site, "__bucket").orderBy("__time", F.col("seen").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.unionByName(seen, allowMissingColumns=True).withColumn("span", F.last("span", ignorenulls=True).over(order))
    inside = placed.where(F.col("seen") & (F.col("__time") > F.col(f"span.{start}")) & (F.col("__time") < F.col(f"span.{end}")))
    return inside.groupBy(site, F.col(f"span.{start}").alias(start)).agg(F.count(F.lit(1)).alias("inside"))


def daily_completeness(df: DataFrame, site: str, time_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per site and day with an expected reading: grid instants ``expected`` and ``received``.

    Expected instants are counted from each site's first instant, last instant and step; the
    grid itself is never written out. A reading off the grid is not received.
    """
    pairs = materialize(consecutive_instants(df, site, time_col, bucket_seconds), "instant-pairs")
    bounds = pairs.groupBy(site).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    sites = materialize(
        bounds.join(site_steps(pairs, site, time_col), site, "left").withColumn("step_us", F.coalesce("step_us", F.lit(1))), "site-grids"
    )
    days = sites.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))))
    # Microseconds from the first instant to the day's first and last one, within the site's time.
    begin = F.greatest(micros_between(F.col("day").cast("timestamp_ntz"), F.col("first")), F.lit(0))
    end = F.least(micros_between(F.date_add("day", 1).cast("timestamp_ntz"), F.col("first")) - 1, micros_between(F.col("last"), F.col("first")))
    expected = days.select(site, "day", begin.alias("a"), end.alias("b"), "step_us").select(
        site, "day", F.expr("b div step_us - (a + step_us - 1) div step_us + 1").alias("expected")
    )
    off = micros_between(F.col(time_col), F.col("first")) % F.col("step_us")
    received = pairs.join(sites, site).where(off == 0).groupBy(site, F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("received"))
    return expected.where("expected > 0").join(received, [site, "day"], "left").withColumn("received", F.coalesce("received", F.lit(0)))


#: Grid instants lost in a gap of d: round(d / step) - 1, half up, in whole microseconds.
MISSING = "(2 * d + step_us) div (2 * step_us) - 1"


def site_steps(pairs: DataFrame, site: str, time_col: str) -> DataFrame:
    """Per site: ``step_us``, the most common gap between consecutive instants (ties to the
    smallest); sites with a single instant get no row."""
    diffs = pairs.filter(F.col("prev").isNotNull()).select(site, micros_between(F.col(time_col), F.col("prev")).alias("d"))
    counted = diffs.groupBy(site, "d").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy(site).agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("d").alias("d"))).alias("b"))
    return best.select(site, F.col("b.d").alias("step_us"))


def reading_gaps(df: DataFrame, site: str, time_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Holes in each site's grid: consecutive instants more than 1.5 steps apart, with the
    number of grid instants lost, round(d / step) - 1 rounded half up."""
    pairs = materialize(consecutive_instants(df, site, time_col, bucket_seconds), "instant-pairs")
    steps = site_steps(pairs, site, time_col)
    gaps = pairs.filter(F.col("prev").isNotNull()).withColumn("d", micros_between(F.col(time_col), F.col("prev")))
    joined = gaps.join(steps, site)
    return joined.filter(F.col("d") * 2 > F.col("step_us") * 3).select(
        site,
        F.col("prev").alias("gap_start"),
        F.col(time_col).alias("gap_end"),
        (F.col("step_us") / F.lit(1_000_000.0)).alias("step_seconds"),
        F.expr(MISSING).alias("missing"),
    )


def spine(df: DataFrame, site: str, time_col: str, bucket_seconds: int = 3600,
          max_per_chunk: int = 100_000) -> DataFrame:
    """Per site, every grid instant ``first + k * step`` from its first to its last instant
    (one instant for a single-instant site), generated in bounded chunks."""
    pairs = materialize(consecutive_instants(df, site, time_col, bucket_seconds), "instant-pairs")
    steps = site_steps(pairs, site, time_col)
    bounds = pairs.groupBy(site).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    sites = bounds.join(steps, site, "left").withColumn("step_us", F.coalesce("step_us", F.lit(1)))
    span = micros_between(F.col("last"), F.col("first"))
    per_chunk = F.greatest(
        F.lit(1), F.least(F.lit(max_per_chunk), F.floor(F.lit(bucket_seconds * 1_000_000) / F.col("step_us")))
    ).cast("long")
    sites = sites.withColumn("kmax", F.floor(span / F.col("step_us")).cast("long")).withColumn("per_chunk", per_chunk)
    chunks = sites.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("kmax") / F.col("per_chunk")).cast("long")))
    )
    # One site may hold most of the grid: its chunks are dealt out before they are filled.
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ks = chunks.repartition(n, site, "chunk").withColumn(
        "k",
        F.explode(
            F.sequence(
                F.col("chunk") * F.col("per_chunk"),
                F.least(F.col("kmax"), (F.col("chunk") + 1) * F.col("per_chunk") - 1),
            )
        ),
    )
    return ks.select(site, plus_micros(F.col("first"), F.col("k") * F.col("step_us")).alias("event_time"))


def gap_summary(df: DataFrame, site: str, time_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per site with at least two distinct instants: its step, distinct instants, number of
    gaps, readings lost in them, the longest gap and the share of grid instants present."""
    pairs = materialize(consecutive_instants(df, site, time_col, bucket_seconds), "instant-pairs")
    steps = site_steps(pairs, site, time_col)
    pairs, d = pairs.withColumn("d", micros_between(F.col(time_col), F.col("prev"))), F.col("d")
    gap = (d * 2 > F.col("step_us") * 3) & F.col("prev").isNotNull()
    per_site = pairs.join(steps, site).groupBy(site, "step_us").agg(
        F.count(F.lit(1)).alias("instants"),
        F.count_if(gap).alias("gaps"),
        F.coalesce(F.sum(F.when(gap, F.expr(MISSING))), F.lit(0)).cast("long").alias("missing"),
        F.max(F.when(gap, d)).alias("__longest"),
    )
    return per_site.select(
        site,
        (F.col("step_us") / F.lit(1_000_000.0)).alias("step_seconds"),
        "instants", "gaps", "missing",
        (F.col("__longest") / F.lit(1_000_000.0)).alias("longest_gap_seconds"),
        (F.col("instants") / (F.col("instants") + F.col("missing"))).alias("completeness"),
    )
