"""Pairing the two series on site and instant.

Both series are large, so pairing is a shuffle join on (site_id, time): the key is fine
grained, so even a site holding a large share of all rows spreads over many tasks.
Adaptive execution may still split an oversized partition (skew join) or switch to a
broadcast once a side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.columns import NARROW_TIME, SITE, WIDE_TIME
from featureline.operators.grid import micros_between, time_bucket


def time_join(
    narrow: DataFrame,
    wide: DataFrame,
    narrow_time: str = NARROW_TIME,
    wide_time: str = WIDE_TIME,
    site: str | None = SITE,
) -> DataFrame:
    """Inner pairing of rows with equal site and exactly equal time (to the microsecond).

    Keeps both time columns; the site column appears once, first. Repeated keys multiply
    (k by m rows give k * m pairs); null times never pair. Other column names must not
    clash between the inputs.
    """
    n, w = narrow.alias("__n"), wide.alias("__w")
    cond = F.col(f"__n.{narrow_time}") == F.col(f"__w.{wide_time}")
    if site:
        cond = cond & (F.col(f"__n.{site}") == F.col(f"__w.{site}"))
    joined = n.join(w, cond, "inner")
    n_cols = [F.col(f"__n.{c}") for c in narrow.columns if c != site]
    w_cols = [F.col(f"__w.{c}") for c in wide.columns if c != site]
    head = [F.col(f"__n.{site}").alias(site)] if site else []
    return joined.select(*head, *n_cols, *w_cols)


def latest_before(
    left: DataFrame, right: DataFrame, left_time: str, right_time: str, rank: Column, tolerance_seconds: int, site: str = SITE
) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` of its site at or before its time.

    Returns ``left`` and ``right`` as structs, and ``age_us``, the microseconds between them.
    ``right`` is null where no row is at most ``tolerance_seconds`` old. Of rows at one
    instant the one with the largest ``rank`` is taken.

    Time is cut into spans as long as the tolerance. A partner lies in the row's own span or
    is the last row of the span before, which is carried over; so each span is one merge scan
    for itself, and a site with most of the rows spreads over as many tasks as it has spans.
    """
    span = lambda time_col: time_bucket(time_col, tolerance_seconds)
    known = right.where(F.col(right_time).isNotNull())
    # One row per instant first, reduced before it is shuffled, so repeated rows cost nothing.
    instants = known.groupBy(F.col(site).alias("site"), F.col(right_time).alias("time")).agg(F.max_by(F.struct("*"), rank).alias("right"))
    instants = instants.withColumn("span", span("time"))
    last = instants.groupBy("site", "span").agg(F.max(F.struct("time", "right")).alias("last"))
    carried = last.select("site", "last.time", "last.right", (F.col("span") + 1).alias("span"))
    asking = left.select(F.col(site).alias("site"), F.col(left_time).alias("time"), F.struct("*").alias("left"))
    timed = asking.where(F.col("time").isNotNull()).withColumn("span", span("time"))
    rows = instants.unionByName(carried).unionByName(timed, allowMissingColumns=True)
    # Readings of one instant come before the rows that ask for them.
    order = Window.partitionBy("site", "span").orderBy("time", F.col("left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("right", F.last("right", ignorenulls=True).over(order)).where(F.col("left").isNotNull())
    age = micros_between(F.col("time"), F.col(f"right.{right_time}"))
    paired = found.select("left", "right", age.alias("age_us")).unionByName(
        asking.where(F.col("time").isNull()).select("left"), allowMissingColumns=True
    )
    near = F.col("age_us") <= tolerance_seconds * 1_000_000
    return paired.select("left", F.when(near, F.col("right")).alias("right"), F.when(near, F.col("age_us")).alias("age_us"))


class DuplicateKeyError(ValueError):
    """Raised when a one-to-one alignment finds a key more than once on one side."""


def assert_unique(df: DataFrame, keys: list[str], label: str) -> None:
    """Fail if any key occurs more than once (a distributed count, never collected whole)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{label}: key {dict((k, dup[0][k]) for k in keys)} occurs {dup[0]['count']} times")


def align_on_key(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    key: str = "event_time",
    site: str = SITE,
    check: bool = True,
) -> DataFrame:
    """One-to-one inner alignment under a single key column ``key``.

    Left columns come first. If either side holds a key twice, raise ``DuplicateKeyError``
    instead of multiplying rows.
    """
    lhs = left.withColumnRenamed(left_time, key)
    rhs = right.withColumnRenamed(right_time, key)
    if check:
        assert_unique(lhs.filter(F.col(key).isNotNull()), [site, key], "left input")
        assert_unique(rhs.filter(F.col(key).isNotNull()), [site, key], "right input")
    other = [c for c in rhs.columns if c not in (site, key)]
    return lhs.join(rhs.select(site, key, *other), [site, key], "inner")
