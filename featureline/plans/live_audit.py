"""How far the readings paired live differ from the pairs that the finished series give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.columns import NARROW_MEASURES, NARROW_TIME, SITE, WIDE_MEASURES

MEASURES = [*WIDE_MEASURES, *NARROW_MEASURES]


def audit_live_pairs(live: DataFrame, final: DataFrame) -> DataFrame:
    """Per site and day, the instants whose live pairs were same, outdated, missed or withdrawn.

    ``live`` holds pairs as a stream appended them, so an instant may have several; ``final``
    has one row for each site and ``event_time``. An instant counts once: as same if some
    live pair has the final measures (nulls match nulls), as outdated if there are live pairs
    but none has them, as missed without a live pair, as withdrawn without a final one.
    """
    measures = F.struct(*MEASURES)
    emitted = live.select(SITE, F.col(NARROW_TIME).alias("event_time"), measures.alias("live"))
    settled = final.select(SITE, "event_time", measures.alias("final"))
    # The aggregation by instant keeps the partitioning of the join.
    instants = emitted.join(settled, [SITE, "event_time"], "full").groupBy(SITE, "event_time").agg(
        F.bool_or(F.col("live").isNotNull()).alias("has_live"),
        F.bool_or(F.col("final").isNotNull()).alias("has_final"),
        F.bool_or(F.col("live").eqNullSafe(F.col("final"))).alias("equal"),
    )
    return instants.groupBy(SITE, F.to_date("event_time").alias("day")).agg(
        F.count_if("equal").alias("same"),
        F.count_if(F.expr("has_live AND has_final AND NOT equal")).alias("outdated"),
        F.count_if(F.expr("NOT has_live")).alias("missed"),
        F.count_if(F.expr("NOT has_final")).alias("withdrawn"),
    )
