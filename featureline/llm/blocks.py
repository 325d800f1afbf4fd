"""Cutting groups of any size into pairs of bounded blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, spread: Column, size: int, name: str = "pair") -> DataFrame:
    """Repeat the rows of a group so that any two of them meet in some ``name``.

    A group of up to ``size`` rows is one pair. A larger one is cut into blocks by
    ``spread``, a hash of the row, and each pair of blocks is a unit of work of its own, so
    no task ever holds more than about twice ``size`` rows of a group.
    """
    blocks = members.groupBy(F.col(group).alias("__group")).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("__blocks"))
    placed = members.join(blocks, F.col(group) == F.col("__group")).withColumn("__block", F.pmod(spread, F.col("__blocks")).cast("int"))
    return placed.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))).withColumn(
        name, F.xxhash64(group, F.least("__block", "__other"), F.greatest("__block", "__other"))
    ).drop("__group", "__blocks", "__block", "__other")
