"""Row order operators: dense positions, equal chunks and a seeded shuffle.

A global ``row_number()`` over an unpartitioned window moves the whole table into one
task. Here positions are computed in a distributed way instead:

1. range-partition the rows on the full sort key (Spark samples the key to cut ranges of
   roughly equal size, so a hot site or instant cannot overload one task unless a single
   key value does) and sort within each partition;
2. inside a partition, ``monotonically_increasing_id()`` numbers rows consecutively in
   sorted order, starting at ``partition_id << 33``;
3. a tiny aggregate gives the row count of each partition; its running sum is the offset
   of the partition, joined back by broadcast (one row per partition, a bounded size).

The numbered rows are written once to the shared working folder and both the counts and
the positions are read from that copy, so they always agree, and a lost executor never
forces a renumbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.workspace import materialize

_PID = "__pos_partition"
_MONO = "__pos_mono"


def _order_columns(order_by: list) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def with_positions(
    df: DataFrame, order_by: list, name: str = "position", partitions: int | None = None, total: str | None = None
) -> DataFrame:
    """Append ``name``: dense positions 1..N in ``order_by`` order (strings sort nulls last).

    Rows tied on every sort column get consecutive positions in an arbitrary order, so the
    sort key should be unique or cover every column. With ``total``, also append the row
    count N under that name.
    """
    order = _order_columns(order_by)
    n = _partitions(df, partitions)
    # The numbered rows are written once: counts and positions must come from the very
    # same partitioning, which two evaluations of a range exchange do not guarantee
    # inside larger plans.
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id()),
        "positions",
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        _PID,
        (F.sum("__rows").over(running) - F.col("__rows")).alias("__offset"),
        F.sum("__rows").over(Window.partitionBy()).alias("__total"),
    )
    # ``offsets`` has one row per range partition: a bounded size, safe to broadcast.
    out = ranged.join(F.broadcast(offsets), _PID).withColumn(
        name,
        (F.col("__offset") + F.col(_MONO) - F.shiftleft(F.col(_PID).cast("long"), 33) + F.lit(1)).cast("long"),
    )
    if total:
        out = out.withColumn(total, F.col("__total").cast("long"))
    return out.drop(_PID, _MONO, "__offset", "__total")


def chunk_number(position: Column, total: Column, chunks: int) -> Column:
    """Chunk of a 1-based position when N rows are cut into at most ``chunks`` equal chunks.

    Size is ceil(N / chunks); chunks are contiguous and numbered from 1, the last one takes
    the remainder and none is empty, so fewer than ``chunks`` may exist.
    """
    size = F.ceil(total / F.lit(chunks))
    return (F.floor((position - 1) / size) + 1).cast("int")


def with_chunks(
    df: DataFrame, order_by: list, chunks: int, chunk: str = "chunk", position: str = "position"
) -> DataFrame:
    """Positions in ``order_by`` order plus the chunk number of each row."""
    numbered = with_positions(df, order_by, name=position, total="__n")
    return numbered.withColumn(chunk, chunk_number(F.col(position), F.col("__n"), chunks)).drop("__n")


def shuffle_key(seed: int, cols: list[str]) -> Column:
    """A seeded pseudo-random sort key computed from row content only.

    It does not depend on partitioning, file layout or row order, unlike ``rand(seed)``.
    Two 64-bit hashes make ties between different rows practically impossible; identical
    rows tie, and identical rows are interchangeable.
    """
    content = [F.col(c) for c in cols]
    return F.struct(
        F.xxhash64(F.lit(seed), *content).alias("h1"),
        F.xxhash64(F.lit(seed ^ 0x5DEECE66D), *content).alias("h2"),
    )


def shuffle_rows(df: DataFrame, seed: int, name: str = "position") -> DataFrame:
    """A reproducible random permutation keeping every row, with its position 1..N."""
    cols = df.columns
    keyed = df.withColumn("__shuffle", shuffle_key(seed, cols))
    return with_positions(keyed, ["__shuffle", *cols], name=name).drop("__shuffle")


def running_max(df: DataFrame, order_by: list, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Append ``name``: the maximum of ``value`` over this row and every earlier row in
    ``order_by`` order (nulls ignored; null while no value has been seen).

    Distributed like ``with_positions``: range partitions are scanned in order by an
    Arrow-batched pandas pass that carries the running maximum across batches, and the
    maximum of all earlier partitions (a one-row-per-partition table) is folded in.
    """
    order = _order_columns(order_by)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(_PID, F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField("__local", T.DoubleType())])

    def scan(batches):
        carry = None
        for pdf in batches:
            local = pdf[value].astype("float64").cummax().ffill()
            if carry is not None:
                local = local.fillna(carry).clip(lower=carry)
            if local.notna().any():
                carry = float(local.dropna().iloc[-1])
            yield pdf.assign(__local=local.astype("float64"))

    scanned = materialize(ranged.mapInPandas(scan, schema), "running-max")
    part = scanned.groupBy(_PID).agg(F.max(value).cast("double").alias("__part_max"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carries = part.select(_PID, F.max("__part_max").over(before).alias("__carry"))
    out = scanned.join(F.broadcast(carries), _PID).withColumn(name, F.greatest("__local", "__carry"))
    return out.drop(_PID, "__local", "__carry")
