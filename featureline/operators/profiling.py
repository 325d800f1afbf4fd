"""Profiles of delivered tables: shapes, footprints, value quality, arrival delays.

Every profile is a single distributed aggregation (partial aggregation on each task, so
a hot site or table only adds rows to combine, never a bigger task), followed by an
unpivot of the one-row result where a long form is wanted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.columns import VALID_HIGH, VALID_LOW


def unpivot_structs(df: DataFrame, items: list[Column], alias: str = "item") -> DataFrame:
    """Explode a list of same-shaped struct Columns into rows."""
    return df.select(F.explode(F.array(*items)).alias(alias)).select(f"{alias}.*")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count for each table (one count aggregate per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


_WIDTHS = {T.LongType: 8, T.TimestampNTZType: 8, T.TimestampType: 8, T.DoubleType: 8, T.IntegerType: 4,
           T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1, T.BooleanType: 1}


def _bytes_expr(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("long")
    width = _WIDTHS.get(type(field.dataType))
    if width is None:
        raise ValueError(f"no fixed width for {field.dataType.simpleString()}")
    return (F.count(c) * F.lit(width)).cast("long")


def column_footprint(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, data_type, bytes: logical size of every column's non-null
    values (fixed width for numbers and times, UTF-8 length for strings)."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        row = df.agg(*[_bytes_expr(f).alias(f"b{i}") for i, f in enumerate(fields)])
        items = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"b{i}").alias("bytes"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(unpivot_structs(row, items))
    return reduce(DataFrame.unionByName, parts)


def measure_quality(df: DataFrame, table_name: str, measures: list[str],
                    low: int = VALID_LOW, high: int = VALID_HIGH) -> DataFrame:
    """Per measure: rows, nulls, values below ``low`` and above ``high``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(measures):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c) < low).alias(f"lo{i}"),
            F.count_if(F.col(c) > high).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"), F.col(f"lo{i}").alias("below"), F.col(f"hi{i}").alias("above"),
        )
        for i, c in enumerate(measures)
    ]
    return unpivot_structs(row, items)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fractions, for zoneless timestamps."""
    delta = later - earlier
    return (
        F.extract(F.lit("DAY"), delta).cast("double") * 86400
        + F.extract(F.lit("HOUR"), delta).cast("double") * 3600
        + F.extract(F.lit("MINUTE"), delta).cast("double") * 60
        + F.extract(F.lit("SECOND"), delta).cast("double")
    )


def late_arrivals(df: DataFrame, time_col: str, lateness_seconds: float, site: str = "site_id",
                  ingest: str = "ingest_time") -> DataFrame:
    """Per site and calendar day of the event: rows, late rows (arrival more than
    ``lateness_seconds`` after the event) and the largest delay in seconds."""
    delay = seconds_between(F.col(ingest), F.col(time_col))
    return (
        df.filter(F.col(time_col).isNotNull())
        .withColumn("__delay", delay)
        .groupBy(site, F.to_date(time_col).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__delay") > lateness_seconds).alias("late_rows"),
            F.max("__delay").alias("max_delay_seconds"),
        )
    )


def orphans(df: DataFrame, register: DataFrame, table_name: str, site: str = "site_id") -> DataFrame:
    """Rows per site_id of ``df`` whose site is missing from ``register``.

    Rows are first counted per site (partial aggregation), so the anti join only sees one
    row per site: the register and the counts are both per-site sized.
    """
    per_site = df.groupBy(site).agg(F.count(F.lit(1)).alias("rows"))
    return per_site.join(register.select(site), site, "left_anti").select(
        F.lit(table_name).alias("table_name"), site, "rows"
    )


def approx_quantiles(df: DataFrame, cols: list[str], probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per column: approximate quantiles in one pass (Greenwald-Khanna sketches merged
    across tasks); relative rank error about 1 / ``accuracy``."""
    row = df.agg(
        *[F.percentile_approx(F.col(c), probabilities, accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    )
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    items = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"q{i}")[j].alias(n) for j, n in enumerate(names)])
        for i, c in enumerate(cols)
    ]
    return unpivot_structs(row, items)


def daily_moments(df: DataFrame, time_col: str, measures: list[str], site: str = "site_id") -> DataFrame:
    """Per site, event day and measure: n, mean and sample standard deviation."""
    aggs = []
    for i, c in enumerate(measures):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    grouped = df.filter(F.col(time_col).isNotNull()).groupBy(site, F.to_date(time_col).alias("day")).agg(*aggs)
    items = [
        F.struct(
            F.col(site).alias(site), F.col("day").alias("day"), F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev_samp"),
        )
        for i, c in enumerate(measures)
    ]
    return grouped.select(F.explode(F.array(*items)).alias("x")).select("x.*")
