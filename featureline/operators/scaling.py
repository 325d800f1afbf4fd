"""Feature scaling: column moments, a saved scaling model, and the vector form.

Two modes share one model:

* ``unit_std``: ``x / s`` with ``s`` the sample standard deviation, not centred;
* ``zscore``:   ``(x - m) / d`` with ``m`` the mean and ``d`` the population deviation.

A fit is a single aggregation over the whole table (one scan for all columns, partial
aggregation on every task, a one-row result). Nulls and NaN are left out of the fit. The
fitted statistics are a handful of numbers per column, so applying the model inlines them
as literals: no join, no broadcast, and the scaling stays inside whole-stage code
generation. Where a deviation is zero or undefined, a non-null value scales to 0.0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.columns import SCALED_SUFFIX

MODES = ("unit_std", "zscore")


def _clean(c: str) -> Column:
    """The column as double, with NaN turned into null so it is left out of every fit."""
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def moments_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``<c>__n``, ``<c>__mean``, ``<c>__std_pop``, ``<c>__std_samp`` for each column."""
    aggs = []
    for c in cols:
        x = _clean(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__std_pop"),
            F.stddev_samp(x).alias(f"{c}__std_samp"),
        ]
    return df.agg(*aggs)


def moments_long(df: DataFrame, cols: list[str], table_name: str | None = None) -> DataFrame:
    """Column moments as one row per column: column_name, n, mean, stddev_pop, stddev_samp.

    Computed as one aggregation and unpivoted; the result has ``len(cols)`` rows.
    """
    wide = moments_row(df, cols)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__std_pop").alias("stddev_pop"),
                    F.col(f"{c}__std_samp").alias("stddev_samp"),
                )
                for c in cols
            ]
        )
    ).alias("m")
    out = wide.select(stack).select("m.*")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


@dataclass
class ScalerModel:
    """Fitted per-column statistics: ``stats[c] = (n, mean, std)`` for the model's mode."""

    mode: str
    columns: list[str]
    stats: dict[str, tuple[int, float | None, float | None]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], mode: str = "unit_std") -> "ScalerModel":
        if mode not in MODES:
            raise ValueError(f"unknown scaling mode {mode!r}; expected one of {MODES}")
        row = moments_row(df, cols).first()
        std_key = "std_samp" if mode == "unit_std" else "std_pop"
        stats = {c: (int(row[f"{c}__n"]), row[f"{c}__mean"], row[f"{c}__{std_key}"]) for c in cols}
        return cls(mode, list(cols), stats)

    def scaled_column(self, c: str, source: Column | None = None) -> Column:
        x = (_clean(c) if source is None else source.cast("double"))
        n, mean, std = self.stats[c]
        zero = F.when(x.isNotNull(), F.lit(0.0))
        if std is None or std == 0.0:
            return zero.cast("double")
        if self.mode == "unit_std":
            return x / F.lit(float(std))
        return (x - F.lit(float(mean))) / F.lit(float(std))

    def transform(self, df: DataFrame, dtype: str = "double", suffix: str = SCALED_SUFFIX) -> DataFrame:
        """Append ``<c><suffix>`` for every model column, in one projection."""
        return df.withColumns({f"{c}{suffix}": self.scaled_column(c).cast(dtype) for c in self.columns})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as rows: column_name, n, mean, std."""
        schema = T.StructType(
            [
                T.StructField("position", T.IntegerType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("n", T.LongType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("std", T.DoubleType()),
            ]
        )
        rows = [(i, c, *self.stats[c]) for i, c in enumerate(self.columns)]
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a small Parquet table (one row per column, mode in the file metadata)."""
        df = self.to_frame(spark).withColumn("mode", F.lit(self.mode)).coalesce(1)
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScalerModel":
        rows = spark.read.parquet(path).collect()  # one row per scaled column
        if not rows:
            raise ValueError(f"no scaling model at {path}")
        modes = {r["mode"] for r in rows}
        if len(modes) != 1:
            raise ValueError(f"inconsistent scaling model at {path}: modes {sorted(modes)}")
        rows = sorted(rows, key=lambda r: r["position"])
        cols = [r["column_name"] for r in rows]
        stats = {r["column_name"]: (int(r["n"]), r["mean"], r["std"]) for r in rows}
        return cls(modes.pop(), cols, stats)


def scale(df: DataFrame, cols: list[str], mode: str = "unit_std", dtype: str = "double") -> DataFrame:
    """Fit on the whole of ``df`` and append ``<c>_scaled`` columns."""
    return ScalerModel.fit(df, cols, mode).transform(df, dtype=dtype)
