"""The feature job: scale both measure series, derive six features, pair on site and
instant, and write the result in time order.

The plan per run:

* two fit aggregations (one scan of each table, all columns at once, one-row results);
* one scan of each table for the output and a shuffle join on (site_id, time);
* a range-partitioned sort on (event_time2, site_id), so the files come out in time order;
* scaling and the six rules as native expressions in the last projection, so no shuffle
  carries derived columns.

Each scaler is fitted on its whole table before pairing; rows that never pair still
shape the statistics. Nothing is filtered or semi-joined ahead of the fit.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.columns import NARROW_MEASURES, NARROW_TIME, SITE, WIDE_MEASURES, WIDE_TIME, scaled
from featureline.functions.features import NARROW_FEATURES, WIDE_FEATURES, branch_columns, feature_columns
from featureline.operators.cleaning import keep_latest
from featureline.operators.joins import align_on_key, time_join
from featureline.operators.ordering import with_chunks
from featureline.operators.scaling import ScalerModel
from featureline.sinks.files import write_chunks, write_csv, write_parquet
from featureline.sources.files import read_csv, read_parquet, read_table
from featureline.sources.schemas import NARROW_SCHEMA, WIDE_SCHEMA
from featureline.workspace import Scratch, fresh_dir, table_path

WIDE_FEATURE_NAMES = list(WIDE_FEATURES)
NARROW_FEATURE_NAMES = list(NARROW_FEATURES)


def _float_product(spec: dict, name: str):
    """The product feature over 32-bit inputs: multiplied and rounded in 32 bits, then widened."""
    _, (a, b) = spec[name]
    return (F.col(a) * F.col(b)).cast("double")


def derive_features(df: DataFrame, spec: dict, dtype: str = "double") -> DataFrame:
    """Append the features of ``spec`` computed from the ``_scaled`` columns.

    With 32-bit scaled values the product features multiply in 32 bits, while the rule
    features widen their inputs to double first, so branches follow the 32-bit values.
    """
    cols = feature_columns(spec)
    if dtype == "float":
        for name, (rule, _) in spec.items():
            if len(rule.branches) == 1 and rule.default is None:
                cols[name] = _float_product(spec, name)
    return df.withColumns(cols)


def scored_series(
    df: DataFrame, measures: list[str], spec: dict, model: ScalerModel, dtype: str = "double"
) -> DataFrame:
    """Scaled values and features appended to each row of one series."""
    return derive_features(model.transform(df, dtype=dtype), spec, dtype)


def fit_models(
    wide: DataFrame, narrow: DataFrame, mode: str, wide_model: ScalerModel | None = None, narrow_model: ScalerModel | None = None
) -> tuple[ScalerModel, ScalerModel]:
    """The scaling models of both series; those not given are fitted, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        wide_fit = None if wide_model else pool.submit(ScalerModel.fit, wide, WIDE_MEASURES, mode)
        narrow_fit = None if narrow_model else pool.submit(ScalerModel.fit, narrow, NARROW_MEASURES, mode)
        return wide_model or wide_fit.result(), narrow_model or narrow_fit.result()


def scored_pairs(pairs: DataFrame, wide_model: ScalerModel, narrow_model: ScalerModel, dtype: str = "double") -> DataFrame:
    """Scaled values and features of both series appended to paired readings."""
    scored = scored_series(pairs, WIDE_MEASURES, WIDE_FEATURES, wide_model, dtype)
    return scored_series(scored, NARROW_MEASURES, NARROW_FEATURES, narrow_model, dtype)


def series_features(
    wide: DataFrame,
    narrow: DataFrame,
    mode: str = "unit_std",
    dtype: str = "double",
    site: str | None = SITE,
    wide_model: ScalerModel | None = None,
    narrow_model: ScalerModel | None = None,
    ordered: bool = True,
) -> DataFrame:
    """The paired feature table: site, narrow measures/time/scaled/features, then wide's.

    Models are fitted on the whole inputs unless given. Rows are ordered by
    (event_time2, site_id) unless the caller needs no order. ``site=None`` pairs on time alone.
    """
    wide_model, narrow_model = fit_models(wide, narrow, mode, wide_model, narrow_model)
    head = [site] if site else []
    pairs = time_join(
        narrow.select(*head, *NARROW_MEASURES, NARROW_TIME), wide.select(*head, *WIDE_MEASURES, WIDE_TIME), site=site
    )
    if ordered:
        pairs = pairs.orderBy(F.col(NARROW_TIME).asc_nulls_last(), *[F.col(c).asc() for c in head])
    n_cols = NARROW_MEASURES + [NARROW_TIME] + scaled(NARROW_MEASURES) + NARROW_FEATURE_NAMES
    w_cols = WIDE_MEASURES + [WIDE_TIME] + scaled(WIDE_MEASURES) + WIDE_FEATURE_NAMES
    return scored_pairs(pairs, wide_model, narrow_model, dtype).select(*head, *n_cols, *w_cols)


def zscore_chunked_features(
    wide_clean: DataFrame, narrow_clean: DataFrame, chunks: int = 16
) -> DataFrame:
    """Centred variant over one-row-per-key inputs: one key column ``event_time``, the wide
    block then the narrow one, z-score features, and a ``chunk`` number 1..k in time order."""
    models = fit_models(wide_clean, narrow_clean, "zscore")
    aligned = align_on_key(
        wide_clean.select(SITE, WIDE_TIME, *WIDE_MEASURES), narrow_clean.select(SITE, NARROW_TIME, *NARROW_MEASURES),
        WIDE_TIME, NARROW_TIME, key="event_time", check=False,
    )
    numbered = with_chunks(aligned, ["event_time", SITE], chunks)
    return scored_pairs(numbered, *models).select(
        "chunk", SITE, "event_time", *WIDE_MEASURES, *scaled(WIDE_MEASURES), *WIDE_FEATURE_NAMES,
        *NARROW_MEASURES, *scaled(NARROW_MEASURES), *NARROW_FEATURE_NAMES, "position",
    )


def run_feature_job(
    spark: SparkSession,
    wide_path: str,
    narrow_path: str,
    output_path: str,
    fmt: str = "parquet",
    compression: str | None = None,
    mode: str = "unit_std",
    dtype: str = "double",
) -> None:
    """Read both series (Parquet or CSV, declared schemas), build the feature table and
    write it in (event_time2, site_id) order, replacing earlier output.

    Paths may be local folders or any Hadoop URI (``file://``, ``s3a://``, ...); object
    store credentials come from the connector's own provider chain (environment, instance
    profile), never from arguments.
    """
    if fmt == "csv":
        wide, narrow = read_csv(spark, wide_path, WIDE_SCHEMA), read_csv(spark, narrow_path, NARROW_SCHEMA)
    else:
        wide, narrow = read_parquet(spark, wide_path, WIDE_SCHEMA), read_parquet(spark, narrow_path, NARROW_SCHEMA)
    out = series_features(wide, narrow, mode=mode, dtype=dtype)
    if fmt == "csv":
        write_csv(out, output_path)
    else:
        write_parquet(out, output_path, compression)


def run_chunk_job(spark: SparkSession, wide_path: str, narrow_path: str, output_path: str, fmt: str = "parquet", chunks: int = 16) -> None:
    """Read both series, keep the latest row per site and instant, scale by z-score, derive
    the features and write ``chunks`` CSV files in time order, each in its own folder."""
    def read(path: str, schema: T.StructType) -> DataFrame:
        return read_csv(spark, path, schema) if fmt == "csv" else read_parquet(spark, path, schema)

    with Scratch(spark, "chunk-job") as scratch:
        # Each reduced table feeds its fit and the output: write it once instead of
        # recomputing the per-key reduction for each.
        table = zscore_chunked_features(
            scratch.materialize(latest_per_instant(read(wide_path, WIDE_SCHEMA), WIDE_TIME, WIDE_MEASURES), "wide-latest"),
            scratch.materialize(latest_per_instant(read(narrow_path, NARROW_SCHEMA), NARROW_TIME, NARROW_MEASURES), "narrow-latest"),
            chunks,
        )
        write_chunks(table, output_path, "chunk", ["position"])


def feature_table_schema(dtype: str = "double"):
    """Declared schema of the feature table, used to read CSV output back."""
    scaled_type = T.FloatType() if dtype == "float" else T.DoubleType()

    def block(measures, time_col, features):
        return (
            [T.StructField(c, T.LongType()) for c in measures]
            + [T.StructField(time_col, T.TimestampNTZType())]
            + [T.StructField(c, scaled_type) for c in scaled(measures)]
            + [T.StructField(c, T.DoubleType()) for c in features]
        )

    return T.StructType(
        [T.StructField(SITE, T.LongType())]
        + block(NARROW_MEASURES, NARROW_TIME, NARROW_FEATURE_NAMES)
        + block(WIDE_MEASURES, WIDE_TIME, WIDE_FEATURE_NAMES)
    )


# ---------------------------------------------------------------------------------------
# Runnable entry points: (spark, folder of delivered tables) -> DataFrame.


def _inputs(spark: SparkSession, folder: str):

    return read_table(spark, folder, "wide_readings"), read_table(spark, folder, "narrow_readings")


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col(NARROW_TIME).asc_nulls_last(), F.col(SITE).asc())


def series_features_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job, Parquet in and out; returns the written table read back, in order."""
    out = fresh_dir(spark, "series_features_parquet")
    run_feature_job(spark, table_path(folder, "wide_readings"), table_path(folder, "narrow_readings"), out)
    return _ordered(spark.read.parquet(out))


def series_features_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job with CSV in and out: both inputs exported as CSV with a header,
    read back with declared schemas, and the output written and re-read as CSV."""
    run = fresh_dir(spark, "series_features_csv")
    wide, narrow = _inputs(spark, folder)
    write_csv(wide, f"{run}/wide")
    write_csv(narrow, f"{run}/narrow")
    run_feature_job(spark, f"{run}/wide", f"{run}/narrow", f"{run}/out", fmt="csv")
    return _ordered(read_csv(spark, f"{run}/out", feature_table_schema()))


def series_features_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job on gzip-compressed Parquet copies of the inputs, writing gzip Parquet."""
    run = fresh_dir(spark, "series_features_gzip")
    wide, narrow = _inputs(spark, folder)
    write_parquet(wide, f"{run}/wide", "gzip")
    write_parquet(narrow, f"{run}/narrow", "gzip")
    run_feature_job(spark, f"{run}/wide", f"{run}/narrow", f"{run}/out", compression="gzip")
    return _ordered(spark.read.parquet(f"{run}/out"))


def as_uri(path: str) -> str:
    """A Hadoop URI for ``path``: URIs pass through, local paths become ``file://`` URIs."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else f"file://{path}"


def series_features_object_store(spark: SparkSession, folder: str) -> DataFrame:
    """The feature job addressed purely by URIs (``s3a://bucket/prefix`` on a cluster; the
    ``file://`` scheme here), reading and writing through the Hadoop file system layer."""
    out = as_uri(fresh_dir(spark, "series_features_object_store"))
    run_feature_job(
        spark, as_uri(table_path(folder, "wide_readings")), as_uri(table_path(folder, "narrow_readings")), out
    )
    return _ordered(spark.read.parquet(out))


def series_features_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with 32-bit scaled values, for comparison with older outputs."""
    wide, narrow = _inputs(spark, folder)
    return series_features(wide, narrow, dtype="float")


def latest_per_instant(df: DataFrame, time_col: str, measures: list[str]) -> DataFrame:
    """One row per site and non-null time: the latest arrival, ties to the smallest measures."""
    return keep_latest(df.filter(F.col(time_col).isNotNull()), [SITE, time_col], measures)


def series_features_zscore_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Centred variant: inputs reduced to their latest row per key, z-score scaling, one
    key column, and rows cut into at most 16 numbered CSV chunks in time order."""
    out = fresh_dir(spark, "series_features_zscore_chunks")
    run_chunk_job(spark, table_path(folder, "wide_readings"), table_path(folder, "narrow_readings"), out)
    return written_chunks(spark, out).orderBy("event_time", SITE)


def written_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk files at ``path`` read back, with the number of the chunk in front."""
    schema = chunked_table_schema()
    return read_csv(spark, path, schema).select("chunk", *[c for c in schema.fieldNames() if c != "position"])


def chunked_table_schema():
    """Schema of a chunk file: every column but the chunk number, which names the folder."""
    def block(measures, features):
        return (
            [T.StructField(c, T.LongType()) for c in measures]
            + [T.StructField(c, T.DoubleType()) for c in scaled(measures)]
            + [T.StructField(c, T.DoubleType()) for c in features]
        )

    return T.StructType(
        [T.StructField(SITE, T.LongType()), T.StructField("event_time", T.TimestampNTZType())]
        + block(WIDE_MEASURES, WIDE_FEATURE_NAMES)
        + block(NARROW_MEASURES, NARROW_FEATURE_NAMES)
        + [T.StructField("position", T.LongType())]
    )


def _scaled_only(df: DataFrame, time_col: str, measures: list[str], mode: str) -> DataFrame:
    model = ScalerModel.fit(df, measures, mode)
    return model.transform(df).select(SITE, time_col, "ingest_time", *scaled(measures))


def scale_measures_unit_std(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide measure divided by its sample standard deviation over the whole table."""
    wide, _ = _inputs(spark, folder)
    return _scaled_only(wide, WIDE_TIME, WIDE_MEASURES, "unit_std")


def scale_measures_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide measure centred on its mean and divided by its population deviation."""
    wide, _ = _inputs(spark, folder)
    return _scaled_only(wide, WIDE_TIME, WIDE_MEASURES, "zscore")


def derive_wide_features(spark: SparkSession, folder: str) -> DataFrame:
    """feature11..13 of every wide reading, from unit-scaled measures."""
    wide, _ = _inputs(spark, folder)
    model = ScalerModel.fit(wide, WIDE_MEASURES, "unit_std")
    out = scored_series(wide, WIDE_MEASURES, WIDE_FEATURES, model)
    return out.select(SITE, WIDE_TIME, "ingest_time", *WIDE_FEATURE_NAMES)


def derive_narrow_features(spark: SparkSession, folder: str) -> DataFrame:
    """feature21..23 of every narrow reading, from unit-scaled measures."""
    _, narrow = _inputs(spark, folder)
    model = ScalerModel.fit(narrow, NARROW_MEASURES, "unit_std")
    out = scored_series(narrow, NARROW_MEASURES, NARROW_FEATURES, model)
    return out.select(SITE, NARROW_TIME, "ingest_time", *NARROW_FEATURE_NAMES)


def branch_counts(features: DataFrame, specs: dict) -> DataFrame:
    """How often each rule branch fires: feature, branch (0 for null), rows.

    The branch numbers of all features are computed in one projection and unpivoted, then
    counted in one aggregation with partial aggregation on every task.
    """
    branches = branch_columns(specs)
    names = list(branches)
    tagged = features.select(*[branches[n].alias(n) for n in names])
    long = tagged.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("branch")) for n in names])).alias("b")
    ).select("b.*")
    return long.groupBy("feature", "branch").agg(F.count(F.lit(1)).alias("rows"))


def feature_branch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-branch frequencies of the six features over the paired feature table."""
    wide, narrow = _inputs(spark, folder)
    table = series_features(wide, narrow, ordered=False)
    return branch_counts(table, {**WIDE_FEATURES, **NARROW_FEATURES})


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the entry points above return; the tests
# compare each entry point with it over the same tables.


def _scaled_sql(c: str, stat: str, centre: str | None = None) -> str:
    x = f"({c} - {centre})" if centre else c
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {stat} IS NULL OR {stat} = 0 THEN 0.0 ELSE {x} / {stat} END"


def _rule_sql(cases: list[tuple[str, str]], default: str, inputs: list[str]) -> str:
    nulls = " OR ".join(f"{i} IS NULL" for i in inputs)
    body = " ".join(f"WHEN {cond} THEN {val}" for cond, val in cases)
    return f"CASE WHEN {nulls} THEN NULL {body} ELSE {default} END"


WIDE_FEATURES_SQL = {
    "feature11": "C1_scaled * C2_scaled",
    "feature12": _rule_sql(
        [("C2_scaled > 0.65 OR C4_scaled > 0.65", "C2_scaled + C4_scaled"),
         ("C2_scaled < 0.35 OR C4_scaled > 0.35", "C2_scaled - C4_scaled")],
        "(C2_scaled + C4_scaled) / 2", ["C2_scaled", "C4_scaled"]),
    "feature13": _rule_sql(
        [("C6_scaled > 0.5", "abs(C8_scaled - C10_scaled)"), ("C6_scaled < 0.25", "C8_scaled * C10_scaled")],
        "sqrt(abs(C6_scaled + C10_scaled))", ["C6_scaled", "C8_scaled", "C10_scaled"]),
}
NARROW_FEATURES_SQL = {
    "feature21": "C21_scaled * C22_scaled",
    "feature22": _rule_sql(
        [("C21_scaled < 0.25", "C21_scaled + C22_scaled"), ("C21_scaled < 0.5", "C21_scaled * C21_scaled"),
         ("C21_scaled < 0.75", "C21_scaled * C22_scaled")],
        "(C21_scaled + C22_scaled) / 2", ["C21_scaled", "C22_scaled"]),
    "feature23": _rule_sql(
        [("C23_scaled > 0.5", "abs(C24_scaled + C25_scaled)"), ("C23_scaled < 0.25", "C23_scaled * C25_scaled")],
        "sqrt(abs(C23_scaled + C25_scaled))", ["C23_scaled", "C24_scaled", "C25_scaled"]),
}


def scored_series_sql(table: str, measures: list[str], features: dict, mode: str = "unit_std", fitted: str | None = None) -> str:
    """SQL of one series with its scaled values and features, fitted over ``fitted`` or else ``table``."""
    std = "stddev_samp" if mode == "unit_std" else "stddev_pop"
    stats = ", ".join(f"{std}({c}) AS s_{c}, avg({c}) AS m_{c}" for c in measures)
    scaled_cols = ", ".join(
        f"{_scaled_sql(c, f's_{c}', None if mode == 'unit_std' else f'm_{c}')} AS {c}_scaled" for c in measures
    )
    feats = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    return (
        f"SELECT *, {feats} FROM (SELECT t.*, {scaled_cols} "
        f"FROM {table} t CROSS JOIN (SELECT {stats} FROM {fitted or table}) s)"
    )


def _feature_join_sql() -> str:
    w = scored_series_sql("wide_readings", WIDE_MEASURES, WIDE_FEATURES_SQL)
    n = scored_series_sql("narrow_readings", NARROW_MEASURES, NARROW_FEATURES_SQL)
    n_cols = NARROW_MEASURES + [NARROW_TIME] + scaled(NARROW_MEASURES) + NARROW_FEATURE_NAMES
    w_cols = WIDE_MEASURES + [WIDE_TIME] + scaled(WIDE_MEASURES) + WIDE_FEATURE_NAMES
    cols = ", ".join(["n.site_id"] + [f"n.{c}" for c in n_cols] + [f"w.{c}" for c in w_cols])
    return (
        f"SELECT {cols} FROM ({n}) n JOIN ({w}) w "
        f"ON n.site_id = w.site_id AND n.event_time2 = w.event_time1 ORDER BY n.event_time2, n.site_id"
    )


SERIES_FEATURES_SQL = _feature_join_sql()

SCALE_MEASURES_UNIT_STD_SQL = (
    "SELECT site_id, event_time1, ingest_time, "
    + ", ".join(f"{c}_scaled" for c in WIDE_MEASURES)
    + f" FROM ({scored_series_sql('wide_readings', WIDE_MEASURES, WIDE_FEATURES_SQL)})"
)
SCALE_MEASURES_ZSCORE_SQL = (
    "SELECT site_id, event_time1, ingest_time, "
    + ", ".join(f"{c}_scaled" for c in WIDE_MEASURES)
    + f" FROM ({scored_series_sql('wide_readings', WIDE_MEASURES, WIDE_FEATURES_SQL, 'zscore')})"
)
DERIVE_WIDE_FEATURES_SQL = (
    "SELECT site_id, event_time1, ingest_time, feature11, feature12, feature13 "
    f"FROM ({scored_series_sql('wide_readings', WIDE_MEASURES, WIDE_FEATURES_SQL)})"
)
DERIVE_NARROW_FEATURES_SQL = (
    "SELECT site_id, event_time2, ingest_time, feature21, feature22, feature23 "
    f"FROM ({scored_series_sql('narrow_readings', NARROW_MEASURES, NARROW_FEATURES_SQL)})"
)
USER_FUNCTION_FEATURES_SQL = (
    "SELECT site_id, event_time1, ingest_time, feature12, feature13 "
    f"FROM ({scored_series_sql('wide_readings', WIDE_MEASURES, WIDE_FEATURES_SQL)})"
)


def _branch_sql(name: str, cases: list[str], inputs: list[str]) -> str:
    nulls = " OR ".join(f"{i} IS NULL" for i in inputs)
    body = " ".join(f"WHEN {c} THEN {i}" for i, c in enumerate(cases, start=1))
    n = len(cases) + 1
    return f"SELECT '{name}' AS feature, CASE WHEN {nulls} THEN 0 {body} ELSE {n} END AS branch FROM t"


def branch_counts_sql(source_sql: str) -> str:
    """SQL counting rule branches of the six features over the rows of ``source_sql``."""
    product = "SELECT '{f}' AS feature, CASE WHEN {a} IS NULL OR {b} IS NULL THEN 0 ELSE 1 END AS branch FROM t"
    parts = [
        product.format(f="feature11", a="C1_scaled", b="C2_scaled"),
        _branch_sql("feature12", ["C2_scaled > 0.65 OR C4_scaled > 0.65", "C2_scaled < 0.35 OR C4_scaled > 0.35"],
                    ["C2_scaled", "C4_scaled"]),
        _branch_sql("feature13", ["C6_scaled > 0.5", "C6_scaled < 0.25"], ["C6_scaled", "C8_scaled", "C10_scaled"]),
        product.format(f="feature21", a="C21_scaled", b="C22_scaled"),
        _branch_sql("feature22", ["C21_scaled < 0.25", "C21_scaled < 0.5", "C21_scaled < 0.75"],
                    ["C21_scaled", "C22_scaled"]),
        _branch_sql("feature23", ["C23_scaled > 0.5", "C23_scaled < 0.25"], ["C23_scaled", "C24_scaled", "C25_scaled"]),
    ]
    return (
        f"WITH t AS ({source_sql}) SELECT feature, CAST(branch AS INTEGER) AS branch, count(*) AS rows FROM ("
        + " UNION ALL ".join(parts)
        + ") GROUP BY feature, branch"
    )


FEATURE_BRANCH_COUNTS_SQL = branch_counts_sql(SERIES_FEATURES_SQL)


def chunked_features_sql(chunks: int) -> str:
    """SQL of the centred variant, cut into at most ``chunks`` chunks in time order."""
    def latest(table, time_col, measures):
        order = ", ".join(f"{c} ASC NULLS FIRST" for c in measures)
        return (
            f"SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY site_id, {time_col} "
            f"ORDER BY ingest_time DESC, {order}) rk FROM {table} WHERE {time_col} IS NOT NULL) WHERE rk = 1"
        )

    w = scored_series_sql("wl", WIDE_MEASURES, WIDE_FEATURES_SQL, "zscore")
    n = scored_series_sql("nl", NARROW_MEASURES, NARROW_FEATURES_SQL, "zscore")
    w_cols = WIDE_MEASURES + scaled(WIDE_MEASURES) + WIDE_FEATURE_NAMES
    n_cols = NARROW_MEASURES + scaled(NARROW_MEASURES) + NARROW_FEATURE_NAMES
    cols = ", ".join(["w.site_id", "w.event_time1 AS event_time"] + [f"w.{c}" for c in w_cols] + [f"n.{c}" for c in n_cols])
    return (
        f"WITH wl AS ({latest('wide_readings', WIDE_TIME, WIDE_MEASURES)}), "
        f"nl AS ({latest('narrow_readings', NARROW_TIME, NARROW_MEASURES)}), "
        f"j AS (SELECT {cols} FROM ({w}) w JOIN ({n}) n ON w.site_id = n.site_id AND w.event_time1 = n.event_time2), "
        "p AS (SELECT *, row_number() OVER (ORDER BY event_time, site_id) AS pos, count(*) OVER () AS total FROM j) "
        f"SELECT CAST(floor((pos - 1) / ceil(total / {float(chunks)})) + 1 AS INTEGER) AS chunk, * EXCLUDE (pos, total) "
        "FROM p ORDER BY event_time, site_id"
    )


SERIES_FEATURES_ZSCORE_CHUNKS_SQL = chunked_features_sql(16)


def _float_features_sql(features: dict) -> dict:
    """Feature SQL over 32-bit scaled columns: products multiply the 32-bit values and are
    rounded to 32 bits; the rules widen their inputs to double first."""
    out = {}
    for name, expr in features.items():
        if " CASE " not in f" {expr} " and "*" in expr and "WHEN" not in expr:
            out[name] = f"CAST(CAST({expr} AS FLOAT) AS DOUBLE)"
        else:
            out[name] = re.sub(r"\b(C\d+_scaled)\b", r"CAST(\1 AS DOUBLE)", expr)
    return out


def _float_join_sql() -> str:
    def scored(table, measures, feats):
        stats = ", ".join(f"stddev_samp({c}) AS s_{c}" for c in measures)
        cols = ", ".join(f"CAST({_scaled_sql(c, f's_{c}')} AS FLOAT) AS {c}_scaled" for c in measures)
        feat = ", ".join(f"{e} AS {n}" for n, e in _float_features_sql(feats).items())
        return f"SELECT *, {feat} FROM (SELECT t.*, {cols} FROM {table} t CROSS JOIN (SELECT {stats} FROM {table}) s)"

    w = scored("wide_readings", WIDE_MEASURES, WIDE_FEATURES_SQL)
    n = scored("narrow_readings", NARROW_MEASURES, NARROW_FEATURES_SQL)
    n_cols = NARROW_MEASURES + [NARROW_TIME] + scaled(NARROW_MEASURES) + NARROW_FEATURE_NAMES
    w_cols = WIDE_MEASURES + [WIDE_TIME] + scaled(WIDE_MEASURES) + WIDE_FEATURE_NAMES
    cols = ", ".join(["n.site_id"] + [f"n.{c}" for c in n_cols] + [f"w.{c}" for c in w_cols])
    return (
        f"SELECT {cols} FROM ({n}) n JOIN ({w}) w "
        f"ON n.site_id = w.site_id AND n.event_time2 = w.event_time1 ORDER BY n.event_time2, n.site_id"
    )


SERIES_FEATURES_FLOAT32_SQL = _float_join_sql()
