"""A keyed staff table, created in a named database and loaded batch by batch.

Semantics of a load. Pending batches (those not yet recorded as applied or refused) are
taken in order of submission (``submitted_at``, then ``batch_id``), each batch_id once,
copies of a (batch_id, line_no) once. A batch's lines go in line_no order: a given
``employee_id`` is kept; a missing one becomes one more than the largest positive id in
the table or on the batch's earlier lines (1 if none). A batch is refused whole, leaving
the table unchanged, when a name or city exceeds 255 characters or a kept id is already
in the table or on an earlier line of the batch.

Applying batches one at a time would be one job per batch. Instead the load is computed
as a fixpoint over all pending lines at once, in a few distributed passes:

* with the current candidate batches, the id of a missing line j is
  ``K(j) + max(M0, max over earlier given lines i of (g_i - K(i))) + 1``, where K counts
  the missing lines before a line and M0 is the table's largest positive id; K and the
  inner maximum come from one scan over range partitions plus one summary row per
  partition, never a single-partition window;
* a given id conflicts when an earlier line (in load order) holds the same id;
* the first conflicting batch is refused for certain, and so is every later batch whose
  given id collides with the now-final prefix of accepted batches; the rest is
  recomputed without them.

Each round refuses at least one batch, and rounds only repeat for conflicts that depend
on ids assigned after an earlier refusal. Intermediate results are written as tables in
the shared working folder, so a lost executor never replays the whole history.

The table keeps two lineage columns (``batch_id``, ``line_no``) next to its key, and a
load log records every refused batch with its reason. A restarted load skips every
batch_id found in either, so it ends with exactly the table of one uninterrupted load.
The loader assumes it is the table's only writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.ordering import with_positions
from featureline.sources.files import read_table
from featureline.workspace import Scratch, fresh_dir

MAX_LENGTH = 255
ORDER = ["submitted_at", "batch_id", "line_no"]


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database, the keyed table and its load log if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.employee (employee_id INT NOT NULL, name VARCHAR(255), "
        f"city VARCHAR(255), batch_id BIGINT, line_no INT) USING parquet LOCATION '{location}/employee'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.employee_load_log (batch_id BIGINT, status STRING, "
        f"reason STRING) USING parquet LOCATION '{location}/employee_load_log'"
    )


def list_databases(spark: SparkSession) -> list[str]:
    return [r[0] for r in spark.sql("SHOW DATABASES").collect()]


def _too_long(c: str) -> F.Column:
    return F.coalesce(F.length(F.col(c)) > MAX_LENGTH, F.lit(False))


def pending_lines(batches: DataFrame, table: DataFrame, log: DataFrame, max_batches: int | None = None) -> DataFrame:
    """Distinct lines of batches not yet applied or refused, with a per-batch submission
    time; optionally only the first ``max_batches`` pending batches in order."""
    done = table.select("batch_id").union(log.select("batch_id")).distinct()
    lines = batches.dropDuplicates(["batch_id", "line_no"]).join(done, "batch_id", "left_anti")
    first = lines.groupBy("batch_id").agg(F.min("submitted_at").alias("__at"))
    lines = lines.join(first, "batch_id").withColumn("submitted_at", F.col("__at")).drop("__at")
    if max_batches is not None:
        order = with_positions(first, ["__at", "batch_id"], name="__batch_pos")
        keep = order.filter(F.col("__batch_pos") <= max_batches).select("batch_id")
        lines = lines.join(keep, "batch_id", "left_semi")
    return lines


def _certain_refusals(lines: DataFrame, table: DataFrame) -> DataFrame:
    """batch_id, reason for refusals that do not depend on assigned ids."""
    long_ = lines.filter(_too_long("name") | _too_long("city")).select("batch_id", F.lit("too_long").alias("reason"))
    given = lines.filter(F.col("employee_id").isNotNull())
    repeated = given.groupBy("batch_id", "employee_id").count().filter(F.col("count") > 1).select(
        "batch_id", F.lit("id_repeated").alias("reason")
    )
    taken = given.join(table.select(F.col("employee_id").cast("long").alias("employee_id")), "employee_id",
                       "left_semi").select("batch_id", F.lit("id_taken").alias("reason"))
    refusals = long_.unionByName(repeated).unionByName(taken)
    return refusals.groupBy("batch_id").agg(F.min("reason").alias("reason"))


def assign_ids(lines: DataFrame, start_max: int, scratch: Scratch, partitions: int | None = None) -> DataFrame:
    """Ids for every line of the candidate lines, as if all their batches were accepted.

    One range-partitioned scan in load order: within each partition, an Arrow-batched
    pandas pass counts the id-less lines seen so far (K) and keeps the running maximum of
    ``g - K`` over lines with a positive given id; one summary row per partition then
    supplies what all earlier partitions contribute.
    """
    spark = lines.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    order = [F.col(c).asc() for c in ORDER]
    ranged = lines.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__pid", F.spark_partition_id())
    schema = T.StructType(
        [*ranged.schema.fields, T.StructField("__k_local", T.LongType()), T.StructField("__v_local", T.DoubleType()),
         T.StructField("__rm_local", T.DoubleType())]
    )

    def scan(batches):
        seen_missing, best = 0, None
        for pdf in batches:
            missing = pdf["employee_id"].isna().astype("int64")
            k_local = missing.cumsum() - missing + seen_missing
            given = pdf["employee_id"].astype("float64")
            v_local = (given - k_local).where(given > 0)
            rm = v_local.cummax().ffill()
            if best is not None:
                rm = rm.fillna(best).clip(lower=best)
            if rm.notna().any():
                best = float(rm.dropna().iloc[-1])
            seen_missing += int(missing.sum())
            yield pdf.assign(__k_local=k_local.astype("int64"), __v_local=v_local, __rm_local=rm)

    scanned = scratch.materialize(ranged.mapInPandas(scan, schema), "scan")
    parts = scanned.groupBy("__pid").agg(
        F.sum(F.col("employee_id").isNull().cast("long")).alias("__missing"), F.max("__v_local").alias("__vmax")
    ).collect()  # one row per range partition
    carries, k_carry, v_carry = [], 0, None
    for r in sorted(parts, key=lambda r: r["__pid"]):
        carries.append((r["__pid"], k_carry, v_carry))
        if r["__vmax"] is not None:
            shifted = r["__vmax"] - k_carry
            v_carry = shifted if v_carry is None else max(v_carry, shifted)
        k_carry += r["__missing"]
    carry_df = spark.createDataFrame(carries, "__pid int, __k_carry long, __v_carry double")
    out = scanned.join(F.broadcast(carry_df), "__pid")
    k = F.col("__k_carry") + F.col("__k_local")
    reach = F.greatest(F.col("__v_carry"), F.col("__rm_local") - F.col("__k_carry"))
    base = F.greatest(F.lit(float(start_max)), F.coalesce(reach, F.lit(float(start_max))))
    new_id = (k + base + 1).cast("long")
    return out.withColumn("id", F.coalesce(F.col("employee_id"), new_id)).drop(
        "__pid", "__k_local", "__v_local", "__rm_local", "__k_carry", "__v_carry"
    )


def _first_conflicts(assigned: DataFrame) -> DataFrame:
    """Given-id lines whose id already appears on an earlier line, with the earlier batch."""
    first = assigned.groupBy("id").agg(F.min(F.struct(*ORDER)).alias("__first"))
    j = assigned.filter(F.col("employee_id").isNotNull()).join(first, "id")
    here = F.struct(*[F.col(c) for c in ORDER])
    return j.filter(here > F.col("__first")).select(
        "batch_id", "submitted_at", F.col("__first.batch_id").alias("earlier_batch"),
        F.col("__first.submitted_at").alias("earlier_at"),
    )


def decide(
    spark: SparkSession, lines: DataFrame, table: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """(accepted lines with ``id``, refused batches with ``reason``); intermediate tables
    go to ``scratch``."""
    start_max = table.agg(F.max(F.when(F.col("employee_id") > 0, F.col("employee_id")))).first()[0] or 0
    refused = scratch.materialize(_certain_refusals(lines, table), "refused")
    while True:
        candidates = lines.join(refused.select("batch_id"), "batch_id", "left_anti")
        assigned = assign_ids(candidates, start_max, scratch)
        conflicts = scratch.materialize(_first_conflicts(assigned), "conflicts")
        first = conflicts.orderBy("submitted_at", "batch_id").select("submitted_at", "batch_id").first()
        if first is None:
            return assigned, refused
        at, bid = first["submitted_at"], first["batch_id"]
        before = (F.col("earlier_at") < F.lit(at)) | ((F.col("earlier_at") == F.lit(at)) & (F.col("earlier_batch") < bid))
        certain = conflicts.filter((F.col("batch_id") == bid) | before).select(
            "batch_id",
            F.when(F.col("batch_id") == F.col("earlier_batch"), F.lit("id_repeated")).otherwise(F.lit("id_taken"))
            .alias("reason"),
        )
        refused = scratch.materialize(
            refused.unionByName(certain).groupBy("batch_id").agg(F.min("reason").alias("reason")), "refused"
        )


def load_batches(
    spark: SparkSession, batches: DataFrame, database: str, location: str, max_batches: int | None = None
) -> None:
    """Apply the pending staff batches (optionally only the first ``max_batches``)."""
    create_tables(spark, database, location)
    table = spark.table(f"`{database}`.employee")
    log = spark.table(f"`{database}`.employee_load_log")
    with Scratch(spark, "staff-load") as scratch:
        lines = scratch.materialize(pending_lines(batches, table, log, max_batches), "pending")
        if lines.isEmpty():
            return
        accepted, refused = decide(spark, lines, table, scratch)
        rows = accepted.select(F.col("id").cast("int").alias("employee_id"), "name", "city", "batch_id",
                               F.col("line_no").cast("int").alias("line_no"))
        # Refusals first: a load stopped between the two writes then never judges a refused
        # batch again, and the accepted ones come out as they would have.
        refused.select("batch_id", F.lit("refused").alias("status"), "reason").write.insertInto(
            f"`{database}`.employee_load_log"
        )
        rows.write.insertInto(f"`{database}`.employee")


def staff_table(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"`{database}`.employee").select("employee_id", "name", "city")


def _database_name(run: str) -> str:
    return "staff_" + run.rsplit("-", 1)[-1]


def employee_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """All staff batches loaded into a fresh database; returns the final table."""
    run = fresh_dir(spark, "employee_batch_load")
    db = _database_name(run)
    load_batches(spark, read_table(spark, folder, "staff_batches"), db, run)
    return staff_table(spark, db)


def employee_load_resume(spark: SparkSession, folder: str, first_run_batches: int = 3) -> DataFrame:
    """A load stopped after ``first_run_batches`` batches, then restarted over all batches."""
    run = fresh_dir(spark, "employee_load_resume")
    db = _database_name(run)
    batches = read_table(spark, folder, "staff_batches")
    load_batches(spark, batches, db, run, max_batches=first_run_batches)
    load_batches(spark, batches, db, run)
    return staff_table(spark, db)


def key_violations(batches: DataFrame) -> DataFrame:
    """batch_id, line_no, reason for every violation of the staff key rules, line by line."""
    lines = batches.dropDuplicates(["batch_id", "line_no"])
    first = lines.groupBy("batch_id").agg(F.min("submitted_at").alias("__at"))
    lines = lines.join(first, "batch_id")
    long_name = lines.filter(_too_long("name")).select("batch_id", "line_no", F.lit("name_too_long").alias("reason"))
    long_city = lines.filter(_too_long("city")).select("batch_id", "line_no", F.lit("city_too_long").alias("reason"))
    given = lines.filter(F.col("employee_id").isNotNull())
    per_batch = given.groupBy("batch_id", "employee_id").agg(F.count(F.lit(1)).alias("__n"))
    repeated = given.join(per_batch.filter(F.col("__n") > 1), ["batch_id", "employee_id"]).select(
        "batch_id", "line_no", F.lit("id_repeated").alias("reason")
    )
    first_batch = given.groupBy("employee_id").agg(F.min(F.struct("__at", "batch_id")).alias("__first"))
    reused = given.join(first_batch, "employee_id").filter(
        F.struct("__at", "batch_id") > F.col("__first")
    ).select("batch_id", "line_no", F.lit("id_reused").alias("reason"))
    return long_name.unionByName(long_city).unionByName(repeated).unionByName(reused)


def employee_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Line-level key and length violations of the submitted staff batches."""
    return key_violations(read_table(spark, folder, "staff_batches"))


EMPLOYEE_KEY_VIOLATIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (batch_id, line_no) * FROM staff_batches),
b AS (SELECT batch_id, min(submitted_at) AS at FROM staff_batches GROUP BY batch_id),
g AS (SELECT l.*, b.at FROM l JOIN b USING (batch_id) WHERE employee_id IS NOT NULL)
SELECT batch_id, line_no, 'name_too_long' AS reason FROM l WHERE length(name) > 255
UNION ALL SELECT batch_id, line_no, 'city_too_long' FROM l WHERE length(city) > 255
UNION ALL SELECT batch_id, line_no, 'id_repeated' FROM g x WHERE EXISTS (
  SELECT 1 FROM g y WHERE y.batch_id = x.batch_id AND y.employee_id = x.employee_id AND y.line_no <> x.line_no)
UNION ALL SELECT batch_id, line_no, 'id_reused' FROM g x WHERE EXISTS (
  SELECT 1 FROM g y WHERE y.employee_id = x.employee_id
  AND (y.at < x.at OR (y.at = x.at AND y.batch_id < x.batch_id)))
"""


def use_database(spark: SparkSession, name: str) -> str:
    """Create ``name`` if absent and make it the current database; returns the previous one
    so a caller can restore it."""
    previous = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)
    return previous
