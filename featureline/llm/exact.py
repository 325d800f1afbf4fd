"""Exact de-duplication by sorting document contents.

The whole text is the sort key. Rows are dealt to range partitions by splitters that Spark
samples from a short key (the opening bytes and a 64-bit hash of the whole text), so the
sampled splitters stay small however long the texts are. Inside a partition the external
sort places equal texts next to each other, and the window compares each text in full with
its neighbour to find where a group of copies ends.

A text that fills a third of the table would land in one task. A salt taken from the row's
identifier is part of the sort key, so such a group falls into up to ``salts`` runs; each
run is summarised where it lies, and only the summaries meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.workspace import materialize

OPENING_BYTES = 64


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    salts: int = 1024,
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normalised bytes are identical. Of each group the row with
    the smallest (or ``keep="largest"``) identifier stays. Null text counts as empty. A null
    identifier loses against any other. Of rows repeated with the same identifier and text
    exactly one is kept. Other columns of ``docs`` play no part, so their names may clash
    with the result's. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.encode(normalise(text) if normalise else text, "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content")).select(
        "id",
        "content",
        F.substring("content", 1, OPENING_BYTES).alias("opening"),
        F.xxhash64("content").alias("hash"),
        F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"),
    )
    place = ["opening", "hash", "salt"]
    best = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    extreme = F.min if keep == "smallest" else F.max
    run = Window.partitionBy(*place, "content")
    sorted_rows = materialize(
        rows.repartitionByRange(*place).select(
            "id",
            "salt",
            F.sha2("content", 256).alias("text_sha256"),
            F.row_number().over(run.orderBy(best)).alias("position"),
            extreme("id").over(run).alias("run_keep"),
            F.count(F.lit(1)).over(run).alias("run_size"),
        ),
        "content-sort",
    )
    runs = sorted_rows.where("position = 1").select("text_sha256", "salt", "run_keep", "run_size")
    groups = runs.groupBy("text_sha256").agg(
        extreme("run_keep").alias("keep_id"), F.sum("run_size").alias("group_size")
    )
    answers = runs.join(groups, "text_sha256").select("text_sha256", "salt", "keep_id", "group_size")
    return sorted_rows.join(answers, ["text_sha256", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("position") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay after exact de-duplication, with all their columns.

    Rows are dropped by identifier and content digest. Where a kept row was delivered more
    than once with the same identifier and text, one of the deliveries stays.
    """
    marked = exact_duplicates(docs, id_col, text_col, keep)
    keys = marked.groupBy(F.col(id_col).alias("__id"), F.col("text_sha256").alias("__digest")).agg(
        F.max("kept").alias("__kept"), F.count(F.lit(1)).alias("__rows")
    )
    odd = materialize(keys.where("not __kept or __rows > 1"), "dropped-copies")
    digest = F.sha2(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"), 256)

    same = F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    unique = docs.join(odd, same, "left_anti")
    repeated = odd.where("__kept")
    if repeated.isEmpty():
        return unique
    again = docs.join(repeated, same, "left_semi")
    return unique.unionByName(again.dropDuplicates([id_col, text_col]))
