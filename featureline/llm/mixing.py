"""Mixing sources to target weights.

Every document gets a key that is random but fixed by its content. Taking the documents of
a source in key order is a reproducible random draw, so a source's budget becomes one cut
in that order:

1. the key space is cut into equal ranges and the words of each (source, range) are summed;
2. running sums over the ranges find the range that holds the cut, and only that range is
   sorted to find the document at the cut;
3. each document then compares its key with its source's cut. Texts are never shuffled, and
   no task handles a whole source.

A budget above the source's size is met by whole passes over it plus one cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.operators.ordering import with_positions
from featureline.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 20_000
#: Sources whose budgets every task may hold.
MOST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_key(id_col: str, text_col: str, seed: int) -> Column:
    """A non-negative 63-bit key, random across documents and the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and split ``share``
    times the total size in that proportion. No target exceeds ``passes`` times its source's
    size; what is cut off is shared again by weight among the others.
    """
    if share > passes:
        raise ValueError("the sources cannot supply the requested share within the allowed passes")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("__rank") - 1) % len(weights) + 1).cast("int"))
    ranked = materialize(
        with_positions(sources, ["source"], "__rank").select("source", "source_size", weight.alias("weight")), "source-weights"
    )
    cap = F.col("source_size") * F.lit(float(passes))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while total:
        # A source is at its cap when weight * level exceeds it; raising the level only adds such sources.
        full = cap < F.col("weight") * F.lit(level)
        capped, free = ranked.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        raised = (share * total - capped) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return ranked.select("source", "source_size", F.least(cap, F.col("weight") * F.lit(level)).alias("target"))


def mixing_plan(measured: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """Per source: source_size, target, whole passes, and the key and words at the cut.

    ``measured`` has one row per document: source, size, draw (its key).
    """
    rows = measured.count()
    ranges = max(1, -(-rows // ROWS_PER_RANGE))
    # The upper 31 bits of the key, scaled to the number of ranges.
    placed = measured.withColumn("range", F.shiftright(F.shiftright("draw", 32) * F.lit(ranges), 31))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, passes)
    budgets = materialize(
        targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
            "rest", F.floor(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
        ),
        "mixing-budgets",
    )
    in_order = Window.partitionBy("source").orderBy("range")
    running = sums.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
    cut_ranges = running.join(budgets, running["source"].eqNullSafe(budgets["source"])).where(
        "before <= rest and rest < before + words and rest > 0"
    ).select(budgets["source"].alias("cut_source"), F.col("range").alias("cut_range"), "before", "rest")
    inside = placed.join(
        cut_ranges, placed["source"].eqNullSafe(cut_ranges["cut_source"]) & (placed["range"] == cut_ranges["cut_range"])
    )
    by_key = inside.groupBy("source", "draw").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("ties"), F.first("before").alias("before"), F.first("rest").alias("rest")
    )
    sorted_keys = Window.partitionBy("source").orderBy("draw")
    cuts = by_key.withColumn("start", F.col("before") + F.sum("words").over(sorted_keys) - F.col("words")).where(
        "start <= rest and rest < start + words"
    ).select(
        F.col("source").alias("cut_source"), F.col("draw").alias("cut_draw"),
        F.floor((F.col("rest") - F.col("start")) / F.col("ties")).alias("cut_words"),
    )
    plan = materialize(
        budgets.join(cuts, budgets["source"].eqNullSafe(cuts["cut_source"]), "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce("cut_draw", F.lit(-1)).alias("cut_draw"), F.coalesce("cut_words", F.lit(0)).alias("cut_words"),
        ),
        "mixing-plan",
    )
    # Written and counted, a short plan can go to every task, so no document moves to its source.
    return F.broadcast(plan) if plan.count() <= MOST_SOURCES else plan


def words_taken(size: Column, draw: Column) -> Column:
    """Words that the mix takes of a document, beside its source's row of the plan."""
    last = F.when(draw < F.col("cut_draw"), size).when(draw == F.col("cut_draw"), F.col("cut_words")).otherwise(0)
    return (F.col("whole") * size + last).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,),
    share: float = 1.0,
    passes: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """One row per document: id, size, source_size, target, taken.

    ``taken`` counts the words the mix uses of a document, repeats included; over a source
    they add up to its target, rounded down, so the document at the cut is used in part.
    Null and empty texts have size 0 and nothing is taken of them. Null is a source of its
    own. Rows repeated exactly share a key: at the cut they share the remaining words
    equally. An empty table gives an empty result.
    """
    measured = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            draw_key(id_col, text_col, seed).alias("draw"),
        ),
        "mixing-sizes",
    )
    plan = mixing_plan(measured.select("source", "size", "draw"), weights, share, passes)
    return measured.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", words_taken(F.col("size"), F.col("draw")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,),
    share: float = 1.0,
    passes: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated once per pass.

    Documents stay whole: the one at a source's cut is used if at least half of it fits.
    Documents without words cost nothing and stay once.
    """
    key, size = draw_key(id_col, text_col, seed), word_count(F.col(text_col))
    measured = materialize(
        docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("draw")), "mixing-sizes"
    )
    plan = mixing_plan(measured, weights, share, passes)
    names = [F.col("doc." + c) for c in docs.columns]
    plan = plan.select(F.col("source").alias("__of"), F.struct("whole", "cut_draw", "cut_words").alias("__plan"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("__source"), size.alias("__size"), key.alias("__draw"))
    last = (F.col("__draw") < F.col("__plan.cut_draw")) | (
        (F.col("__draw") == F.col("__plan.cut_draw")) & (F.col("__plan.cut_words") * 2 >= F.col("__size"))
    )
    copies = F.when(F.col("__size") == 0, 1).otherwise(F.col("__plan.whole") + last.cast("long")).cast("int")
    return (
        rows.join(plan, F.col("__source").eqNullSafe(F.col("__of")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*names)
    )
