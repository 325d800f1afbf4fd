"""Spans found in texts: their form, and the columns that summarise them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import slices

#: kind, first code point, code point after the last, and whether a fixed pattern found it.
Span = tuple[str, int, int, bool]
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
SPANS_DDL = "array<struct<kind:string,start:long,end:long,base:boolean>>"


def find_spans(
    docs: DataFrame, finder: Callable[[list[str]], list[list[Span]]], kinds: Sequence[str], id_col: str, text_col: str
) -> DataFrame:
    """One row per document: id and ``spans``, ordered by start and then by kind.

    ``finder`` gets lists of whole texts. Null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("spans", T._parse_datatype_string(SPANS_DDL))])
    rank = {kind: i for i, kind in enumerate(kinds)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4_000_000):
            found = [
                [dict(zip(("kind", "start", "end", "base"), s)) for s in sorted(spans, key=lambda s: (s[1], rank[s[0]]))]
                for spans in finder(part.column(1).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, SPANS)], names=["id", "spans"])

    return rows.mapInArrow(find, schema).select(F.col("id").alias(id_col), "spans")


def count_of(kind: str) -> Column:
    """How many spans of a kind the fixed patterns found."""
    return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_spans() -> Column:
    return F.filter("spans", lambda s: s["base"])


def apart_from(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that touch none of the others."""
    others = sorted(others, key=lambda s: s[1])
    starts, reached = [s[1] for s in others], list(accumulate((s[2] for s in others), max))
    # Of the others that start before a span ends, none may reach beyond its start.
    before = ((s, bisect_left(starts, s[2])) for s in spans)
    return [s for s, i in before if not i or reached[i - 1] <= s[1]]
