"""Removal of long strings that occur more than once anywhere in a corpus.

Every string of the minimum length contains an anchor: the short substring with the lowest
hash in it. Equal strings have equal anchors at equal places, so each text is cut into
fragments, one per anchor, and only fragments with a common anchor can share a long string.

1. Fragments are described by hashes. An anchor that occurs once ends there. Equal fragments
   are folded into one with a count, so copies of documents and common passages travel as
   numbers, not as text; where an anchor has no other fragments, they repeat as a whole.
2. The text of the remaining different fragments is gathered by anchor, and a
   Burrows-Wheeler index over each bounded batch finds which strings repeat (see ``bwt``);
   a folded fragment counts as often as it occurs.
3. The repeated strings of each fragment are carried to all its occurrences and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import prefix_hashes, slices, span_hashes, text_bytes
from featureline.llm.blocks import block_pairs
from featureline.llm.bwt import repeated_starts
from featureline.workspace import materialize

#: Bytes of text indexed at once, and different fragments of one anchor compared at once.
INDEXED_BYTES = 2_000_000
BLOCK = 4_000


def fragments(raw: np.ndarray, offsets: np.ndarray, minimum: int) -> tuple[np.ndarray, ...]:
    """Per fragment: its text, first start, number of starts, anchor hash and content hash."""
    gram = min(32, minimum)
    sums = prefix_hashes(raw)
    places = len(raw) - gram + 1
    if len(raw) < minimum:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(places)
    hashes = span_hashes(sums, at, at + gram)
    bits = np.uint64(int(places).bit_length())
    lowest = ((hashes >> bits) << bits) | at.astype(np.uint64)
    # Minimum over every window of grams: double the width, then overlap two windows.
    width, wanted = 1, minimum - gram + 1
    while width * 2 <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < wanted:
        lowest = np.minimum(lowest[: len(lowest) - (wanted - width)], lowest[wanted - width :])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(owner[: len(lowest)] == owner[minimum - 1 :])
    anchor = (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[starts[1:]] != owner[starts[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return owner[begin], begin - offsets[owner[begin]], count, hashes[anchor[first]], span_hashes(sums, begin, begin + count + minimum - 1)


def describe(rows: DataFrame, minimum: int) -> DataFrame:
    """One row per fragment of each text: text_key, start, starts, anchor, content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2_000_000):
            owner, start, count, anchor, content = fragments(*text_bytes(part.column(1)), minimum)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["text_key", "start", "starts", "anchor", "content"],
            )

    return rows.select("text_key", "text").mapInArrow(run, "text_key long, start int, starts int, anchor long, content long")


def index_fragments(pieces: DataFrame, minimum: int) -> DataFrame:
    """Repeated strings of fragments (pair, anchor, content, copies, bytes): runs of their starts."""
    schema = "anchor long, content long, first int, last int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def search() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            # Pairs of one anchor share blocks; a fragment that came with several counts once.
            known = np.stack([table["anchor"].to_numpy(), table["content"].to_numpy()], 1)
            once = np.sort(np.unique(known, axis=0, return_index=True)[1])
            table = table.take(pa.array(once)).combine_chunks()
            raw, at = text_bytes(table["bytes"].chunk(0))
            sizes = np.diff(at)
            weight = np.repeat(table["copies"].to_numpy(), sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            # A string that runs over the end of its fragment is not in the collection.
            weight[np.arange(len(raw)) > at[1:][owner] - minimum] = 0
            starts = repeated_starts(raw, minimum, weight)
            if len(starts):
                new = np.ones(len(starts), bool)
                new[1:] = (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)
                first, last = starts[new], starts[np.append(new[1:], True)]
                piece = owner[first]
                rows = pa.array(piece)
                yield pa.RecordBatch.from_arrays(
                    [table[c].chunk(0).take(rows) for c in ("anchor", "content")] + [pa.array((v - at[piece]).astype(np.int32)) for v in (first, last)],
                    names=["anchor", "content", "first", "last"],
                )

        size = 0
        for batch in batches:
            pair = batch.column(0).to_numpy()
            lengths = np.cumsum(np.diff(text_bytes(batch.column(4))[1]))
            begin, before = 0, 0
            # An index may close only between two anchors.
            borders = np.flatnonzero(np.diff(pair)) + 1
            if held and len(pair) and pair[0] != held[-1].column(0)[-1].as_py():
                borders = np.append(0, borders)
            for cut in borders:
                reached = lengths[cut - 1] if cut else 0
                if size + reached - before >= INDEXED_BYTES:
                    held.append(batch.slice(begin, cut - begin))
                    yield from search()
                    begin, before, size = cut, reached, 0
            if begin < len(pair):
                held.append(batch.slice(begin))
                size += lengths[-1] - before
        if held:
            yield from search()

    return pieces.repartition("pair").sortWithinPartitions("pair").select("pair", "anchor", "content", "copies", "bytes").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, minimum: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, removed (runs of bytes cut out), kept (the rest).

    Texts are taken as UTF-8 bytes. Every byte is removed that lies in a string of
    ``minimum`` bytes which also starts anywhere else, in the same text or another, judged on
    the texts as given. Null counts as empty. Shorter texts stay as they are. Repeated rows
    repeat each other's text like any two documents.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("text_key"))
    pieces = materialize(describe(rows, minimum), "fragments")

    anchors = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("total"), F.min("content").alias("low"), F.max("content").alias("high"))
    repeated = anchors.where("total > 1").select("anchor", (F.col("low") < F.col("high")).alias("varied"))
    common = materialize(pieces.join(repeated, "anchor"), "common-fragments")

    folded = common.where("varied").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "start", "starts")).alias("of")
    )
    varied = block_pairs(materialize(folded, "varied-fragments"), "anchor", F.col("content"), BLOCK)
    wanted = varied.groupBy("of.text_key").agg(F.collect_list(F.struct("pair", "anchor", "content", "copies", "of")).alias("wanted"))
    content = F.encode("text", "UTF-8")
    gathered = rows.join(wanted, "text_key").select(content.alias("raw"), F.explode("wanted").alias("w")).select(
        "w.pair", "w.anchor", "w.content", "w.copies", F.substring("raw", F.col("w.of.start") + 1, F.col("w.of.starts") + minimum - 1).alias("bytes")
    )
    runs = index_fragments(gathered, minimum).distinct().withColumnRenamed("content", "of")
    found = common.where("varied").join(runs.withColumnRenamed("anchor", "at"), (F.col("anchor") == F.col("at")) & (F.col("content") == F.col("of")))
    # Where all fragments of an anchor are equal, every string in them repeats.
    equal = common.where("not varied").withColumns({"first": F.lit(0), "last": F.col("starts") - 1})
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + minimum).alias("end"))
    spans = found.select("text_key", span.alias("span")).unionByName(equal.select("text_key", span.alias("span"))).groupBy("text_key").agg(
        F.collect_list("span").alias("spans")
    )

    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("n_bytes long, removed array<struct<start:long,end:long>>, kept binary").fields])
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8_000_000):
            raw, at = text_bytes(part.column(1))
            removed, kept = [], []
            for a, b, spans in zip(at[:-1], at[1:], part.column(2)):
                covered = np.zeros(b - a + 1, np.int64)
                if spans.is_valid:
                    flat = spans.values
                    np.add.at(covered, flat.field("start").to_numpy(), 1)
                    np.add.at(covered, flat.field("end").to_numpy(), -1)
                gone = np.cumsum(covered)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                removed.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
                kept.append(raw[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(at)), pa.array(removed, span_type), pa.array(kept, pa.binary())], names=schema.names
            )

    known = spans.withColumnRenamed("text_key", "of")
    return rows.join(known, F.col("text_key") == F.col("of"), "left").select("id", "text", "spans").mapInArrow(cut_out, schema).select(
        F.col("id").alias(id_col), "n_bytes", "removed", "kept"
    )
