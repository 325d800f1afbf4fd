"""Packing documents into context windows of several lengths.

Documents become runs of token ids, each closed by an end id. A run is routed by length:

* whole windows are cut off first and each fills a sequence of its own;
* the remainder goes to the tier of the smallest context that holds it: the window, a half
  or a quarter of it;
* each tier, the longest context first, is packed for itself: its longest piece opens a
  sequence, and the gap is filled with the longest pieces that fit, which mostly come from
  the shorter tiers; a piece is cut only where it closes a gap exactly;
* what is too little for one more sequence of a tier goes one tier down, and what is left in
  the end fills sequences of smaller powers of two.

Finished sequences are dealt to step groups so that the groups of a context length cost
about the same attention work (the sum of squared piece lengths).

Packing needs no knowledge of other parts of the corpus: every task packs the documents it
reads, in slices of bounded size, and no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import slices

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def encoder(path: str, ranks: str | None = None):
    """A function from text to an array of ids, for a .json vocabulary file.

    ``ranks`` names the same vocabulary as a .tiktoken file, which is encoded several times
    faster. Its splitting fails on white space of about a million characters; such a text is
    left to the .json file.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    slow = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    if ranks is None:
        return slow
    import tiktoken

    with open(ranks, "rb") as f:
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)

    def fast(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return slow(text)

    return fast


def take_piece(pools: list[list[tuple[int, int, int]]], gap: int) -> tuple[int, int, int]:
    """Take the longest piece of at most ``gap`` from sorted pools, or as much of a longer one.

    A piece that fills less than half of the gap is left where a longer one can close it.
    """
    fitting, longer = [], []
    for pool in pools:
        at = bisect_right(pool, (gap, float("inf"), 0))
        if at:
            fitting.append((pool[at - 1], pool))
        if at < len(pool):
            longer.append((pool[at], pool))
    piece, pool = max(fitting, default=(None, None), key=lambda x: x[0])
    if piece and (piece[0] * 2 >= gap or not longer):
        del pool[bisect_left(pool, piece)]
        return piece
    piece, pool = min(longer, key=lambda x: x[0])
    del pool[bisect_left(pool, piece)]
    length, doc, start = piece
    # What is left of a cut piece stays in its pool, whatever its length.
    insort(pool, (length - gap, doc, start + gap))
    return gap, doc, start


def pack_lengths(lengths: list[int], window: int, tiers: int = 3) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that cover documents of these lengths.

    Every sequence is full or has a power-of-two length, so padding to the window is needed
    nowhere. The order of equal lengths is fixed, so a repeated task packs the same way.
    """
    contexts = [window >> i for i in range(tiers) if window >> i]
    pools: list[list[tuple[int, int, int]]] = [[] for _ in contexts]
    sequences = []
    for doc, n in enumerate(lengths):
        whole = n - n % window
        sequences += [[(doc, at, window)] for at in range(0, whole, window)]
        if n > whole:
            pools[max(i for i, c in enumerate(contexts) if n - whole <= c)].append((n - whole, doc, whole))
    for pool in pools:
        pool.sort()
    for tier, context in enumerate(contexts):
        left = sum(length for pool in pools[tier:] for length, _, _ in pool)
        while pools[tier] and left >= context:
            length, doc, start = pools[tier].pop()
            sequence, gap = [(doc, start, length)], context - length
            while gap:
                length, doc, start = take_piece(pools[tier:], gap)
                sequence.append((doc, start, length))
                gap -= length
            sequences.append(sequence)
            left -= context
        if tier + 1 < len(contexts):
            below = contexts[tier + 1]
            for length, doc, start in pools[tier]:
                if length >= below:
                    sequences.append([(doc, start, below)])
                    length, start = length - below, start + below
                if length:
                    insort(pools[tier + 1], (length, doc, start))
    return sequences + short_sequences(pools[-1])


def short_sequences(rest: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Power-of-two sequences, longest first, that take the last pieces of a slice."""
    total, sequences = sum(length for length, _, _ in rest), []
    pieces = sorted(rest, reverse=True)
    for bit in reversed(range(total.bit_length())):
        room, sequence = total & (1 << bit), []
        while room:
            length, doc, start = pieces.pop(0)
            used = min(length, room)
            sequence.append((doc, start, used))
            if used < length:
                pieces.insert(0, (length - used, doc, start + used))
            room -= used
        if sequence:
            sequences.append(sequence)
    return sequences


def step_groups(sequences: list[list[tuple[int, int, int]]], size: int) -> list[int]:
    """A step group for each sequence: groups hold one context length and equal attention work.

    The dearest sequence left goes to the group with the least work that has room.
    """
    group, by_context, first = [0] * len(sequences), {}, 0
    for i, pieces in enumerate(sequences):
        by_context.setdefault(sum(n for _, _, n in pieces), []).append((-sum(n * n for _, _, n in pieces), i))
    for context in sorted(by_context, reverse=True):
        members = sorted(by_context[context])
        groups = -(-len(members) // size)
        loads = [(0, g, 0) for g in range(groups)]
        for work, i in members:
            load, g, count = heapq.heappop(loads)
            group[i] = first + g
            if count + 1 < size:
                heapq.heappush(loads, (load - work, g, count + 1))
        first += groups
    return group


PIECES = "row long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context long, step_group long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    ranks: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    group_size: int = 64,
    slice_bytes: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset, context, step_group.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers; pieces of a
    sequence follow each other by ``offset`` and fill its ``context`` (the window or a
    smaller power of two) completely. ``window`` must be a power of two. Null and empty
    texts consist of the end id alone. Repeated rows and null identifiers are packed like
    any other row. ``tokenizer`` is the path of a .json vocabulary file that executors can
    read, ``ranks`` that of the same vocabulary in .tiktoken form, if there is one.
    """
    if window < 1 or window & (window - 1):
        raise ValueError(f"the window must be a power of two, not {window}")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *T._parse_datatype_string(PIECES).fields[1:]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer, ranks), TaskContext.get().partitionId()
        sequence_id = group_id = task << 33
        for part in slices(batches, slice_bytes):
            ids = [np.append(encode(t), end_id).astype("<u4") for t in part.column(1).to_pylist()]
            sequences = pack_lengths([len(x) for x in ids], window)
            groups = step_groups(sequences, group_size)
            out: list[list] = [[] for _ in range(9)]
            for i, pieces in enumerate(sequences):
                context, offset = sum(n for _, _, n in pieces), 0
                for doc, start, n in pieces:
                    row = (doc, start, n, ids[doc][start : start + n].tobytes(), len(ids[doc]), sequence_id + i, offset, context, group_id + groups[i])
                    for values, value in zip(out, row):
                        values.append(value)
                    offset += n
            sequence_id += len(sequences)
            group_id += max(groups, default=-1) + 1
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(out[0], pa.int64())), *[pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in zip(columns, out[1:])]],
                names=["id", *columns],
            )

    return rows.mapInArrow(pack, schema).select(F.col("id").alias(id_col), *columns)

