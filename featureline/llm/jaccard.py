"""Similarity join of documents by the Jaccard index of their word shingles.

1. Every text becomes its set of shingle hashes. Texts with equal sets are one set from here
   on, so copies cost nothing further.
2. Sets that could be similar are brought together in families: each set gets min-hashes,
   grouped in bands so that a pair at the threshold shares no band with a chance of at most
   ``MISS``, and sets that share a band, directly or through others, are one family. Most
   sets have no partner and are finished here.
3. Each family is searched with a signature tree. Leaves hold a bitmap of a set's shingles
   and its size; inner nodes hold the union of the bitmaps below and the range of sizes. Two
   nodes are compared only if the largest overlap their bitmaps allow can reach the
   threshold; pairs of leaves that remain are compared exactly. Nodes whose sets are all in
   one component already are skipped, so a family of near copies costs one comparison
   for each member, not for each pair.

A family of any size is cut into blocks, and tasks compare pairs of blocks, so no task holds
more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import mixed, slices, text_bytes, word_hashes
from featureline.llm.blocks import block_pairs
from featureline.llm.components import connected_components
from featureline.workspace import materialize

#: Chance that a pair exactly at the threshold meets in no band.
MISS = 1e-7
#: Sets in a block of a family.
BLOCK = 2_000
FANOUT = 8
#: Bytes of text that a task hashes at a time; the arrays for it take some 60 times as much.
SLICE_BYTES = 500_000


def bands_for(threshold: float) -> tuple[int, int]:
    """(bands, rows): how many bands of how many min-hashes keep the chance of a miss below MISS."""
    rows = max(1, round(math.log(0.35) / math.log(threshold))) if threshold < 1 else 1
    return math.ceil(math.log(MISS) / math.log(1 - threshold**rows)) if threshold < 1 else 1, rows


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, first = word_hashes(raw, offsets)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        joined = joined * np.uint64(0x2545F4914F6CDD1D) + hashes[i : i + len(joined)]
    joined = mixed(joined)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            yield np.unique(joined[a : b - words + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = whole * np.uint64(0x2545F4914F6CDD1D) + h
            yield mixed(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray, bands: int, rows: int, factors: np.ndarray) -> np.ndarray:
    """One hash per band of min-hashes of a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        part = short[at : at + 2048]
        np.minimum(lowest, (factors[:, None] * part + (factors[:, None] >> np.uint32(7))).min(1), out=lowest)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in lowest.reshape(bands, rows).T:
        key = mixed(key * np.uint64(0x2545F4914F6CDD1D) + column)
    return key.view(np.int64)


def describe(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per document: n_shingles, a 128-bit digest of its set, and the keys of its bands.

    Sets too small to be similar to any other set have no bands.
    """
    bands, rows = bands_for(threshold)
    factors = np.random.default_rng(11).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    least = threshold / (1 - threshold) - 1e-9 if threshold < 1 else math.inf
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string("text_key long, n_shingles long, high long, low long, bands array<long>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            sizes, high, low, keys = [], [], [], []
            for s in shingle_sets(*text_bytes(part.column(1)), words):
                sizes.append(len(s))
                order = np.arange(1, len(s) + 1, dtype=np.uint64)
                high.append(int(mixed(s + np.uint64(77)).sum().view(np.int64)))
                low.append(int((mixed(s ^ np.uint64(0x5851F42D4C957F2D)) * (order | np.uint64(1))).sum().view(np.int64)))
                keys.append(band_keys(s, bands, rows, factors) if len(s) >= least else [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), *[pa.array(v, pa.int64()) for v in (sizes, high, low)], pa.array(keys, pa.list_(pa.int64()))],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


class SignatureTree:
    """Bitmaps and size ranges over sets, level by level; level 0 holds the sets."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self.threshold = threshold
        # Similar sets share their smallest hashes, so this order puts them side by side.
        self.order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
        self.sets = [sets[i] for i in self.order]
        size = np.array([len(s) for s in self.sets])
        bits = 1 << max(10, min(16, int(np.median(size) * 6).bit_length()))
        maps = np.zeros((len(sets), bits), bool)
        for row, s in zip(maps, self.sets):
            row[(s & np.uint64(bits - 1)).astype(np.int64)] = True
        packed = np.packbits(maps, axis=1).view(np.uint64)
        # A set can share at most as many shingles as bits, and those that fell on a common bit.
        surplus = size - np.bitwise_count(packed).sum(1)
        self.levels = [(packed, size, size, surplus)]
        while len(self.levels[-1][1]) > 1:
            packed, low, high, surplus = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(packed, cuts), np.minimum.reduceat(low, cuts),
                np.maximum.reduceat(high, cuts), np.maximum.reduceat(surplus, cuts),
            ))
        self.parent = list(range(len(sets)))
        self.whole: list[list[bool]] = [[True] * len(level[1]) if i == 0 else [False] * len(level[1]) for i, level in enumerate(self.levels)]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def one_component(self, level: int, node: int) -> bool:
        """Whether all sets below a node are linked already; once true, it stays true."""
        if not self.whole[level][node]:
            first = node * FANOUT**level
            root = self.find(first)
            self.whole[level][node] = all(self.find(i) == root for i in range(first, min(first + FANOUT**level, len(self.sets))))
        return self.whole[level][node]

    def possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Which nodes of a level could hold a set similar to one below node ``a``."""
        packed, low, high, surplus = self.levels[level]
        up, down = self.threshold.numerator, self.threshold.denominator
        near = others[(high[a] * down >= low[others] * up) & (high[others] * down >= low[a] * up)]
        overlap = np.bitwise_count(packed[a] & packed[near]).sum(1) + np.minimum(surplus[a], surplus[near])
        overlap = np.minimum(overlap, np.minimum(high[a], high[near]))
        return near[overlap * (up + down) >= up * (low[a] + low[near])]

    def similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        both = np.concatenate([x, y])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared * self.threshold.denominator >= (len(both) - shared) * self.threshold.numerator

    def link(self) -> list[int]:
        """Join all similar sets; returns for each set the first member of its component."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            first_a, first_b = a * FANOUT**level, b * FANOUT**level
            if self.one_component(level, a) and self.one_component(level, b) and self.find(first_a) == self.find(first_b):
                if level or a != b:
                    continue
            if level == 0:
                if a != b and self.similar(a, b):
                    x, y = sorted((self.find(a), self.find(b)))
                    self.parent[y] = x
                continue
            width = len(self.levels[level - 1][1])
            left = range(a * FANOUT, min((a + 1) * FANOUT, width))
            right = np.arange(b * FANOUT, min((b + 1) * FANOUT, width))
            below = [(level - 1, x, int(y)) for x in left for y in self.possible(level - 1, x, right[right >= x] if a == b else right)]
            # Nodes with themselves first: what they link spares the pairs that follow.
            stack += sorted(below, key=lambda p: (p[1] == p[2], -abs(p[1] - p[2])))
        result = [0] * len(self.sets)
        for place, i in enumerate(self.order):
            result[i] = self.order[self.find(place)]
        return result


def link_families(members: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) that join the similar sets of each family; rows: pair, text, high, low."""
    node = pa.struct([("high", pa.int64()), ("low", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets, nodes = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                heads = SignatureTree(sets, threshold).link()
                linked = [(nodes[i], nodes[h]) for i, h in enumerate(heads) if h != i]
                yield pa.RecordBatch.from_arrays([pa.array(side, node) for side in (list(zip(*linked)) or [(), ()])], names=["a", "b"])

        for part in slices(batches, 2_000_000):
            found = shingle_sets(*text_bytes(part.column(1)), words)
            for pair, high, low, s in zip(*[part.column(i).to_pylist() for i in (0, 2, 3)], found):
                if pair != current:
                    yield from links()
                    current, sets, nodes = pair, [], []
                sets.append(s)
                nodes.append({"high": high, "low": low})
        yield from links()

    node_type = "struct<high:long,low:long>"
    # Near copies often share their smallest hashes; a full order gives the same links on every run.
    return members.repartition("pair").sortWithinPartitions("pair", "high", "low").select("pair", "text", "high", "low").mapInArrow(run, f"a {node_type}, b {node_type}")


def set_components(docs: DataFrame, threshold: float, words: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, text_key, n_shingles and the component of its shingle set."""
    exact = Fraction(str(threshold))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    described = materialize(describe(rows, words, threshold), "shingle-sets")
    node = F.struct("high", "low")

    sets = described.where("size(bands) > 0").groupBy("high", "low").agg(F.min(F.struct("id", "text_key")).alias("of"), F.first("bands").alias("bands"))
    banded = sets.select("high", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("high").alias("hub"), F.max("high").alias("last")).where("hub < last").select("band", "hub")
    # The upper half of a digest names a set here: a clash only widens a family.
    # A set meets at most one hub per band. Linking all of them to the smallest, not to the set,
    # joins the same sets with about one link for each member of a family.
    hubs = banded.join(shared, "band").groupBy("high").agg(F.collect_set("hub").alias("hubs"))
    near = hubs.select(F.array_union("hubs", F.array("high")).alias("near"))
    families = connected_components(near.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct())

    members = sets.select("high", "low", "of").join(families, F.col("high") == F.col("node")).select("high", "low", "of", "component")
    paired = block_pairs(members, "component", F.xxhash64("low"), BLOCK).select(
        "high", "low", "pair", F.col("of.id").alias("of"), F.col("of.text_key").alias("of_key")
    )
    texts = rows.join(paired, (F.col("text_key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of")))
    links = link_families(texts.select("pair", "text", "high", "low"), words, exact)
    components = connected_components(links)

    return materialize(
        described.select("id", "text_key", "n_shingles", node.alias("set"))
        .join(components, F.col("set") == F.col("node"), "left")
        .select("id", "text_key", "n_shingles", F.coalesce("component", "set").alias("component")),
        "set-components",
    )


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    Words are runs of anything but ASCII white space, with ASCII capitals folded. Documents
    link when their shingle sets have a Jaccard index of at least ``threshold``, compared
    exactly; component_id is the smallest identifier reachable over links, the document's
    own included. A text with fewer words than a shingle is one shingle. Null texts and
    texts without words have no shingles and link with nothing. Repeated rows share a set
    and so a component. Null identifiers never name a component unless it has no other.
    """
    labelled = set_components(docs, threshold, words, id_col, text_col)
    groups = labelled.where("n_shingles > 0").groupBy(F.col("component").alias("of"))
    smallest = groups.agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    return labelled.join(smallest, (F.col("component") == F.col("of")) & (F.col("n_shingles") > 0), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay when each component keeps one text.

    The text with the smallest identifier stays; documents without words all stay. Rows
    repeated with the same identifier and text stay or go together.
    """
    labelled = set_components(docs, threshold, words, id_col, text_col).where("n_shingles > 0")
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    first = labelled.groupBy(F.col("component").alias("of")).agg(F.min(row).alias("first"), F.max(row).alias("last")).where("first <> last")
    dropped = labelled.join(first, F.col("component") == F.col("of")).where(row != F.col("first")).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key")
    )
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col("__key"))
    return docs.join(dropped, same, "left_anti")
