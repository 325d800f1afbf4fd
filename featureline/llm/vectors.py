"""Near duplicates among embeddings, found over a flat neighbour graph.

1. Pivots sampled from the vectors define overlapping shards: each vector goes to the shards
   of its ``overlap`` nearest pivots.
2. In each shard a graph is built over its vectors: of the most similar vectors and some random
   ones, robust pruning keeps a neighbour only if no neighbour kept before is much closer to
   it. The adjacency lists of a vector from all its shards are united.
3. Each vector is searched for in its shards: greedily from the medoid to its surroundings,
   then over every edge that stays within the range. Cosines are computed in double precision
   and only pairs that reach the threshold are links.
4. A fixed number of vectors, some with links found and some at random, is compared with all
   rows. If the search missed too many of their links, it is repeated with more overlap, and
   in the end all vectors are compared with each other.

Vectors of different lengths have no angle between them; each length is searched for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.blocks import block_pairs
from featureline.llm.components import connected_components
from featureline.workspace import materialize

SHARD = 2_000
#: Pivots are sampled vectors; their number grows with the table up to this bound.
MAX_PIVOTS = 65_536
#: Candidates of a node for its edges, and edges kept.
NEAREST, FAR = 48, 16
DEGREE = 24
SLACK = 1.2
#: Edges that lead back from a node directly.
FAN = 8
#: Nodes that the walk from the medoid keeps, and how far below the threshold a search goes on.
BEAM = 8
MARGIN = 0.02
#: Vectors whose links are verified: those with links found, and those drawn from all.
AUDITED = 256
SAMPLED = 4_096
RECALL = 0.98
MOST_OVERLAP = 24


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision, one per row of a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = values.reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def prune(x: np.ndarray, points: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours for each point from its candidates, most similar first (-1: none).

    A candidate is dropped once a kept neighbour is closer to it, by the factor SLACK, than
    the point itself is.
    """
    near = np.where(candidates == points[:, None], -np.inf, near)
    each = x[candidates]
    between = each @ each.transpose(0, 2, 1)
    kept = np.full((len(points), DEGREE), -1)
    row = np.arange(len(points))
    for k in range(DEGREE):
        best = near.argmax(1)
        alive = near[row, best] > -np.inf
        if not alive.any():
            break
        kept[:, k] = np.where(alive, candidates[row, best], -1)
        near[(SLACK * (1 - between[row, best]) <= 1 - near) & alive[:, None]] = -np.inf
        near[row, best] = -np.inf
    return kept


def greedy(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, medoid: int) -> tuple[np.ndarray, np.ndarray]:
    """The BEAM most similar nodes that a best-first walk from the medoid meets, per query."""
    n = len(queries)
    row = np.arange(n)[:, None]
    nodes = np.full((n, BEAM), -1)
    near = np.full((n, BEAM), -np.inf)
    done = np.ones((n, BEAM), bool)
    nodes[:, 0], near[:, 0], done[:, 0] = medoid, x[queries] @ x[medoid], False
    seen = np.zeros((n, len(x)), bool)
    seen[:, medoid] = True
    while not done.all():
        place = np.where(done, -np.inf, near).argmax(1)
        active = np.flatnonzero(~done[row[:, 0], place])
        place = place[active]
        done[active, place] = True
        more = graph[nodes[active, place]]
        fresh = (more >= 0) & ~seen[active[:, None], more]
        seen[active[:, None], np.where(fresh, more, medoid)] = True
        score = np.full(more.shape, -np.inf)
        score[fresh] = np.einsum("ed,ed->e", x[more[fresh]], x[queries[active[np.nonzero(fresh)[0]]]])
        all_nodes = np.concatenate([nodes[active], more], 1)
        all_near = np.concatenate([near[active], score], 1)
        all_done = np.concatenate([done[active], ~fresh], 1)
        top = np.argpartition(-all_near, BEAM - 1, axis=1)[:, :BEAM]
        nodes[active], near[active], done[active] = (np.take_along_axis(v, top, 1) for v in (all_nodes, all_near, all_done))
    return nodes, near


def build_graph(x: np.ndarray, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Edges (source, target) of a pruned graph over the unit vectors of one shard.

    Candidates of a node are its NEAREST most similar nodes and FAR random ones, which give
    the edges that lead from one region to another.
    """
    n, random = len(x), np.random.default_rng(5)
    kept = []
    for points in np.array_split(np.arange(n), -(-n // batch)):
        score = x[points] @ x.T
        k = min(NEAREST, n)
        near = np.argpartition(-score, k - 1, axis=1)[:, :k]
        candidates = np.concatenate([near, random.integers(0, n, (len(points), FAR))], 1)
        kept.append(prune(x, points, candidates, np.take_along_axis(score, candidates, 1)))
    graph = np.concatenate(kept)
    source, place = np.nonzero(graph >= 0)
    target = graph[source, place]
    # Every edge also leads back. Where many edges end in one node, as in the middle of a
    # family of copies, it leads back to the FAN nearest sources, they to the next, and so on.
    order = np.lexsort((-np.einsum("ed,ed->e", x[source], x[target]), target))
    back, hub = source[order], target[order]
    first = np.searchsorted(hub, hub)
    rank = np.arange(len(hub)) - first
    parent = np.where(rank < FAN, hub, back[first + np.maximum(rank // FAN - 1, 0)])
    return np.concatenate([source, parent]), np.concatenate([target, back])


def search_range(x: np.ndarray, graph: np.ndarray, medoid: int, threshold: float, batch: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) of nodes at or above the threshold, for every node as a query."""
    for queries in np.array_split(np.arange(len(x)), -(-len(x) // batch)):
        nodes, near = greedy(x, graph, queries, medoid)
        seen, linked, reached = (np.zeros((len(queries), len(x)), bool) for _ in range(3))
        q, at = np.nonzero(near >= threshold - MARGIN)
        reached[q, nodes[q, at]] = True
        # The query's own place is known; the walk from the medoid finds what no edge leads to.
        reached[np.arange(len(queries)), queries] = True
        while reached.any():
            seen |= reached
            q, node = np.nonzero(reached)
            reached[:] = False
            for a in range(0, len(q), 20_000):
                of, at = q[a : a + 20_000], node[a : a + 20_000]
                near = np.einsum("ed,ed->e", x[queries[of]], x[at])
                exact, close = near >= threshold, near >= threshold - MARGIN
                linked[of[exact], at[exact]] = True
                more = graph[at[close]]
                row, place = np.nonzero(more >= 0)
                reached[of[close][row], more[row, place]] = True
            reached &= ~seen
        q, node = np.nonzero(linked)
        yield queries[q], node


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct vectors (vector, key, copies) that have a direction."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(v.alias("vector")).where(v.isNotNull() & finite & F.exists(v, lambda c: c != 0)).groupBy("vector").agg(
        F.count(F.lit(1)).alias("copies")
    ).withColumn("key", F.xxhash64("vector"))


def to_shards(distinct: DataFrame, overlap: int) -> DataFrame:
    """Rows (pair, key, vector) of the shards of each vector's nearest pivots."""
    count = distinct.count()
    wanted = min(MAX_PIVOTS, -(-count * overlap // SHARD))
    sample = distinct.select("vector", "key").orderBy(F.xxhash64(F.lit(9), "key")).limit(wanted).toArrow()
    pivots = matrix(sample["vector"]).astype(np.float32)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                near = matrix(part.column(1)).astype(np.float32) @ pivots.T
                k = min(overlap, near.shape[1])
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                take = pa.array(np.repeat(np.arange(part.num_rows), k))
                yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), pa.array(best.ravel())], names=["key", "vector", "shard"])

    routed = distinct.select("key", "vector").mapInArrow(route, "key long, vector array<double>, shard long")
    return block_pairs(routed, "shard", F.xxhash64("key"), 2 * SHARD).select("pair", "key", "vector")


def find_links(distinct: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Links (a, b), a < b, between the keys of distinct vectors."""
    shards = materialize(to_shards(distinct, overlap), "vector-shards")

    def build(table: pa.Table) -> pa.Table:
        key = table["key"].to_numpy()
        # The graph only leads the search; links are verified in double precision.
        source, target = build_graph(matrix(table["vector"]).astype(np.float32))
        return pa.table({"key": key[source], "next": key[target]})

    edges = shards.groupBy("pair").applyInArrow(build, "key long, next long")
    united = edges.groupBy("key").agg(F.collect_set("next").alias("next"))

    def search(table: pa.Table) -> pa.Table:
        key, x = table["key"].to_numpy(), matrix(table["vector"])
        order = np.argsort(key)
        lists = table["next"].combine_chunks()
        owner = np.repeat(np.arange(len(key)), lists.value_lengths().fill_null(0).to_numpy())
        ends = lists.flatten().to_numpy()
        found = order[np.minimum(np.searchsorted(key[order], ends), len(key) - 1)]
        inside = key[found] == ends
        owner, found = owner[inside], found[inside]
        first = np.searchsorted(owner, np.arange(len(key) + 1))
        graph = np.full((len(key), max(1, int(np.diff(first).max()))), -1)
        graph[owner, np.arange(len(owner)) - first[owner]] = found
        medoid = int((x @ x.mean(0)).argmax())
        pairs = [(key[q], key[n]) for q, n in search_range(x, graph, medoid, threshold)]
        a, b = (np.concatenate(side) for side in zip(*pairs))
        low, high = np.minimum(a, b), np.maximum(a, b)
        both = np.unique(np.stack([low, high], 1)[low < high], axis=0)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    searched = shards.join(united, "key", "left").select("pair", "key", "vector", "next")
    return materialize(searched.groupBy("pair").applyInArrow(search, "a long, b long").distinct(), "vector-links")


def compare_all(distinct: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b), a < b, from a comparison of every two vectors."""
    blocks = block_pairs(distinct.select("key", "vector", F.lit(0).alias("all")), "all", F.xxhash64("key"), 2 * SHARD)

    def compare(table: pa.Table) -> pa.Table:
        key, x = table["key"].to_numpy(), matrix(table["vector"])
        found = []
        for at in range(0, len(x), 256):
            q, n = np.nonzero(x[at : at + 256] @ x.T >= threshold)
            a, b = key[at + q], key[n]
            found.append(np.stack([a, b], 1)[a < b])
        both = np.concatenate(found)
        return pa.table({"a": both[:, 0], "b": both[:, 1]})

    return materialize(blocks.select("pair", "key", "vector").groupBy("pair").applyInArrow(compare, "a long, b long").distinct(), "vector-links")


def true_links(distinct: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """All links (of, other) of AUDITED vectors with a link in ``links`` and of SAMPLED others."""
    order = F.xxhash64(F.lit(13), "key")
    linked = links.select(F.col("a").alias("key")).distinct().orderBy(order).limit(AUDITED)
    # Both samples are bounded, so that every task can hold them.
    chosen = distinct.join(F.broadcast(linked), "key").select("key", "vector").unionByName(
        distinct.select("key", "vector").orderBy(order).limit(SAMPLED)
    )
    sample = chosen.dropDuplicates(["key"]).toArrow()
    if not sample.num_rows:
        return distinct.select(F.col("key").alias("of"), F.col("key").alias("other")).limit(0)
    x, keys = matrix(sample["vector"]), sample["key"].to_numpy()

    def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                key = part.column(0).to_numpy()
                row, q = np.nonzero(matrix(part.column(1)) @ x.T >= threshold)
                other = key[row] != keys[q]
                yield pa.RecordBatch.from_arrays([pa.array(keys[q[other]]), pa.array(key[row[other]])], names=["of", "other"])

    return materialize(distinct.select("key", "vector").mapInArrow(list_links, "of long, other long"), "true-links")


def recall(true: DataFrame, links: DataFrame) -> float:
    """Share of a vector's true links that ``links`` holds, on average over the vectors."""
    pairs = true.select("of", F.least("of", "other").alias("a"), F.greatest("of", "other").alias("b"))
    each = pairs.join(links.withColumn("hit", F.lit(1)), ["a", "b"], "left").groupBy("of").agg((F.count("hit") / F.count(F.lit(1))).alias("share"))
    share = each.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def audited_links(distinct: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Links (a, b), a < b, between distinct vectors of one length, with enough overlap to find them."""
    links = find_links(distinct, threshold, overlap)
    while recall(true_links(distinct, links, threshold), links) < RECALL:
        overlap *= 2
        if overlap > MOST_OVERLAP:
            return compare_all(distinct, threshold)
        links = find_links(distinct, threshold, overlap)
    return links


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.95, overlap: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Two vectors link when the cosine of their angle is at least ``threshold``. n_links counts
    the other vectors linked directly, component_id is the smallest identifier reachable over
    links and ``kept`` marks the row that bears it. Vectors that are null, zero or hold null
    or non-finite components link with nothing. Equal vectors are searched once and count as
    links of each other. Vectors of different lengths do not link.
    """
    distinct = materialize(usable(vectors, id_col, vector_col), "distinct-vectors")
    links = distinct.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        links = links.unionByName(audited_links(distinct.where(F.size("vector") == length), threshold, overlap))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = distinct.select("key", "copies")
    degree = ends.join(copies, F.col("b") == F.col("key")).groupBy("a").agg(F.sum("copies").alias("others"))
    summary = (
        copies.join(degree, F.col("key") == F.col("a"), "left")
        .join(connected_components(links), F.col("key") == F.col("node"), "left")
        .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.xxhash64(v).alias("hash"))
    labelled = materialize(
        rows.join(summary.withColumnRenamed("key", "hash"), "hash", "left"), "vector-components"
    )
    smallest = labelled.where("component is not null").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("component_id"))
    first = F.coalesce("component_id", "id")
    return labelled.join(smallest, F.col("component") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), first.alias("component_id"),
        F.col("id").eqNullSafe(first).alias("kept"),
    )
