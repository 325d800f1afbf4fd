"""Ranked lexical search of a collection for every row of a table of queries.

1. Every document is reduced to its length in terms and to the query terms it holds, with
   their counts. Sums over this table give the collection's size and each term's rarity.
2. Tasks search the documents they read. For each query, the bitmaps of its terms over a
   slice of documents form one mask per document, which says what terms are present.
   Documents with one mask are a group, and the highest weight that each present term has in
   the slice bounds what any of them can score. Groups are scored in the order of their
   bounds until no bound reaches the last place of the ranking so far.
3. Each task hands on its best documents per query, and those are ranked once more.

Queries are taken in blocks of bounded size, so what tasks hold of them is bounded too. Terms
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import slices, text_bytes, word_hashes
from featureline.workspace import materialize

#: Terms are runs of ASCII letters and digits and of everything beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Text of the queries searched for at once.
BLOCK_BYTES = 1_000_000
#: Documents scored together, and the bits that their masks may have in all.
SLICE = 8_192
MASK_BITS = 32_000_000
#: Documents in the first group of masks that are scored.
FIRST = 64
LENGTH_SHARE = 75


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: id, its number of terms, and which of the sorted ``terms`` it holds how often."""
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string("length long, terms array<int>, counts array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4_000_000):
            hashes, first = word_hashes(*text_bytes(part.column(1)), BETWEEN)
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = np.flatnonzero(terms[place] == hashes)
            owner = np.searchsorted(first, hit, side="right") - 1
            found, counts = np.unique(owner * len(terms) + place[hit], return_counts=True)
            at = pa.array(np.searchsorted(found, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v.astype(np.int32))) for v in (found % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), *lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def term_weights(held: np.ndarray, documents: int) -> np.ndarray:
    """Whole-number weights of terms that so many of all documents hold."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


class Postings:
    """The documents of a slice by term, and what each occurrence adds to a score."""

    def __init__(self, docs: int, owner: np.ndarray, terms: np.ndarray, gains: np.ndarray, weights: int):
        order = np.argsort(terms, kind="stable")
        self.docs, self.owner, self.gains = docs, owner[order], gains[order]
        self.first = np.searchsorted(terms[order], np.arange(weights + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores for a query's terms: all that can be among the ``top`` with ``least`` or more."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        masks = np.zeros((self.docs, -(-len(terms) // 64)), np.uint64)
        for j, s in enumerate(spans):
            masks[self.owner[s], j // 64] |= np.uint64(1 << j % 64)
        found = np.flatnonzero(masks.any(1))
        if not len(found):
            return found, found
        kinds, kind = np.unique(masks[found], axis=0, return_inverse=True) if masks.shape[1] > 1 else np.unique(masks[found, 0], return_inverse=True)
        present = np.unpackbits(kinds.reshape(len(kinds), -1).view(np.uint8), axis=1, bitorder="little")[:, : len(terms)]
        highest = np.array([self.gains[s].max(initial=0) for s in spans]) * repeats
        bounds = (present @ highest)[kind.ravel()]
        order = np.argsort(-bounds, kind="stable")
        found, bounds = found[order], bounds[order]
        scores, done, size = np.zeros(len(found), np.int64), 0, FIRST
        place = np.full(self.docs, -1)
        while done < len(found) and bounds[done] >= max(least, 1):
            # Groups are scored whole: all documents with the same bound together.
            end = np.searchsorted(-bounds, -bounds[min(done + size, len(found)) - 1], side="right")
            place[:] = -1
            place[found[done:end]] = np.arange(done, end)
            for s, times in zip(spans, repeats):
                at = place[self.owner[s]]
                scores[at[at >= 0]] += times * self.gains[s][at >= 0]
            done, size = end, size * 8
            if done >= top:
                least = max(least, int(np.partition(scores[:done], done - top)[done - top]))
        good = np.flatnonzero(scores[:done] >= max(least, 1))
        return found[good], scores[good]


def search_block(docs: DataFrame, queries: pa.Table, top: int) -> DataFrame:
    """(query, id, score) of the best documents for each row of ``queries`` (id, text), numbered in order."""
    hashes, first = word_hashes(*text_bytes(queries["text"].combine_chunks()), BETWEEN)
    terms = np.unique(hashes)
    asked = [np.unique(np.searchsorted(terms, hashes[a:b]), return_counts=True) for a, b in zip(first[:-1], first[1:])]
    schema = T.StructType([T.StructField("query", T.LongType()), docs.schema["id"], T.StructField("score", T.LongType())])
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    counted = materialize(count_terms(docs, terms), "query-terms")
    size = counted.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    documents, length = size[0], size[1] or 1
    held = np.zeros(len(terms), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = term_weights(held, documents)
    ranking = [("score", "descending"), ("id", "ascending")]
    step = max(1, min(SLICE, MASK_BITS // max(len(t) for t, _ in asked)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, pa.Table] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                own = part.column(1).to_pylist()
                longer = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length for n in own], np.int64)
                owner = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                term, count = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                gains = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * longer[owner]))
                postings = Postings(part.num_rows, owner, term, gains, len(terms))
                for query, (wanted, repeats) in enumerate(asked):
                    before = kept.get(query)
                    least = before["score"][-1].as_py() if before is not None and len(before) == top else 0
                    found, scores = postings.best(wanted, repeats, top, least)
                    if len(found):
                        new = pa.table({"id": part.column(0).take(pa.array(found)), "score": scores})
                        new = new if before is None else pa.concat_tables([before, new])
                        kept[query] = new.take(pc.sort_indices(new, ranking)[:top])
        for query, table in kept.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(table), query)), table["id"].combine_chunks(), table["score"].combine_chunks()], names=schema.names
            )

    return counted.mapInArrow(search, schema)


def ranked_search(
    docs: DataFrame, queries: DataFrame, top: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents for each row of ``queries``: query id, rank, document id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with ASCII capitals folded.
    A document gains by each query term it holds, more for rare terms and repeated
    ones, less if it is long; a term repeated in the query counts as often. All arithmetic
    but the logarithm in a term's weight is in whole numbers, so results are exact. Equal
    scores rank by document id. Documents that score 0 are left out.

    Null texts and texts without terms find nothing and are never found. Each row of
    ``queries`` is ranked by itself, a repeated row as often as it occurs; a repeated
    document takes as many ranks. Empty tables give an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text"))
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    schema = T.StructType([asked.schema["query_id"], T.StructField("rank", T.IntegerType()), rows.schema["id"], T.StructField("score", T.LongType())])
    result = queries.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow()
        names = queries.sparkSession.createDataFrame(chosen.select(["query_id"]).append_column("number", pa.array(range(len(chosen)))))
        best = search_block(rows, chosen, top).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
        ranked = best.join(F.broadcast(names), F.col("query") == F.col("number")).select("query_id", "rank", "id", "score")
        result = ranked if blocks == 1 else result.unionByName(ranked)
    return result.toDF(query_id_col, "rank", id_col, "score")
