"""Quality classifier: a support vector machine on naive Bayes features.

A text is described by the n-grams in it: pairs of adjacent bytes, words and pairs of words
by hash, and pairs of back references, which say how far back each of two neighbouring words
stood last. The latter see repeated words and phrases whatever their vocabulary. Each n-gram
is scaled by the log ratio of its frequency in good and in bad texts, so telling n-grams
weigh more before the fit begins. A linear hinge-loss model is then fitted by dual coordinate
descent. Scoring is one pass over the texts with the weights folded into one table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.llm.batches import mixed, slices, text_bytes, word_hashes

#: Places for pairs of bytes, for words and pairs of words, and for pairs of back references.
PAIRS, WORDS, FURTHEST = 1 << 16, 1 << 18, 4
FEATURES = PAIRS + WORDS + (FURTHEST + 1) ** 2
#: Labelled texts per class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 4_000


def ngrams(raw: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """The different n-grams of a text, as places. ``scratch`` has one element for each place."""
    words, _ = word_hashes(raw, np.array([0, len(raw)]))
    back = np.zeros(len(words), np.int64)
    for distance in range(FURTHEST, 0, -1):
        back[distance:][words[distance:] == words[:-distance]] = distance
    both = mixed(words[:-1] * np.uint64(3) + words[1:])
    code = np.concatenate([
        (raw[:-1].astype(np.int32) << 8) | raw[1:],
        PAIRS + (np.concatenate([words, both]) & np.uint64(WORDS - 1)).astype(np.int32),
        PAIRS + WORDS + back[:-1] * (FURTHEST + 1) + back[1:],
    ])
    order = np.arange(len(code), dtype=np.int32)
    scratch[code] = order
    return code[scratch[code] == order]


@dataclass
class QualityModel:
    """Weights per n-gram bucket, and the slope that turns a margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float

    def scores(self, texts: Iterator[np.ndarray]) -> np.ndarray:
        scratch = np.zeros(FEATURES, np.int32)
        margins = []
        for raw in texts:
            seen = ngrams(raw, scratch)
            margins.append(self.weights[seen].sum() / np.sqrt(max(1, len(seen))) + self.bias)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(margins, float), -30, 30)))


def fit(texts: list[bytes], good: np.ndarray) -> QualityModel:
    """Fit on texts and whether each is good."""
    scratch = np.zeros(FEATURES, np.int32)
    return fit_ngrams([ngrams(np.frombuffer(t, np.uint8), scratch) for t in texts], good)


def fit_ngrams(seen: list[np.ndarray], good: np.ndarray, c: float = 5.0, passes: int = 30, smoothing: float = 1.0) -> QualityModel:
    """Fit on the n-grams of texts and whether each text is good.

    Texts of one class teach nothing about the other: every score is then 1 or 0 like the
    labels, and 1 without any labels, so that nothing is rejected without a reason.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES, np.float32), 15.0 if good.all() else -15.0, 2.0)
    counts = np.full((2, FEATURES), smoothing)
    for x, y in zip(seen, good):
        counts[int(y)][x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[x] / np.sqrt(max(1, len(x))) for x in seen]
    squares = np.array([v @ v + 1 for v in values])
    side = np.where(good, 1.0, -1.0)
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(seen))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(seen)):
            gradient = side[i] * (weights[seen[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / squares[i], 0.0), c) - alpha[i]
            if step:
                alpha[i] += step
                weights[seen[i]] += step * side[i] * values[i]
                bias += step * side[i]
    return QualityModel((weights * ratio).astype(np.float32), bias, 2.0)


def learn(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` texts of each class of (id, text, good).

    The sample is the same in every run. Rows with a null label are left out. Texts stay on
    the executors; the fit gets the places of their n-grams.
    """
    order = F.xxhash64(F.lit(3), "id", "text")
    parts = [labelled.where(F.col("good") == good).orderBy(order).limit(per_class) for good in (True, False)]
    chosen = parts[0].unionByName(parts[1]).select("good", F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(FEATURES, np.int32)
        for part in slices(batches, 8_000_000):
            raw, at = text_bytes(part.column(1))
            seen = [ngrams(raw[a:b], scratch) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(seen, pa.list_(pa.int32()))], names=["good", "seen"])

    rows = chosen.mapInArrow(describe, "good boolean, seen array<int>").toArrow()
    return fit_ngrams([r.values.to_numpy() for r in rows["seen"]], rows["good"].to_numpy(zero_copy_only=False).astype(bool))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and score from 0 (bad) to 1 (good).

    Whole texts are scored. Null and empty texts get the score of a text without n-grams of
    its own; repeated rows and null identifiers are scored like any other row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8_000_000):
            raw, at = text_bytes(part.column(1))
            scores = model.scores(raw[a:b] for a, b in zip(at[:-1], at[1:]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return rows.mapInArrow(score, schema).select(F.col("id").alias(id_col), "score")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``.

    Null and empty texts are scored as texts without n-grams. Rows are judged where they are
    read; nothing is shuffled.
    """
    rows = docs.select(F.lit(0), F.coalesce(F.col(text_col), F.lit("")), *docs.columns).toDF(
        *[str(i) for i in range(len(docs.columns) + 2)]
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8_000_000):
            raw, at = text_bytes(part.column(1))
            good = model.scores(raw[a:b] for a, b in zip(at[:-1], at[1:])) >= least
            yield part.select(range(2, part.num_columns)).filter(pa.array(good))

    names = rows.columns[2:]
    return rows.mapInArrow(choose, T.StructType([rows.schema[n] for n in names])).toDF(*docs.columns)
