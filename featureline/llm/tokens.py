"""Token counts with a cache keyed by content and tokenizer digests.

Counting tokens is far dearer than hashing text, and corpora repeat themselves. Each text is
reduced to a digest; digests found in the cache take their stored count, and of the others
every distinct text is encoded once and its count appended to the cache, for this run and
for later ones. A cache row also names the digest of the tokenizer file and the
version of the counting, so counts of different tokenizers or versions never mix.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from featureline.llm.batches import slices

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
#: Words whose counts a Python worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
#: Part of the tokenizer's name in the cache; raised when counts change, so that older ones are not used.
COUNTING = 2
#: str.split() takes these for white space, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")

_counters: dict[str, WordCounter] = {}


def file_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def split_words(text: str) -> list[str]:
    """The words between white space as tokenizers know it."""
    return WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()


class WordCounter:
    """Counts the tokens of texts, encoding each different word once.

    Tokenizers of words never join characters across white space, so for them a text has as
    many tokens as its white-space separated words have together.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        words = [split_words(t) for t in texts]
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts.clear()
        known = self.counts
        new = list({w for text in words for w in text if w not in known})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((w, len(e)) for w, e in zip(new, encoded))
        return [sum(map(known.__getitem__, text)) for text in words]


class PieceCounter:
    """Counts the pieces of whole texts under a sentencepiece model."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


class TextCounter(WordCounter):
    """Counts the tokens of whole texts, for tokenizers that keep white space."""

    def count(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def drops_white_space(path: str) -> bool:
    """Whether the tokenizer of a .json file treats white space as nothing but a separator."""
    counter = TextCounter(path)
    spaces = [c for c in map(chr, range(0x3001)) if not WORD.match(c)]
    apart = counter.count([f"a{c}b" for c in spaces] + ["a \n\t b"])
    return not any(counter.count(spaces)) and set(apart) == {sum(counter.count(["a", "b"]))}


def counter_for(path: str):
    """The counter for a tokenizer file, one per Python worker."""
    if path not in _counters:
        kind = PieceCounter if path.endswith(".model") else WordCounter if drops_white_space(path) else TextCounter
        _counters[path] = kind(path)
    return _counters[path]


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an empty table where no cache exists yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(
    docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 4_000_000
) -> DataFrame:
    """One row per document: id, n_bytes, n_tokens. New counts are appended to ``cache``.

    ``tokenizer`` is the path of a .json or .model file that every executor can read.
    Special strings inside texts count as the library counts them by default; no begin, end
    or padding tokens are added. Null text counts as empty and has no tokens. Copies of a
    text under other identifiers are encoded once; a row repeated exactly is encoded again,
    which costs time but changes nothing. A null identifier is an identifier like any other.
    """
    version = f"{file_digest(tokenizer)}-{COUNTING}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(text, 256)
    keyed = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("content"))
    spark = docs.sparkSession

    def stored() -> DataFrame:
        # Two runs may append the same content; either row serves.
        rows = read_cache(spark, cache).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.groupBy("content").agg(F.min("id").alias("id")).join(stored(), "content", "left_anti")
    wanted = misses.select(F.col("content").alias("miss"), F.col("id").alias("of"))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), digest.alias("content"))
    # One document stands for all copies of its text, so a common text is read once.
    texts = texts.join(wanted, (F.col("content") == F.col("miss")) & F.col("id").eqNullSafe(F.col("of"))).select("content", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(tokenizer)
        for part in slices(batches, slice_bytes):
            counts = counter.count(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([version] * part.num_rows), pa.array(counts, pa.int64())],
                names=["content", "tokenizer", "n_tokens"],
            )

    texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return keyed.join(stored(), "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
