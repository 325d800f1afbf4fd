"""Each operator applied to a folder of delivered tables, as (spark, folder) -> DataFrame.

The operators return texts, spans and token ids; these queries reduce them to counts and
digests, one row per document, piece or vector, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm import (
    exact, jaccard, mixing, packing, personal, pieces, quality, repeats, search, secret_scan, spans, tokens, vectors, whitening,
)
from featureline.workspace import fresh_dir, table_path

#: Sources in code-point order take these weights in turn.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it overruns a context of 2048 tokens."""
    counted = tokens.token_counts(
        documents(spark, folder), tokenizer_file("word_bpe_49k.json"), cache=fresh_dir(spark, "token-counts")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays: the latest."""
    return exact.exact_duplicates(documents(spark, folder), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix_sources(documents(spark, folder), weights=SOURCE_WEIGHTS, share=MIX_SHARE)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.personal_data(documents(spark, folder))
    return found.select(
        "doc_id",
        *[spans.count_of(kind).alias(f"n_{kind}") for kind in personal.KINDS],
        F.sha2(spans.written(spans.base_spans()), 256).alias("base_sha256"),
        spans.written(F.col("spans")).alias("spans"),
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of passwords, keys and tokens in every document."""
    docs = documents(spark, folder)
    found = secret_scan.secret_spans(docs, secret_scan.learn(docs))
    return found.select(
        "doc_id",
        *[spans.count_of(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(spans.written(spans.base_spans()), 256).alias("base_sha256"),
        spans.written(F.col("spans")).alias("spans"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A model learnt from the labels of documents that are not held out.

    The labelled ids are sampled first, so only their texts are read into the fit.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64(F.lit(5), "doc_id")
    few = [usable.where(F.col("quality") == q).select("doc_id", "quality").orderBy(order, "doc_id").limit(quality.SAMPLE_PER_CLASS) for q in (0, 1)]
    # At most twice SAMPLE_PER_CLASS rows of two numbers, so every task can hold them.
    chosen = F.broadcast(few[0].unionByName(few[1]))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        F.col("doc_id").alias("id"), "text", (F.col("quality") == 1).alias("good")
    )
    return quality.learn(labelled)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    docs = documents(spark, folder)
    model = quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    packed = packing.pack_documents(
        documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), ranks=tokenizer_file("byte_bpe_50k.tiktoken")
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    return jaccard.jaccard_components(documents(spark, folder), threshold=0.9, words=3)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicates(spark.read.parquet(table_path(folder, "embeddings")), threshold=0.95)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    cleaned = repeats.remove_repeats(documents(spark, folder), minimum=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")), components=16)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return search.ranked_search(documents(spark, folder), items, top=10).select("item_id", "rank", "doc_id", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text that they decode to."""
    encoded = pieces.encode_pieces(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
