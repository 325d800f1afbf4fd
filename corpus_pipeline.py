"""From raw documents to packed training sequences.

Five stages, each over everything the stage before it kept: reject poor texts, drop exact
copies, keep one of each group of near copies, mix the sources to their weights, and pack
the result into context windows. ``run`` writes each stage's result to the shared working
folder before the next begins, so a lost executor never sends work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureline.llm import exact, jaccard, mixing, packing, quality
from featureline.llm.queries import SOURCE_WEIGHTS, documents, quality_model, tokenizer_file
from featureline.workspace import materialize, table_path


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from the delivered labels finds good."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality.good_documents(docs, quality_model(documents(spark, folder), labels))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return jaccard.drop_similar(docs, threshold=0.8, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, shared among the sources by their weights."""
    return mixing.mixed_documents(docs, weights=SOURCE_WEIGHTS, share=1.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of at most 1024 tokens, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), ranks=tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
