"""Cleaning of a text corpus for training: each stage reads what the one before has kept.

The input is ``documents`` (doc_id, text, lang, source, n_chars) with ``labels`` and ``benchmark`` beside it; the
result is the corpus packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.decontamination import find_passages
from hearthlink.llm.packing import pack_documents
from hearthlink.llm.secrets import mask_secrets
from hearthlink.llm.similarity_join import distinct_documents
from hearthlink.llm.storage import Store
from hearthlink.llm.toxicity import drop_toxic, training_labels


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples show to be toxic."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return distinct_documents(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; items of up to three words occur by chance and do not count."""
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), shortest=4, column="_hits")
    return found.where(F.size("_hits") == 0).drop("_hits")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with the token ids."""
    return pack_documents(spark, docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``; each stage's result is stored for the next."""
    store = Store(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
