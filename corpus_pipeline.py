"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept and returns those it
keeps itself, with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import decontamination, exact_dedup, language_id, packing, simhash
from basketcast.llm.common import without_ids
from basketcast.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the labelled ones teach.

    Without any label no language is known, and all documents with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter(F.col("text")))
    found = language_id.predict(docs, model)
    return without_ids(docs, "doc_id", found.filter(
        (F.col("lang_pred") == "und") | (F.col("bits") >= language_id.PLAIN_BITS)))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, tables_dir)
        out.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{number}")
    return docs
