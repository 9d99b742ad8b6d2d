"""The text operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import (decontamination, exact_dedup, html_text, language_id, lm_scoring, packing, passages, set_join,
                            simhash, warc, whitening)
from basketcast.llm import personal_data as personal_data_operator
from basketcast.llm.common import saved
from basketcast.session import checkpoint_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts; the largest id of each group is kept."""
    groups = exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                         (F.col("id") == F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that hold passages of benchmark items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"),
                                          _table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by at most two differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.predict(docs, language_id.train(docs.filter(~held_out)))
    return (found.withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def visible_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the visible text of all pages."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and describe each page's record."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    files = warc.write_archives(warc.page_records(_table(spark, tables_dir, "pages")), folder)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    records = saved(warc.read_archives(files).select(
        number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")))
    stored = records.filter("record_type = 'response'")
    revisits = (records.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to"))
    return stored.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = lm_scoring.score_texts(docs, training=~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with passages of 50 words or more that occur elsewhere."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    found = personal_data_operator.find_personal_data(_table(spark, tables_dir, "documents"))
    listing = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(count, personal_data_operator.PATTERNS),
                        F.sha2(listing(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listing(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their word shingles."""
    return set_join.similar_documents(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project all embeddings on their four leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
